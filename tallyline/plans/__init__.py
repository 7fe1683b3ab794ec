"""Batch jobs and reports over case counts.

Functions whose first arguments are ``(spark, sf_dir)`` are predefined queries over the Parquet
tables in ``sf_dir``. Any output is written to a new temporary location, unless the function
accepts and is given a ``store`` or an output directory. The ``*_sql`` modules define equivalent
queries in DuckDB SQL, and the tests compare the results of the two.
"""
