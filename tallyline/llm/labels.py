"""Training label validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def get_valid_labels(labels: DataFrame, key: str, label: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``id``, dropping nulls, other values and conflicting keys."""
    parsed_df = labels.select(
        col(key).alias("id"), col(label).try_cast("int").alias("label")
    )
    grouped = parsed_df.filter("id IS NOT NULL AND label IN (0, 1)").groupBy("id")
    label_range_df = grouped.agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    return label_range_df.filter("label = greatest").drop("greatest")
