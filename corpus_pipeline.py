"""Five-stage pipeline that turns raw documents into a training mix.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes a session, the previous stage's output and the directory containing the ``labels``
and ``benchmark`` tables. It preserves all input columns, including extra ones. Documents are keyed
by ``doc_id``: rows with a null ID are dropped, and filters keep or drop all rows of an ID together.
Null text is treated as empty, other nulls pass through, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr

from tallyline.llm.decontamination import find_contamination
from tallyline.llm.mixing import mix_sources, explode_copies
from tallyline.llm.personal_data import find_personal_data, mask_personal_data
from tallyline.llm.quality import score_quality
from tallyline.llm.queries import MIX, QUALITY_THRESHOLD, SIMHASH, training_labels
from tallyline.llm.simhash import near_duplicate_groups
from tallyline.session import build_session, materialize_as_table, unique_name
from tallyline.sources.tables import load_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Without labels, none are rejected."""
    scored_df = score_quality(docs, training_labels(spark, sf_dir))
    return _exclude_rejected(docs, scored_df.filter(col("score") < QUALITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group, keeping the first row by ``doc_id`` and then ``text``."""
    id_stats_df = (
        near_duplicate_groups(docs, **SIMHASH)
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id != component_id) AS is_copy"), count("*").alias("rows")
        )
    )
    duplicates_df = materialize_as_table(id_stats_df.filter("is_copy OR rows > 1"))
    unique_df = _exclude_rejected(docs, duplicates_df)
    repeated_ids_df = duplicates_df.filter("NOT is_copy")
    if repeated_ids_df.isEmpty():
        return unique_df
    # Only rows with a repeated doc_id need to be shuffled for the window.
    rank_col = unique_name("place")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    ranked_df = _join_on_ids(docs, repeated_ids_df, "left_semi").withColumn(
        rank_col, row_number
    )
    return unique_df.union(ranked_df.filter(col(rank_col) == 1).drop(rank_col))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return _exclude_rejected(
        docs, find_contamination(docs, load_table(spark, sf_dir, "benchmark"))
    )


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and credentials with placeholder tags and update ``n_chars``."""
    docs = docs.dropna(subset="doc_id")
    return mask_personal_data(docs, find_personal_data(docs), length="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mix weights, returning one row per sampled copy."""
    docs = docs.dropna(subset="doc_id")
    return explode_copies(mix_sources(docs, **MIX, with_documents=True))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_private),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return _join_on_ids(docs, rejected_df, "left_anti")


def _join_on_ids(docs: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, materializing the IDs so Spark picks a join strategy by actual size."""
    ids_df = materialize_as_table(other_df.select("doc_id"))
    return docs.dropna(subset="doc_id").join(
        ids_df, docs["doc_id"] == ids_df["doc_id"], how
    )


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mixed documents")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
