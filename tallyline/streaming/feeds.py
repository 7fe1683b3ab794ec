"""Helpers for starting streaming queries and replaying a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.times import bucket_window
from tallyline.functions.values import quote_name
from tallyline.session import new_scratch_folder

# By default a file stream ignores files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"

# Starts a streaming query, given its input stream and checkpoint location.
StreamJob = Callable[[DataFrame, str], StreamingQuery]


def stream_files(
    spark: SparkSession,
    folder: str,
    column_types: Mapping[str, str],
    file_format: str = "parquet",
) -> DataFrame:
    """Stream rows from files under a folder, reading each file once regardless of its age."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    schema = ", ".join(
        f"{quote_name(name)} {dtype}" for name, dtype in column_types.items()
    )
    return reader.load(folder, file_format, schema)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``handler``.

    The last batch may be reprocessed after a restart, so ``handler`` must be idempotent. The query
    runs every ``trigger_interval``, such as ``"5 minutes"``; without one it processes all available
    data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )

    def handle_batch(batch: DataFrame, _batch_id: int) -> None:
        handler(batch)

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stream_rollup(
    stream: DataFrame,
    keys: Sequence[str],
    time: str,
    window_duration: timedelta,
    aggregates: Sequence[Column],
    watermark: str | None = None,
) -> DataFrame:
    """Compute a stateful aggregation of an append-only stream by key and event-time ``bucket``.

    Update mode also emits the incomplete bucket. A ``watermark`` lets Spark evict state for old
    buckets but drops late data, so none is set by default.
    """
    if watermark:
        stream = stream.withWatermark(time, watermark)
    buckets = stream.groupBy(*keys, bucket_window(window_duration, time)).agg(
        *aggregates
    )
    return buckets.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "bucket"
    )


def replay(
    df: DataFrame, arrival_col: str, job: StreamJob, num_batches: int = 2
) -> None:
    """Replay historical rows through a streaming job, as in a backfill.

    Rows are split into roughly equal batches in ``arrival_col`` order. After each batch is written,
    the job is restarted from its checkpoint to simulate a scheduled run.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "replay")
    arrival_micros = unix_micros(col(arrival_col).cast("timestamp"))
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.select(arrival_micros.alias("arrived")).approxQuantile(
        "arrived", probabilities, 0.01
    )
    batch_id_expr = sum(
        ((arrival_micros > int(boundary)).cast("int") for boundary in boundaries),
        lit(0),
    )
    for batch_id in range(num_batches):
        df.filter(batch_id_expr == batch_id).write.parquet(f"{folder}/feed/{batch_id}")
        stream = stream_files(spark, f"{folder}/feed", dict(df.dtypes))
        job(stream, f"{folder}/progress").awaitTermination()
