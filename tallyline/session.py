"""Spark session configuration, shared scratch space and lineage truncation."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Required for correctness: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance and housekeeping.
PREFERRED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("tallyline")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**PREFERRED_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyline-")
    if posixpath.normpath(urlsplit(folder).path) not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(label: str) -> str:
    """Return ``label`` with a random suffix, for use as a folder or catalog object name."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/tallyline/{unique_name(label)}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_summary(
    df: DataFrame, only: Column | None = None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute ``aggregates`` in the same pass.

    ``only`` filters the checkpointed rows; the aggregates always cover all input rows. Returns the
    checkpointed DataFrame and a dict of aggregate values decoded from JSON.
    """
    observation_name = unique_name("summary")
    metrics = struct(*[expr.alias(name) for name, expr in aggregates.items()])
    json_col = to_json(metrics, {"ignoreNullFields": "false"}).alias(observation_name)
    observed_df = df.observe(observation_name, json_col)
    if only is not None:
        observed_df = observed_df.filter(only)
    checkpointed_df = materialize(observed_df)
    # Read metrics from the plan, as an Observation waits for a listener event that a busy cluster
    # may drop. They are missing from the plan only when Spark has optimized away an empty result.
    result = observed_df._jdf.queryExecution().observedMetrics().get(observation_name)
    summary_json = (
        result.get().getString(0) if result.isDefined() else df.agg(json_col).first()[0]
    )
    return checkpointed_df, json.loads(summary_json)


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use for large results and iterative state.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates. In a loop
    they quickly grow to millions of digits; reading from Parquet resets them to the actual size.
    """
    folder = new_scratch_folder(df.sparkSession, "state")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before this returns or raises, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
