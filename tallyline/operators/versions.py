"""Versioned records: the latest version and change history of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyline.operators.ordering import GroupWindows, apply_over_groups


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order``, with nulls sorting lowest.

    This uses an aggregation, so each task emits one row per key and streaming is supported.
    """
    names = df.columns
    sort_cols = [*order, *[name for name in names if name not in (*keys, *order)]]
    latest = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_latest"))
    return latest.select(
        *[name if name in keys else f"_latest.{name}" for name in names]
    )


def build_version_history(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of unchanged ``values`` for each key.

    ``version`` numbers the runs from 1. ``valid_from`` is the first ``order`` column of the row
    that starts a run. ``valid_to`` is the next run's ``valid_from``, or null for the current one.
    """
    state = struct(*values)
    valid_from = col(order[0])

    def assign_versions(rows: DataFrame, windows: GroupWindows) -> DataFrame:
        lagged = windows.neighbour(rows, state, "_before", after=False)
        changes = lagged.filter(~state.eqNullSafe(col("_before"))).drop("_before")
        return windows.number_and_next(changes, "version", valid_from, "valid_to")

    rows = df.select(*keys, *order, *values)
    history = apply_over_groups(rows, keys, order, assign_versions, ignore_copies=True)
    return history.select(
        *keys, *values, "version", valid_from.alias("valid_from"), "valid_to"
    )
