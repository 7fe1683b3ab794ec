"""Not-null and unique key constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, when

from tallyline.functions.values import all_of

_MAX_ERROR_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when a load is rejected because rows violate a key or not-null constraint."""


class ValidationResult(NamedTuple):
    """The valid rows, and the rejected rows with a ``reason`` column."""

    rows: DataFrame
    rejected: DataFrame


def validate_required(df: DataFrame, required: Sequence[str]) -> ValidationResult:
    """Reject rows with a null in a required column; ``reason`` names the first such column."""
    is_valid = all_of(col(name).isNotNull() for name in required)
    rejected = df.filter(~is_valid).withColumn("reason", first_null_reason(required))
    return ValidationResult(df.filter(is_valid), rejected)


def first_null_reason(required: Sequence[str]) -> Column:
    """Return ``<column>_null`` for the first null required column, or null if there is none."""
    return coalesce(*[when(col(name).isNull(), f"{name}_null") for name in required])


def check_constraints(
    df: DataFrame, keys: Sequence[str], not_null: Sequence[str] = ()
) -> DataFrame:
    """Return constraint violations, one row per key value and rule, using a single aggregation.

    ``rule`` is ``repeated_key`` or ``<column>_null``, and ``row_count`` counts the offending rows.
    Key columns are always required.
    """
    rules = {
        f"{name}_null": count_if(col(name).isNull()) for name in (*keys, *not_null)
    }
    if keys:
        rules["repeated_key"] = when(count("*") > 1, count("*"))
    counts = df.groupBy(*keys).agg(*[expr.alias(rule) for rule, expr in rules.items()])
    return counts.unpivot(list(keys), list(rules), "rule", "row_count").filter(
        "row_count > 0"
    )


def require_no_violations(violations: DataFrame, dataset_name: str) -> None:
    """Raise ``ConstraintError`` with a few examples to abort the load if there are violations."""
    examples = [row.asDict() for row in violations.take(_MAX_ERROR_EXAMPLES)]
    if examples:
        raise ConstraintError(f"{dataset_name} has violations, among them {examples}")
