"""Recipes: declarative sequences of transformation steps, applied to many datasets at once.

A step is a mapping with an ``op`` and that operation's arguments, so a recipe can be stored as
JSON. Expressions are Spark SQL, in which ``_dataset`` identifies a row's source. ``STEPS`` lists
the supported operations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tallyline.functions.documents import parse_json_document, json_field
from tallyline.functions.text import null_if_empty
from tallyline.functions.values import quote_name
from tallyline.operators import columns, filters
from tallyline.operators.constraints import ValidationResult
from tallyline.operators.enrich import Resolver, get_cached_responses, resolve_missing
from tallyline.operators.joins import join_previous, lookup_first
from tallyline.operators.ordering import first_rows, group_records, number_rows
from tallyline.operators.reshape import union_inputs, unpivot_wide
from tallyline.operators.skew import with_group_aggregates

Step = Mapping[str, object]

# Internal columns holding each row's source dataset and sort position within it. They come after
# the data columns, so that column positions and indexes in a step refer only to data columns.
DATASET_COLUMN = "_dataset"
POSITION_COLUMN = "_position"
_INTERNAL_COLUMNS = (DATASET_COLUMN, POSITION_COLUMN)
# A step rejects rows by setting a reason in this column.
_REASON_COLUMN = "_reason"
# Maps each operation that uses a lookup table to the argument naming that table.
_LOOKUP_ARGUMENTS = {"lookup": "dimension", "fetch": "cache"}


def apply_recipe(
    df: DataFrame, steps: Sequence[Step], lookups: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run ``apply_recipe_with_rejects`` and return only the accepted rows."""
    return apply_recipe_with_rejects(df, steps, lookups).rows


def apply_recipe_with_rejects(
    df: DataFrame, steps: Sequence[Step], lookups: Mapping[str, DataFrame] | None = None
) -> ValidationResult:
    """Apply the steps to all datasets in ``df`` and return the accepted and rejected rows.

    ``df`` must contain ``DATASET_COLUMN`` and ``POSITION_COLUMN``. A ``lookup`` step references
    one of ``lookups`` as its ``dimension``, and a ``fetch`` step as its ``cache``. Rejected rows
    are returned as ``dataset``, ``reason`` and the JSON-encoded ``row``.
    """
    validate_recipe(steps, lookups or {})
    df = _select(df, get_data_columns(df))
    rejected = [_rejected(df.withColumn(_REASON_COLUMN, lit(None).cast("string")))]
    for step in steps:
        arguments = dict(step)
        operation = arguments.pop("op")
        if lookup_arg := _LOOKUP_ARGUMENTS.get(operation):
            arguments[lookup_arg] = lookups[arguments[lookup_arg]]
        df = STEPS[operation](df, **arguments)
        if _REASON_COLUMN in df.columns:
            rejected.append(_rejected(df))
            df = df.filter(col(_REASON_COLUMN).isNull()).drop(_REASON_COLUMN)
        df = _select(df, get_data_columns(df))
    return ValidationResult(df, union_inputs(rejected))


def validate_recipe(steps: Sequence[Step], lookups: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if a step references an unknown operation or lookup table."""
    for number, step in enumerate(steps, 1):
        if (operation := step.get("op")) not in STEPS:
            raise ValueError(
                f"step {number} has op {operation!r}; choose from {sorted(STEPS)}"
            )
        if (lookup_arg := _LOOKUP_ARGUMENTS.get(operation)) and step.get(
            lookup_arg
        ) not in lookups:
            raise ValueError(f"step {number} needs the lookup {step.get(lookup_arg)!r}")


def get_data_columns(df: DataFrame) -> list[str]:
    """Return the column names, excluding internal columns."""
    return [name for name in df.columns if name not in _INTERNAL_COLUMNS]


def _rejected(df: DataFrame) -> DataFrame:
    fields = ", ".join(
        quote_name(name) for name in get_data_columns(df) if name != _REASON_COLUMN
    )
    row_json = f"to_json(struct({fields}))"
    exprs = [
        f"{DATASET_COLUMN} AS dataset",
        f"{_REASON_COLUMN} AS reason",
        f"{row_json} AS row",
    ]
    return df.filter(col(_REASON_COLUMN).isNotNull()).selectExpr(*exprs)


def _select(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return columns.select_columns(df, [*names, *_INTERNAL_COLUMNS])


def _select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    return _select(
        df, columns.select_positions(df.drop(*_INTERNAL_COLUMNS), positions).columns
    )


def _drop_empty_rows(df: DataFrame) -> DataFrame:
    return columns.drop_empty_rows(df, get_data_columns(df))


def _number_rows(df: DataFrame, name: str) -> DataFrame:
    return number_rows(df, [DATASET_COLUMN], [POSITION_COLUMN], name)


def _number_records(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    return group_records(
        df, key or df.columns[0], [POSITION_COLUMN], [DATASET_COLUMN], name
    )


def _merge_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Merge each record into one row, collecting non-``key`` columns into arrays in row order."""
    key = key or df.columns[0]
    names = get_data_columns(df)
    rows = sort_array(collect_list(struct(POSITION_COLUMN, *map(quote_name, names))))
    aggregates = [
        (rows[name][0] if name == key else rows[name]).alias(name) for name in names
    ]
    records = _number_records(df, "_record", key).groupBy(DATASET_COLUMN, "_record")
    return records.agg(*aggregates).withColumnRenamed("_record", POSITION_COLUMN)


def _limit(df: DataFrame, rows: int) -> DataFrame:
    return first_rows(df, [DATASET_COLUMN], [POSITION_COLUMN], rows, "_row").drop(
        "_row"
    )


def _reject(df: DataFrame, where: str, reason: str) -> DataFrame:
    return df.withColumn(_REASON_COLUMN, when(expr(where), reason))


def _reject_duplicates(df: DataFrame, on: Sequence[str], reason: str) -> DataFrame:
    """Reject duplicates by the ``on`` columns within each dataset, keeping the first row."""
    keyed = df.withColumn("_key", struct(DATASET_COLUMN, *map(quote_name, on)))
    with_first = with_group_aggregates(
        keyed, ["_key"], F.min(POSITION_COLUMN).alias("_first")
    )
    return _reject(with_first, f"{POSITION_COLUMN} > _first", reason).drop(
        "_key", "_first"
    )


def _fetch(
    df: DataFrame,
    cache: DataFrame,
    request: Sequence[str],
    name: str,
    resolver: Resolver | None = None,
) -> DataFrame:
    """Add the response body for each row's ``request`` columns, or null if there is none.

    Responses are read from ``cache``; see ``enrich`` for its format. If given, ``resolver`` is
    called once for each distinct cache miss.
    """
    if resolver:
        cache = union_inputs([cache, *resolve_missing(df, request, cache, resolver)])
    responses = get_cached_responses(cache, request).withColumnRenamed("body", name)
    return lookup_first(df, responses, request, [name], ["response_id"])


def _extract_json(df: DataFrame, column: str, paths: Mapping[str, str]) -> DataFrame:
    """Parse a JSON column once and extract ``paths`` as strings; empty strings become null."""
    parsed = columns.compute_once(df, _document=parse_json_document(quote_name(column)))
    fields = {
        name: null_if_empty(json_field("_document", path))
        for name, path in paths.items()
    }
    return parsed.withColumns(fields).drop("_document")


def _add_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Mapping[str, str],
    days: float = 1,
) -> DataFrame:
    joined = join_previous(
        df, [DATASET_COLUMN, *keys], time, values, timedelta(days=days)
    )
    return _select(joined, [*get_data_columns(df), *values.values()])


def _unpivot(
    df: DataFrame, start: str | int, count: int = -1, key: str = "key", **options
) -> DataFrame:
    """Unpivot columns beginning at ``start``, a column name or 1-based position."""
    if isinstance(start, int):
        [start] = columns.select_positions(df.drop(*_INTERNAL_COLUMNS), [start]).columns
    if start not in df.columns:
        raise columns.ColumnError(
            f"no such column: {start!r}; there are {get_data_columns(df)}"
        )
    value_cols = get_data_columns(df)[df.columns.index(start) :][
        : None if count == -1 else count
    ]
    long_df = unpivot_wide(df, start, len(value_cols), key, **options)
    position = col(POSITION_COLUMN) * len(value_cols) + array_position(
        lit(value_cols), col(key)
    )
    return long_df.withColumn(POSITION_COLUMN, position)


STEPS = {
    "select": _select,
    "select_positions": _select_positions,
    "rename": columns.rename_columns,
    "move": columns.move_column,
    "remove": columns.drop_columns,
    "add": columns.add_column,
    "update": columns.update_column,
    "cast": columns.cast_columns,
    "defaults": columns.with_defaults,
    "force_not_null": columns.force_not_null,
    "drop_empty_rows": _drop_empty_rows,
    "filter_equal": filters.filter_equal,
    "filter_regex": filters.filter_regex,
    "filter_facets": filters.filter_facets,
    "limit": _limit,
    "number_rows": _number_rows,
    "number_records": _number_records,
    "merge_records": _merge_records,
    "reject": _reject,
    "reject_repeats": _reject_duplicates,
    "lookup": lookup_first,
    "previous": _add_previous_values,
    "fetch": _fetch,
    "extract_json": _extract_json,
    "unpivot": _unpivot,
}
