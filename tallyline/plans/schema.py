"""Definitions of the tables and rollups that the jobs maintain in a store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyline.model import (
    DAILIES,
    FACT_KEY,
    METRICS,
    PLACE,
    POINT,
    SERIES_KEY,
    TIME,
    TOTALS,
)
from tallyline.operators.buckets import STATISTICS, bucket_change, bucket_stats
from tallyline.operators.series import bucket_of
from tallyline.sinks.catalog import TableSpec
from tallyline.sinks.rollups import Rollup, expired_days_spec

_PLACE_SCHEMA = dict.fromkeys(PLACE, "string")
_POINT_SCHEMA = dict.fromkeys(POINT, "double")
_PROJECTED_POINT_SCHEMA = {"x": "double", "y": "double"}
_OBSERVATION_SCHEMA = {
    **_PLACE_SCHEMA,
    TIME: "timestamp",
    **dict.fromkeys(METRICS, "int"),
}
_DAY_TOTALS_SCHEMA = {"loc_id": "bigint", TIME: "date", **dict.fromkeys(TOTALS, "int")}
_REPORT_LINE_SCHEMA = {"file_name": "string", "file_date": "date", "line_no": "bigint"}

# Feed schemas. A redelivered row is an exact duplicate, including its ID.

REPORT_FEED_SCHEMA = {
    "report_id": "bigint",
    "file_date": "date",
    "arrived_at": "timestamp",
    **_OBSERVATION_SCHEMA,
    **_POINT_SCHEMA,
}
REVISION_FEED_SCHEMA = {
    "revision_id": "bigint",
    "received_at": "timestamp",
    **_DAY_TOTALS_SCHEMA,
}

# Staged and merged reports.

STAGED_REPORTS = TableSpec(
    "staged_reports", REPORT_FEED_SCHEMA, chunk_by="file_date", sort_by=SERIES_KEY
)
REPORT_ROWS = TableSpec(
    "report_rows",
    _REPORT_LINE_SCHEMA | _OBSERVATION_SCHEMA,
    keys=("file_name", "line_no"),
    chunk_by="file_date",
)
MODIFIED_LINES = TableSpec(
    "modified_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
        "modified_at": "timestamp",
        "behind_marker": "boolean",
    },
    keys=("file_name", "line_no"),
)
DISTINCT_REPORTS = TableSpec(
    "distinct_reports",
    {"report_id": "bigint"} | _OBSERVATION_SCHEMA,
    keys=("report_id",),
    chunk_by=TIME,
)
SERIES = TableSpec(
    "series",
    _OBSERVATION_SCHEMA | {"file_date": "date", "report_id": "bigint"},
    keys=SERIES_KEY,
    chunk_by=TIME,
    defaults={"report_id": None},
)
LATEST_BY_PLACE = TableSpec(
    "latest_by_place",
    _OBSERVATION_SCHEMA | {"loc_id": "bigint", "continent": "string"},
    keys=PLACE,
)

# Locations.

LOCATION_SNAPSHOT = TableSpec(
    "location_snapshot",
    _PLACE_SCHEMA | _POINT_SCHEMA | _PROJECTED_POINT_SCHEMA,
    keys=PLACE,
    required=POINT,
)
LOCATIONS = TableSpec(
    "locations",
    {
        "loc_id": "bigint",
        **_PLACE_SCHEMA,
        **_POINT_SCHEMA,
        **dict.fromkeys(
            ("us_locality", "us_state", "us_county", "continent"), "string"
        ),
        **_PROJECTED_POINT_SCHEMA,
        "geocode_json": "string",
    },
    keys=("loc_id",),
    required=("country_region", *POINT),
)
GEOCODE_CACHE = TableSpec(
    "geocode_cache",
    {
        "response_id": "bigint",
        **dict.fromkeys(POINT, "string"),
        "fetched_at": "timestamp",
        "status": "int",
        "body": "string",
    },
    keys=("response_id",),
)
GEOCODE_WORK_LIST = TableSpec(
    "geocode_work_list",
    dict.fromkeys(("request", *POINT, "state"), "string"),
    keys=("request",),
)
GEOCODE_DOCUMENTS = TableSpec(
    "geocode_documents",
    {"response_id": "bigint", "body": "string", "document": "variant"},
    keys=("response_id",),
)

# Totals per location and day. A fact's revision_id is null until a revision is applied to it.

DAY_TOTALS = TableSpec(
    "day_totals", _DAY_TOTALS_SCHEMA, keys=FACT_KEY, required=TOTALS, chunk_by=TIME
)
FACTS = TableSpec(
    "facts",
    _DAY_TOTALS_SCHEMA | dict.fromkeys(DAILIES, "bigint") | {"revision_id": "bigint"},
    keys=FACT_KEY,
    required=(*TOTALS, *DAILIES),
    chunk_by=TIME,
    defaults={**dict.fromkeys(DAILIES, 0), "revision_id": None},
)
FACTS_STAGING = FACTS.like("facts_staging")
EXPIRED_FACTS = expired_days_spec(FACTS)
STAGED_COUNTS = {
    metric: TableSpec(
        f"staged_{metric}",
        {"loc_id": "bigint", TIME: "date", "observation_count": "int"},
        keys=FACT_KEY,
        required=("observation_count",),
    )
    for metric in METRICS
}

# Quarantine tables: rejected records and their rejection reasons.

REJECTED_LINES = TableSpec(
    "rejected_lines",
    _REPORT_LINE_SCHEMA | {"reason": "string", "line": "string"},
    keys=("file_name", "line_no"),
    chunk_by="file_date",
)
UNLOADED_LINES = TableSpec(
    "unloaded_lines",
    {
        "file_name": "string",
        "file_date": "date",
        "line_pos": "bigint",
        "reason": "string",
        "line": "string",
    },
    keys=("file_name", "line_pos"),
    chunk_by="file_date",
)
REJECTED_SNAPSHOT_LINES = UNLOADED_LINES.like("rejected_snapshot_lines")
REJECTED_REPORTS = TableSpec(
    "rejected_reports", REPORT_FEED_SCHEMA | {"reason": "string"}, keys=("report_id",)
)
REJECTED_REVISIONS = TableSpec(
    "rejected_revisions",
    REVISION_FEED_SCHEMA | {"reason": "string"},
    keys=("revision_id",),
)
REJECTED_LOCATIONS = TableSpec(
    "rejected_locations",
    {"row_pos": "bigint"} | dict.fromkeys((*PLACE, *POINT, "reason"), "string"),
    keys=("row_pos",),
)
REJECTED_CELLS = TableSpec(
    "rejected_cells",
    {
        "metric": "string",
        "row_pos": "bigint",
        **_PLACE_SCHEMA,
        "reason": "string",
        TIME: "date",
        "cell": "string",
    },
)
REJECTED_BODIES = TableSpec(
    "rejected_bodies",
    {"response_id": "bigint", "reason": "string", "body": "string"},
    keys=("response_id",),
)
REJECTED_FILES = TableSpec(
    "rejected_files", {"file_name": "string", "reason": "string"}, keys=("file_name",)
)
REJECTED_ROWS = TableSpec(
    "rejected_rows", dict.fromkeys(("dataset", "reason", "row"), "string")
)

# Rollups.

_CHANGE_KEYS = ("country_region", "province_state")
_CHANGE_TYPES = {"yesterday": "int", "today": "int", "change": "bigint"}
_CHANGE_BUCKET_DAYS = 2

DAILY_CHANGE = Rollup(
    TableSpec(
        "daily_change",
        {
            **dict.fromkeys(_CHANGE_KEYS, "string"),
            "bucket": "timestamp",
            **{
                f"{metric}_{suffix}": dtype
                for metric in METRICS
                for suffix, dtype in _CHANGE_TYPES.items()
            },
        },
        keys=(*_CHANGE_KEYS, "bucket"),
        chunk_by="bucket",
    ),
    _CHANGE_BUCKET_DAYS,
    partial(
        bucket_change,
        keys=_CHANGE_KEYS,
        time=TIME,
        metrics=METRICS,
        width_days=_CHANGE_BUCKET_DAYS,
    ),
)

WEEKLY_PEAKS = TableSpec(
    "weekly_peaks",
    {"loc_id": "bigint", "bucket": "date", "day_count": "bigint"}
    | {f"{metric}_peak": "int" for metric in METRICS},
    keys=("loc_id", "bucket"),
    chunk_by="bucket",
)


def _aggregate_weekly_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*PLACE, bucket_of(reports, TIME, 7).alias("bucket")).agg(
        count("*").alias("report_count"),
        F.max(TIME).alias("last_time"),
        *[F.max(metric).alias(f"{metric}_max") for metric in METRICS],
    )


WEEKLY_REPORTS = Rollup(
    TableSpec(
        "weekly_reports",
        _PLACE_SCHEMA
        | {"bucket": "timestamp", "report_count": "bigint", "last_time": "timestamp"}
        | {f"{metric}_max": "int" for metric in METRICS},
        keys=(*PLACE, "bucket"),
        chunk_by="bucket",
    ),
    7,
    _aggregate_weekly_reports,
)


def _build_metric_rollup(period: str, width_days: int) -> Rollup:
    """Define a wide rollup that computes all three metrics in a single pass over the facts."""
    stat_types = dict(zip(STATISTICS, ("int", "bigint", "double", "bigint", "bigint")))
    columns = {
        f"{metric}_{stat}": dtype
        for metric in METRICS
        for stat, dtype in stat_types.items()
    }
    spec = TableSpec(
        f"rollup_{period}",
        {"loc_id": "bigint", "bucket": "date"} | columns,
        keys=("loc_id", "bucket"),
        chunk_by="bucket",
    )
    metric_columns = dict(zip(METRICS, zip(TOTALS, DAILIES)))
    return Rollup(
        spec,
        width_days,
        partial(
            bucket_stats,
            keys=["loc_id"],
            time=TIME,
            metrics=metric_columns,
            width_days=width_days,
        ),
    )


METRIC_ROLLUPS = {
    "3days": _build_metric_rollup("3days", 3),
    "weekly": _build_metric_rollup("weekly", 7),
}

# All tables defined above, used by store-wide maintenance commands.
TABLES = (
    STAGED_REPORTS,
    REPORT_ROWS,
    MODIFIED_LINES,
    DISTINCT_REPORTS,
    SERIES,
    LATEST_BY_PLACE,
    LOCATION_SNAPSHOT,
    LOCATIONS,
    GEOCODE_CACHE,
    GEOCODE_WORK_LIST,
    GEOCODE_DOCUMENTS,
    DAY_TOTALS,
    FACTS,
    FACTS_STAGING,
    EXPIRED_FACTS,
    *STAGED_COUNTS.values(),
    REJECTED_LINES,
    UNLOADED_LINES,
    REJECTED_SNAPSHOT_LINES,
    REJECTED_REPORTS,
    REJECTED_REVISIONS,
    REJECTED_LOCATIONS,
    REJECTED_CELLS,
    REJECTED_BODIES,
    REJECTED_FILES,
    REJECTED_ROWS,
    WEEKLY_PEAKS,
    *[
        rollup.spec
        for rollup in (DAILY_CHANGE, WEEKLY_REPORTS, *METRIC_ROLLUPS.values())
    ],
)
