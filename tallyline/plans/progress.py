"""Track a scheduled job's progress in the properties of its target table."""

from __future__ import annotations

from datetime import date, datetime

from tallyline.sinks.catalog import Table

MARKER_PROPERTY = "tallyline.last_report"
LAST_RUN_PROPERTY = "tallyline.last_run"


def read_marker(table: Table) -> date | None:
    """Return the table's high-water mark: the date of the last ingested report, if any."""
    value = table.get_property(MARKER_PROPERTY)
    return date.fromisoformat(value) if value else None


def save_marker(table: Table, report_date: date | None) -> None:
    """Set the high-water mark. Rewind it to replay reports, or pass ``None`` to replay them all."""
    table.set_property(
        MARKER_PROPERTY, report_date.isoformat() if report_date else None
    )


def read_last_run(table: Table) -> datetime | None:
    """Return the start time of the last run that fully loaded the table, if any."""
    value = table.get_property(LAST_RUN_PROPERTY)
    return datetime.fromisoformat(value) if value else None


def save_last_run(table: Table, started_at: datetime | None) -> None:
    """Record the start time of a successful run, or pass ``None`` to clear it."""
    table.set_property(
        LAST_RUN_PROPERTY, started_at.isoformat() if started_at else None
    )
