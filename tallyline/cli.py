"""Run Tallyline's jobs from a shell or a scheduler."""

from __future__ import annotations

import importlib
import inspect
import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyline import plans, streaming
from tallyline.functions.sql import register_functions
from tallyline.functions.values import quote_name
from tallyline.model import METRICS
from tallyline.operators.ordering import limit_rows
from tallyline.plans import schema
from tallyline.plans.audit import audit_files, find_invalid_lines
from tallyline.plans.facts import publish
from tallyline.plans.geocoding import fill_cache, gazetteer_resolver
from tallyline.plans.ingest import ingest_reports
from tallyline.plans.progress import read_marker, save_marker
from tallyline.plans.rebuild import rebuild_store
from tallyline.plans.sheet_recipes import load_staging
from tallyline.plans.transform import REJECTED_FOLDER, transform_folder
from tallyline.session import build_session
from tallyline.sinks.catalog import Store
from tallyline.sinks.jdbc import Database
from tallyline.sinks.loading import append_new, compact_table
from tallyline.sinks.rollups import drop_chunks_before
from tallyline.sources.csv_files import read_csv_dir
from tallyline.sources.reports import list_reports, read_if_modified
from tallyline.sources.sheets import read_wide
from tallyline.streaming.feeds import stream_files
from tallyline.streaming.reports import keep_change_view, watch_report_folder
from tallyline.streaming.totals import keep_rollups

_log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run its job."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    # A store must be found again by the next run, so its catalog has to be a persistent one.
    settings = {"spark.sql.catalogImplementation": "hive"} if "store" in options else {}
    options.run(build_session(options.master, settings), options)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions, by name, that need nothing but a session and a folder of tables."""
    found = {}
    for package in (plans, streaming):
        for listed in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(listed.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "sf_dir",
                ]:
                    found[name] = function
    return found


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the daily reports that are new in a folder."""
    print(ingest_reports(options.reports, _open_store(spark, options)))


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Tell which daily reports would load, or list their faulty lines; nothing is stored."""
    since = options.since.replace(tzinfo=options.since.tzinfo or UTC)
    lines = read_if_modified(spark, options.reports, since)
    if options.lines:
        _write_or_show(find_invalid_lines(lines), options)
    else:
        listing = list_reports(spark, options.reports)
        _write_or_show(
            audit_files(listing.filter(listing.modified_at >= since), lines), options
        )


def _marker(spark: SparkSession, options: Namespace) -> None:
    """Show, rewind or clear the date of the last report that was loaded."""
    series = _open_store(spark, options).table(schema.SERIES)
    if options.set or options.clear:
        save_marker(series, options.set)
    print(read_marker(series))


def _geocode(spark: SparkSession, options: Namespace) -> None:
    """Add the areas around a sheet's uncached points to the geocode cache."""
    cache = _open_store(spark, options).table(schema.GEOCODE_CACHE)
    resolver = gazetteer_resolver(spark.read.parquet(options.gazetteer))
    attempts = fill_cache(read_wide(spark, options.sheet), cache, resolver)
    print(attempts.count(), "points asked about")


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild locations, facts and rollups from the three CSV sheets, if they have changed."""
    store = _open_store(spark, options)
    cache = store.table(schema.GEOCODE_CACHE)
    if options.responses:
        append_new(spark.read.parquet(options.responses), cache)
    paths = {metric: getattr(options, metric) for metric in METRICS}
    print(
        rebuild_store(paths, cache.read(), store, force=options.force)
        or "nothing has changed"
    )


def _stage(spark: SparkSession, options: Namespace) -> None:
    """Replace a metric's staging table by CSV files of id, date and count; any fault stops it."""
    staged = load_staging(options.files, _open_store(spark, options), options.metric)
    print(staged.read().count(), "rows staged")


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Stream CSV reports, or Parquet files of staged reports or revisions, into the store."""
    store = _open_store(spark, options)
    if options.feed == "files":
        source, job = options.folder, watch_report_folder
    elif options.feed == "reports":
        source = stream_files(spark, options.folder, schema.REPORT_FEED_SCHEMA)
        job = keep_change_view
    else:
        source = stream_files(spark, options.folder, schema.REVISION_FEED_SCHEMA)
        job = keep_rollups
    job(
        source, f"{store.folder}/_progress/{options.feed}", store, options.every
    ).awaitTermination()


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Drop the weeks of facts that lie wholly before a day, and their share of the rollups."""
    facts = _open_store(spark, options).table(schema.FACTS)
    drop_chunks_before(
        facts, options.before, cascade=list(schema.METRIC_ROLLUPS.values())
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the weeks that have changed as few sorted files, and collect statistics."""
    for table in _open_store(spark, options).existing(schema.TABLES):
        compact_table(table)
        _log.info("compacted %s", table.name)


def _retired(spark: SparkSession, options: Namespace) -> None:
    """List the folders that no table reads any more."""
    for table in _open_store(spark, options).existing(schema.TABLES):
        for folder in table.retired_folders():
            print(folder)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Replace the locations and facts in a SQL database with the store's."""
    store = _open_store(spark, options)
    database = Database(**json.loads(options.connection.read_text()))
    print(
        publish(
            store.table(schema.FACTS).read(),
            store.table(schema.LOCATIONS).read(),
            database,
        )
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Answer a SQL query over the store's tables and rollups."""
    spark.catalog.setCurrentDatabase(_open_store(spark, options).name)
    register_functions(spark)
    _write_or_show(spark.sql(options.text), options)


def _transform(spark: SparkSession, options: Namespace) -> None:
    """Apply a recipe to every file of a folder, and export each."""
    lookups = {name: spark.read.parquet(path) for name, path in options.lookup}
    lookups |= {name: read_csv_dir(spark, path) for name, path in options.csv_lookup}
    recipe = json.loads(options.recipe.read_text())
    steps = recipe.pop("steps", [])
    exports = transform_folder(
        spark, options.input, steps, lookups, options.output, **recipe
    )
    exported, rejected = exports.selectExpr(
        "count(export_name)", "count(reason)"
    ).first()
    print(f"{exported} datasets exported, {rejected} listed in {REJECTED_FOLDER}")


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    _write_or_show(discover_queries()[options.name](spark, options.tables), options)


def _open_store(spark: SparkSession, options: Namespace) -> Store:
    return Store(spark, options.database, options.store)


def _named_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    result = limit_rows(result, options.first, [quote_name(result.columns[0])])
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyline", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless the launcher sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, uses_store: bool = True) -> Callable:
        name = run.__name__.lstrip("_")
        job = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.set_defaults(run=run)
        if uses_store:
            job.add_argument(
                "--store", required=True, help="shared folder for the store's files"
            )
            job.add_argument(
                "--database", default="tallyline", help="its name in the catalog"
            )
        return job.add_argument

    def result_options() -> None:
        option(
            "--output",
            help="write the result here as Parquet instead of showing its start",
        )
        option(
            "--first",
            type=int,
            default=-1,
            metavar="N",
            help="keep N rows, by column one",
        )

    option = command(_ingest)
    option("reports", help="folder of MM-dd-yyyy.csv files")

    option = command(_audit, uses_store=False)
    option("reports", help="folder of MM-dd-yyyy.csv files")
    option(
        "--lines",
        action="store_true",
        help="list the faulty lines instead of the files",
    )
    option(
        "--since",
        type=datetime.fromisoformat,
        default=datetime.fromtimestamp(0, UTC),
        help="only the files modified from this time on; UTC unless it has a zone",
    )
    result_options()

    option = command(_marker)
    option(
        "--set",
        type=date.fromisoformat,
        metavar="DAY",
        help="replay the reports after this",
    )
    option("--clear", action="store_true", help="replay all reports")

    option = command(_geocode)
    option("sheet", help="CSV sheet whose points are wanted")
    option("gazetteer", help="Parquet table of area boxes")

    option = command(_rebuild)
    for metric in METRICS:
        option(metric, help=f"CSV sheet of {metric} totals")
    option(
        "--responses",
        help="Parquet table of saved geocoder answers, to add to the cache",
    )
    option("--force", action="store_true", help="rebuild even if no sheet has changed")

    option = command(_stage)
    option("metric", choices=METRICS)
    option("files", help="CSV file, or folder of them, each with a header")

    option = command(_follow)
    option("feed", choices=("files", "reports", "revisions"))
    option("folder", help="where the feed's files appear")
    option(
        "--every",
        metavar="INTERVAL",
        help="keep polling, for example every '5 minutes'",
    )

    option = command(_expire)
    option("before", type=date.fromisoformat, help="the cutoff, as yyyy-MM-dd")

    command(_compact)
    command(_retired)

    option = command(_publish)
    option(
        "connection", type=Path, help="JSON file with the JDBC url and its properties"
    )

    option = command(_sql)
    option("text", help="the query")
    result_options()

    option = command(_transform, uses_store=False)
    option("input", help="folder of files in one format")
    option(
        "recipe", type=Path, help="JSON file with read options, steps and write options"
    )
    option("output", help="empty folder for the exports")
    repeated = {
        "action": "append",
        "type": _named_path,
        "default": [],
        "metavar": "NAME=PATH",
    }
    option("--lookup", help="a Parquet table for the steps to use", **repeated)
    option(
        "--csv-lookup",
        help="the same from CSV files, such as an earlier output",
        **repeated,
    )

    option = command(_query, uses_store=False)
    option(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    option("tables", help="folder of Parquet tables")
    result_options()
    return parser
