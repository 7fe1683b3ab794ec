"""Compare every query that can be expressed in SQL with its reference SQL in DuckDB."""

from datetime import date

import pytest

from tallyline.plans import (
    adhoc,
    adhoc_sql,
    audit,
    audit_sql,
    comparisons,
    comparisons_sql,
    exports,
    exports_sql,
    facts,
    facts_sql,
    fits,
    fits_sql,
    geocoding,
    geocoding_sql,
    ingest,
    ingest_sql,
    maps,
    maps_sql,
    normalize,
    normalize_sql,
    places,
    places_sql,
    rebuild,
    rebuild_sql,
    revisions,
    revisions_sql,
    rollups,
    rollups_sql,
    sheet_recipes,
    sheet_recipes_sql,
    staging,
    staging_sql,
    transform,
    transform_sql,
    trends,
    trends_sql,
)
from tallyline.plans.common_sql import FACTS, all_rollups_sql, per_metric
from tallyline.streaming import reports, reports_sql, totals, totals_sql
from tests.support import assert_matches_sql, assert_rows, data_folder, collect_rows

REFERENCE_SQL = {
    ingest.resume_report_ingest: ingest_sql.RESUMED_WRITES,
    ingest.snapshot_latest_locations: ingest_sql.LATEST_LOCATIONS,
    audit.audit_report_files: audit_sql.FILE_AUDIT,
    audit.quarantine_report_lines: audit_sql.INVALID_LINES,
    audit.read_modified_files: audit_sql.MODIFIED_LINES,
    audit.limit_imported_rows: audit_sql.LEADING_LINES,
    audit.clean_report_files: audit_sql.CLEANED_LINES,
    staging.check_report_constraints: staging_sql.VIOLATIONS,
    staging.upsert_reports: staging_sql.MERGED_SERIES,
    staging.daily_change_view: staging_sql.CHANGE_VIEW,
    staging.report_revision_history: staging_sql.REVISION_HISTORY,
    places.first_last_reports: places_sql.FIRST_AND_LAST,
    places.country_totals_as_of: places_sql.COUNTRY_TOTALS,
    places.reconcile_reports_totals: places_sql.RECONCILIATION_MISMATCHES,
    places.same_time_increments: places_sql.SAME_TIME_INCREMENTS,
    places.extend_location_ids: places_sql.EXTENDED_IDS,
    places.merge_place_aliases: places_sql.PLACE_ALIASES,
    normalize.unpivot_wide_cells: normalize_sql.NON_BLANK_CELLS,
    normalize.audit_wide_rows: normalize_sql.ROW_AUDIT,
    normalize.collation_losses: normalize_sql.INCOMPLETE_PLACE_DAYS,
    rebuild.build_location_lookup: rebuild_sql.LOCATION_LOOKUP,
    rebuild.rebuild_series_store: rebuild_sql.REBUILT_ROLLUPS,
    geocoding.attach_cached_responses: geocoding_sql.REQUEST_STATES,
    geocoding.validate_geocode_bodies: geocoding_sql.BODY_VALIDATION_RESULTS,
    geocoding.flatten_geocode_features: geocoding_sql.FLAT_FEATURES,
    geocoding.search_geocode_json: geocoding_sql.SEARCH_HITS,
    facts.derive_daily_counts: facts_sql.DAILY_COUNTS,
    facts.store_weekly_chunks: facts_sql.CHUNK_CHECKSUMS,
    facts.publish_to_database: facts_sql.PUBLISHED_FACTS,
    revisions.append_new_days: revisions_sql.APPENDED_FACTS,
    revisions.apply_total_revisions: revisions_sql.CHANGED_FACTS,
    revisions.revise_after_expiry: revisions_sql.FACTS_AFTER_EXPIRY,
    revisions.refresh_touched_rollups: revisions_sql.REFRESHED_ROLLUP,
    rollups.weekly_country_report: rollups_sql.WEEKLY_COUNTRY_REPORT,
    rollups.three_day_rollups: rollups_sql.THREE_DAY_ROLLUPS,
    rollups.weekly_rollups: rollups_sql.WEEKLY_ROLLUPS,
    rollups.expire_old_chunks: rollups_sql.ROLLUP_AFTER_EXPIRY,
    trends.increments_across_gaps: trends_sql.INCREMENTS_ACROSS_GAPS,
    trends.week_over_week: trends_sql.WEEK_OVER_WEEK,
    trends.find_series_gaps: trends_sql.SERIES_GAPS,
    trends.fill_series_gaps: trends_sql.FILLED_SERIES,
    trends.repair_falling_totals: trends_sql.REPAIRED_TOTALS,
    trends.moving_average_7day: trends_sql.MOVING_AVERAGE,
    trends.flag_count_spikes: trends_sql.COUNT_SPIKES,
    trends.range_totals: trends_sql.RANGE_TOTALS,
    trends.metric_rates: trends_sql.METRIC_RATES,
    comparisons.rank_locations: comparisons_sql.RANKED_LOCATIONS,
    comparisons.facet_totals: comparisons_sql.FACET_TOTALS,
    comparisons.continent_daily_series: comparisons_sql.CONTINENT_SERIES,
    comparisons.align_since_threshold: comparisons_sql.ALIGNED_TOTALS,
    maps.reverse_geocode_reports: maps_sql.REPORT_AREAS,
    maps.area_hierarchy_totals: maps_sql.AREA_TOTALS,
    maps.equal_area_grid_totals: maps_sql.GRID_TOTALS,
    maps.nearest_locations: maps_sql.NEAREST_LOCATIONS,
    maps.outbreak_clusters: maps_sql.OUTBREAK_CLUSTERS,
    fits.fit_growth_rates: fits_sql.GROWTH_RATES,
    fits.fit_death_lag: fits_sql.DEATH_LAGS,
    transform.reshape_sheet_by_recipe: transform_sql.RESHAPED_SHEET,
    sheet_recipes.stage_sheets_by_recipes: sheet_recipes_sql.STAGED_COUNTS,
    exports.filter_reports_by_pattern: exports_sql.ANNOTATED_REPORTS,
    exports.filter_reports_by_facets: exports_sql.FACETED_REPORTS,
    exports.export_delimited_reports: exports_sql.DELIMITED_RECORDS,
    exports.export_json_template: exports_sql.JSON_ROWS,
    exports.export_html_table: exports_sql.HTML_ROWS,
    exports.export_split_by_day: exports_sql.DAILY_FILE_LINES,
    exports.export_location_batches: exports_sql.LOCATION_BATCHES,
    exports.export_wide_sheet: exports_sql.SHEET_RECORDS,
    adhoc.sql_helper_functions: adhoc_sql.REPORT_BUCKETS,
    adhoc.sql_state_weekly: adhoc_sql.STATE_WEEKS,
    reports.stream_upsert_reports: staging_sql.MERGED_SERIES,
    reports.stream_change_view: staging_sql.CHANGE_VIEW,
    reports.stream_weekly_buckets: reports_sql.WEEKLY_BUCKETS,
    reports.stream_latest_by_place: reports_sql.LATEST_BY_PLACE,
    totals.stream_daily_counts: totals_sql.REVISED_DAILY_COUNTS,
    totals.stream_revised_rollups: totals_sql.REVISED_ROLLUPS,
    totals.stream_weekly_peaks: totals_sql.WEEKLY_PEAKS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    folder = data_folder("sf0.01")
    assert_matches_sql(query(spark, folder), REFERENCE_SQL[query], folder)


def test_compaction_preserves_rows_and_reduces_file_count(spark):
    folder = data_folder("sf0.001")
    chunks = staging.compact_report_store(spark, folder)
    checksums = chunks.drop("files_before", "files_after")
    assert_matches_sql(checksums, staging_sql.STAGED_CHUNK_CHECKSUMS, folder)
    assert all(1 == row.files_after < row.files_before for row in chunks.collect())


def test_adhoc_query_resolves_each_rollup_by_name(spark):
    folder = data_folder("sf0.001")
    query = " UNION ALL ".join(
        per_metric(
            f"SELECT '@' AS metric, {days} AS width_days, * FROM @_{period}",
            " UNION ALL ",
        )
        for period, days in (("3days", 3), ("weekly", 7))
    )
    assert_matches_sql(
        adhoc.run_adhoc_query(spark, folder, query), all_rollups_sql(FACTS), folder
    )


def test_weekly_report_is_sorted_and_filtered_by_country(spark):
    rows = collect_rows(
        rollups.weekly_country_report(spark, data_folder("sf0.01"), "Korvath, South")
    )
    assert rows == sorted(rows) and {row[-1] for row in rows} == {"Korvath, South"}


def test_adjacent_range_totals_sum_to_full_range_total(spark):
    def get_range_totals(start, end):
        return trends.range_totals(spark, data_folder("sf0.001"), start, end)

    first = date(2020, 1, 1)
    middle = date(2020, 3, 10)
    last = date(2020, 5, 1)
    combined_df = get_range_totals(first, middle).union(get_range_totals(middle, last))
    assert_rows(
        combined_df.groupBy("loc_id").sum(*combined_df.columns[1:]),
        get_range_totals(first, last),
    )
