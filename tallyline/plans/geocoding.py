"""Populate, validate and query the reverse-geocoding response cache.

Requests are keyed by the raw latitude and longitude strings from a sheet. Each response is a
GeoJSON feature collection with the best match first.
"""

from __future__ import annotations

from collections.abc import Mapping
from http import HTTPStatus
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from tallyline.functions.documents import (
    JsonScalar,
    json_contains,
    parse_json_document,
    json_elements,
    json_field,
    json_has_key,
    json_number,
)
from tallyline.functions.text import (
    empty_if_null,
    format_text,
    parse_latitude,
    parse_longitude,
)
from tallyline.functions.values import any_of, quote_name
from tallyline.model import POINT
from tallyline.operators.areas import reverse_geocode
from tallyline.operators.columns import compute_once, select_columns
from tallyline.operators.enrich import HTTP_OK, Resolver, enrich_cached, resolve_missing
from tallyline.operators.graph import find_ancestors
from tallyline.operators.reshape import union_inputs
from tallyline.operators.skew import join_lookup
from tallyline.plans import schema
from tallyline.session import materialize, run_concurrently
from tallyline.sinks.catalog import Store, Table
from tallyline.sinks.loading import append_new
from tallyline.sources.sheets import load_sheets
from tallyline.sources.tables import load_table

REQUEST_TEMPLATE = "reverse?layers=coarse&point.lat=${latitude}&point.lon=${longitude}"
AREA_LAYERS = ("continent", "country", "region", "county", "locality")


def with_parsed_documents(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``document`` column, which is null for invalid JSON."""
    return compute_once(responses, document=parse_json_document("body"))


def build_sheet_requests(sheet: DataFrame) -> DataFrame:
    """Build one request for each sheet row with valid coordinates."""
    is_valid = (
        parse_latitude("latitude").isNotNull()
        & parse_longitude("longitude").isNotNull()
    )
    return sheet.filter(is_valid).select(*POINT)


def get_request_states(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each distinct request with its latest successful response and cache state.

    ``state`` is ``hit``, ``failed`` or ``miss``.
    """
    successful_response = when(col("status") == HTTP_OK, struct("response_id", "body"))
    attempt_stats = cache.groupBy(*POINT).agg(
        count("*").alias("attempts"), F.max(successful_response).alias("answer")
    )
    request_counts = requests.groupBy(*POINT).agg(count("*").alias("sheet_rows"))
    state = (
        when(col("answer").isNotNull(), "hit")
        .when(col("attempts").isNotNull(), "failed")
        .otherwise("miss")
    )
    return request_counts.join(attempt_stats, list(POINT), "left").select(
        *POINT,
        format_text(REQUEST_TEMPLATE).alias("request"),
        "sheet_rows",
        coalesce("attempts", lit(0)).alias("attempts"),
        "answer.response_id",
        "answer.body",
        state.alias("state"),
    )


def fill_cache(
    sheet: DataFrame,
    cache: Table,
    resolver: Resolver,
    batch_requests: int | None = None,
) -> DataFrame:
    """Call ``resolver`` for the sheet's unresolved points, then cache and return the new attempts.

    Attempts are written after every ``batch_requests`` requests, so an interrupted run does not
    lose its progress against a slow service.
    """
    batches = []
    for attempts in resolve_missing(
        build_sheet_requests(sheet), POINT, cache.read(), resolver, batch_requests
    ):
        cache.append(attempts)
        batches.append(attempts)
    return union_inputs(batches)


def gazetteer_resolver(gazetteer: DataFrame) -> Resolver:
    """Create an offline resolver that looks up the gazetteer areas containing each point."""

    def resolve(requests: DataFrame) -> DataFrame:
        points = requests.select(
            struct(*POINT).alias("request"),
            parse_latitude("latitude").alias("latitude"),
            parse_longitude("longitude").alias("longitude"),
        )
        geocoded = materialize(reverse_geocode(materialize(points), gazetteer))
        area_bodies = _describe_areas(
            geocoded.select("area_id").dropna().distinct(), gazetteer
        )
        status = when(col("body").isNull(), HTTPStatus.NOT_FOUND.value).otherwise(
            HTTP_OK
        )
        responses = join_lookup(geocoded, area_bodies, ["area_id"], "left")
        return responses.select("request.*", status.alias("status"), "body")

    return resolve


def attach_cached_responses(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Join sheet requests to cached responses and write unresolved requests to the work list."""
    sheets = load_sheets(spark, sf_dir).values()
    requests = union_inputs([build_sheet_requests(sheet) for sheet in sheets])
    states = materialize(
        get_request_states(requests, load_table(spark, sf_dir, "geocode_responses"))
    )
    work_list = (store or Store.scratch(spark)).table(schema.GEOCODE_WORK_LIST)
    work_list.replace(states.filter("state != 'hit'"))
    return states.drop(*POINT)


def fetch_missing_geocodes(
    spark: SparkSession,
    sf_dir: str,
    store: Store | None = None,
    resolver: Resolver | None = None,
    batch_requests: int = 5000,
) -> DataFrame:
    """Backfill the cache for the confirmed sheet's points and return each point's response.

    ``source`` is ``cache``, ``service``, or ``failed`` with a null body; failures are retried on
    the next run. Use ``enrich.make_service_resolver`` for a remote geocoder, whose responses are
    written after every ``batch_requests`` requests. Without a resolver, missing points are resolved
    from the gazetteer in a single batch.
    """
    sheet = load_table(spark, sf_dir, "wide_confirmed")
    cache = (store or Store.scratch(spark)).table(schema.GEOCODE_CACHE)
    append_new(load_table(spark, sf_dir, "geocode_responses"), cache)
    if resolver:
        attempts = fill_cache(sheet, cache, resolver, batch_requests)
    else:
        gazetteer = load_table(spark, sf_dir, "gazetteer")
        attempts = fill_cache(sheet, cache, gazetteer_resolver(gazetteer))
    source = when(col("status") == HTTP_OK, "service").otherwise("failed")
    attempted_points = attempts.select(*POINT, source.alias("source"))
    responses = enrich_cached(
        build_sheet_requests(sheet).distinct(), POINT, cache.read()
    )
    return responses.join(attempted_points, list(POINT), "left").fillna(
        {"source": "cache"}
    )


def validate_geocode_bodies(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Validate cached response bodies, storing valid JSON documents and quarantining the rest."""
    responses = with_parsed_documents(load_table(spark, sf_dir, "geocode_responses"))
    is_valid = col("document").isNotNull()
    feature_count = coalesce(
        array_size(json_elements("document", "$.features")), lit(0)
    )
    verdict = (
        when(empty_if_null("body") == "", "no_body")
        .when(~is_valid, "invalid_json")
        .when(col("feature_count") == 0, "no_features")
        .otherwise("ok")
    )
    with_counts = responses.withColumn("feature_count", when(is_valid, feature_count))
    validated = materialize(with_counts.withColumn("verdict", verdict))
    rejected = validated.filter(~is_valid).withColumnRenamed("verdict", "reason")
    store = store or Store.scratch(spark)
    run_concurrently(
        spark,
        lambda: store.table(schema.GEOCODE_DOCUMENTS).replace(
            validated.filter(is_valid)
        ),
        lambda: store.table(schema.REJECTED_BODIES).replace(rejected),
    )
    return validated.select("response_id", "status", "verdict", "feature_count")


def flatten_geocode_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten valid responses into one typed row per GeoJSON feature."""
    responses = with_parsed_documents(load_table(spark, sf_dir, "geocode_responses"))
    feature = posexplode(json_elements("document", "$.features")).alias(
        "index", "feature"
    )
    property_names = ("layer", "name", *AREA_LAYERS)
    return responses.select("response_id", feature).select(
        "response_id",
        (col("index") + 1).alias("feature_no"),
        *[
            json_field("feature", f"$.properties.{name}").alias(name)
            for name in property_names
        ],
        json_number("feature", "$.properties.distance").alias("distance"),
        json_number("feature", "$.geometry.coordinates[0]").alias("longitude"),
        json_number("feature", "$.geometry.coordinates[1]").alias("latitude"),
    )


def search_geocode_json(
    spark: SparkSession,
    sf_dir: str,
    pairs: Mapping[str, JsonScalar] = MappingProxyType(
        {"country": "US", "layer": "locality"}
    ),
    key: str = "warnings",
) -> DataFrame:
    """Find responses with a feature matching all ``pairs``, or with ``key`` under ``geocoding``."""
    predicates = {
        "contains_match": json_contains(
            "document", "$.features", pairs, within="$.properties"
        ),
        f"has_{key}": json_has_key("document", "$.geocoding", key),
    }
    responses = with_parsed_documents(load_table(spark, sf_dir, "geocode_responses"))
    flagged = select_columns(
        compute_once(responses, **predicates), ["response_id", *predicates]
    )
    return flagged.filter(any_of(col(quote_name(name)) for name in predicates))


def _describe_areas(areas: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Build a GeoJSON ``body`` per ``area_id`` with the area and ancestor names by layer."""
    ancestors = find_ancestors(areas, gazetteer.select("area_id", "parent_id"))
    area_names = gazetteer.select(
        col("area_id").alias("ancestor"), "layer", "area_name"
    )
    is_self = col("node") == col("ancestor")
    properties = struct(
        F.min(when(is_self, col("layer"))).alias("layer"),
        F.min(when(is_self, col("area_name"))).alias("name"),
        *[
            F.min(when(col("layer") == n, col("area_name"))).alias(n)
            for n in AREA_LAYERS
        ],
    )
    feature = struct(lit("Feature").alias("type"), properties.alias("properties"))
    body = struct(
        lit("FeatureCollection").alias("type"), array(feature).alias("features")
    )
    with_names = join_lookup(ancestors, area_names, ["ancestor"])
    return with_names.groupBy(col("node").alias("area_id")).agg(
        to_json(body).alias("body")
    )
