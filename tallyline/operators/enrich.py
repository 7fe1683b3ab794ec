"""Enrichment from a slow external service, with each distinct request fetched once and cached.

A *cache* has the request columns, ``response_id``, ``fetched_at``, ``status`` and ``body``, with a
row per attempt. A *resolver* takes distinct requests and adds ``status`` and ``body``.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyline.operators.ordering import assign_ids
from tallyline.operators.skew import join_lookup
from tallyline.operators.versions import get_latest_versions
from tallyline.session import materialize, materialize_with_summary

HTTP_OK = 200

Resolver = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


def get_cached_responses(cache: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    """Return the ``response_id`` and ``body`` of each request's latest successful attempt."""
    successes = cache.filter(col("status") == HTTP_OK).select(
        *request_keys, "response_id", "body"
    )
    return get_latest_versions(successes, request_keys, ["response_id"])


def enrich_cached(
    df: DataFrame, request_keys: Sequence[str], cache: DataFrame
) -> DataFrame:
    """Add each row's cached ``response_id`` and ``body``; both are null on a cache miss."""
    return join_lookup(
        df, get_cached_responses(cache, request_keys), request_keys, "left"
    )


def resolve_missing(
    df: DataFrame,
    request_keys: Sequence[str],
    cache: DataFrame,
    resolver: Resolver,
    batch_size: int | None = None,
) -> Iterator[DataFrame]:
    """Yield one or more batches of new cache rows for requests in ``df`` that have never succeeded.

    Batches of about ``batch_size`` requests are fetched lazily, so a caller that persists each one
    loses at most one batch if interrupted. Responses are materialised immediately; only a task
    that fails midway resends its own requests.
    """
    cached_keys = (
        cache.filter(col("status") == HTTP_OK).select(*request_keys).distinct()
    )
    missing = (
        df.select(*request_keys)
        .dropna()
        .distinct()
        .join(cached_keys, list(request_keys), "left_anti")
    )
    missing, summary = materialize_with_summary(missing, rows=count("*"))
    num_batches = max(math.ceil(summary["rows"] / (batch_size or math.inf)), 1)
    next_id = (cache.agg(F.max("response_id")).first()[0] or 0) + 1
    for batch_id in range(num_batches):
        resolved = resolver(
            missing.filter(pmod(xxhash64(*request_keys), num_batches) == batch_id)
        )
        responses = materialize(resolved.withColumn("fetched_at", current_timestamp()))
        yield assign_ids(responses, request_keys, "response_id", next_id).select(
            *cache.columns
        )
        next_id += responses.count()


def make_service_resolver(
    fetch: Callable[..., tuple[int, str | None]],
    connections: int,
    pause_seconds: float = 0.5,
) -> Resolver:
    """Build a resolver that calls ``fetch(*request)`` on the executors to get a status and body.

    Set ``connections`` to the service's concurrency limit. Each call is followed by a pause. If a
    call raises or returns a malformed result, its status and body are null.
    """

    def try_fetch(request: tuple) -> tuple[int | None, str | None]:
        try:
            status, body = fetch(*request)
            return int(status), (
                body if body is None else body.encode(errors="replace").decode()
            )
        except Exception as error:
            # Log only the exception type, since the message may contain a URL with an API key.
            _log.warning("no answer to %s: %s", request, type(error).__name__)
            return None, None
        finally:
            time.sleep(pause_seconds)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [
                try_fetch(request)
                for request in batch.itertuples(index=False, name=None)
            ]
            yield batch.join(
                pd.DataFrame(responses, columns=["status", "body"], dtype=object)
            )

    def resolve(requests: DataFrame) -> DataFrame:
        schema = (
            StructType(list(requests.schema))
            .add("status", "integer")
            .add("body", "string")
        )
        return requests.repartition(connections, *requests.columns).mapInPandas(
            fetch_partition, schema
        )

    return resolve
