"""Detect and mask personal data (PII) using patterns bootstrapped from the corpus.

Values in known formats act as seeds. Patterns and values form a bipartite graph and are scored
alternately, as in Snowball (Agichtein and Gravano, 2000) and Espresso (Pantel and Pennacchiotti,
2006). For example, a pattern learned from "call +1 555 010 2233" identifies the phone number in
"call 555-0199".
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    nullif,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyline.llm.mentions import REFUTED, SECRET, scan
from tallyline.llm.tasks import map_texts, text_column
from tallyline.operators.skew import Lookup, join_lookup, salted_join
from tallyline.session import materialize_as_table, unique_name

_SCAN_SCHEMA = """
    formats array<struct<kind: string, start: int, end: int>>,
    mentions array<struct<
        start: int, end: int, instance: bigint, seed: string, patterns: array<string>>>
"""
_WILSON_Z_SCORE = 3.0


def find_personal_data(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seeds: DataFrame | None = None,
    min_confidence: float = 0.5,
    max_iterations: int = 4,
) -> DataFrame:
    """Return each row's sorted personal data ``spans`` and the ``text_hash`` they refer to.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and an ``origin``:

    - ``format``: an e-mail address, an IPv4 address, a card number that passes the Luhn check or
      an international phone number. Spans of different formats may overlap.
    - ``seed``: a credential identified by its prefix or assignment keyword, or a value in ``seeds``.
    - ``pattern``: any other string that contains a digit and matches a learned pattern.

    ``seeds`` optionally supplies known identifiers in the columns ``value`` and ``kind``. See
    ``learn_patterns`` for the other arguments. Texts are read once and never shuffled, and raw
    values are never stored.

    Null text is treated as empty and has no spans. Duplicate rows and null keys are processed
    normally, but each distinct value counts as evidence only once. Empty input returns an empty
    result.
    """
    texts = docs.select(col(key).alias("id"), _text_hash(text), text_column(text))
    scanned = materialize_as_table(map_texts(texts, _scan_texts, _SCAN_SCHEMA))
    mentions = scanned.select("id", "text_hash", inline("mentions"))
    mentions = mentions.withColumn(
        "has_format", expr(f"nvl(seed != '{SECRET}', false)")
    )
    if seeds is not None:
        seed_kinds = seeds.dropna(subset="value").groupBy(
            xxhash64("value").alias("instance")
        )
        seed_kinds = seed_kinds.agg(F.min("kind").alias("given"))
        mentions = join_lookup(mentions, seed_kinds, ["instance"], "left")
        mentions = mentions.withColumn("seed", coalesce("seed", "given"))
    patterns = learn_patterns(mentions, min_confidence, max_iterations)

    span_key = ["id", "text_hash", "start", "end"]
    unlabelled = mentions.filter("seed IS NULL").select(
        *span_key, explode("patterns").alias("pattern")
    )
    matched = _select_most_confident(
        Lookup(patterns, ["pattern"], stored=True).join(unlabelled), *span_key
    )
    seed_mentions = mentions.filter("seed IS NOT NULL AND NOT has_format")
    extra_spans = matched.select(
        *span_key, "kind", lit("pattern").alias("origin")
    ).union(seed_mentions.select(*span_key, "seed", lit("seed")))
    doc_spans = extra_spans.groupBy(
        col("id").alias("same_id"), col("text_hash").alias("same_hash")
    )
    span_struct = struct("kind", "start", "end", "origin")
    doc_spans = doc_spans.agg(collect_set(span_struct).alias("added"))

    format_spans = transform(
        "formats", lambda span: span.withField("origin", lit("format"))
    )
    spans = concat(format_spans, coalesce("added", array()))
    sorted_spans = array_sort(spans, lambda a, b: a["start"] - b["start"]).alias(
        "spans"
    )
    join_condition = expr("id <=> same_id AND text_hash = same_hash")
    return scanned.join(doc_spans, join_condition, "left").select(
        col("id").alias(key), "text_hash", sorted_spans
    )


def learn_patterns(
    mentions: DataFrame, min_confidence: float, max_iterations: int
) -> DataFrame:
    """Return each trusted ``pattern`` with the ``kind`` it predicts and its ``confidence``.

    Seeds score 1. A pattern's confidence is a lower bound on the mean score of its distinct values,
    where unlabelled values score 0. Patterns that reach ``min_confidence`` propagate their
    confidence to their unlabelled values, which become evidence in the next iteration. Learning
    stops when no pattern is added, or after ``max_iterations`` to limit semantic drift.
    """
    seed_groups = mentions.filter("seed IS NOT NULL").groupBy("instance")
    kind = F.min(nullif("seed", lit(REFUTED))).alias("kind")
    seeds = materialize_as_table(seed_groups.agg(kind, lit(1.0).alias("score")))

    edges = mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    edges = materialize_as_table(edges)
    # Prune patterns that are too rare to reach min_confidence even if all their values were seeds.
    support = edges.groupBy("pattern").agg(count("*").alias("size"))
    support = support.filter(
        _wilson_lower_bound(col("size"), col("size")) >= min_confidence
    )
    edges = materialize_as_table(Lookup(support, ["pattern"]).join(edges))

    instances, pattern_count = seeds, 0
    for _ in range(max(max_iterations, 1)):
        patterns = materialize_as_table(
            _select_trusted_patterns(edges, instances, min_confidence)
        )
        pattern_count, prev_count = patterns.count(), pattern_count
        if pattern_count == prev_count:
            break
        trusted_edges = Lookup(patterns, ["pattern"], stored=True).join(edges)
        inferred = _select_most_confident(trusted_edges, "instance").join(
            seeds, "instance", "left_anti"
        )
        instances = seeds.union(inferred)
    return patterns


def mask_personal_data(
    docs: DataFrame,
    detections: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: str = "",
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged into one tag. All rows and columns are preserved, and rows without
    spans are unchanged. If ``length`` names a column, it is set to the new length of each masked
    text. The size of the spans is checked first, and texts are shuffled only if the spans are too
    large to broadcast.
    """
    join_key, spans_col, masked_col = map(unique_name, ("identity", "spans", "masked"))
    # Wrap the key in a struct to make the join null-safe.
    doc_spans = detections.filter(size("spans") > 0).select(
        struct(key, "text_hash"), "spans"
    )
    doc_spans = doc_spans.toDF(join_key, spans_col).dropDuplicates([join_key])
    df = docs.withColumn(join_key, struct(key, _text_hash(text)))
    # Only send texts that have spans to the Python UDF.
    text_to_mask = when(col(spans_col).isNotNull(), text_column(text))
    mask_udf = arrow_udf(_mask_texts, "string")
    df = join_lookup(df, doc_spans, [join_key], "left").withColumn(
        masked_col, mask_udf(text_to_mask, spans_col)
    )
    updates = {text: coalesce(masked_col, text)}
    if length:
        updates[length] = coalesce(F.length(masked_col), length)
    return df.withColumns(updates).drop(join_key, spans_col, masked_col)


def _select_trusted_patterns(
    edges: DataFrame, instances: DataFrame, min_confidence: float
) -> DataFrame:
    labelled_edges = salted_join(
        edges, instances.filter("kind IS NOT NULL"), ["instance"]
    )
    confidence = F.round(_wilson_lower_bound(F.sum("score"), col("size")), 9).alias(
        "confidence"
    )
    scored = labelled_edges.groupBy("pattern", "size", "kind").agg(confidence)
    return _select_most_confident(
        scored.filter(col("confidence") >= min_confidence), "pattern"
    )


def _select_most_confident(df: DataFrame, *keys: str) -> DataFrame:
    best = df.groupBy(*keys).agg(F.max(struct("confidence", "kind")).alias("best"))
    return best.select(*keys, "best.kind", "best.confidence")


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _WILSON_Z_SCORE
    margin = z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _text_hash(text: str) -> Column:
    return xxhash64(text).alias("text_hash")


def _scan_texts(texts: pa.Array) -> list:
    return [list(column) for column in zip(*map(scan, texts.to_pylist()))]


def _mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(_mask, texts.to_pylist(), spans.to_pylist()), pa.string())


def _mask(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
