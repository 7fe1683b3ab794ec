"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_arrays,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyline.functions.values import literal_array
from tallyline.operators.columns import compute_once
from tallyline.operators.ordering import assign_ids
from tallyline.operators.skew import Lookup, join_lookup
from tallyline.session import materialize, materialize_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STRATUM_KEY = ["source", "stratum"]
_STRATA_PER_DOUBLING = 2


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    volume: float = 1.0,
    max_copies: int = 2,
    size_power: float = 1.0,
    seed: int = 0,
    with_documents: bool = False,
) -> DataFrame:
    """Compute each row's ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    A budget of ``volume`` times the total word count is split across sources by ``weights``: either
    a mapping, where missing sources get weight 0, or a sequence that is cycled over the sources in
    code point order, nulls last. Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed to the other sources by weight.

    Each document is first copied once for every full pass over its source that fits the target.
    The remainder is sampled with an ``inclusion`` probability proportional to
    ``size ** size_power``. Documents whose probability reaches 1 always get an extra copy. The rest
    are ranked by the ratio of random odds to inclusion odds, and a fixed number with the lowest
    ranks are selected (Rosén, 1997). That sample size is precomputed for each size stratum, so
    that the sampled word count is also close to the target.

    ``with_documents`` adds the full input row as the struct ``document``, for ``explode_copies``.
    The copy count depends only on the row and a few per-source values, so the texts are scanned a
    second time instead of being shuffled in a join with the sampling results.

    Random values are hashes of the key and ``seed``, so reruns and task retries are deterministic.
    Rows with equal keys, including null keys, get the same value, and tied rows are selected
    together. A null source is treated as a separate source. Texts that are null or have no words
    are never selected. Empty input returns an empty result.
    """
    sized_docs = docs.select(
        struct("*").alias("document"),
        col(key).alias("id"),
        _source_key(col(source).cast("string")).alias("source"),
        coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size"),
    )
    doc_sizes = materialize_as_table(sized_docs.drop("document"))
    # A source with n words has at most sqrt(2n) distinct sizes, regardless of its document count.
    size_counts = doc_sizes.groupBy("source", "size").agg(
        count("*").alias("documents"), F.sum("size").alias("words")
    )
    size_counts = materialize(size_counts)
    size_weight = F.pow("size", float(size_power))

    totals = size_counts.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = _with_targets(
        materialize(_with_weights(totals, weights)), volume, max_copies
    )
    sources = Lookup(
        _with_scale(targets, size_counts.filter("size > 0"), size_weight), ["source"]
    )
    sampling_cols = {
        "inclusion": when(col("size") > 0, least(col("scale") * size_weight, lit(1.0))),
        "stratum": floor(log2("size") * _STRATA_PER_DOUBLING),
    }
    strata = _compute_sample_sizes(
        sources.join(size_counts).withColumns(sampling_cols).filter("inclusion > 0")
    )

    def with_rank(df: DataFrame) -> DataFrame:
        return (
            sources.join(df)
            .withColumns(sampling_cols)
            .withColumn("rank", _pareto_rank(seed))
        )

    ranked = with_rank(doc_sizes)
    cutoffs = _compute_rank_cutoffs(
        ranked.filter("inclusion > 0 AND inclusion < 1"), strata
    )
    if with_documents:
        ranked = with_rank(compute_once(sized_docs, size=col("size")))
    extra_copy = expr("coalesce(inclusion = 1 OR rank <= cutoff, false)").cast("int")
    return join_lookup(ranked, cutoffs, _STRATUM_KEY, "left").select(
        col("id").alias(key),
        "size",
        "source_size",
        "target",
        coalesce("inclusion", lit(0.0)).alias("inclusion"),
        when(col("size") > 0, col("whole") + extra_copy).otherwise(0).alias("copies"),
        *(["document"] if with_documents else []),
    )


def explode_copies(mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """Explode a mix built ``with_documents`` into one row per copy, dropping null keys."""
    selected = mix.dropna(subset=key).filter("copies > 0")
    return selected.select("document", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def _source_key(name: Column) -> Column:
    """Build a non-null key that sorts by source name, with null names last."""
    return coalesce(concat(lit("+"), name), lit("-"))


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = transform(literal_array(weights, "string"), _source_key)
        weight_map = map_from_arrays(
            source_keys, literal_array(weights.values(), "double")
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(0.0))
        )
    weight_index = pmod(col("place") - 1, len(weights)).cast("int")
    numbered = assign_ids(sources, ["source"], "place")
    return numbered.withColumn(
        "weight", get(literal_array(weights, "double"), weight_index)
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Compute word targets by water-filling, redistributing the excess from capped sources."""
    cap = (col("source_size") * max_copies).cast("double")
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        capped_count, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * volume - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_capped_count = capped_count
    target = least(col("weight") * words_per_weight, cap)
    base_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        "source", "source_size", target.alias("target"), base_copies.alias("whole")
    )


def _with_scale(
    sources: DataFrame, size_counts: DataFrame, size_weight: Column
) -> DataFrame:
    """Add the ``scale`` at which probabilities ``min(1, scale * size_weight)`` meet the target.

    Each candidate scale assumes that only documents above a size threshold have probability 1.
    A wrong threshold underestimates the scale, so the largest candidate is the correct one.
    """
    cumulative_window = Window.partitionBy("source").orderBy("size")
    remaining_words = col("target") - col("whole") * col("source_size")
    capped_words = col("source_size") - F.sum("words").over(cumulative_window)
    scale = (remaining_words - capped_words) / F.sum(col("words") * size_weight).over(
        cumulative_window
    )
    candidate_scales = size_counts.join(sources, "source").withColumn("scale", scale)
    max_scales = candidate_scales.groupBy("source").agg(F.max("scale").alias("scale"))
    return sources.join(max_scales, "source", "left")


def _compute_sample_sizes(size_counts: DataFrame) -> DataFrame:
    """Compute the number of ``draws`` from the ``candidates`` in each source and size stratum.

    The sample size is the rounded sum of the inclusion probabilities. Strata are processed from
    longest to shortest documents, carrying the rounding error in words over to the next stratum.
    """
    expected_docs = col("documents") * col("inclusion")
    strata = (
        size_counts.filter("inclusion < 1")
        .groupBy(*_STRATUM_KEY)
        .agg(
            F.sum("documents").alias("candidates"),
            F.sum("words").alias("words"),
            F.round(F.sum(expected_docs * col("size")), 3).alias("expected_words"),
            F.round(F.sum(expected_docs * col("size")) / F.sum(expected_docs), 6).alias(
                "mean_size"
            ),
        )
    )

    def allocate_draws(acc: Column, stratum: Column) -> Column:
        target_words = stratum["expected_words"] + coalesce(
            get(acc, 0)["owed"], lit(0.0)
        )
        rounded = F.round(greatest(target_words, lit(0.0)) / stratum["mean_size"]).cast(
            "bigint"
        )
        draws = least(rounded, stratum["candidates"])
        all_selected = draws == stratum["candidates"]
        words = when(all_selected, stratum["words"]).otherwise(
            draws * stratum["mean_size"]
        )
        allocation = struct(
            stratum["stratum"], stratum["candidates"], draws, target_words - words
        )
        return concat(array(allocation).cast(acc_type), acc)

    acc_type = "array<struct<stratum: bigint, candidates: bigint, draws: bigint, owed: double>>"
    strata_array = collect_list(struct(*strata.drop("source").columns))
    allocations = aggregate(
        sort_array(strata_array, asc=False), array().cast(acc_type), allocate_draws
    )
    per_source = strata.groupBy("source").agg(allocations.alias("allotted"))
    return (
        per_source.select("source", inline("allotted")).filter("draws > 0").drop("owed")
    )


def _pareto_rank(seed: int) -> Column:
    """Return ``q / (1 + q)``, where ``q`` is the random odds divided by the inclusion odds."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "id"), 12) + 0.5) / float(1 << 52)
    numerator = uniform * (1 - col("inclusion"))
    return numerator / (numerator + (1 - uniform) * col("inclusion"))


def _compute_rank_cutoffs(ranked: DataFrame, strata: DataFrame) -> DataFrame:
    """Find the exact rank of the last selected row in each stratum without a full sort.

    The n ranks are counted in sqrt(n) bins, and only the bin containing the cutoff is sorted.
    """
    binned = join_lookup(ranked.select(*_STRATUM_KEY, "rank"), strata, _STRATUM_KEY)
    binned = binned.withColumn("bin", floor(col("rank") * sqrt("candidates")))
    bin_counts = binned.groupBy(*_STRATUM_KEY, "draws", "bin").count()
    bin_offset = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEY).orderBy("bin")
    ) - col("count")
    cutoff_bins = bin_counts.withColumn("wanted", col("draws") - bin_offset)
    cutoff_bins = cutoff_bins.filter("wanted BETWEEN 1 AND count").select(
        *_STRATUM_KEY, "bin", "wanted"
    )
    row_num = row_number().over(Window.partitionBy(*_STRATUM_KEY).orderBy("rank"))
    numbered = join_lookup(binned, cutoff_bins, [*_STRATUM_KEY, "bin"]).withColumn(
        "place", row_num
    )
    return numbered.filter("place = wanted").select(
        *_STRATUM_KEY, col("rank").alias("cutoff")
    )
