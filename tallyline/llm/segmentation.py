"""Segment concatenated names into words using Viterbi decoding with a unigram model."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    when,
)

from tallyline.functions.values import ColumnOrName, literal_array
from tallyline.operators.skew import salted_join
from tallyline.session import materialize_as_table

_MAX_NAME_LENGTH = 63  # Maximum length of a DNS label.
_UNSEEN_LETTER_COST = math.log(10)
_LISTED_WORD_SHARE = 1e-4


def extract_alpha_tokens(text: ColumnOrName) -> Column:
    """Extract lower-cased runs of letters, splitting any that exceed the DNS label length limit."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{1,{_MAX_NAME_LENGTH}}}"), 0)


def count_words(
    texts: DataFrame, text: ColumnOrName, extra_words: Sequence[str] = ()
) -> DataFrame:
    """Return each ``word`` and its ``count``, plus pseudocount rows that boost ``extra_words``."""
    words = texts.select(explode(extract_alpha_tokens(text)).alias("word"))
    counts = materialize_as_table(words.groupBy("word").count())
    pseudocount = math.ceil(max(_total(counts), 1) * _LISTED_WORD_SHARE)
    extra_word = explode(literal_array(extra_words, "string"))
    extra_counts = texts.sparkSession.range(1).select(extra_word, lit(pseudocount))
    return counts.union(extra_counts)


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each ``name`` into its most likely ``words``. Names must be distinct and non-null.

    ``word_counts`` has the columns ``word`` and ``count``; duplicate words are summed and nulls are
    ignored. It can be arbitrarily large, as it is joined to the name substrings and never
    broadcast. An unseen word gets the probability of a word seen once, divided by ten for every
    letter after the first.
    """
    counts = (
        word_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts = materialize_as_table(counts.dropna())
    total = max(_total(counts), 1)

    length = F.length("name")
    substrings = names.select(
        "name", explode(sequence(lit(0), length - 1)).alias("start")
    )
    substrings = substrings.withColumn(
        "end", explode(sequence(col("start") + 1, length))
    )
    substrings = substrings.withColumn(
        "word", expr("substring(name, start + 1, end - start)")
    )
    cost = log(total / col("count")).alias("cost")
    edge = when(col("count") > 0, struct("start", "end", cost))
    known_edges = collect_list(edge).alias("known")
    lattices = (
        salted_join(substrings, counts, ["word"], "left")
        .groupBy("name")
        .agg(known_edges)
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for name, edges in zip(batch["name"], batch["known"]):
                costs = {
                    (edge["start"], edge["end"]): edge["cost"] for edge in edges.as_py()
                }
                words.append(viterbi(name.as_py(), costs, math.log(total)))
            yield pa.record_batch({"name": batch["name"], "words": words})

    return lattices.mapInArrow(segment_batches, "name string, words array<string>")


def viterbi(
    name: str, costs: dict[tuple[int, int], float], unseen_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of a name, given the ``costs`` of known word spans."""
    # Clamp the cost so that splitting an unseen word is never cheaper, even with a tiny corpus.
    unseen_cost = max(unseen_cost, 2 * _UNSEEN_LETTER_COST)

    def get_cost(start: int, end: int) -> float:
        return costs.get(
            (start, end), unseen_cost + (end - start - 1) * _UNSEEN_LETTER_COST
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + get_cost(start, end), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _total(counts: DataFrame) -> int:
    return counts.agg(F.sum("count")).first()[0] or 0
