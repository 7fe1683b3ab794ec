"""Per-file licence detection, from the file's own notice or the nearest ancestor licence file."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyline.functions.values import literal_array
from tallyline.llm.license_templates import standard_templates
from tallyline.llm.tasks import map_slices, text_column
from tallyline.operators.skew import join_lookup
from tallyline.session import materialize_as_table

UNRECOGNISED = "NOASSERTION"

# Conventional licence file names: LICENSE, COPYING.txt, LICENSE-MIT, etc.
_LICENSE_FILE = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
)
# Prefilter: an extracted passage is scored only if it contains one of these keywords.
_LICENSE_KEYWORDS = ("licens", "rights", "permi", "warrant", "public domain", "under")
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)?")
_POINT_ZERO = re.compile(r"\.0\b")
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_MAX_SKIPPED_SENTENCES = 2
_MAX_TEMPLATE_TERMS = 1_000_000
# Shared ID for out-of-vocabulary terms, which are weighted as having zero document frequency.
_OOV_TERM_ID = 0
_TERMS_SCHEMA = "terms array<int>, passages array<array<struct<term: int, uses: int>>>"


def scan_licenses(
    files: DataFrame,
    key: str = "doc_id",
    path: str = "path",
    text: str = "text",
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Detect each file's ``license``, its ``origin`` and, if inherited, the ``licensed_by`` folder.

    Passages that use the template vocabulary are extracted from anywhere in the text, including
    headers and footers. The full text of a licence file is also treated as a passage. Each passage
    is scored against ``templates``, a sequence of (licence, text) pairs, by TF-IDF cosine
    similarity over unigrams and bigrams. Document frequencies are computed across all files. Among
    a file's matches that reach ``min_similarity``, the one with the highest weighted overlap is
    selected, with ties broken by the licence name that sorts last. ``similarity`` is its cosine.

    ``origin`` is ``notice``, ``license_file`` or ``inherited``. An unmatched file inherits from
    the nearest enclosing folder that has licence files; multiple licences are joined with AND. An
    unmatched licence file is ``NOASSERTION`` and still overrides licences from parent folders.

    The new columns are null if no licence is found. Null text is treated as empty, and a file with
    a null path does not inherit. Duplicate rows and null keys are preserved. Empty input returns
    an empty result.
    """
    parts = array_remove(array_remove(split(path, "/"), ""), ".")
    folder_parts = F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))
    filename = coalesce(try_element_at(parts, lit(-1)), lit(""))
    docs_df = files.select(
        col(key).alias("id"),
        col(path).alias("path"),
        array_join(folder_parts, "/").alias("folder"),
        filename.rlike(_LICENSE_FILE).alias("whole"),
        text_column(text),
    )
    vocab = TemplateVocabulary(standard_templates() if templates is None else templates)

    def extract_features(batch: pa.RecordBatch) -> list:
        features = map(
            vocab.read, batch["text"].to_pylist(), batch["whole"].to_pylist()
        )
        return [*batch.drop_columns("text").columns, *map(list, zip(*features))]

    docs_df = map_slices(
        docs_df,
        extract_features,
        f"{docs_df.drop('text').schema.toDDL()}, {_TERMS_SCHEMA}",
    )
    docs_df = materialize_as_table(
        docs_df.withColumn("row", monotonically_increasing_id())
    )
    matches_df = _match_licenses(docs_df, vocab, min_similarity)
    joined_df = docs_df.drop("terms", "passages").join(matches_df, "row", "left")
    own_license = coalesce("license", when(col("whole"), UNRECOGNISED))
    joined_df = materialize_as_table(joined_df.withColumn("license", own_license))

    has_own_license = col("license").isNotNull()
    origin = when(col("whole"), "license_file").when(has_own_license, "notice")
    return join_lookup(
        joined_df, _resolve_inherited_licenses(joined_df), ["folder"], "left"
    ).select(
        col("id").alias(key),
        col("path").alias(path),
        coalesce("license", "inherited").alias("license"),
        origin.when(col("inherited").isNotNull(), "inherited").alias("origin"),
        "similarity",
        when(~has_own_license, col("ancestor")).alias("licensed_by"),
    )


class TemplateVocabulary:
    """A vocabulary that maps template unigrams and bigrams to term IDs."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        term_counts = [
            (name, Counter(_unigrams_and_bigrams(_tokenize(text.lower()))))
            for name, text in templates
        ]
        terms = dict.fromkeys(chain.from_iterable(counts for _, counts in term_counts))
        self._numbers = {term: term_id for term_id, term in enumerate(terms, 1)}
        self.size = len(terms)
        self._entries = [
            (template_id, name, self._numbers[term], count)
            for template_id, (name, counts) in enumerate(term_counts)
            for term, count in counts.items()
        ]
        if not 0 < len(self._entries) <= _MAX_TEMPLATE_TERMS:
            raise ValueError(
                f"the templates must have 1 to {_MAX_TEMPLATE_TERMS} terms in all"
            )

    def unit_vectors(self, idf: np.ndarray) -> pa.Table:
        """Return the ``license`` and L2-normalised TF-IDF weight per ``template`` and ``term``."""
        template_ids, names, term_ids, counts = map(np.array, zip(*self._entries))
        weights = (1 + np.log(counts)) * idf[term_ids]
        weights /= np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        return pa.table(
            {
                "template": template_ids,
                "license": names,
                "term": term_ids,
                "unit_weight": weights,
            }
        )

    def read(
        self, text: str, is_license_file: bool
    ) -> tuple[list[int], list[list[tuple[int, int]]]]:
        """Return the text's in-vocabulary term IDs and a sparse count vector for each passage."""
        words = _tokenize(text := text.lower())
        passages = {tuple(words)} if is_license_file else set()
        if _has_license_keyword(text):
            passages.update(
                passage
                for passage in self._passages(text)
                if _has_license_keyword(" ".join(passage))
            )
        vectors = [
            [
                (self._numbers.get(term, _OOV_TERM_ID), count)
                for term, count in counts.items()
            ]
            for counts in map(Counter, map(_unigrams_and_bigrams, sorted(passages)))
        ]
        return [
            self._numbers[term]
            for term in self._numbers.keys() & _unigrams_and_bigrams(words)
        ], vectors

    def _passages(self, text: str) -> Iterator[tuple[str, ...]]:
        """Yield mostly in-vocabulary sentences, both individually and merged across short gaps."""
        passage, skipped = [], 0
        for words in filter(None, map(_tokenize, _SENTENCE_END.split(text))):
            if sum(
                term in self._numbers for term in _unigrams_and_bigrams(words)
            ) >= len(words):
                yield tuple(words)
                passage += words
                skipped = 0
            elif (skipped := skipped + 1) > _MAX_SKIPPED_SENTENCES and passage:
                yield tuple(passage)
                passage = []
        yield tuple(passage)


def _tokenize(lowered: str) -> list[str]:
    return _WORD.findall(_POINT_ZERO.sub("", lowered.replace("licenc", "licens")))


def _unigrams_and_bigrams(words: Sequence[str]) -> Iterator[str | tuple[str, str]]:
    return chain(words, pairwise(words))


def _has_license_keyword(lowered: str) -> bool:
    return "licenc" in lowered or any(
        keyword in lowered for keyword in _LICENSE_KEYWORDS
    )


def _match_licenses(
    docs_df: DataFrame, vocab: TemplateVocabulary, min_similarity: float
) -> DataFrame:
    """Return the best-matching ``license`` per ``row``, scoring each distinct passage only once.

    The data collected and broadcast is bounded by the size of the templates.
    """
    doc_freqs = np.zeros(vocab.size + 1)
    for term_id, doc_count in (
        docs_df.select(explode("terms")).groupBy("col").count().collect()
    ):
        doc_freqs[term_id] = doc_count
    idf = 1 + np.log((1 + docs_df.count()) / (1 + doc_freqs))
    templates_df = docs_df.sparkSession.createDataFrame(vocab.unit_vectors(idf))

    def add_tfidf_weight(entry: Column) -> Column:
        term_idf = get(literal_array(idf, "double"), entry["term"])
        return entry.withField("weight", (1 + log(entry["uses"])) * term_idf)

    passages_df = docs_df.select("row", explode("passages").alias("vector"))
    passages_df = passages_df.withColumn("passage", xxhash64("vector"))
    vectors_df = passages_df.select("passage", "vector").distinct()
    vectors_df = vectors_df.withColumn("vector", transform("vector", add_tfidf_weight))
    squared_norm = aggregate(
        "vector.weight", lit(0.0), lambda acc, weight: acc + weight**2
    )
    vectors_df = vectors_df.withColumn("norm", sqrt(squared_norm))
    terms_df = vectors_df.select("passage", "norm", inline("vector"))

    overlap = F.round(F.sum(col("weight") * col("unit_weight")), 9).alias("overlap")
    shared_terms_df = terms_df.join(broadcast(templates_df), "term")
    scored_df = shared_terms_df.groupBy("passage", "norm", "template", "license").agg(
        overlap
    )
    scored_df = scored_df.withColumn(
        "similarity", F.round(col("overlap") / col("norm"), 6)
    )
    best_match = F.max(struct("overlap", "license", "similarity")).alias("match")
    passage_matches_df = (
        scored_df.filter(col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(best_match)
    )
    file_matches_df = join_lookup(
        passages_df.drop("vector"), passage_matches_df, ["passage"]
    )
    best_matches_df = file_matches_df.groupBy("row").agg(F.max("match").alias("best"))
    return best_matches_df.select("row", "best.license", "best.similarity")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Map each ``folder`` to its nearest licensed ``ancestor`` and the ``inherited`` licences."""
    license_expr = array_join(sort_array(collect_set("license")), " AND ").alias(
        "inherited"
    )
    licensed_df = (
        files.filter("whole").groupBy(col("folder").alias("ancestor")).agg(license_expr)
    )
    depths = explode(sequence(lit(0), size(split("folder", "/"))))
    folders_df = files.select("folder").dropna().distinct().withColumn("depth", depths)
    ancestors_df = folders_df.withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    nearest = F.max(struct("depth", "ancestor", "inherited")).alias("nearest")
    resolved_df = (
        join_lookup(ancestors_df, licensed_df, ["ancestor"])
        .groupBy("folder")
        .agg(nearest)
    )
    return resolved_df.select("folder", "nearest.ancestor", "nearest.inherited")
