"""Predefined queries that run each corpus operator on a full table from a Parquet directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from tallyline.llm.decontamination import find_contamination
from tallyline.llm.mentions import FORMATS
from tallyline.llm.mixing import mix_sources
from tallyline.llm.personal_data import find_personal_data
from tallyline.llm.pseudo_likelihood import score_documents, train_masked_model
from tallyline.llm.quality import score_quality
from tallyline.llm.segmentation import count_words
from tallyline.llm.simhash import near_duplicate_groups
from tallyline.llm.top_k import quantize, top_inner_products
from tallyline.llm.toxicity import score_toxicity
from tallyline.llm.urls import (
    BLOCKED_WORDS,
    HOST_WORDS,
    classify_urls,
    extract_visible_text,
)
from tallyline.sources.tables import load_table

SIMHASH = {"shingle_words": 4, "max_distance": 4}
MIX = {"weights": (5, 2, 1), "volume": 1.5, "max_copies": 2}
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def is_held_out() -> Column:
    """Return true for the third of ``doc_id`` values whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the training split of the ``labels`` table."""
    return load_table(spark, sf_dir, "labels").filter(~is_held_out())


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID among its near duplicates."""
    groups = near_duplicate_groups(load_table(spark, sf_dir, "documents"), **SIMHASH)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(
    spark: SparkSession, sf_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each ID divisible by ``query_stride``.

    Self-matches are excluded. Components are multiplied by 256 and floored, so that scores are
    exact integers.
    """
    embeddings = load_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("embedding"))
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % query_stride == 0), k
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and held-out flag."""
    scored = score_quality(
        load_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the words in its URL.

    Host names are segmented using word counts from the pages' visible text.
    """
    pages = load_table(spark, sf_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    word_counts = count_words(
        pages, extract_visible_text("html"), BLOCKED_WORDS + HOST_WORDS
    )
    return classify_urls(pages, rules, word_counts)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-format spans, plus all spans as a string.

    Spans are serialised as ``kind:start:end``. Those detected only by a learned pattern are
    reported with the kind ``identifier``.
    """

    def span_to_string(span: Column) -> Column:
        kind = when(span["origin"] == "pattern", "identifier").otherwise(span["kind"])
        return concat_ws(":", kind, span["start"], span["end"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(format_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    format_spans = F.filter("spans", lambda span: span["origin"] == "format")
    return find_personal_data(load_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in FORMATS),
        sha2(array_join(transform(format_spans, span_to_string), ","), 256).alias(
            "base_sha256"
        ),
        array_join(transform("spans", span_to_string), ",").alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a masked language model on all documents and return each one's pseudo-likelihood."""
    documents = load_table(spark, sf_dir, "documents")
    return score_documents(documents, train_masked_model(documents))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each benchmark item to documents containing at least 80% of its five-word shingles."""
    documents = load_table(spark, sf_dir, "documents")
    return find_contamination(documents, load_table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, held-out flag and flagged passages."""
    scored = score_toxicity(
        load_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    spans = transform(
        "passages", lambda span: concat_ws(":", span["start"], span["end"])
    )
    passages = array_join(spans, ",").alias("passages")
    return scored.select(*_prediction_columns(TOXICITY_THRESHOLD), "evidence", passages)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document (``taken``), cycling source weights 5, 2 and 1."""
    mix = mix_sources(load_table(spark, sf_dir, "documents"), **MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "inclusion"
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
