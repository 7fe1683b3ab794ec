"""Test the five pipeline stages on targeted cases. All texts and addresses are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, size, split, when

from corpus_pipeline import STAGES, run
from tallyline.session import materialize_as_table
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents, generate_text
from tests.support import make_df, write_tables

BENCHMARK_QUESTION = generate_text("question", 30)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60 + 9 * doc_id)) for doc_id in range(100)]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id).upper().replace(" ", "!! "))
    for doc_id in range(100, 130)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[5][1]), (201, f"{CLEAN_DOCS[99][1]} Ba.")]
CONTAMINATED_DOC = (
    300,
    f"{generate_text(300, 400)} {BENCHMARK_QUESTION} {generate_text(301)}",
)
PII_DOC = (400, f"{generate_text(400, 300)} Ba ana@example.org ba.")


def tables(spark, folder, rows):
    source = when(col("doc_id") % 3 > 0, concat(lit("s"), col("doc_id") % 3))
    columns = {
        "lang": lit(None).cast("string"),
        "source": source,
        "n_chars": length("text"),
    }
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(130)]
    return write_tables(
        folder,
        documents=documents(spark, rows).withColumns(columns),
        labels=make_df(spark, "doc_id bigint, quality int", labels),
        benchmark=make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
        ),
    )


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    folder = tables(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            CLEAN_DOCS[7],
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            PII_DOC,
        ],
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    affected_ids = []
    for _, stage in STAGES[:-1]:
        before, input_dtypes = collect_by_id(docs_df), docs_df.dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, folder))
        after = collect_by_id(docs_df)
        assert docs_df.dtypes == input_dtypes
        affected_ids.append(
            {doc_id for doc_id, row in before.items() if after.get(doc_id) != row}
        )
    assert affected_ids == [set(range(100, 130)), {200, 201}, {300}, {400}]
    assert after[400]["text"].endswith("Ba [EMAIL] ba.") and docs_df.count() == 101

    mixed_df = STAGES[-1][1](spark, docs_df, folder)
    word_count = F.sum(size(split("text", " ")))
    words_before, words_after = (
        df.agg(word_count).first()[0] for df in (docs_df, mixed_df)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.03)


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    folder = tables(spark, tmp_path, EDGE_CASE_ROWS)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, docs_df, folder)
    dropped_ids = set(collect_by_id(docs_df)) - set(collect_by_id(result_df))
    blank_ids_by_stage = {"near_duplicates": {9002, 9003}, "mixing": {9001, 9002, 9003}}
    assert result_df.dtypes == docs_df.dtypes and dropped_ids == {
        None
    } | blank_ids_by_stage.get(name, set())


@pytest.mark.parametrize("name, stage", STAGES, ids=[name for name, _ in STAGES])
def test_stage_does_not_shuffle_text_when_decisions_can_be_broadcast(
    spark, tmp_path, name, stage
):
    folder = tables(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC, PII_DOC],
    )
    result_df = stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert "Exchange hashpartitioning" not in final_plan


def test_handles_skewed_doc_id_without_broadcast(spark, tmp_path, at_scale):
    folder = tables(
        spark, tmp_path, [*CLEAN_DOCS[:20], DUPLICATE_DOCS[0], *[PII_DOC] * 30]
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(STAGES)
    deduplicated_df = stages["near_duplicates"](spark, docs_df, folder)
    masked_df = stages["personal_data"](spark, docs_df, folder)
    assert deduplicated_df.dtypes == masked_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [*range(20), 400]
    assert masked_df.filter(col("text").contains("[EMAIL]")).count() == 30


def test_empty_input(spark, tmp_path):
    assert run(spark, tables(spark, tmp_path, [])).isEmpty()
