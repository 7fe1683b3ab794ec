"""Test source mixing targets against a Python reference, and check the sampling guarantees."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg

from tallyline.llm.mixing import mix_sources, explode_copies
from tallyline.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, with_clashing_columns
from tests.support import assert_rows, data_folder, make_df, read_table_rows


def documents(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        limits = {name: 2 * sizes[name] for name in weights}
        capped = {
            name: limit
            for name, limit in limits.items()
            if scale * weights[name] > limit
        }
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_mix(rows, mix, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in rows:
        assert mix[doc_id]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert mix[doc_id]["copies"] in (0, 1, 2)
        sizes[source] += mix[doc_id]["size"]
        sampled_sizes[source] += mix[doc_id]["size"] * mix[doc_id]["copies"]
    targets = reference_targets(sizes)
    assert sampled_sizes == pytest.approx(targets, rel=tolerance)
    for doc_id, _, source in rows:
        assert mix[doc_id]["source_size"] == sizes[source]
        assert mix[doc_id]["target"] == pytest.approx(targets[source])


def test_redistributes_excess_from_capped_sources(spark, at_any_scale):
    rng = random.Random(0)
    counts = {
        "a": 900,
        "B": 5,
        "": 60,
        None: 300,
        "é": 150,
        "\uffff": 200,
        "😀": 400,
        "-": 90,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), name)
        for doc_id, name in enumerate(sources)
    ]
    rows.append((-1, None, "only empty"))
    mix_df = mix_sources(documents(spark, rows), (5, 2, 1), volume=1.5)
    assert_mix(rows, collect_by_id(mix_df), tolerance=0.02)


def test_samples_have_fixed_size_and_match_inclusion_probabilities(spark):
    docs_df = documents(
        spark, [(doc_id, "w " * (16 + doc_id % 7), "a") for doc_id in range(14_000)]
    )
    samples = []
    for seed, num_partitions in ((1, 1), (1, 5), (2, 5)):
        mix_df = mix_sources(
            docs_df.repartition(num_partitions),
            [1],
            volume=0.4,
            size_power=4,
            seed=seed,
        )
        rates_df = (
            mix_df.groupBy("size").agg(avg("copies"), avg("inclusion")).orderBy("size")
        )
        _, observed, expected = np.array(rates_df.collect()).T
        assert (
            np.allclose(observed, expected, atol=0.035)
            and expected[-1] > 3 * expected[0]
        )
        samples.append(set(collect_by_id(mix_df.filter("copies > 0"))))
    assert samples[0] == samples[1] != samples[2] and len(samples[1]) == len(samples[2])


def test_handles_edge_case_rows_and_named_weights(spark):
    docs_df = documents(
        spark, [*((*row, None) for row in EDGE_CASE_ROWS), (1, "left out", "unnamed")]
    )
    weights = {None: 1.0, "absent": 3.0}
    mix_df = mix_sources(docs_df, weights, volume=9, max_copies=3, with_documents=True)
    excluded_ids = (1, 9001, 9002, 9003)
    expected = [
        (doc_id, 0 if doc_id in excluded_ids else 3)
        for doc_id, _ in [*EDGE_CASE_ROWS, (1, "")]
    ]
    assert_rows(mix_df.select("doc_id", "copies"), expected)
    exploded_df = explode_copies(mix_df)
    assert exploded_df.dtypes == docs_df.dtypes and exploded_df.count() == 3 * 7


def test_exploded_row_counts_match_copies_column(spark):
    docs_df = documents(
        spark,
        [(doc_id, "ba " * (doc_id % 50), f"s{doc_id % 4}") for doc_id in range(400)],
    )
    copies_df = (
        mix_sources(docs_df, (5, 2, 1)).filter("copies > 0").select("doc_id", "copies")
    )
    exploded_df = explode_copies(mix_sources(docs_df, (5, 2, 1), with_documents=True))
    assert_rows(
        exploded_df.groupBy("doc_id").count(),
        [tuple(row) for row in copies_df.collect()],
    )


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), (5, 2, 1)).isEmpty()


def test_query_on_sample_tables(spark):
    folder = data_folder("sf0.01")
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(folder, "documents")
    ]
    mix = collect_by_id(source_mix(spark, folder))
    assert_mix(rows, mix, tolerance=0.03)
    assert all(row["taken"] == row["size"] * row["copies"] for row in mix.values())
