"""Test that the Bloom filter has no false negatives and a low false positive rate."""

from tallyline.operators.key_filter import KeyBloomFilter
from tests.support import assert_rows, make_df, collect_rows


def test_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 50_000, 10).selectExpr("int(id) AS id")
    split_dfs = KeyBloomFilter(keys_df, {"id": "bigint"}, 5000).sift(
        spark.range(50_000)
    )
    candidates, unmatched = ([key for (key,) in collect_rows(df)] for df in split_dfs)
    assert set(range(0, 50_000, 10)) <= set(candidates) and len(candidates) < 5900
    assert sorted(candidates + unmatched) == list(range(50_000))


def test_null_keys_match_and_empty_filter_matches_nothing(spark):
    key_types = {"name": "string", "id": "int"}
    df = make_df(spark, "name string, id int", [(None, 1), ("", None), ("a", 2)])
    candidates_df, unmatched_df = KeyBloomFilter(
        df.filter("NOT id <=> 2"), key_types, 2
    ).sift(df)
    assert_rows(candidates_df, [(None, 1), ("", None)])
    assert_rows(unmatched_df, [("a", 2)])
    candidates_df, unmatched_df = KeyBloomFilter(df.limit(0), key_types, 0).sift(df)
    assert candidates_df.isEmpty()
    assert_rows(unmatched_df, df)
