"""Test URL rule matching, hostname segmentation and classification. All hosts are synthetic."""

import math
import random
from itertools import combinations, pairwise

import pytest

from tallyline.llm.queries import URL_RULES, url_verdicts
from tallyline.llm.segmentation import viterbi
from tallyline.llm.urls import BLOCKED_WORDS, classify_urls
from tests.llm.corpus import collect_by_id, with_clashing_columns
from tests.support import assert_rows, data_folder, make_df, read_table_rows

COMMON_WORDS = (
    "best casino bonus lucky spin garden tools book club roads ads cross com".split()
)


def run_judge_urls(spark, pages, rules=(), **options):
    return classify_urls(
        with_clashing_columns(make_df(spark, "page_id bigint, url string", pages)),
        make_df(spark, "host string, path string, verdict string", rules),
        make_df(
            spark,
            "word string, count bigint",
            [(word, 500) for word in (*COMMON_WORDS, None)],
        ),
        **options,
    )


def reference_rule_match(url):
    host_and_path = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for domain, path_prefix, verdict in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def test_viterbi_finds_minimum_cost_segmentation():
    rng, hostname = random.Random(0), "abcdefgh"
    for _ in range(50):
        costs = {span: rng.uniform(1, 9) for span in combinations(range(9), 2)}
        segmentations = (
            [0, *splits, 8]
            for count in range(8)
            for splits in combinations(range(1, 8), count)
        )
        best = min(
            segmentations,
            key=lambda boundaries: sum(map(costs.get, pairwise(boundaries))),
        )
        assert viterbi(hostname, costs, 20.0) == [
            hostname[start:end] for start, end in pairwise(best)
        ]


def test_applies_longest_matching_rule_to_edge_case_urls(spark, at_any_scale):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://example.org?/es/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/1#x",
            "x://notexample.org/es/",
            "a://example.org/ES/",
        ),
        *(
            "a://example.org/en/12",
            "a://example.org/en/2",
            "a://example.org:80/es/",
            "a://org/",
        ),
        *(
            "a://É.com/de/?u=b://org/",
            "?a://com/fr/\nx",
            "a://.com/de",
            f"a://{'ab.' * 9000}org/",
        ),
        f"a://{'x' * 9000}.com/de/{'y' * 90_000}",
        *["a://hot.com/de/1"] * 30,
    ]
    pages = [*enumerate(urls), (None, urls[-1]), (0, None)]
    result_df = run_judge_urls(
        spark, pages, [*URL_RULES, *URL_RULES, (None, "/", "block")]
    )
    assert_rows(
        result_df.selectExpr(
            "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
        ),
        [(page_id, *reference_rule_match(url)) for page_id, url in pages],
    )
    assert result_df.filter("rule IS NULL AND verdict != 'allow'").isEmpty()


def test_segments_hostnames_and_learns_words_cooccurring_with_blocked_words(spark):
    hosts = [
        "bestcasinobonus",
        "luckyspincasino",
        "gardentools",
        "bestbookclub",
        "crossroads",
    ]
    pages = [(n, f"https://{hosts[n % 5]}.com/{n}") for n in range(100)]
    pages += [(100, "https://luckybonus24.com/"), (101, "https://zyxqgarden.com/")]
    results = collect_by_id(run_judge_urls(spark, pages), "page_id")
    assert [
        (results[n]["words"][:-1], results[n]["verdict"]) for n in (0, 3, 4, 100, 101)
    ] == [
        (["best", "casino", "bonus"], "block"),
        (["best", "book", "club"], "allow"),
        (["cross", "roads"], "allow"),
        (["lucky", "bonus"], "block"),
        (["zyxq", "garden"], "allow"),
    ]


def test_log_odds_from_labelled_examples(spark):
    labelled_urls = [
        ("a://spin/spin/spin", True),
        ("a://book", False),
        ("a://spinbook", False),
    ]
    examples_df = make_df(
        spark, "url string, blocked boolean", [*labelled_urls, ("a://club", None)]
    )
    [page] = run_judge_urls(
        spark, [(1, "a://bookclub/spin")], examples=examples_df
    ).collect()
    prior_odds = 2 / 3
    book_ratio = (0 + 1 / 6) / (2 / 3 + 1 / 6)
    path_spin_ratio = (2 / 3 + 1 / 6) / (0 + 1 / 6)
    assert page.log_odds == pytest.approx(
        math.log(prior_odds * book_ratio * path_spin_ratio)
    )


def test_empty_input(spark):
    assert run_judge_urls(spark, [], URL_RULES).isEmpty()


def test_query_on_sample_tables(spark):
    folder, expected = data_folder("sf0.01"), []
    for page in read_table_rows(folder, "pages"):
        host, path, rule, verdict = reference_rule_match(page["url"])
        blocked_matches = set(host.replace("-", ".").split(".")) & set(BLOCKED_WORDS)
        verdict = verdict or ("block" if blocked_matches else "allow")
        expected.append((page["page_id"], host, path, rule, verdict))
    assert_rows(url_verdicts(spark, folder).drop("words", "log_odds"), expected)
