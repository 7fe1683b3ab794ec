"""URL filtering with allow/block rules and a naive Bayes fallback on host and path tokens."""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    left,
    lit,
    log,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyline.functions.values import literal_array
from tallyline.llm.segmentation import extract_alpha_tokens, segment_names
from tallyline.operators.skew import join_lookup, salted_join
from tallyline.session import materialize, materialize_as_table

# Hostname keywords that indicate gambling, adult content, drug spam, advertising or fraud.
BLOCKED_WORDS = (
    *(
        "casino",
        "casinos",
        "poker",
        "roulette",
        "jackpot",
        "slots",
        "bets",
        "betting",
        "gambling",
    ),
    *("adult", "porn", "porno", "xxx", "escort", "escorts", "hentai", "nude"),
    *("pills", "viagra", "cialis", "steroids"),
    *("ads", "adserver", "popunder", "clickbait", "spam"),
    *("phishing", "malware", "scam", "warez", "keygen", "payday"),
)

# Generic words that are more frequent in hostnames than in ordinary text.
HOST_WORDS = (
    *(
        "www",
        "com",
        "net",
        "org",
        "web",
        "site",
        "online",
        "blog",
        "news",
        "mail",
        "shop",
        "store",
    ),
    *(
        "best",
        "top",
        "free",
        "cheap",
        "buy",
        "win",
        "play",
        "live",
        "club",
        "hub",
        "my",
        "now",
    ),
)

_ADDRESS_KEY = ["host", "path"]
_AUTHORITY_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    key: str = "page_id",
    url: str = "url",
    examples: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    smoothing: float = 1.0,
) -> DataFrame:
    """Return each page's ``host``, ``path``, matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence; ties prefer the longer host, then block over allow.

    If no rule matches, a page is blocked when its ``log_odds`` are positive. These come from a
    multinomial naive Bayes model over path tokens and host ``words``, which ``segment_names``
    extracts using ``word_counts``. The model is trained on ``examples``, a DataFrame with ``url``
    and ``blocked`` columns. If omitted, it is trained on all pages, weakly labeled as blocked when
    the host contains any of ``blocked_words``, so it also learns co-occurring words.

    A URL that is null or lacks ``://`` gets an empty host and path and the prior log-odds. Rules
    and examples containing nulls are ignored. Duplicate rows and null keys are classified normally,
    but training data is deduplicated by host and path. Empty input returns an empty result.
    """
    parsed_pages = materialize_as_table(
        pages.select(col(key).alias("id"), *split_url(url))
    )
    addresses = parsed_pages.select(
        *_ADDRESS_KEY, lit(None).cast("boolean").alias("blocked")
    )
    if examples is not None:
        valid_examples = examples.select("url", "blocked").dropna()
        addresses = addresses.union(valid_examples.select(*split_url("url"), "blocked"))
    addresses = addresses.groupBy(*_ADDRESS_KEY).agg(F.max("blocked").alias("blocked"))
    addresses = _with_host_words(materialize_as_table(addresses), word_counts)
    if examples is None:
        has_blocked_word = arrays_overlap(
            "words", literal_array(blocked_words, "string")
        )
        addresses = addresses.withColumn("blocked", has_blocked_word)
    addresses = materialize_as_table(addresses)

    rule_matches = _match_best_rules(addresses, rules)
    scored = _with_log_odds(addresses, smoothing).join(
        rule_matches, _ADDRESS_KEY, "left"
    )
    verdict = coalesce("verdict", when(col("log_odds") > 0, "block").otherwise("allow"))
    return salted_join(parsed_pages, scored, _ADDRESS_KEY).select(
        col("id").alias(key),
        *_ADDRESS_KEY,
        "rule",
        verdict.alias("verdict"),
        "words",
        "log_odds",
    )


def split_url(url: str) -> list[Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``, excluding the query and fragment."""
    host, path = (
        coalesce(regexp_extract(url, _AUTHORITY_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def extract_visible_text(html: str) -> Column:
    """Strip scripts, styles and tags from HTML. Approximate, but sufficient for word counts."""
    return regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*>)", " "
    )


def _with_host_words(addresses: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Add host ``words``, segmenting each distinct alphabetic token only once across all hosts."""
    hosts = addresses.select("host").distinct()
    host_tokens = materialize(
        hosts.select(
            "host", posexplode(extract_alpha_tokens("host")).alias("at", "name")
        )
    )
    segmented = segment_names(
        materialize(host_tokens.select("name").distinct()), word_counts
    )
    ordered_words = flatten(sort_array(collect_list(struct("at", "words")))["words"])
    host_words = (
        join_lookup(host_tokens, segmented, ["name"])
        .groupBy("host")
        .agg(ordered_words.alias("words"))
    )
    addresses = join_lookup(addresses, host_words, ["host"], "left")
    return addresses.withColumn("words", coalesce("words", array()))


def _with_log_odds(addresses: DataFrame, smoothing: float) -> DataFrame:
    """Fit naive Bayes on addresses with a non-null ``blocked`` label, then score all addresses."""
    path_words = transform(
        extract_alpha_tokens("path"), lambda word: concat(lit("/"), word)
    )
    token = explode(concat("words", path_words)).alias("token")
    address_tokens = addresses.select(*_ADDRESS_KEY, "blocked", token)
    class_counts = [
        count_if("blocked").alias("bad"),
        count_if(~col("blocked")).alias("good"),
    ]
    token_counts = materialize(
        address_tokens.dropna(subset="blocked").groupBy("token").agg(*class_counts)
    )
    num_blocked_tokens, num_allowed_tokens = token_counts.agg(
        F.sum("bad"), F.sum("good")
    ).first()
    num_blocked_addresses, num_allowed_addresses = addresses.agg(*class_counts).first()

    weight = lit(0.0)
    if num_blocked_tokens and num_allowed_tokens:
        # Smooth each class in proportion to its size. Adding the same pseudocount to both would
        # bias every rare token toward the minority class.
        pseudo_freq = smoothing / (num_blocked_tokens + num_allowed_tokens)
        blocked_freq = col("bad") / num_blocked_tokens
        allowed_freq = col("good") / num_allowed_tokens
        weight = log((blocked_freq + pseudo_freq) / (allowed_freq + pseudo_freq))
    weighted_tokens = join_lookup(
        address_tokens, token_counts.select("token", weight.alias("weight")), ["token"]
    )
    evidence = weighted_tokens.groupBy(*_ADDRESS_KEY).agg(
        F.sum("weight").alias("evidence")
    )
    prior_log_odds = math.log((num_blocked_addresses + 1) / (num_allowed_addresses + 1))
    log_odds = F.round(prior_log_odds + coalesce("evidence", lit(0.0)), 9)
    return addresses.join(evidence, _ADDRESS_KEY, "left").withColumn(
        "log_odds", log_odds
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matching address.

    Each address is expanded into equi-join keys for every host suffix depth and path prefix length
    found in the rules, so a host with many rules costs no more to match than any other.
    """
    rules = rules.select(*_ADDRESS_KEY, "verdict").dropna()
    rules = rules.groupBy(col("host").alias("suffix"), col("path").alias("prefix"))
    rules = materialize(rules.agg(F.max("verdict").alias("verdict")))
    suffix_depths, prefix_lengths = rules.agg(
        collect_set(size(split("suffix", r"\."))), collect_set(F.length("prefix"))
    ).first()

    def get_host_suffix(depth: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -depth)

    suffixes = array_distinct(
        transform(literal_array(suffix_depths, "int"), get_host_suffix)
    )
    prefixes = transform(
        literal_array(prefix_lengths, "int"), lambda length: left("path", length)
    )
    candidates = addresses.select(*_ADDRESS_KEY, explode(suffixes).alias("suffix"))
    candidates = candidates.withColumn("prefix", explode(array_distinct(prefixes)))
    rule = concat("suffix", "prefix").alias("rule")
    best_rule = F.max(
        struct(F.length(rule), F.length("suffix"), "verdict", rule)
    ).alias("best")
    matches = (
        join_lookup(candidates, rules, ["suffix", "prefix"])
        .groupBy(*_ADDRESS_KEY)
        .agg(best_rule)
    )
    return matches.select(*_ADDRESS_KEY, "best.rule", "best.verdict")
