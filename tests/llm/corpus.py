"""Small synthetic corpora for tests."""

import random
from itertools import product

from pyspark.sql.functions import lit

from tests.support import make_df

WORDS = [
    "".join(parts)
    for parts in product("bdklmnprst", "aeiou", ("", "n", "ré", "lo", "sta"))
]
FREQUENCIES = [1 / rank for rank in range(1, len(WORDS) + 1)]

# Names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    *(
        "id",
        "row",
        "score",
        "label",
        "fold",
        "size",
        "spans",
        "fingerprint",
        "copies",
        "rank",
    ),
    *(
        "count",
        "words",
        "host",
        "verdict",
        "license",
        "share",
        "vector",
        "_salt",
        "odd.name",
    ),
)


def generate_text(seed, num_words=80):
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    words = random.Random(seed).choices(WORDS, FREQUENCIES, k=num_words)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "Éa"),
    (9005, "İ ẞ 😀 中文\u00a0x\u2028y \x00 “q”"),
    (9006, "x" * 700_000),
    (9007, generate_text(9007, 150_000)),
    (9008, generate_text(9008)),
    (9008, generate_text(9008)),
    (None, generate_text(9009)),
    (-5, "?!"),
]


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("other") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    return with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}
