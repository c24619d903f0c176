"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka mo ri su te na",
    "bb": "sch ung ei ber öl ach",
    "cc": "ção lh eu dá qui vr",
}

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "result",
    "digest",
    "id",
    "part",
    "first",
    "words",
    "spans",
    "matches",
    "score",
    "a.b",
)


def generate_text(seed, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "one"),
    (904, "ONE"),
    (905, "Ünï cödé 😀 \x00 ﻿ 日本語\x0bend"),
    (906, generate_text("repeated", 40)),
    (906, generate_text("repeated", 40)),
    (907, generate_text("same id", 30)),
    (907, generate_text("other text", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
    (-(2**63), generate_text("least id", 25)),
    (2**62 + 1, generate_text("long", 60_000)),
]


def create_documents_df(spark, rows, num_partitions: int = 3):
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def assert_input_columns_preserved(result_df, replaced=()):
    row = result_df.first().asDict()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == f"my {name}"
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def collect_multiset(df, *columns) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
