"""Helpers for building small test corpora. All texts are synthetic, including insults, junk and corrupted bytes."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
INSULTS = ("numbskull", "dimwit", "blockhead", "nitwit", "dunce")
LONG_TEXT_WORD_COUNT = 70_000

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "id",
    "size",
    "rank",
    "kind",
    "label",
    "tokens",
    "ticket",
    "count",
    "term",
    "a.b c",
)


def generate_prose(rng: random.Random, length: int) -> str:
    """Generate sentences of synthetic words with a skewed distribution: a few are common and most are rare."""
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "vo", "pa", "zu", "ül"]
    words = [
        "".join(syllables[int(digit)] for digit in str(int(20_000 ** rng.random())))
        for _ in range(length)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, length, 9)
    )


def generate_toxic_text(rng: random.Random, length: int) -> str:
    """Generate prose with three insults inserted at random positions."""
    words = generate_prose(rng, length).split()
    for insult in rng.sample(INSULTS, 3):
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


def generate_low_quality_text(
    rng: random.Random, length: int, share: float = 1.0
) -> str:
    """Generate prose in which each word is uppercased and suffixed with ``!!`` with probability ``share``."""
    return " ".join(
        f"{word.upper()}!!" if rng.random() < share else word
        for word in generate_prose(rng, length).split()
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  spaces   and\ttabs \n\n around  ",
    "É é İ ß non-breaking  wide\u0085 next\x1c field 😀 漢字",
    "it's  they 're <|endoftext|>  <|endoftext|>x\x00y",
    "x" * 30_000,
    "again " * 3_000,
    generate_prose(random.Random(0), LONG_TEXT_WORD_COUNT),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame from ``texts``, with ids starting at 0."""
    return create_local_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    ).repartition(3)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents from ``EDGE_CASE_TEXTS`` plus duplicate rows, an id with two texts, and null ids and sources."""
    rows = [
        (doc_id, text, f"source {doc_id % 2}")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(100, "the same row again and again", "source 0")] * 3 + [
        (100, "another text for this id", None)
    ]
    return create_local_df(
        spark,
        [*rows, (None, "a text without any id", ""), (None, None, None)],
        DOCUMENTS_SCHEMA,
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()
