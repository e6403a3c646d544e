"""Small synthetic test documents and reference implementations for checking the operators."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_COLUMNS = {"item_id": "bigint", "text": "string"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "nul\0inside",
    "no break here",
    "🙂 é É",
    "y" * 70_000,
]
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    "id",
    "variant",
    "_0",
    "spans",
    "lines",
    "left",
    "firsts",
    "node",
    "size",
    "count",
    "draw",
    "a.b",
]
_SYLLABLES = {
    "north": ["ka", "kor", "tuk", "ran", "ik", "urk"],
    "south": ["bel", "lié", "mo", "sé", "vio", "dhe"],
    "east": ["ла", "мир", "но", "ску", "ве", "ды"],
}


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_COLUMNS, rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_NAMES)
    )


def assert_clashing_columns_survive(df: DataFrame) -> None:
    actual = {tuple(row[name] for name in CLASHING_NAMES) for row in df.collect()}
    assert actual == {tuple(f"own {name}" for name in CLASHING_NAMES)}


def words(rng: Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(rng: Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(original)), num_edits))
    return [
        f"e{rng.randrange(10**6)}" if pos in edit_positions else word
        for pos, word in enumerate(original)
    ]


def shingles(doc_words: list, width: int) -> set[tuple]:
    starts = range(max(len(doc_words) - width + 1, 1)) if doc_words else ()
    return {tuple(doc_words[start : start + width]) for start in starts}


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
