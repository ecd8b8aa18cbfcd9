"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from downdraft.plans.staging import create_small_df

SYLLABLES = [
    "an",
    "be",
    "co",
    "dé",
    "eß",
    "fu",
    "gi",
    "ho",
    "ja",
    "ké",
    "lo",
    "mü",
    "ñe",
    "漢",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "one",
    "one",
    "🙂 emoji\x00and a nul",
    "no break here",
    "a " * 400,
]


def words(rng: random.Random, count: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)
    )


def lines(rng: random.Random, count: int, words_each: int = 12) -> list[str]:
    return [words(rng, words_each) for _ in range(count)]


def documents_from_rows(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def documents_from_texts(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return documents_from_rows(spark, enumerate(texts))


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)
