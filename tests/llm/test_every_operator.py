"""Contract tests for all document operators: null IDs, duplicate rows, column name conflicts and empty input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from downdraft.llm.decontamination import decontaminate
from downdraft.llm.jaccard_join import JaccardJoin
from downdraft.llm.line_chunks import remove_repeated_chunks
from downdraft.llm.piece_model import load_piece_model
from downdraft.llm.quality import judge_quality
from downdraft.llm.queries import PIECE_MODEL
from downdraft.llm.sharding import assign_shards, text_size
from downdraft.llm.suffix_dedup import remove_repeated_bytes
from downdraft.llm.tokenization import encode_texts
from downdraft.llm.unit_dedup import remove_repeated_units
from downdraft.plans.staging import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, lines, documents_from_rows, words

PASSAGE = "\n".join(lines(random.Random(1), 8))
OTHER_PASSAGE = "\n".join(lines(random.Random(2), 8))
LONG_PASSAGE = "\n".join(lines(random.Random(3), 20_000))
CONFLICTING_COLUMNS = [
    "doc",
    "start",
    "salt",
    "digest",
    "bytes",
    "place",
    "block",
    "_work0",
    "_WORK1",
    "a.b",
]


def without_leaks(docs):
    benchmark_df = create_small_df(
        docs.sparkSession,
        [(1, words(random.Random(4), 30))],
        "item_id bigint, text string",
    )
    return decontaminate(docs, benchmark_df)


# Each operator is paired with one of the output columns it adds.
OPERATORS = {
    "chunks": (remove_repeated_chunks, "n_removed_lines"),
    "units": (remove_repeated_units, "n_removed_chars"),
    "bytes": (remove_repeated_bytes, "n_removed"),
    "join": (lambda docs: JaccardJoin(docs).classes(), "n_links"),
    "leaks": (without_leaks, "n_words"),
    "quality": (judge_quality, "n_words"),
    "pieces": (
        lambda docs: encode_texts(docs, load_piece_model(PIECE_MODEL)),
        "n_tokens",
    ),
    "shards": (
        lambda docs: assign_shards(docs, 3, F.col("doc_id"), text_size()),
        "slot",
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_conflicting_columns(spark, name):
    operator, output_col = OPERATORS[name]
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, None),
        (None, PASSAGE),
        (1, PASSAGE),
        (1, PASSAGE),
        (1, OTHER_PASSAGE),
    ]
    rows.append((2, LONG_PASSAGE))
    docs = documents_from_rows(spark, rows).withColumns(
        {
            **dict.fromkeys([*CONFLICTING_COLUMNS, output_col], F.lit("mine")),
            "original": F.col("text"),
            "tags": F.create_map(),
        }
    )
    result = operator(docs)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert len(set(result.columns)) == len(result.columns)

    result_rows = result.collect()
    assert sorted(map(repr, rows)) == sorted(
        repr((row.doc_id, row.original)) for row in result_rows
    )
    assert all(
        row[column] == "mine" for row in result_rows for column in CONFLICTING_COLUMNS
    )
    assert all(isinstance(row[output_col], int) for row in result_rows)
    changed_texts = {
        row.doc_id: row.text for row in result_rows if row.text != row.original
    }
    assert changed_texts == {
        "chunks": {None: ""},
        "units": {None: "", 15: ""},
        "bytes": {None: "", 18: "a "},
    }.get(name, {})


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, output_col = OPERATORS[name]
    result = operator(documents_from_rows(spark, []))
    assert output_col in result.columns
    assert result.collect() == []
