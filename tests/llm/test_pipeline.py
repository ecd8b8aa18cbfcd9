from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from downdraft.llm.corpus import SCHEMAS
from downdraft.llm.piece_model import load_piece_model
from downdraft.llm.queries import PIECE_MODEL
from downdraft.llm.tokenization import decode_tokens
from downdraft.plans.staging import create_small_df
from downdraft.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, lines, words

BENCHMARK_ITEM = words(random.Random(27), 25)


def make_documents_df(spark, rows):
    return create_small_df(
        spark,
        [(*row, "xx", None, len(row[1] or "")) for row in rows],
        SCHEMAS["documents"],
    )


@pytest.fixture
def folder(spark, tmp_path):
    create_small_df(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        table_path(tmp_path, "benchmark")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    rng = random.Random(28)
    clean_text = "\n".join(lines(rng, 9))
    single_line = words(rng, 120)
    prefix = words(rng, 60)
    texts = [
        clean_text,
        "too short",
        "more spam " * 40,
        clean_text,
        single_line,
        f"{single_line} the end",
        f"{prefix} {BENCHMARK_ITEM}",
        None,
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        table_path(folder, "documents")
    )

    result = collect_sorted(
        decode_tokens(corpus_pipeline.run(spark, folder), load_piece_model(PIECE_MODEL))
    )
    assert [(row.doc_id, row.text) for row in result] == [
        (0, clean_text),
        (4, single_line),
        (6, f"{prefix} "),
    ]
    assert all(
        row.n_chars == len(row.text) and row.lang == "xx" and row.round_trips
        for row in result
    )


def test_line_dedup_drops_duplicate_multi_paragraph_document(spark, folder):
    text = "\n\n".join(lines(random.Random(30), 20))
    result = corpus_pipeline.line_dedup(
        spark, make_documents_df(spark, [(0, text), (1, text)]), folder
    )
    assert [(row.doc_id, row.text) for row in collect_sorted(result)] == [(0, text)]


@pytest.mark.parametrize(("position", "n_kept"), list(enumerate([3, 11, 9, 12, 12])))
def test_each_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, folder, position, n_kept
):
    _, apply_stage = corpus_pipeline.STAGES[position]
    text = "\n".join(lines(random.Random(29), 9))
    docs = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS, 10), (1, text), (1, text), (None, text)]
    )
    docs = docs.withColumns(
        dict.fromkeys(["kept", "n_hit", "doc", "token_ids"], F.lit("mine"))
    )

    result = apply_stage(spark, docs, folder)
    assert len(result.collect()) == n_kept
    assert (
        apply_stage is corpus_pipeline.sentencepiece
        or tuple(result.columns) == corpus_pipeline.COLUMNS
    )
    assert apply_stage(spark, docs.limit(0), folder).collect() == []
