from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from downdraft.llm.line_chunks import (
    ChunkingOptions,
    chunk_text,
    remove_repeated_chunks,
)
from tests.comparing import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    collect_sorted,
    lines,
)


def collect_chunks(spark, texts, chunking=ChunkingOptions()):
    rows = collect_sorted(
        documents_from_texts(spark, texts).withColumn(
            "chunks", chunk_text(F.col("text"), chunking)
        )
    )
    return [[chunk.content for chunk in row.chunks or []] for row in rows]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared_lines = lines(rng, 30)
    shifted_texts = [
        "\n".join(lines(rng, offset) + shared_lines + lines(rng, 2))
        for offset in range(6)
    ]
    return [
        *shifted_texts,
        shifted_texts[2],
        "\n".join(shared_lines * 3),
        "\n".join(lines(rng, 9)) + "\n",
        "x\n\n",
        "x\n\n",
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingOptions(), ChunkingOptions(window=3, min_lines=4)]
)
def test_chunks_reconstruct_text_and_respect_min_lines(spark, texts, chunking):
    for text, chunks in zip(texts, collect_chunks(spark, texts, chunking), strict=True):
        assert "\n".join(chunks) == (text or "")
        assert len(chunks) == 1 or all(
            chunk.count("\n") + 1 >= chunking.min_lines for chunk in chunks
        )


def test_chunk_boundaries_are_shift_invariant(spark, texts):
    baseline, *shifted = collect_chunks(spark, texts[:6])
    assert len(baseline) > 6
    assert all(set(baseline[2:-2]) <= set(chunks) for chunks in shifted)


@pytest.mark.parametrize(
    "fingerprint",
    [F.xxhash64, lambda content: F.length(content) % 2],
    ids=["usual", "colliding"],
)
def test_removes_only_exact_duplicates_and_keeps_first_occurrence(
    spark, texts, fingerprint
):
    seen, expected = set(), []
    for text, chunks in zip(texts, collect_chunks(spark, texts), strict=True):
        retained_chunks, n_removed_lines = [], 0
        for chunk in chunks:
            if (
                chunk in seen
                and sum(bool(line.strip(" \t\r")) for line in chunk.split("\n")) > 1
            ):
                n_removed_lines += chunk.count("\n") + 1
            else:
                retained_chunks.append(chunk)
            seen.add(chunk)
        expected.append(
            (
                text and "\n".join(retained_chunks),
                len(chunks),
                len(chunks) - len(retained_chunks),
                n_removed_lines,
            )
        )

    result = collect_sorted(
        remove_repeated_chunks(
            documents_from_texts(spark, texts), fingerprint=fingerprint
        )
    )
    assert [tuple(row[1:]) for row in result] == expected
    assert result[0].text == texts[0] and result[6].text == ""


@pytest.mark.parametrize("gap", ["\n\n", "\n \t\n\r\n"])
def test_duplicate_text_with_blank_lines_is_fully_removed(spark, gap):
    rng = random.Random(6)
    originals = [
        padding + gap.join(lines(rng, count)) + padding
        for count in range(2, 12)
        for padding in ("", gap)
    ]
    result = collect_sorted(
        remove_repeated_chunks(documents_from_texts(spark, originals * 2))
    )
    expected = [(text, 0) for text in originals] + [
        ("", text.count("\n") + 1) for text in originals
    ]
    assert [(row.text, row.n_removed_lines) for row in result] == expected


@pytest.mark.parametrize(
    "chunking", [ChunkingOptions(), ChunkingOptions(window=3, min_lines=4)]
)
def test_blank_lines_attach_to_previous_line_without_changing_boundaries(
    spark, texts, chunking
):
    plain_chunks, spaced_chunks = collect_chunks(
        spark, [texts[0], texts[0].replace("\n", "\n\n") + "\n"], chunking
    )
    assert spaced_chunks == [
        chunk.replace("\n", "\n\n") + "\n" for chunk in plain_chunks
    ]


def test_deduplication_ignores_leading_and_trailing_blank_lines(spark):
    result = collect_sorted(
        remove_repeated_chunks(
            documents_from_texts(spark, ["a\n\nb", "a\n\nb\n\n", "\na\n\nb"])
        )
    )
    assert [row.text for row in result] == ["a\n\nb", "", ""]


def test_physical_plan_has_no_python_udfs(spark):
    plan = physical_plan(
        remove_repeated_chunks(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_rejects_min_lines_of_one():
    with pytest.raises(ValueError, match="min_lines"):
        ChunkingOptions(min_lines=1)
