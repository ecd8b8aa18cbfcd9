from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from downdraft.llm.unit_dedup import remove_repeated_units
from tests.llm.corpora import documents_from_texts, collect_sorted, lines


def test_removes_duplicate_lines_and_records_first_occurrence(spark):
    rng = random.Random(12)
    line_pool = lines(rng, 40, words_each=3)
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 8))) for _ in range(25)]
    first_seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        deduped_text, removed_spans, start = "", [], 0
        for line in text.splitlines(keepends=True):
            first_occurrence = first_seen.setdefault(line.strip(), (doc_id, start))
            if first_occurrence == (doc_id, start):
                deduped_text += line
            else:
                removed_spans.append((start, start + len(line), *first_occurrence))
            start += len(line)
        expected.append((deduped_text, len(text) - len(deduped_text), removed_spans))

    result = collect_sorted(
        remove_repeated_units(documents_from_texts(spark, texts), min_chars=0)
    )
    assert [
        (row.text, row.n_removed_chars, list(map(tuple, row.removed))) for row in result
    ] == expected


def test_removes_short_duplicate_lines_alone_or_within_long_passage(spark):
    texts = [
        "Yes.\nThe ﬁrst Straße here\nNo.",
        "own\nYES.\n\n  the first  STRASSE here \nmore\nNo.",
    ]
    _, second_doc = collect_sorted(
        remove_repeated_units(documents_from_texts(spark, texts), min_chars=25)
    )
    assert second_doc.text == "own\nmore\n"
    assert [tuple(unit) for unit in second_doc.removed] == [
        (4, 10, 0, 0),
        (10, 37, 0, 5),
        (42, 45, 0, 26),
    ]


def test_min_chars_applies_only_to_partial_lines(spark):
    short_text = "Sign up. Log in.\nHome"
    texts = [
        short_text,
        short_text,
        "own\nSign up. Log in.\n  more",
        "Do it now. Sign up. Thanks",
        "Log in. Sign up.",
    ]
    result = collect_sorted(
        remove_repeated_units(documents_from_texts(spark, texts), "sentence")
    )
    assert [row.text for row in result] == [short_text, "", "own\n  more", *texts[3:]]
    assert [row.n_removed_chars for row in result] == [0, 21, 17, 0, 0]
    assert [list(map(tuple, row.removed)) for row in result[1:3]] == [
        [(0, 17, 0, 0), (17, 21, 0, 17)],
        [(4, 21, 0, 0)],
    ]


def test_normalized_lines_match_despite_different_sentence_boundaries(spark):
    texts = ["Wait... Go on", "Wait\N{HORIZONTAL ELLIPSIS} Go on"]
    assert [
        row.text
        for row in collect_sorted(
            remove_repeated_units(documents_from_texts(spark, texts), "sentence")
        )
    ] == [texts[0], ""]


def test_paragraph_dedup_ignores_line_wrapping_and_keeps_top_ranked_copy(spark):
    docs_df = documents_from_texts(
        spark, ["a b\nc d\n\nfirst", "a b c d\n \nsecond\na b", "a\nb c d"]
    )
    rank = F.when(F.col("doc_id") > 0, -F.col("doc_id"))
    result = collect_sorted(
        remove_repeated_units(docs_df, "paragraph", min_chars=0, rank=rank)
    )
    assert [row.text for row in result] == ["first", "second\na b", "a\nb c d"]


def test_sentence_dedup_removes_passage_within_line(spark):
    texts = [
        "Intro. It rose 2.5 points! Nobody knew why. End",
        "He said. It rose 2.5 points! Nobody knew why. Odd.",
    ]
    first_doc, second_doc = collect_sorted(
        remove_repeated_units(
            documents_from_texts(spark, texts), "sentence", min_chars=30
        )
    )
    assert (first_doc.text, second_doc.text) == (texts[0], "He said. Odd.")
    assert [tuple(unit) for unit in second_doc.removed] == [
        (9, 29, 0, 7),
        (29, 46, 0, 27),
    ]


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="unit"):
        remove_repeated_units(documents_from_texts(spark, []), "word")
