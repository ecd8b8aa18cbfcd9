from __future__ import annotations

import random
import re

import pytest

from downdraft.llm.decontamination import MatchThresholds, decontaminate
from downdraft.plans.staging import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents_from_texts, collect_sorted


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def decontaminate_brute_force(text, items, limits):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        ngram_size = limits.leak_length(len(item_words))
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
        ]
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    remaining_words = [
        word for i, word in enumerate(words) if i not in matched_positions
    ]
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        remaining_words,
    )


@pytest.mark.parametrize(
    ("limits", "index_bytes"),
    [
        (MatchThresholds(), 2**20),
        (MatchThresholds(6, 0.5), 2**20),
        (MatchThresholds(7), 300),
    ],
)
def test_matches_brute_force_ngram_search(spark, limits, index_bytes):
    rng = random.Random(6)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["ab", "AB", "É7"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, make_random_text(rng.randint(6, 16))) for item_id in range(12)]
    items += [
        (3, "É7 zz"),
        (20, "ONE"),
        (20, "ONE"),
        (21, None),
        (22, "?!"),
        (None, "and a nul"),
    ]
    texts = [
        *(make_random_text(rng.randint(0, 60)) for _ in range(40)),
        "é7 zz, É7 ZZ",
        *EDGE_CASE_TEXTS,
    ]

    result = collect_sorted(
        decontaminate(
            documents_from_texts(spark, texts),
            make_benchmark_df(spark, items),
            limits,
            index_bytes,
        )
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids, tokenize_words(row.text))
        for row in result
    ]
    assert actual == [decontaminate_brute_force(text, items, limits) for text in texts]
    assert 10 < sum(row.n_hit > 0 for row in result) < len(texts)


def test_reports_character_spans_and_longest_match(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts = [
        f"Café: {item.upper()}. Fin",
        "one two three four five six seven eight nine",
        None,
    ]
    contaminated_row, short_row, null_row = collect_sorted(
        decontaminate(
            documents_from_texts(spark, texts),
            make_benchmark_df(spark, [(10, item), (9, item)]),
        )
    )
    assert (
        contaminated_row.text,
        contaminated_row.longest_match,
        contaminated_row.item_ids,
    ) == ("Café: . Fin", 12, ["10", "9"])
    assert [tuple(span) for span in contaminated_row.spans] == [(6, 6 + len(item))]
    assert (short_row.text, short_row.n_hit, short_row.spans) == (texts[1], 0, [])
    assert (null_row.text, null_row.n_words) == (None, 0)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = (
        documents_from_texts(spark, ["alpha beta", "gamma delta"])
        .orderBy("doc_id")
        .coalesce(1)
    )
    assert [
        row.n_hit
        for row in decontaminate(
            docs, make_benchmark_df(spark, [(1, "beta gamma")])
        ).collect()
    ] == [0, 0]


def test_empty_benchmark_leaves_text_unchanged(spark):
    assert [
        row.text
        for row in collect_sorted(
            decontaminate(
                documents_from_texts(spark, EDGE_CASE_TEXTS),
                make_benchmark_df(spark, []),
            )
        )
    ] == EDGE_CASE_TEXTS
