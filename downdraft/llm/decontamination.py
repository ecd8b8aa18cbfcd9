"""Remove benchmark passages from training texts by streaming their words through a suffix automaton."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.llm.automaton import SuffixAutomaton
from downdraft.llm.batches import (
    TextBatch,
    TokenBatch,
    byte_lookup_table,
    apply_in_batches,
    offsets_to_parent_indices,
    run_start_mask,
    merge_spans,
    remove_spans,
)
from downdraft.llm.corpus import TempColumnScope, document_key
from downdraft.plans.staging import stage

LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
WORD_BYTES = byte_lookup_table(
    (string.digits + string.ascii_lowercase).encode() + bytes(range(128, 256))
)

_MATCHES_TYPE = "struct<starts: array<int>, ends: array<int>, item_ids: array<string>, longest: int>"
_REPORT = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<start: int, end: int>>",
}


@dataclass(frozen=True)
class MatchThresholds:
    """A contiguous match with one item is contamination once it reaches ``min_words`` or ``min_coverage`` of its words."""

    min_words: int = 10
    min_coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and min_coverage above 0 and at most 1"
            )

    def leak_length(self, n_item_words: int) -> int:
        return max(
            1,
            min(self.min_words, math.ceil(round(self.min_coverage * n_item_words, 9))),
        )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    index_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove passages that match a ``benchmark`` item (``item_id``, ``text``) and meet the ``limits`` thresholds.

    Words are runs of digits, letters and non-ASCII characters, compared after ASCII lowercasing.
    Replaces ``text`` and adds ``n_words``, ``n_hit`` (words removed), ``longest_match`` (word count of the
    longest match containing contamination), ``item_ids`` (matched items, as sorted distinct strings) and
    ``spans`` (the 0-based, half-open character ranges removed from the original).

    Null texts have no words and stay null. Items without words match nothing, and matches of an item
    with a null id are removed but not listed in ``item_ids``. Each row is processed independently.

    Each automaton shipped to the tasks indexes at most ``index_bytes`` of benchmark text plus one
    item. Up to that size the corpus is read once and not shuffled. A larger benchmark is split
    into shards: each additional shard costs one scan, and only its matches are joined back.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    *other_shards, last_shard = _split_benchmark(items, index_bytes)
    scope = TempColumnScope(docs)
    earlier_matches = F.lit(None).cast(f"array<{_MATCHES_TYPE}>")
    if other_shards:
        matches = reduce(
            DataFrame.union,
            [
                _stage_matches(docs, _BenchmarkIndex(shard, limits))
                for shard in other_shards
            ],
        )
        matches_by_doc = matches.groupBy("doc").agg(
            F.collect_set("matches").alias("matches")
        )
        earlier_matches = scope.look_up(
            matches_by_doc, doc=scope.add(document_key())
        ).matches
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**_REPORT, "cut_text": "string"}.items()
    )
    report = scope.add(
        apply_in_batches(
            partial(_remove_contamination, index=_BenchmarkIndex(last_shard, limits)),
            schema,
            "text",
            earlier_matches,
        )
    )
    return scope.result(
        text=F.coalesce(report.cut_text, "text"),
        **{name: report[name] for name in _REPORT},
    )


def _split_benchmark(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_size = shard_sizes.agg(F.max("load")).first()[0] or 0
        if largest_size <= max_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = math.ceil(n_shards * largest_size / max_bytes)


def _words(texts: TextBatch) -> TokenBatch:
    return TextBatch(LOWER_CASE.take(texts.data), texts.offsets).tokens(WORD_BYTES)


class _BenchmarkIndex:
    """The suffix automaton, vocabulary and item ids of one size-bounded benchmark shard."""

    def __init__(self, items: DataFrame, limits: MatchThresholds):
        table = items.toArrow()
        words = _words(TextBatch.of(table["text"].combine_chunks()))
        token_ids, self._vocabulary = words.numbered()
        item_tokens = [
            token_ids[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._item_ids = table["item_id"].to_pylist()
        self._automaton = SuffixAutomaton(
            item_tokens, [limits.leak_length(len(item)) for item in item_tokens]
        )
        self._shortest_leak = min(
            (limits.leak_length(len(item)) for item in item_tokens if item), default=1
        )

    def search(self, words: TokenBatch) -> list[list[dict]]:
        """Return each text's contamination matches, grouped by run of in-vocabulary words.

        An out-of-vocabulary word resets the automaton to its root, so runs below the minimum match length are skipped.
        """
        token_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        text_indices = offsets_to_parent_indices(words.offsets)
        starts = np.flatnonzero(
            run_start_mask(token_ids < 0) | run_start_mask(text_indices)
        )
        ends = np.append(starts, len(token_ids))[1:]
        is_candidate = (token_ids[starts] >= 0) & (ends - starts >= self._shortest_leak)
        matches = [[] for _ in words.offsets[1:]]
        for start, end in zip(
            starts[is_candidate].tolist(), ends[is_candidate].tolist(), strict=True
        ):
            text_index = text_indices[start]
            matches[text_index] += self._leaks(
                token_ids[start:end].tolist(), start - int(words.offsets[text_index])
            )
        return matches

    def _leaks(self, token_ids: list[int], word_offset: int) -> Iterator[dict]:
        starts, ends, items, longest = [], [], set(), 0
        for end, (state, match_length) in enumerate(
            self._automaton.stream(token_ids), word_offset + 1
        ):
            if match_length >= self._shortest_leak and (
                matched_items := list(
                    self._automaton.items_matched(state, match_length)
                )
            ):
                starts.append(
                    end
                    - max(self._automaton.min_lengths[item] for item in matched_items)
                )
                ends.append(end)
                items.update(matched_items)
                longest = max(longest, match_length)
        if items:
            item_ids = [self._item_ids[item] for item in sorted(items)]
            yield {
                "starts": starts,
                "ends": ends,
                "item_ids": item_ids,
                "longest": longest,
            }


def _stage_matches(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    def search(batch: pa.Array) -> dict[str, list]:
        return {"matches": index.search(_words(TextBatch.of(batch)))}

    matches = docs.select(
        document_key().alias("doc"),
        apply_in_batches(search, f"matches array<{_MATCHES_TYPE}>", "text"),
    )
    return stage(
        matches.toDF("doc", "found").select(
            "doc", F.explode("found.matches").alias("matches")
        )
    )


def _remove_contamination(
    batch: pa.Array, earlier: pa.Array, index: _BenchmarkIndex
) -> dict[str, Sequence]:
    texts = TextBatch.of(batch)
    words = _words(texts)
    empty_report = {
        "n_hit": 0,
        "longest_match": 0,
        "item_ids": [],
        "spans": [],
        "cut_text": None,
    }
    reports = [
        (
            _build_contamination_report(texts, words, row, matches)
            if (matches := shard_matches + (earlier_matches or []))
            else empty_report
        )
        for row, (shard_matches, earlier_matches) in enumerate(
            zip(index.search(words), earlier.to_pylist(), strict=True)
        )
    ]
    return {
        "n_words": np.diff(words.offsets),
        **{name: [report[name] for report in reports] for name in empty_report},
    }


def _build_contamination_report(
    texts: TextBatch, words: TokenBatch, row: int, matches: list[dict]
) -> dict:
    word_starts, word_ends = merge_spans(
        *(
            np.concatenate([match[key] for match in matches])
            for key in ("starts", "ends")
        )
    )
    text = texts.data[texts.offsets[row] : texts.offsets[row + 1]].tobytes()
    byte_starts = words.starts[words.offsets[row] + word_starts] - texts.offsets[row]
    byte_ends = words.ends[words.offsets[row] + word_ends - 1] - texts.offsets[row]
    byte_bounds = [0, *np.column_stack([byte_starts, byte_ends]).ravel()]
    char_bounds = list(
        accumulate(
            len(text[a:b].decode(errors="replace")) for a, b in pairwise(byte_bounds)
        )
    )
    return {
        "n_hit": int((word_ends - word_starts).sum()),
        "longest_match": max(match["longest"] for match in matches),
        "item_ids": sorted(
            {item for match in matches for item in match["item_ids"]} - {None}
        ),
        "spans": list(zip(char_bounds[::2], char_bounds[1::2], strict=True)),
        "cut_text": remove_spans(text, byte_starts, byte_ends).decode(errors="replace"),
    }
