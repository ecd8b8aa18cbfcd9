"""Exact substring deduplication across a corpus by merging Burrows-Wheeler transforms (BWTs).

A merge takes one pass over its input per byte of the minimum match length, which is too expensive to
run over a whole corpus with shuffles. Instead, windows of that length are partitioned by anchor (see
``minimizers``) and each bucket is merged within one task. Equal windows share an anchor, so no
duplicates are missed:

1. Filter out fragments whose anchor occurs only once, since they cannot contain duplicates.
2. Aggregate identical fragments map-side, keeping the earliest and marking the rest as duplicates.
3. Within each anchor bucket, build a BWT per shard of fragments and merge them. Row intervals with a
   long enough common prefix identify the duplicate windows.
4. For hot anchors, which have too many distinct fragments for one bucket, first merge in chunks within
   the existing partitions. Split the remaining windows using longer n-grams and repeat from step 2.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.llm.batches import (
    TextBatch,
    slice_by_size,
    apply_in_batches,
    sizes_to_offsets,
    expand_ranges,
    merge_spans,
    remove_spans,
)
from downdraft.llm.bwt import BurrowsWheelerTransform, find_duplicate_positions, merge
from downdraft.llm.corpus import DOCUMENT_KEY_TYPE, TempColumnScope, document_key
from downdraft.llm.disk_use import stage_with_cleanup
from downdraft.llm.expressions import evaluate_once
from downdraft.llm.hot_keys import get_shuffle_partitions, with_group_summary
from downdraft.llm.minimizers import FRAGMENT_TYPE, compute_fragments
from downdraft.plans.staging import stage

MAX_MIN_BYTES = 2**16

_WINDOW_COLUMNS = ("doc", "start", "n_windows")
_WINDOWS_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, start int, n_windows int"


@dataclass(frozen=True)
class MergeSizes:
    """Target fragment bytes per shard and per bucket, and the maximum per anchor. These do not affect results."""

    shard_bytes: int = 2**14
    bucket_bytes: int = 3 * 2**14
    anchor_bytes: int = 2**17


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, sizes: MergeSizes = MergeSizes()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of length ``min_bytes`` that has an earlier occurrence.

    An earlier occurrence starts in a preceding document or at a lower offset in the same one. Matches
    never cross documents, may overlap, and are computed on the original input. Hashes are used only for
    partitioning, so the result is exact.

    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed runs as 0-based, half-open byte
    ranges) and ``kept_bytes``. Replaces ``text`` with the decoded ``kept_bytes``, dropping partial characters.
    A null text counts as empty and stays null. Texts shorter than ``min_bytes`` are never changed.
    """
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_MIN_BYTES}")
    spans_df = stage_with_cleanup(
        docs.sparkSession, partial(_find_duplicate_spans, docs, min_bytes, sizes)
    )
    scope = TempColumnScope(docs)
    spans = scope.look_up(spans_df, doc=scope.add(document_key())).spans
    schema = "kept binary, text string, spans array<struct<start: int, end: int>>"
    deduped = scope.add(
        apply_in_batches(
            _remove_duplicate_spans,
            schema,
            F.when(spans.isNotNull(), _text_bytes()),
            spans,
        )
    )
    kept_bytes = F.coalesce(deduped.kept, _text_bytes())
    return scope.result(
        text=F.coalesce(deduped.text, "text"),
        n_bytes=F.length(_text_bytes()).cast("bigint"),
        n_removed=(F.length(_text_bytes()) - F.length(kept_bytes)).cast("bigint"),
        spans=deduped.spans,
        kept_bytes=kept_bytes,
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _find_duplicate_spans(docs: DataFrame, window: int, sizes: MergeSizes) -> DataFrame:
    duplicates_df = reduce(
        DataFrame.union, _find_duplicate_windows(docs, window, sizes)
    )
    span = F.struct(
        "start", (F.col("start") + F.col("n_windows") + (window - 1)).alias("end")
    )
    return duplicates_df.groupBy("doc").agg(F.collect_list(span).alias("spans"))


def _find_duplicate_windows(
    docs: DataFrame, window: int, sizes: MergeSizes
) -> Iterator[DataFrame]:
    """Yield DataFrames with one row per run of consecutive duplicate windows.

    The final n-gram size equals the window size, so each anchor's fragments then hold one distinct window.
    """
    gram_sizes = sorted({max(1, window * 8 // 25), max(1, window * 4 // 5), window})
    fragments = stage_with_cleanup(
        docs.sparkSession,
        partial(_find_candidate_fragments, docs, window, gram_sizes[0]),
    )
    for next_gram_size in [*gram_sizes[1:], None]:
        dedup_aggs = F.min(F.struct(*_WINDOW_COLUMNS)).alias("first"), F.max(
            "n_grams"
        ).alias("n_grams")
        distinct_df = stage(
            fragments.groupBy("anchor", "bytes")
            .agg(*dedup_aggs)
            .select("*", "first.*")
            .drop("first")
        )
        yield fragments.join(distinct_df, ["doc", "start"], "left_anti").select(
            *_WINDOW_COLUMNS
        )

        anchor_aggs = F.sum("n_grams").alias("n_places"), F.sum(
            F.col("n_windows") + window
        ).alias("load")
        candidates_df = with_group_summary(
            distinct_df,
            "anchor",
            *anchor_aggs,
            spread_by="doc",
            having=F.col("n_places") > 1,
        )
        is_hot_anchor = (F.col("load") > sizes.anchor_bytes) & F.lit(
            next_gram_size is not None
        )
        candidates_df = stage(
            candidates_df.select(
                "anchor", *_WINDOW_COLUMNS, "bytes", is_hot_anchor.alias("crowded")
            )
        )
        bytes_by_hot_flag = dict(
            candidates_df.groupBy("crowded")
            .agg(F.sum(F.col("n_windows") + window))
            .collect()
        )
        if False in bytes_by_hot_flag:
            yield _merge_buckets(
                candidates_df.filter("not crowded"),
                bytes_by_hot_flag[False],
                window,
                sizes,
            )
        if True not in bytes_by_hot_flag:
            return
        runs_df = stage(
            _merge_in_chunks(
                candidates_df.filter("crowded"), window, next_gram_size, sizes
            )
        )
        yield runs_df.filter(F.col("bytes").isNull()).select(*_WINDOW_COLUMNS)
        fragments = _extract_fragment_bytes(
            runs_df.withColumnRenamed("start", "base"), window
        )


def _find_candidate_fragments(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the fragments whose anchor occurs more than once.

    Both join sides are staged so that partitions skewed by a hot anchor can be split.
    """

    def split_into_fragments(batch: pa.Array) -> dict[str, pa.Array]:
        return {"fragments": compute_fragments(TextBatch.of(batch), window, gram)}

    texts = docs.select(document_key().alias("doc"), _text_bytes().alias("bytes"))
    split_result = apply_in_batches(
        split_into_fragments, f"fragments array<{FRAGMENT_TYPE}>", "bytes"
    )
    doc_fragments_df = stage(
        texts.select("doc", split_result.fragments.alias("fragments"))
    )
    fragments = doc_fragments_df.select("doc", F.inline("fragments"))
    repeated_anchors_df = stage(
        fragments.groupBy("anchor")
        .agg(F.sum("n_grams").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    candidates_by_doc = fragments.join(
        repeated_anchors_df, "anchor", "left_semi"
    ).groupBy("doc")
    candidates_df = stage(
        candidates_by_doc.agg(
            F.collect_set(F.struct("anchor", "start", "n_windows", "n_grams")).alias(
                "fragments"
            )
        )
    )
    return _extract_fragment_bytes(
        texts.join(candidates_df, "doc").withColumn("base", F.lit(0)), window
    )


def _extract_fragment_bytes(texts: DataFrame, window: int) -> DataFrame:
    """Explode ``fragments`` into one row each, with its bytes. ``base`` is each text's offset in its document."""

    def extract_fragment(text: Column, fragment: Column) -> Column:
        content = F.substr(text, fragment.start + 1, fragment.n_windows + (window - 1))
        return fragment.withField("bytes", content).withField(
            "start", F.col("base") + fragment.start
        )

    fragments = evaluate_once(
        F.col("bytes"),
        lambda text: F.transform(
            "fragments", lambda fragment: extract_fragment(text, fragment)
        ),
    )
    return texts.select("doc", F.inline(fragments))


def _merge_buckets(
    fragments: DataFrame, n_bytes: int, window: int, sizes: MergeSizes
) -> DataFrame:
    n_buckets = max(
        n_bytes // sizes.bucket_bytes,
        4 * get_shuffle_partitions(fragments.sparkSession),
    )
    bucketed_df = fragments.select(
        F.pmod(F.xxhash64("anchor"), F.lit(n_buckets)).alias("bucket"),
        "doc",
        "start",
        "bytes",
    )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        return _MergedFragments(bucket, window, sizes.shard_bytes).later_runs()

    return bucketed_df.groupBy("bucket").applyInArrow(merge_bucket, _WINDOWS_SCHEMA)


def _merge_in_chunks(
    fragments: DataFrame, window: int, gram: int, sizes: MergeSizes
) -> DataFrame:
    """Merge fragments in chunks within each partition and return runs of windows.

    Runs that are first occurrences in their chunk include ``bytes`` and new ``fragments`` computed
    with n-gram size ``gram``. Both columns are null for duplicate runs.
    """

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["bytes"]).to_numpy(), sizes.bucket_bytes
            ):
                merged = _MergedFragments(
                    pa.table(batch[row_slice]), window, sizes.shard_bytes
                )
                first_runs = merged.first_runs()
                new_fragments = compute_fragments(
                    TextBatch.of(first_runs["bytes"].combine_chunks()), window, gram
                )
                runs = [
                    first_runs.append_column("fragments", new_fragments),
                    merged.later_runs(),
                ]
                yield from pa.concat_tables(
                    runs, promote_options="default"
                ).combine_chunks().to_batches()

    schema = f"{_WINDOWS_SCHEMA}, bytes binary, fragments array<{FRAGMENT_TYPE}>"
    return fragments.select("doc", "start", "bytes").mapInArrow(merge_chunks, schema)


class _MergedFragments:
    """Sorts a set of fragments in document order and finds the duplicate windows within that set."""

    def __init__(self, fragments: pa.Table, window: int, shard_bytes: int):
        sort_keys = fragments.select(["doc", "start"]).flatten()
        self._fragments = fragments.take(
            pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.column_names]
            )
        )
        contents = self._fragments["bytes"].combine_chunks()
        self._window = window
        self._lengths = pc.binary_length(contents).to_numpy()
        self._first_places = sizes_to_offsets(self._lengths + 1)[:-1]
        shards = [
            BurrowsWheelerTransform.of(TextBatch.of(contents[row_slice]))
            for row_slice in slice_by_size(self._lengths, shard_bytes)
        ]
        self._later = find_duplicate_positions(
            *merge(shards, window, stride=math.isqrt(window)), window
        )

    def later_runs(self) -> pa.Table:
        return self._in_documents(*self._runs(self._later))

    def first_runs(self) -> pa.Table:
        """Return the runs of first-occurrence windows, with their ``bytes``."""
        runs = self._runs(
            np.setdiff1d(
                expand_ranges(self._first_places, self._lengths - self._window + 1),
                self._later,
            )
        )
        contents = self._fragments["bytes"].to_pylist()
        run_bytes = [
            contents[row][start : start + count + self._window - 1]
            for row, start, count in zip(*runs, strict=True)
        ]
        return self._in_documents(*runs).append_column(
            "bytes", pa.array(run_bytes, pa.binary())
        )

    def _runs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fragment index, offset within the fragment and length of each run of consecutive positions."""
        starts, ends = merge_spans(positions, positions + 1)
        fragment_indices = np.searchsorted(self._first_places, starts, side="right") - 1
        return (
            fragment_indices,
            starts - self._first_places[fragment_indices],
            ends - starts,
        )

    def _in_documents(
        self, fragment_indices: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        starts = self._fragments["start"].to_numpy()[fragment_indices] + starts
        return pa.table(
            [
                self._fragments["doc"].take(fragment_indices),
                starts.astype(np.int32),
                counts.astype(np.int32),
            ],
            _WINDOW_COLUMNS,
        )


def _remove_duplicate_spans(texts: pa.Array, spans: pa.ListArray) -> dict[str, list]:
    result = {
        "kept": [None] * len(texts),
        "text": [None] * len(texts),
        "spans": [[] for _ in texts],
    }
    for row in np.flatnonzero(spans.is_valid()):
        starts, ends = merge_spans(
            *(field.to_numpy() for field in spans[row].values.flatten())
        )
        kept_bytes = result["kept"][row] = remove_spans(
            texts[row].as_py(), starts, ends
        )
        result["text"][row] = kept_bytes.decode(errors="ignore")
        result["spans"][row] = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return result
