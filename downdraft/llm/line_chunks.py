"""Deduplicate multi-line chunks across a corpus, using DataFrame functions only.

Texts are split by content-defined chunking: boundaries fall at local minima of a rolling hash over
the line hashes. A boundary depends only on nearby lines, so a passage is split the same way wherever
it occurs. Blank lines do not affect boundaries: they are attached to the preceding line, or to the
following line at the start of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.llm.corpus import TempColumnScope, document_key
from downdraft.llm.expressions import array_bisect_right, evaluate_once


@dataclass(frozen=True)
class ChunkingOptions:
    """Rolling hash ``window`` and minimum chunk size, in lines. Chunks average ``2 * min_lines - 1`` lines."""

    window: int = 2
    min_lines: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.window < 64 or self.min_lines < 2:
            raise ValueError(
                "window must be from 1 to 63 lines, and min_lines at least 2"
            )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingOptions = ChunkingOptions(),
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Keep the first occurrence of every multi-line chunk, ordered by document and then by line.

    Replaces ``text`` and adds ``n_chunks``, ``n_removed_chunks`` and ``n_removed_lines``. If a text has at
    least ``min_lines`` non-blank lines, all of its chunks are compared, ignoring their leading and trailing
    blank lines. Other texts, such as null, empty and single-line ones, are returned unchanged; null has
    no chunks. A text becomes empty if all of its chunks are removed.

    Fingerprints are only used to identify unique chunks. The rest are grouped by their bytes, so a hash
    collision never causes a removal. Both steps aggregate map-side and join each group's retained chunk
    back to its document. Chunks are never used as a join key, so frequent ones cause no join skew.
    """
    scope = TempColumnScope(docs)
    doc_key = scope.add(document_key())
    chunks = chunk_text(F.col("text"), chunking)

    by_fingerprint = _explode_chunks(docs, chunks).groupBy(
        fingerprint(F.col("passage"))
    )
    position_bounds = by_fingerprint.agg(
        F.min("place").alias("place"), F.max("place").alias("last")
    )
    unique_starts = scope.look_up(
        _collect_starts_by_document(position_bounds.filter("place = last")), doc=doc_key
    ).starts

    candidates = _explode_chunks(
        scope.rows, F.filter(chunks, lambda chunk: ~_has_start_in(chunk, unique_starts))
    )
    first_starts = scope.look_up(
        _collect_starts_by_document(
            candidates.groupBy("passage").agg(F.min("place").alias("place"))
        ),
        doc=doc_key,
    ).starts

    def should_keep(chunk: Column) -> Column:
        return (
            ~chunk.multi_line
            | _has_start_in(chunk, unique_starts)
            | _has_start_in(chunk, first_starts)
        )

    flagged_chunks = scope.add(
        F.transform(chunks, lambda chunk: chunk.withField("stays", should_keep(chunk)))
    )
    removed_chunks = F.filter(flagged_chunks, lambda chunk: ~chunk.stays)
    return scope.result(
        text=F.array_join(
            F.filter(flagged_chunks, lambda chunk: chunk.stays).content, "\n"
        ),
        n_chunks=F.coalesce(F.array_size(flagged_chunks), F.lit(0)),
        n_removed_chunks=F.coalesce(F.array_size(removed_chunks), F.lit(0)),
        n_removed_lines=F.coalesce(
            F.aggregate(removed_chunks.n_lines, F.lit(0), lambda acc, n: acc + n),
            F.lit(0),
        ),
    )


def chunk_text(text: Column, chunking: ChunkingOptions = ChunkingOptions()) -> Column:
    """Split a text into chunks with a 0-based ``start`` line, ``n_lines``, ``content`` and a ``multi_line`` flag.

    A multi-line chunk also has a ``passage``: its content without leading and trailing blank lines.
    """

    def build_chunk(
        lines: Column, non_blank: Column, first: Column, stop: Column
    ) -> Column:
        start = F.when(first == 0, 0).otherwise(F.get(non_blank, first))
        end = F.coalesce(F.get(non_blank, stop), F.array_size(lines))
        is_multi_line = stop - first >= chunking.min_lines
        return F.struct(
            start.alias("start"),
            (end - start).alias("n_lines"),
            _join_lines(lines, start, end).alias("content"),
            is_multi_line.alias("multi_line"),
            F.when(
                is_multi_line,
                _join_lines(
                    lines, F.get(non_blank, first), F.get(non_blank, stop - 1) + 1
                ),
            ).alias("passage"),
        )

    def split_into_chunks(lines: Column, non_blank: Column) -> Column:
        line_hashes = F.transform(non_blank, lambda i: F.xxhash64(F.get(lines, i)))
        window_hashes = evaluate_once(
            line_hashes, lambda hashes: _rolling_hashes(hashes, chunking.window)
        )
        boundaries = evaluate_once(
            window_hashes, lambda hashes: _chunk_boundaries(hashes, chunking.min_lines)
        )
        return evaluate_once(
            boundaries,
            lambda ends: F.transform(
                ends,
                lambda end, i: build_chunk(
                    lines, non_blank, _get_or_zero(ends, i - 1), end
                ),
            ),
        )

    return evaluate_once(
        F.split(text, "\n"),
        lambda lines: evaluate_once(
            _non_blank_indices(lines),
            lambda non_blank: split_into_chunks(lines, non_blank),
        ),
    )


def _non_blank_indices(lines: Column) -> Column:
    """Return the 0-based indices of the non-blank lines."""
    indices = F.sequence(F.lit(0), F.array_size(lines) - 1)
    return F.filter(indices, lambda i: F.ltrim(F.get(lines, i), F.lit(" \t\r")) != "")


def _join_lines(lines: Column, start: Column, end: Column) -> Column:
    selected_lines = F.transform(
        F.sequence(start, end - 1), lambda i: F.get(lines, i)
    )  # F.slice would copy all lines
    return F.array_join(selected_lines, "\n")


def _get_or_zero(values: Column, index: Column) -> Column:
    return F.coalesce(F.get(values, index), F.lit(0))


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` lines ending at each line."""

    def rotate_left(value: Column, bits: int) -> Column:
        return F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, 64 - bits)
        )

    def hash_window(line_hash: Column, index: Column) -> Column:
        lagged_hashes = (
            rotate_left(_get_or_zero(line_hashes, index - lag), lag)
            for lag in range(1, window)
        )
        return reduce(lambda acc, x: acc.bitwiseXOR(x), lagged_hashes, line_hash)

    return F.transform(line_hashes, hash_window)


def _chunk_boundaries(hashes: Column, min_lines: int) -> Column:
    """Return exclusive chunk ends: local minima with at least ``min_lines`` on each side, plus the end of the text."""
    n_lines = F.array_size(hashes)

    def is_boundary(end: Column) -> Column:
        neighbours = [
            F.get(hashes, end - 1 + offset)
            for offset in range(1 - min_lines, min_lines)
            if offset
        ]
        return end.between(min_lines, n_lines - min_lines) & (
            F.get(hashes, end - 1) < F.least(*neighbours)
        )

    return F.filter(
        F.sequence(F.lit(0), n_lines), lambda end: (end == n_lines) | is_boundary(end)
    )


def _explode_chunks(docs: DataFrame, chunks: Column) -> DataFrame:
    """Return one row per multi-line chunk.

    The document key is computed before exploding, so that each row does not carry the full text.
    """
    keyed = docs.select(document_key().alias("doc"), chunks.alias("chunks"))
    exploded = keyed.select("doc", F.inline_outer("chunks")).filter("multi_line")
    return exploded.select(
        F.struct("doc", "start").alias("place"), F.col("passage").cast("binary")
    )


def _collect_starts_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("place.doc").agg(
        F.sort_array(F.collect_list("place.start")).alias("starts")
    )


def _has_start_in(chunk: Column, starts: Column) -> Column:
    return F.get(starts, array_bisect_right(starts, chunk.start) - 1).eqNullSafe(
        chunk.start
    )
