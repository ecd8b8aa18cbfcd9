"""Deduplicate lines, paragraphs or sentences across documents and record each duplicate's first occurrence."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.llm.batches import apply_in_batches, remove_spans
from downdraft.llm.corpus import TempColumnScope, document_key
from downdraft.llm.disk_use import stage_with_cleanup
from downdraft.llm.hot_keys import with_group_summary
from downdraft.plans.staging import stage

# Delimiter pattern for each unit type. A unit includes its trailing blank lines.
UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n\s*\n"),
    "line": re.compile(r"\n(?:\s*\n)?"),
    "sentence": re.compile(r"[.!?\N{IDEOGRAPHIC FULL STOP}\n](?!(?<=[.!?])\S)\s*"),
}

_UNITS_SCHEMA = (
    "units array<struct<start: int, end: int, whole: boolean, digest: binary>>"
)
_EDIT_SCHEMA = """text string, n_removed_chars bigint,
    removed array<struct<start: int, end: int, first_doc_id: bigint, first_start: int>>"""


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 100,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate lines or paragraphs of any length, keeping the first occurrence of each.

    With ``unit="sentence"``, both whole lines and their sentences are compared. This suits texts with
    one paragraph per line, where it detects passages copied into the middle of a paragraph. A duplicate
    sentence is removed only if it spans at least ``min_chars`` characters together with adjacent
    duplicates, which preserves abbreviations and common phrases in otherwise unique lines. Pass 0 to
    remove those too.

    Units are compared by a 128-bit digest after applying ``normalise``. The first occurrence is chosen
    by ascending ``rank`` if provided (nulls last), then by document and offset.

    Replaces ``text`` and adds ``n_removed_chars`` and ``removed``. The latter lists each removed unit's
    0-based, half-open character range in the original text, and the document and offset of its
    first occurrence. Null, empty and blank texts have no units and are returned unchanged.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {sorted(UNIT_DELIMITERS)}")
    duplicates_by_doc = stage_with_cleanup(
        docs.sparkSession, partial(_find_duplicate_units, docs, unit, rank)
    )
    scope = TempColumnScope(docs)
    duplicate_units = scope.look_up(
        duplicates_by_doc, doc=scope.add(document_key())
    ).units
    edit = scope.add(
        apply_in_batches(
            partial(_remove_duplicate_passages, min_chars=min_chars),
            _EDIT_SCHEMA,
            "text",
            duplicate_units,
        )
    )
    return scope.result(
        text=edit.text, n_removed_chars=edit.n_removed_chars, removed=edit.removed
    )


def normalise(unit: str) -> str:
    """Normalise Unicode (NFKC), case and whitespace, which often change when text is copied between sites."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _find_duplicate_units(docs: DataFrame, unit: str, rank: Column | None) -> DataFrame:
    """Return each document's sorted duplicate ``units``, excluding the first occurrence of each digest."""
    rank_cols = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    hashed = apply_in_batches(partial(_hash_units, unit=unit), _UNITS_SCHEMA, "text")
    ranked = docs.select(
        F.struct(*rank_cols, document_key().alias("doc")).alias("owner"),
        hashed.units.alias("units"),
    )
    units = stage(ranked.select("owner", F.inline_outer("units"))).filter(
        F.col("digest").isNotNull()
    )

    position = F.struct("owner", "start")
    aggregates = F.min(position).alias("first"), F.count("*").alias("n_occurrences")
    is_repeated = F.col("n_occurrences") > 1
    repeated = with_group_summary(
        units,
        "digest",
        *aggregates,
        spread_by=position,
        having=is_repeated,
        staged=True,
    )
    origin_cols = F.col("first.owner.doc.doc_id").alias("first_doc_id"), F.col(
        "first.start"
    ).alias("first_start")
    duplicates_by_doc = repeated.filter(position != F.col("first")).groupBy("owner.doc")
    return duplicates_by_doc.agg(
        F.sort_array(
            F.collect_set(F.struct("start", "end", "whole", *origin_cols))
        ).alias("units")
    )


def _split_spans(
    text: str, unit: str, start: int, end: int
) -> Iterator[tuple[int, int]]:
    return pairwise(
        [
            start,
            *(
                match.end()
                for match in UNIT_DELIMITERS[unit].finditer(text, start, end)
            ),
            end,
        ]
    )


def _unit_ranges(text: str, unit: str) -> Iterator[tuple[int, int, bool]]:
    """Yield each unit's start and end offsets, and whether it is a whole line or paragraph."""
    for span in _split_spans(
        text, "line" if unit == "sentence" else unit, 0, len(text)
    ):
        yield *span, True
        if unit == "sentence":
            yield from (
                (*subspan, False)
                for subspan in _split_spans(text, unit, *span)
                if subspan != span
            )


def _hash_units(texts: pa.Array, unit: str) -> dict[str, list]:
    def iter_hashed_units(text: str) -> Iterator[tuple[int, int, bool, bytes]]:
        for start, end, is_whole in _unit_ranges(text, unit):
            if normalised := normalise(text[start:end]):
                yield start, end, is_whole, hashlib.blake2b(
                    normalised.encode(), digest_size=16
                ).digest()

    return {
        "units": [list(iter_hashed_units(text or "")) for text in texts.to_pylist()]
    }


def _drop_nested_units(units: list[dict]) -> Iterator[dict]:
    """Yield units in offset order, skipping sentences whose enclosing line is also in the list."""
    last_end = 0
    for unit in sorted(units, key=lambda unit: (unit["start"], -unit["end"])):
        if unit["start"] >= last_end:
            last_end = unit["end"]
            yield unit


def _select_units_to_remove(later_units: list[dict], min_chars: int) -> Iterator[dict]:
    units = list(_drop_nested_units(later_units))
    run_starts = [
        i
        for i in range(len(units))
        if i == 0 or units[i]["start"] != units[i - 1]["end"]
    ]
    for start, stop in pairwise([*run_starts, len(units)]):
        meets_min_chars = units[stop - 1]["end"] - units[start]["start"] >= min_chars
        yield from (
            unit for unit in units[start:stop] if meets_min_chars or unit["whole"]
        )


def _remove_duplicate_passages(
    texts: pa.Array, later_units: pa.Array, min_chars: int
) -> dict[str, list]:
    removed = [
        list(_select_units_to_remove(units or [], min_chars))
        for units in later_units.to_pylist()
    ]
    deduplicated_texts = [
        (
            remove_spans(
                text, [unit["start"] for unit in units], [unit["end"] for unit in units]
            )
            if units
            else text
        )
        for text, units in zip(texts.to_pylist(), removed, strict=True)
    ]
    n_removed_chars = [
        sum(unit["end"] - unit["start"] for unit in units) for units in removed
    ]
    return {
        "text": deduplicated_texts,
        "n_removed_chars": n_removed_chars,
        "removed": removed,
    }
