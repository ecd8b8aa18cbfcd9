"""Comparison of composite keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column


def lexicographic_le(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return whether ``left`` sorts at or before ``right``. Unlike a struct comparison, allows predicate pushdown."""
    (first, *rest), (bound, *bounds) = left, right
    return (
        (first < bound) | ((first == bound) & lexicographic_le(rest, bounds))
        if rest
        else first <= bound
    )
