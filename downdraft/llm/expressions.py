"""Column expressions that supplement Spark's built-in array and string functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside an array function."""
    return F.get(F.transform(F.array(value), func), 0)


def array_bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array by binary search. Return 0 for a null array."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_array, next_count - 1) <= value, next_count
        ).otherwise(count)

    max_exponent = F.length(F.bin(F.coalesce(F.array_size(sorted_array), F.lit(0)))) - 1
    return F.aggregate(F.sequence(max_exponent, F.lit(0), F.lit(-1)), F.lit(0), advance)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
