"""Range-partition large ordered groups, such as a heavily traded symbol's bars, across tasks.

Boundaries are chosen from a hash sample of the sort keys. The sample affects only partitioning:
every row belongs to exactly one range, and results are the same for any choice of boundaries. The
number of ranges follows cluster parallelism, unless ranges would be too large for one task to sort.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from downdraft.functions.keys import lexicographic_le

RANGE_ID = "_range"
OWNED = "_owned"

RANGE_ROWS_SETTING = "spark.downdraft.rangeRows"
MIN_RANGE_ROWS = 2_000
PREFERRED_RANGE_ROWS = 50_000
MAX_RANGE_ROWS = 64_000
MIN_RANGES = 8
RANGES_PER_PARTITION = 16
MAX_RANGES = 32_768

PARTITION_ROWS_SETTING = "spark.downdraft.partitionRows"
DEFAULT_PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class Ordering:
    """Rows with the same ``group`` value form one sequence, sorted ascending by ``order``.

    Without a group, the whole table is one sequence.
    """

    group: str | None
    order: tuple[str, ...]

    @property
    def groups(self) -> tuple[str, ...]:
        return (self.group,) if self.group else ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.groups, *self.order)


class GroupSizes(NamedTuple):
    total: int
    longest: int

    @classmethod
    def measure(cls, df: DataFrame, groups: Sequence[str]) -> GroupSizes:
        total, longest = (
            df.groupBy(*groups).count().agg(F.sum("count"), F.max("count")).first()
        )
        return cls(total or 0, longest or 0)


def get_target_range_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target row count per range: a fraction of the table or of a large shuffle partition.

    Several ranges may hash to one task, so ranges stay much smaller than a task's input where ``MAX_RANGES`` allows.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_range = min(
        total_rows // (RANGES_PER_PARTITION * partitions), MAX_RANGE_ROWS
    )
    default_rows = max(
        MIN_RANGE_ROWS,
        min(PREFERRED_RANGE_ROWS, total_rows // MIN_RANGES),
        rows_per_range,
    )
    return max(
        int(spark.conf.get(RANGE_ROWS_SETTING, str(default_rows))),
        total_rows // MAX_RANGES + 1,
    )


def repartition_by_size(df: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys``, using enough partitions to keep each task's sort small.

    Return ``df`` unchanged if the session's default shuffle already provides enough partitions.
    """
    spark = df.sparkSession
    required = -(
        -n_rows
        // int(spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)))
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.repartition(parallelism * -(-required // parallelism), *keys)
        if keys and required > parallelism
        else df
    )


class SortKey:
    """A composite sort key as a comparable struct. Times are epoch microseconds to avoid time zone conversion."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        types = {name: df.schema[name].dataType for name in columns}
        time_cols = {
            name
            for name, dtype in types.items()
            if isinstance(dtype, TimestampType | TimestampNTZType | DateType)
        }
        fields = [
            (
                f"unix_micros(timestamp(`{name}`)) AS `{name}`"
                if name in time_cols
                else f"`{name}`"
            )
            for name in columns
        ]
        self.names = list(columns)
        self.column = F.expr(f"struct({', '.join(fields)})")
        self._times = time_cols
        self._type = StructType(
            [
                StructField(name, LongType() if name in time_cols else types[name])
                for name in columns
            ]
        )

    def at_most(self, key: Sequence) -> Column:
        return lexicographic_le(
            [F.col(name) for name in self.names], self._constants(key)
        )

    def at_least(self, key: Sequence) -> Column:
        return lexicographic_le(
            self._constants(key), [F.col(name) for name in self.names]
        )

    def count_passed(
        self, df: DataFrame, boundaries: Sequence[Sequence], output_col: str
    ) -> DataFrame:
        """Add a column counting the sorted ``boundaries`` at or before each row's key, using binary search."""
        df = df.withColumns({"_key": self.column, output_col: F.lit(0)})
        for depth in reversed(range(len(boundaries).bit_length())):
            midpoints = self._constant_array(
                boundaries[2**depth - 1 :: 2 ** (depth + 1)]
            )
            next_bit = F.when(
                F.get(midpoints, output_col) <= F.col("_key"), 1
            ).otherwise(0)
            df = df.withColumn(output_col, F.col(output_col) * 2 + next_bit)
        return df.drop("_key")

    def _constants(self, key: Sequence) -> list[Column]:
        values = zip(self.names, map(F.lit, key), strict=True)
        return [
            F.timestamp_micros(value) if name in self._times else value
            for name, value in values
        ]

    def _constant_array(self, keys: Sequence[Sequence]) -> Column:
        """Build an array literal from one JSON string, so any number of keys is sent in a single JVM call."""
        keys_json = json.dumps(
            [dict(zip(self.names, key, strict=True)) for key in keys]
        )
        return F.from_json(F.lit(keys_json), ArrayType(self._type))


class RangeBoundary(NamedTuple):
    """A range's ``start`` key. Rows from ``lead_in`` to ``run_out`` overlap with the previous range."""

    lead_in: tuple
    start: tuple
    run_out: tuple


@dataclass(frozen=True)
class KeyRanges:
    """Range boundaries for a table's large groups. Small groups are not split."""

    ordering: Ordering
    key: SortKey
    cuts: list[RangeBoundary]

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        ordering: Ordering,
        sizes: GroupSizes,
        rows: int,
        before: int = 0,
        after: int = 0,
    ) -> KeyRanges:
        """Choose a boundary about every ``rows`` rows, with at least ``before`` and ``after`` rows of overlap.

        Any k consecutive sampled keys span at least k table rows, which guarantees enough overlap
        without counting rows.
        """
        key = SortKey(df, ordering.columns)
        overlap = before + after
        keys_per_range = max(2 * overlap + 2, min(rows, max(32, 8 * overlap)))
        stride = max(max(rows, sizes.total // MAX_RANGES) // keys_per_range, 1)
        min_tail_keys = keys_per_range // 2
        if sizes.longest <= (keys_per_range + min_tail_keys) * stride:
            return cls(ordering, key, [])

        # The sample has about keys_per_range keys per range, for at most MAX_RANGES ranges, and streams through a sort.
        is_sampled = (
            F.shiftrightunsigned(F.xxhash64(*ordering.columns), 2) < 2**62 // stride
        )
        window = Window.partitionBy(*ordering.groups or [F.lit(0)]).orderBy(
            *ordering.order
        )
        order_key = SortKey(df, ordering.order).column
        sample = df.filter(is_sampled).dropna(subset=list(ordering.columns))
        numbered = sample.select(
            *ordering.groups,
            F.array(
                F.lag(order_key, before).over(window),
                order_key,
                F.lead(order_key, after).over(window),
            ),
            (F.row_number().over(window) - 1).alias("_earlier"),
            F.lead(F.lit(True), min_tail_keys).over(window).alias("_has_tail"),
        )
        is_boundary = f"_earlier > 0 AND _earlier % {keys_per_range} = 0 AND _has_tail"
        boundaries = (
            numbered.filter(is_boundary).drop("_earlier", "_has_tail").collect()
        )
        return cls(
            ordering,
            key,
            sorted(
                RangeBoundary(*((*group, *k) for k in keys))
                for *group, keys in boundaries
            ),
        )

    def in_cut_group(self) -> Column:
        """Return a predicate for rows in groups that were split. It can be pushed down to the scan."""
        if self.ordering.group is None:
            return F.lit(True)
        return F.col(self.ordering.group).isin(
            sorted({boundary.start[0] for boundary in self.cuts})
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's range ID. IDs increase in sort order within a group."""
        return self.key.count_passed(
            df, [boundary.start for boundary in self.cuts], RANGE_ID
        )

    def assign_with_overlap(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but replicate rows near a boundary into the adjacent range with ``OWNED`` set to false."""
        if not self.cuts:
            return df.withColumns({RANGE_ID: F.lit(0), OWNED: F.lit(True)})
        return (
            self.key.count_passed(
                df, [key for boundary in self.cuts for key in boundary], "_marks"
            )
            .withColumn(
                RANGE_ID,
                F.expr("explode(sequence(int(_marks div 3), int((_marks + 2) div 3)))"),
            )
            .withColumn(OWNED, F.expr(f"{RANGE_ID} = (_marks + 1) div 3"))
            .drop("_marks")
        )
