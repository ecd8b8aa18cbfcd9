"""Range-partition records by a sort key into shards of similar size, using only DataFrame functions.

A size-weighted sample determines the boundaries of many narrow key ranges. Each range's exact size is
then computed, and oversized ranges are resampled and split. A shard consists of consecutive whole
ranges, and rows are numbered per range, so no task has to process an entire shard.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from downdraft.llm.corpus import TempColumnScope
from downdraft.llm.expressions import array_bisect_right
from downdraft.plans.staging import stage

RANGE_SKEW_FACTOR = 2
DETERMINISTIC_SAMPLE_ROUNDS = 3

# Range boundaries are serialized as JSON, where timestamps default to millisecond precision.
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RangePartitionOptions:
    """Options that control key range granularity.

    Targets ``ranges_per_shard`` ranges per shard, or more to keep each near ``range_size``, up to
    ``max_ranges`` in total. Only the sample and per-range totals are collected to the driver.
    """

    ranges_per_shard: int = 128
    range_size: int = 256 * 2**20
    max_ranges: int = 2**15
    samples_per_range: int = 12

    def n_ranges(self, n_shards: int, total_size: int) -> int:
        target_count = max(
            n_shards * self.ranges_per_shard, total_size // self.range_size
        )
        return max(n_shards, min(target_count, self.max_ranges))


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` plus one for a separator. Null text counts as empty."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    options: RangePartitionOptions = RangePartitionOptions(),
) -> DataFrame:
    """Add a 0-based ``shard`` ID and a ``slot``, the row's 0-based index in key order within its shard.

    ``key`` is any orderable expression; use a hash for a pseudorandom order. Null keys sort first, and a
    size that is null or below 1 counts as 1. A shard's size deviates from the mean by at most two ranges
    plus the largest row, so small inputs can produce empty shards.

    Rows with the same key stay together unless they exceed the range size limit, in which case they are
    split in input order. Even a table of identical rows is therefore balanced. With unique keys, the
    result is independent of input order and partitioning.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    scope = TempColumnScope(df)
    sort_key = scope.add(
        F.struct(key.alias("key"), F.monotonically_increasing_id().alias("row"))
    )
    weight = scope.add(F.greatest(size.cast("bigint"), F.lit(1)))
    scope.rows = stage(scope.rows)

    boundaries, range_stats = _compute_key_ranges(
        scope.rows.select(sort_key.alias("position"), weight.alias("size")),
        n_shards,
        options,
    )
    range_id = scope.add(array_bisect_right(boundaries, sort_key))
    shard_by_range, slot_offsets = _assign_ranges_to_shards(range_stats, n_shards)
    row_number = F.row_number().over(Window.partitionBy(range_id).orderBy(sort_key))
    return scope.result(
        shard=_lookup_by_range(shard_by_range, "int", range_id),
        slot=_lookup_by_range(slot_offsets, "bigint", range_id) + row_number - 1,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_key_ranges(
    df: DataFrame, n_shards: int, options: RangePartitionOptions
) -> tuple[Column, list[Row]]:
    """Return the sorted range boundaries and the ``number``, ``size`` and ``n_rows`` of each non-empty range."""
    boundaries_type = ArrayType(df.schema["position"].dataType)
    json_boundaries: set[str] = set()
    for sample_round in count():
        boundaries = F.sort_array(
            F.from_json(
                F.lit(f"[{','.join(sorted(json_boundaries))}]"), boundaries_type
            )
        )
        ranged_df = df.withColumn(
            "number", array_bisect_right(boundaries, F.col("position"))
        )
        agg_exprs = (
            F.sum("size").alias("size"),
            F.max("size").alias("largest"),
            F.count("*").alias("n_rows"),
        )
        range_stats = sorted(ranged_df.groupBy("number").agg(*agg_exprs).collect())
        total_size = sum(stats.size for stats in range_stats)
        target_size = total_size / options.n_ranges(n_shards, total_size)
        size_limit = target_size * (RANGE_SKEW_FACTOR if sample_round else 1)
        oversized_ranges = {
            stats.number: True
            for stats in range_stats
            if stats.size - stats.largest > size_limit
        }
        if not oversized_ranges:
            return boundaries, range_stats
        oversized_df = ranged_df.filter(
            _lookup_by_range(oversized_ranges, "boolean", F.col("number"))
        )
        json_boundaries.update(
            _select_range_boundaries(
                _weighted_sample(
                    oversized_df, target_size / options.samples_per_range, sample_round
                ),
                target_size,
            )
        )


def _weighted_sample(
    df: DataFrame, size_per_sample: float, sample_round: int
) -> list[Row]:
    """Sample about one row per ``size_per_sample``, in key order, with the size each represents as its ``weight``.

    Early rounds sample by key only. Later rounds include the row ID to distinguish rows with equal keys.
    """
    sort_key = F.col("position")
    if sample_round < DETERMINISTIC_SAMPLE_ROUNDS:
        sort_key = sort_key.withField("row", F.lit(-1).cast("bigint"))
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(sample_round), sort_key), 11) / 2.0**53
    )
    grouped_sample = df.filter(uniform_hash * size_per_sample < F.col("size")).groupBy(
        "number", sort_key.alias("position")
    )
    weighted_df = grouped_sample.agg(
        F.sum(F.greatest("size", F.lit(size_per_sample))).alias("weight")
    ).orderBy("position")
    return weighted_df.select(
        "number", F.to_json("position", _MICROSECOND_FORMAT_OPTIONS), "weight"
    ).collect()


def _select_range_boundaries(
    sample: Iterable[Row], target_size: float
) -> Iterator[str]:
    """Yield the sampled sort keys at which a range would exceed ``target_size``."""
    running_sizes = Counter()
    for range_id, sort_key, weight in sample:
        if running_sizes[range_id] + weight > target_size:
            yield sort_key
            running_sizes[range_id] = 0
        running_sizes[range_id] += weight


def _assign_ranges_to_shards(
    range_stats: list[Row], n_shards: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Assign each range to the shard containing its midpoint, and compute the slot of its first row."""
    total_size = sum(stats.size for stats in range_stats)
    cumulative_size = 0
    shard_by_range = {}
    slot_offsets = {}
    rows_per_shard = Counter()
    for stats in range_stats:
        shard = shard_by_range[stats.number] = (
            (2 * cumulative_size + stats.size) * n_shards // (2 * total_size)
        )
        slot_offsets[stats.number] = rows_per_shard[shard]
        rows_per_shard[shard] += stats.n_rows
        cumulative_size += stats.size
    return shard_by_range, slot_offsets


def _lookup_by_range(
    value_by_range: dict[int, object], element_type: str, range_id: Column
) -> Column:
    """Look up a range's value in an array literal, which avoids a join and is built in a single call."""
    values = [
        value_by_range.get(index) for index in range(max(value_by_range, default=0) + 1)
    ]
    return F.get(
        F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>"), range_id
    )
