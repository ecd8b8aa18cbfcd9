from __future__ import annotations

import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from downdraft.llm.sharding import (
    RANGE_SKEW_FACTOR,
    RangePartitionOptions,
    assign_shards,
    write_shards,
)
from downdraft.plans.staging import create_small_df
from tests.comparing import physical_plan

# Use a very small sample to guarantee that some of the initial ranges are oversized.
COARSE_SPLITTING = RangePartitionOptions(ranges_per_shard=20, samples_per_range=2)


def shard(records, n_shards=5):
    return assign_shards(
        records, n_shards, F.col("key"), F.col("size"), COARSE_SPLITTING
    )


def validate_and_collect_shards(sharded_df, n_shards=5):
    """Assert that slots are contiguous and shard sizes are balanced, then return rows sorted by shard and slot."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = [
        list(shard_rows) for _, shard_rows in groupby(rows, key=lambda row: row.shard)
    ]
    mean_size = sum(row.size for row in rows) / n_shards
    tolerance = max(
        RANGE_SKEW_FACTOR * mean_size / COARSE_SPLITTING.ranges_per_shard,
        *(row.size for row in rows),
    )
    assert [shard_rows[0].shard for shard_rows in shards] == list(range(n_shards))
    for shard_rows in shards:
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= tolerance
    return rows


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(13)
    rows = [
        (f'é"{i:05}', rng.choice([1, 5, 400]) * (1 + i // 1000)) for i in range(3000)
    ]
    return create_small_df(
        spark, rng.sample(rows, len(rows)), "key string, size bigint"
    )


def test_shards_are_balanced_key_ranges_regardless_of_input_partitioning(records):
    sharded_df = shard(records)
    rows = validate_and_collect_shards(sharded_df)
    assert [row.key for row in rows] == sorted(row.key for row in records.collect())
    assert validate_and_collect_shards(shard(records.repartition(7))) == rows
    assert "Python" not in physical_plan(
        sharded_df
    ) and "SinglePartition" not in physical_plan(sharded_df)


def test_skewed_null_key_is_split_across_shards(spark):
    records = spark.range(2000).select(
        F.when(F.col("id") % 2 == 0, F.timestamp_micros("id")).alias("key")
    )
    rows = validate_and_collect_shards(shard(records.withColumn("size", F.lit(3))))
    assert all(row.key is None for row in rows[:1000])


def test_writes_shard_rows_in_slot_order(records, tmp_path):
    write_shards(shard(records, 2), str(tmp_path / "shards"))
    slots_by_shard = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_dir in sorted((tmp_path / "shards").glob("shard=*"))
    ]
    assert sum(map(len, slots_by_shard)) == 3000 and len(slots_by_shard) == 2
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_fewer_rows_than_shards_and_missing_sizes(spark):
    records = create_small_df(spark, [(1, None), (2, -4)], "key int, size bigint")
    assert sorted(
        (row.key, row.shard, row.slot) for row in shard(records, 4).collect()
    ) == [(1, 1, 0), (2, 3, 0)]
    with pytest.raises(ValueError, match="n_shards"):
        shard(records, 0)
