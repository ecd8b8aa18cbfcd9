"""Join lookup data, such as file headers, to a large table whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.plans.ranges import repartition_by_size, get_target_range_rows
from downdraft.plans.staging import stage

BROADCAST_BYTES_SETTING = "spark.downdraft.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
FIELD_BYTES = 24

KEYS_PER_BLOOM_WORD = 4
MAX_SIEVE_WORDS = 2**20


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one or a few rows per join key, plus its size statistics."""

    table: DataFrame
    keys: list[str]
    n_rows: int
    text_bytes: int

    @classmethod
    def build(cls, table: DataFrame, *keys: str) -> LookupTable:
        """Stage a table of string and fixed-width columns and measure its size."""
        return cls.measure(stage(table), *keys)

    @classmethod
    def measure(cls, staged_df: DataFrame, *keys: str) -> LookupTable:
        string_sizes = [
            F.sum(F.octet_length(name))
            for name, dtype in staged_df.dtypes
            if dtype == "string"
        ]
        n_rows, *text_bytes = staged_df.agg(F.count("*"), *string_sizes).first()
        return cls(staged_df, list(keys), n_rows, sum(filter(None, text_bytes)))

    def derive(self, staged_df: DataFrame, *keys: str) -> LookupTable:
        """Create a lookup that reuses these size statistics. ``staged_df`` must have no more rows or string bytes."""
        return replace(self, table=staged_df, keys=list(keys))

    @property
    def fits_broadcast(self) -> bool:
        limit = int(
            self.table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return (
            self.n_rows * len(self.table.columns) * FIELD_BYTES + self.text_bytes
            <= limit
        )

    def attach(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` to the lookup table on its keys."""
        return self.join(rows, lambda df, lookup_df: df.join(lookup_df, self.keys))

    def join(
        self, rows: DataFrame, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``join_fn(rows, table)``, which must join on the keys and handle each input row independently.

        The lookup is broadcast if it is small enough. Otherwise only its rows for hot keys (at most
        ``MAX_RANGES`` keys) are broadcast, and the remaining keys use a shuffle join.
        """
        if self.fits_broadcast:
            return join_fn(rows, F.broadcast(self.table))
        counts = rows.groupBy(*self.keys).count()
        is_hot = F.col("count") > get_target_range_rows(rows.sparkSession, rows.count())
        hot_keys = F.broadcast(stage(counts.filter(is_hot).drop("count")))
        hot_rows, hot_lookup = (
            side.join(hot_keys, self.keys, "left_semi") for side in (rows, self.table)
        )
        other_rows = rows.join(hot_keys, self.keys, "left_anti")
        return join_fn(hot_rows, F.broadcast(hot_lookup)).unionByName(
            join_fn(other_rows, self.table)
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Semi join ``rows`` to the lookup keys. Assumes ``rows`` has no hot keys."""
        keys = self.derive(self.table.select(*self.keys), *self.keys)
        return rows.join(
            F.broadcast(keys.table) if keys.fits_broadcast else keys.table,
            self.keys,
            "left_semi",
        )


def bloom_filter_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join wide ``rows`` to a narrow table that matches few of them but may be too large to broadcast.

    A bounded-size Bloom filter drops most unmatched rows before the shuffle. It has no false
    negatives, and the subsequent join is exact. ``lookup_df`` is read three times.
    """
    n_lookup = lookup_df.count()
    # Equal keys of different types have different hashes.
    if rows.select(*keys).dtypes == lookup_df.select(*keys).dtypes:
        key_hash = F.xxhash64(*keys)
        word = F.pmod(
            F.shiftright(key_hash, 12),
            F.lit(min(n_lookup // KEYS_PER_BLOOM_WORD + 1, MAX_SIEVE_WORDS)),
        )
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        first_bit, second_bit = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in bit_positions
        )
        mask = first_bit.bitwiseOR(second_bit)
        bloom_filter = lookup_df.groupBy(word.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_match = (word == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        rows = rows.join(F.broadcast(bloom_filter), might_match, "left_semi")
    rows, lookup_df = (
        repartition_by_size(side, n_lookup, keys) for side in (rows, lookup_df)
    )
    return rows.join(lookup_df.hint("merge"), list(keys))
