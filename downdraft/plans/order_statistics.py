"""Find the exact key of a table's k-th row without a global sort or row numbering.

A histogram of the leading key column identifies the value that contains the k-th row. Only rows
with that value are then searched by the remaining columns. If there are too many distinct values
to collect, they are first bucketed by key range and the search recurses into the matching range.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.plans.ranges import SortKey

MAX_LISTED_KEYS = 65_536
MIN_COUNTED_RANGES = 32

# Maps each subset's 0/1 indicator column to a function from subset size to target rank.
_Ranks = Mapping[str, Callable[[int], int]]


def find_keys_at_rank(
    df: DataFrame,
    order: Sequence[str],
    subsets: Mapping[Hashable, Column],
    rank_fn: Callable[[int], int],
) -> dict[Hashable, tuple | None]:
    """Return each subset's ``order`` key at the 1-based rank ``rank_fn(subset_size)``, counting duplicates.

    Keys use the ``SortKey`` representation; an out-of-range rank yields None. Subsets share a scan
    as long as their target ranks fall in the same bucket.
    """
    indicators = {name: f"_subset_{index}" for index, name in enumerate(subsets)}
    rows = df.select(
        *order,
        *(
            F.when(subsets[name], 1).otherwise(0).alias(col)
            for name, col in indicators.items()
        ),
    )
    levels = [level for level in (order[:1], order[1:]) if level]
    keys_by_subset = _search_rank_buckets(
        rows, levels, dict.fromkeys(indicators.values(), rank_fn)
    )
    return {name: keys_by_subset.get(col) for name, col in indicators.items()}


def _search_rank_buckets(
    rows: DataFrame, levels: Sequence[Sequence[str]], ranks: _Ranks, n_rows: int = 0
) -> dict[str, tuple]:
    """Recursively search the buckets containing a target rank. ``n_rows`` is a lower bound on the row count."""
    if not levels:
        return dict.fromkeys(ranks, ())
    key = SortKey(rows, levels[0])
    buckets = _histogram(rows, key, list(ranks), n_rows)

    ranks_by_bucket = defaultdict(dict)
    for subset, rank_fn in ranks.items():
        cumulative_counts = np.append(0, np.cumsum(buckets[subset].to_numpy()))
        rank = rank_fn(int(cumulative_counts[-1]))
        if 1 <= rank <= cumulative_counts[-1]:
            index = int(np.searchsorted(cumulative_counts, rank)) - 1
            ranks_by_bucket[index][subset] = (
                lambda size, local_rank=rank - cumulative_counts[index]: local_rank
            )

    keys_by_subset = {}
    for index, targets in ranks_by_bucket.items():
        [bucket] = buckets.slice(index, 1).to_pylist()
        low = tuple(bucket["low"].values())
        high = tuple(bucket["high"].values())
        prefix, remaining = (low, levels[1:]) if low == high else ((), levels)
        bucket_df = rows.filter(key.at_least(low) & key.at_most(high))
        suffixes = _search_rank_buckets(
            bucket_df,
            remaining,
            targets,
            n_rows=max(bucket[subset] for subset in targets),
        )
        keys_by_subset |= {
            subset: prefix + suffix for subset, suffix in suffixes.items()
        }
    return keys_by_subset


def _histogram(
    rows: DataFrame, key: SortKey, subsets: Sequence[str], n_rows: int
) -> pa.Table:
    """Return up to ``MAX_LISTED_KEYS`` sorted buckets with ``low`` and ``high`` keys and per-subset row counts."""
    sums = [F.sum(subset).alias(subset) for subset in subsets]
    counts = rows.groupBy(*key.names).agg(*sums).withColumn("low", key.column)
    buckets = None
    if n_rows <= MAX_LISTED_KEYS:
        buckets = (
            counts.selectExpr("low", "low AS high", *subsets)
            .limit(MAX_LISTED_KEYS + 1)
            .toArrow()
        )
    if buckets is None or len(buckets) > MAX_LISTED_KEYS:
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranges = counts.repartitionByRange(
            min(max(partitions, MIN_COUNTED_RANGES), MAX_LISTED_KEYS), *key.names
        )
        bounds = F.min("low").alias("low"), F.max("low").alias("high")
        buckets = ranges.groupBy(F.spark_partition_id()).agg(*bounds, *sums).toArrow()
    return buckets.sort_by("low")
