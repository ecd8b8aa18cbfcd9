"""Cache training rows as matrix blocks for iterative model fitting.

Rows are hash-partitioned into blocks by key, so block size is bounded regardless of skew. Block
assignment, row order within blocks and aggregation order depend only on the data. Fits are
therefore exactly reproducible on any cluster, even after executor loss.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import BAR_KEY
from downdraft.plans.workers import prepare_worker

LARGEST_BLOCK_ROWS = 32_768
MIN_BLOCK_ROWS = 512
PREFERRED_BLOCKS = 8
MAX_PARTITIONS = 32_768
# Starting a Python task costs about as much as processing one block, so each task handles many blocks.
# The task count is a multiple of TASK_MULTIPLE, which balances the load across cores on most clusters.
MAX_TASK_ROWS = 750_000
TASK_MULTIPLE = 24
FAN_IN = 24
SLICE_ROWS = 1_024

Summary = Sequence[np.ndarray]

_PARTIALS_SCHEMA = "part int, summary binary"


def block_count(n_rows: int) -> int:
    """Return the preferred block count, adjusted to keep block sizes within bounds."""
    return max(
        -(-n_rows // LARGEST_BLOCK_ROWS),
        min(PREFERRED_BLOCKS, n_rows // MIN_BLOCK_ROWS),
        1,
    )


def task_count(n_rows: int) -> int:
    """Return the number of tasks per pass. Like the block count, it depends only on the data."""
    return min(
        block_count(n_rows),
        TASK_MULTIPLE * max(-(-n_rows // (TASK_MULTIPLE * MAX_TASK_ROWS)), 1),
    )


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix, with NaN for nulls."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def sum_slices(
    summarise: Callable[[np.ndarray], Summary],
    matrix: np.ndarray,
    rows: int = SLICE_ROWS,
) -> Summary:
    """Summarise a block in slices small enough to fit in the CPU cache, and sum the results."""
    return _sum_summaries(
        map(summarise, np.split(matrix, range(rows, len(matrix), rows)))
    )


def column_sums(
    rows: DataFrame, values: Column, metric_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Compute the count ``n`` and ``total`` for each metric ``position`` in a single pass, without caching.

    ``metric_fn`` maps a matrix of the array column ``values`` to a matrix of metrics. NaN metrics are ignored.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            metrics = metric_fn(to_matrix(batch["values"]))
            counts = (~np.isnan(metrics)).sum(axis=0)
            totals = np.nansum(metrics, axis=0)
            yield pa.record_batch(
                {
                    "position": np.arange(len(counts), dtype=np.int32),
                    "n": counts,
                    "total": totals,
                }
            )

    sums = rows.select(values.alias("values")).mapInArrow(
        sum_batches, "position int, n bigint, total double"
    )
    return sums.groupBy("position").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


class RowBlocks:
    """Context manager that caches the array column ``values`` of about ``n_rows`` bars as matrices.

    A plain sum is independent of block size. Fits that depend on it should set ``block_rows``;
    each task then processes enough blocks to cover its usual share of rows. If ``encode`` is given,
    each matrix is cached and passed to callbacks in its encoded form.
    """

    def __init__(
        self,
        bars: DataFrame,
        values: Column,
        n_rows: int,
        block_rows: int | None = None,
        encode: Callable[[np.ndarray], Any] = np.asarray,
    ):
        def serialize_block(rows: pa.Table) -> pa.Table:
            matrix = to_matrix(rows.sort_by("hash")["values"].combine_chunks())
            return pa.table(
                {"block": rows["block"][:1], "matrix": [pickle.dumps(encode(matrix))]}
            )

        self.n_rows = n_rows
        self.count = -(-n_rows // block_rows) if block_rows else block_count(n_rows)
        self.partitions = min(self.count, task_count(n_rows), MAX_PARTITIONS)
        self._blocks = (
            bars.select(F.xxhash64(*BAR_KEY).alias("hash"), values.alias("values"))
            .withColumn("block", F.pmod("hash", F.lit(self.count)).cast("int"))
            .repartitionById(self.partitions, "block")
            .groupBy("block")
            .applyInArrow(serialize_block, "block int, matrix binary")
        )

    def __enter__(self) -> RowBlocks:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def map_partitions(
        self,
        func: Callable[[int, Iterator[tuple[int, Any]]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(partition_id, blocks)`` to each partition, where ``blocks`` yields ``(block_id, matrix)``."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            prepare_worker()
            serialized = (
                pair
                for batch in batches
                for pair in zip(batch["block"], batch["matrix"], strict=True)
            )
            blocks = (
                (block_id.as_py(), pickle.loads(matrix.as_buffer()))
                for block_id, matrix in serialized
            )
            yield from func(TaskContext.get().partitionId(), blocks)

        return self._blocks.mapInArrow(process_partition, schema)

    def sum(self, summarise: Callable[[int, np.ndarray], Summary]) -> Summary:
        """Sum ``summarise(block_id, matrix)`` element-wise over all blocks."""
        return self.sum_over_tasks(partial(starmap, summarise))

    def sum_over_tasks(
        self, summarise: Callable[[Iterator[tuple[int, np.ndarray]]], Iterable[Summary]]
    ) -> Summary:
        """Like ``sum``, but pass all of a task's blocks to ``summarise`` so it can process them in batches.

        Uses tree aggregation, so neither a task nor the driver receives more than ``FAN_IN`` partial sums.
        """

        def sum_partition(
            part: int, blocks: Iterator[tuple[int, np.ndarray]]
        ) -> list[pa.RecordBatch]:
            return _build_partial_aggregate(part, summarise(blocks)).to_batches()

        def merge_partials(group: pa.Table) -> pa.Table:
            summaries = (
                pickle.loads(summary.as_py())
                for summary in group.sort_by("part")["summary"]
            )
            return _build_partial_aggregate(
                group["part"][0].as_py() // FAN_IN, summaries
            )

        partials, count = (
            self.map_partitions(sum_partition, _PARTIALS_SCHEMA),
            self.partitions,
        )
        while count > FAN_IN:
            count = -(-count // FAN_IN)
            grouped = partials.withColumn(
                "parent", F.expr(f"int(part div {FAN_IN})")
            ).repartitionById(count, "parent")
            partials = grouped.groupBy("parent").applyInArrow(
                merge_partials, _PARTIALS_SCHEMA
            )
        return _sum_summaries(
            pickle.loads(summary.as_py())
            for summary in partials.toArrow().sort_by("part")["summary"]
        )


def _sum_summaries(summaries: Iterable[Summary]) -> Summary:
    return reduce(
        lambda a, b: [x + y for x, y in zip(a, b, strict=True)] if a and b else a or b,
        summaries,
        [],
    )


def _build_partial_aggregate(part: int, summaries: Iterable[Summary]) -> pa.Table:
    return pa.table(
        {
            "part": pa.array([part], pa.int32()),
            "summary": [pickle.dumps(_sum_summaries(summaries))],
        }
    )
