"""Test helpers for inspecting Spark task metrics and Parquet compression codecs."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of rows ``read`` from files and ``shuffled`` by the block's jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update(
            read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
        )


def get_column_codecs(column: str, directory: Path) -> set[str]:
    """Return the compression codecs used for ``column`` in Parquet files under ``directory``, searched recursively."""
    row_groups = (
        group
        for path in directory.rglob("*.parquet")
        for group in pq.read_metadata(path).to_dict()["row_groups"]
    )
    return {
        chunk["compression"]
        for group in row_groups
        for chunk in group["columns"]
        if chunk["path_in_schema"] == column
    }
