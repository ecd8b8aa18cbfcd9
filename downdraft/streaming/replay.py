"""Backfill a streaming job by replaying a stored table in ingestion order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.streaming.base import StreamJob, read_landing_stream


def replay(
    job: StreamJob, history_df: DataFrame, landing_path: str, num_batches: int = 3
) -> DataFrame:
    """Replay ``history_df`` through the job in consecutive ``bar_id`` ranges and return the job's result.

    The job resumes from its checkpoint after each batch lands, as it does when run on a schedule.
    Live files can be added to the same landing folder afterwards.
    """
    min_id, max_id = (
        bound or 0 for bound in history_df.agg(F.min("bar_id"), F.max("bar_id")).first()
    )
    boundaries = [
        min_id + (max_id + 1 - min_id) * index // num_batches
        for index in range(num_batches + 1)
    ]
    for index, (start, end) in enumerate(pairwise(boundaries)):
        history_df.filter(F.col("bar_id").between(start, end - 1)).write.parquet(
            f"{landing_path}/backfill_{index}"
        )
        job.run(read_landing_stream(job.spark, landing_path, history_df.schema))
    return job.result()
