"""Free the disk space used by a long job's intermediate results as soon as they are no longer needed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from downdraft.plans.staging import create_scratch_folder, scratch_scope
from downdraft.sources.tables import write_parquet

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the DataFrame returned by ``build`` and delete the intermediate tables it staged.

    During the call, Spark deletes each step's shuffle files when the step ends instead of waiting for
    garbage collection. This is safe because every step's result is already in shared storage.
    """
    path = f"{create_scratch_folder(spark)}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            result = build()
            write_parquet(result, path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(result.schema).parquet(path)
