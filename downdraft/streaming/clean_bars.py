"""Streaming ingestion that routes complete bars to the price table and incomplete bars to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from downdraft.functions.missing import all_present, missing_column_names
from downdraft.operators.cleaning import drop_incomplete
from downdraft.streaming.base import StreamJob


class CleanBars(StreamJob):
    """Appends to the ``clean`` and ``quarantine`` Parquet tables using Spark's exactly-once file sink."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        incomplete_df = stream_df.filter(~all_present(stream_df)).withColumn(
            "missing_columns", missing_column_names(stream_df)
        )
        tables = {"clean": drop_incomplete(stream_df), "quarantine": incomplete_df}
        return {
            name: df.writeStream.format("parquet").option("path", f"{self.path}/{name}")
            for name, df in tables.items()
        }

    def result(self) -> DataFrame:
        """Return the union of both tables, with each row's ``destination`` and, if quarantined, ``missing_columns``."""
        clean_df, quarantine_df = (
            self.spark.read.parquet(f"{self.path}/{name}").withColumn(
                "destination", F.lit(name)
            )
            for name in ("clean", "quarantine")
        )
        return clean_df.unionByName(quarantine_df, allowMissingColumns=True)
