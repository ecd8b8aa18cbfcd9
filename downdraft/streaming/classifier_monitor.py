"""Monthly precision and recall for each classifier, updated as scored rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downdraft.functions.calendar import utc_month_start
from downdraft.operators.classification_reports import classification_metrics
from downdraft.operators.score_logs import BY_MODEL, label_classifier_scores
from downdraft.sources.stored_table import StoredTable
from downdraft.streaming.base import MicroBatchJob

BY_MONTH = (*BY_MODEL, "month_start")


class ClassifierMonitor(MicroBatchJob):
    """A streaming aggregation whose state is only four counts per model and month, so it is never evicted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.months = StoredTable(spark, f"{path}/months", BY_MONTH)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        labeled_df = label_classifier_scores(stream_df).withColumn(
            "month_start", utc_month_start("ts")
        )
        metrics_df = classification_metrics(labeled_df, BY_MONTH)
        return metrics_df.selectExpr(
            *BY_MONTH, "tp + fp + fn + tn AS n", "tp", "fp", "fn", "precision", "recall"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.months.merge(batch_df)

    def result(self) -> DataFrame:
        return self.months.read()
