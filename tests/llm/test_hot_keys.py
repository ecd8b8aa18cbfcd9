from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from downdraft.llm.hot_keys import with_group_summary


@pytest.mark.parametrize("staged", [False, True], ids=["in one plan", "staged"])
def test_group_summary_spreads_hot_key_across_partitions(spark, configure, staged):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 0 WHEN id < 1002 THEN 1 ELSE id END AS key"
    )
    agg_exprs = F.min("id").alias("first"), F.count("*").alias("n")
    joined_df = with_group_summary(
        skewed_df,
        "key",
        *agg_exprs,
        spread_by="id",
        having=F.col("n") > 1,
        staged=staged,
    )

    actual = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("id")
    )
    assert actual.id.tolist() == list(range(1_002))
    assert (
        actual[["first", "n"]].values.tolist()
        == [[0, 1_000]] * 1_000 + [[1_000, 2]] * 2
    )
    assert actual.task.value_counts().max() < 600
