"""Join group aggregates back to each row, using salting to handle skewed keys.

Each row gets a salt. A group's aggregates and its set of salts are combined map-side, and the result
is replicated once per salt. Joining back on key and salt spreads a hot key across all partitions,
with no replication for single-row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downdraft.plans.staging import stage


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt(spark: SparkSession, spread_by: Column | str) -> Column:
    """Return the hash of ``spread_by`` modulo the shuffle partition count. ``spread_by`` must vary within a group."""
    return F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(spark))).cast(
        "int"
    )


def collect_salts() -> Column:
    return F.collect_set("salt").alias("salts")


def explode_salts(df: DataFrame) -> DataFrame:
    return df.withColumn("salt", F.explode("salts")).drop("salts")


def with_group_summary(
    df: DataFrame,
    key: str,
    *agg_exprs: Column,
    spread_by: Column | str,
    having: Column | None = None,
    staged: bool = False,
) -> DataFrame:
    """Add the aliased group aggregates to each row, keeping only groups that satisfy ``having``.

    ``df`` is read twice, so it should be staged or cheap to recompute. If ``staged`` is true, the aggregates
    are materialized eagerly, so their shuffle files can be deleted before the join writes its own.
    """
    salted_df = df.withColumn("salt", salt(df.sparkSession, spread_by))
    aggregated_df = salted_df.groupBy(key).agg(*agg_exprs, collect_salts())
    filtered_df = aggregated_df if having is None else aggregated_df.filter(having)
    replicated_df = explode_salts(stage(filtered_df) if staged else filtered_df)
    return salted_df.join(replicated_df.hint("merge"), [key, "salt"]).drop("salt")
