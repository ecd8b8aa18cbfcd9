"""Validate incoming price files and report their row counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.functions.missing import all_present, is_missing

ACCEPTED = "accepted"


def audit_files(
    files: DataFrame, rows: DataFrame, profiled: Sequence[str] = ()
) -> DataFrame:
    """Return one audit row per file, given ``PriceFiles.files`` and ``PriceFiles.rows``.

    A file is rejected if it has no date column or any unparseable date, since its other dates
    cannot be trusted either. Accepted files load all their complete rows. The same aggregation
    counts missing values in any ``profiled`` columns and returns them as the map ``n_missing``.
    """
    required_columns = [name for name in rows.columns if name != "ts"]
    missing_counts = [
        (F.lit(name), F.count_if(is_missing(rows, name))) for name in profiled
    ]
    counts_df = rows.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("status") == "unreadable").alias("n_bad_dates"),
        F.count_if(~all_present(rows, required_columns)).alias("n_incomplete"),
        *(
            [F.create_map(*chain(*missing_counts)).alias("n_missing")]
            if profiled
            else []
        ),
    )
    status = (
        F.when(~F.col("has_date"), "no_date_column")
        .when(F.col("n_bad_dates") > 0, "bad_date")
        .otherwise(ACCEPTED)
    )
    loaded_count = F.when(
        F.col("status") == ACCEPTED, F.col("n_rows") - F.col("n_incomplete")
    ).otherwise(0)
    return (
        files.join(counts_df, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            status.alias("status"),
            "missing_columns",
            *counts_df.columns[1:],
        )
        .withColumn("n_loaded", loaded_count)
    )
