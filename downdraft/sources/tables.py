"""Input tables and their schemas. Each table is stored in the data folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_BAR_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume bigint"
_SCORED_BAR_SCHEMA = (
    "bar_id bigint, symbol string, ts timestamp, horizon int, model string"
)

LAYERS_TYPE = """array<struct<
    weights: array<array<double>>, bias: array<double>, norm_mean: array<double>,
    norm_var: array<double>, norm_gain: array<double>, norm_shift: array<double>>>"""

SCHEMAS = {
    "price_bars": f"bar_id bigint, {_BAR_SCHEMA}",
    "price_lines": "line_id bigint, file_name string, line_text string",
    "bar_updates": f"update_id bigint, issued_at timestamp, {_BAR_SCHEMA}",
    "symbol_markets": "listing_id bigint, symbol string, time_zone string",
    "drop_candidates": "symbol string, ts timestamp, horizon int",
    "classifier_scores": f"{_SCORED_BAR_SCHEMA}, probability double, close double, later_close double",
    "regressor_scores": f"{_SCORED_BAR_SCHEMA}, prediction double, close double, next_close double",
    "saved_models": f"""model_id bigint, stage string, horizon int, model string, features array<string>,
        means array<double>, scales array<double>, layers {LAYERS_TYPE}""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, path: str, compact: bool = False) -> None:
    """Write Parquet to a new folder, with dictionary encoding disabled for double columns.

    Computed doubles rarely repeat, and skipping dictionary encoding for them halves the write time.
    ``compact`` replaces Spark's default codec, Snappy, with Zstandard, which also compresses non-repeating numbers.
    """
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    if (
        compact
        and df.sparkSession.conf.get("spark.sql.parquet.compression.codec") == "snappy"
    ):
        options["compression"] = "zstd"
    df.write.options(**options).parquet(path)
