"""Queries over the raw CSV price files archived in ``price_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downdraft.conventions import BAR_VALUES, PRICES
from downdraft.functions.text_fields import MISSING_TEXTS
from downdraft.jobs.ingest import build_feature_files, load_prices
from downdraft.operators.file_audit import audit_files
from downdraft.plans.staging import create_scratch_folder
from downdraft.queries.inputs import (
    FEATURES_CTE,
    INDICATORS_LIST,
    IS_COMPLETE,
    VALUES_LIST,
    build_sql,
)
from downdraft.sources.outputs import resolve_output_folder
from downdraft.sources.price_files import HEADERS, PriceFiles
from downdraft.sources.tables import read_table, table_path

_NUMBER_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?'"
_FIELDS = ", ".join(
    f"line.fields[list_position(names, '{header}')] AS {name}"
    for header, name in HEADERS.items()
)
_PRICES = ", ".join(
    f"if(regexp_full_match({name}, {_NUMBER_PATTERN}) AND isfinite(try_cast({name} AS DOUBLE)), {name}::DOUBLE, NULL) AS {name}"
    for name in PRICES
)

PRICE_FILES_CTE = f"""
split_lines AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        .list_transform(lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))
        .list_transform(lambda field: if(field IN {MISSING_TEXTS}, NULL, field)) AS fields
    FROM price_lines),
headers AS (SELECT file_name, min(line_id) AS header_id, arg_min(fields, line_id) AS names FROM split_lines GROUP BY 1),
texts AS (
    SELECT line_id, file_name, list_contains(names, 'Date') AS has_date, {_FIELDS}
    FROM split_lines line JOIN headers USING (file_name) WHERE line_id > header_id AND line_text <> ''),
typed AS (
    SELECT line_id, file_name, date_text, symbol, {_PRICES},
        if(regexp_full_match(volume, {_NUMBER_PATTERN}) AND try_cast(volume AS DECIMAL(38, 18)) % 1 = 0,
            try_cast(try_cast(volume AS DECIMAL(38, 18)) AS BIGINT), NULL) AS volume,
        if(regexp_full_match(date_text, {_TIMESTAMP_PATTERN}), try_cast(date_text
            || CASE length(date_text) WHEN 10 THEN ' 00:00:00Z' WHEN 19 THEN 'Z' ELSE '' END AS TIMESTAMPTZ),
            NULL) AS ts,
        CASE WHEN NOT has_date THEN 'no_date_column' WHEN date_text IS NULL THEN 'missing'
             WHEN ts IS NULL THEN 'unreadable' ELSE 'ok' END AS status
    FROM texts),
loaded AS (
    SELECT symbol, ts, {VALUES_LIST} FROM typed
    WHERE {IS_COMPLETE} AND file_name NOT IN (SELECT file_name FROM typed WHERE status = 'unreadable'))"""


def _read_price_files(spark: SparkSession, data_dir: str) -> PriceFiles:
    return PriceFiles.from_lines(read_table(spark, data_dir, "price_lines"))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into typed columns using its file's header. Missing or malformed values become null."""
    return (
        _read_price_files(spark, data_dir)
        .rows()
        .select("file_name", "date_text", "symbol", *BAR_VALUES)
    )


CSV_SCAN_SQL = build_sql(
    PRICE_FILES_CTE, f"SELECT file_name, date_text, symbol, {VALUES_LIST} FROM typed"
)


def parse_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line's date as a UTC timestamp, with a status giving the reason for any null."""
    return (
        _read_price_files(spark, data_dir)
        .rows()
        .select("line_id", "file_name", "date_text", "ts", "status")
    )


PARSE_UTC_SQL = build_sql(
    PRICE_FILES_CTE, "SELECT line_id, file_name, date_text, ts, status FROM typed"
)


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's validation status, missing columns, and counts of bad-date, incomplete and loaded rows."""
    price_files = _read_price_files(spark, data_dir)
    return audit_files(price_files.files(), price_files.rows())


PRICE_FILE_AUDIT_SQL = build_sql(
    PRICE_FILES_CTE,
    f"""
    counts AS (
        SELECT file_name, names, count(line_id) AS n_rows, count(*) FILTER (status = 'unreadable') AS n_bad_dates,
            count(line_id) FILTER (date_text || symbol || {" || ".join(BAR_VALUES)} IS NULL) AS n_incomplete
        FROM headers LEFT JOIN typed USING (file_name) GROUP BY ALL)""",
    f"""
    SELECT file_name,
        CASE WHEN NOT list_contains(names, 'Date') THEN 'no_date_column'
             WHEN n_bad_dates > 0 THEN 'bad_date' ELSE 'accepted' END AS status,
        concat_ws(',', {", ".join(f"if(list_contains(names, '{name}'), NULL, '{name}')" for name in HEADERS)})
            AS missing_columns,
        n_rows, n_bad_dates, n_incomplete, if(status = 'accepted', n_rows - n_incomplete, 0) AS n_loaded
    FROM counts""",
)


def load_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete bars from all accepted files, save the audit, log any problems and preview five bars."""
    load_result = load_prices(spark, table_path(data_dir, "price_lines"))
    load_result.publish_audit(resolve_output_folder(spark, "load_and_clean"))
    load_result.show_preview()
    return load_result.bars


LOAD_AND_CLEAN_SQL = build_sql(PRICE_FILES_CTE, "FROM loaded")


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the price files, add all indicators, write the result as CSV and read it back."""
    return build_feature_files(
        spark, table_path(data_dir, "price_lines"), create_scratch_folder(spark)
    )


FEATURE_JOB_SQL = build_sql(
    PRICE_FILES_CTE,
    """
    bars AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, close, open, high, low, volume) AS bar_no
        FROM loaded)""",
    FEATURES_CTE,
    f"SELECT symbol, bar_no, ts, {VALUES_LIST}, {INDICATORS_LIST} FROM features",
)
