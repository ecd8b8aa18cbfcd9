"""Compare tables without regard to row order, and run SQL over a data directory with DuckDB."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from downdraft.sources.tables import SCHEMAS, table_path


def to_pandas(table: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a table to pandas, casting timezone-aware timestamps to UTC with microsecond precision."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    pdf = table.to_pandas() if isinstance(table, pa.Table) else table
    return pdf.astype(
        dict.fromkeys(pdf.select_dtypes("datetimetz"), "datetime64[us, UTC]")
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    return run_sql_on(
        sql, **{name: pq.read_table(table_path(data_dir, name)) for name in SCHEMAS}
    )


def run_sql_on(sql: str, **tables: DataFrame | pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, table in tables.items():
            connection.from_arrow(
                table.toArrow() if isinstance(table, DataFrame) else table
            ).create(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, atol: float = 1e-9, rtol: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, within floating-point tolerance."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name in actual
        if actual[name].dtype.kind == "f" or expected[name].dtype.kind == "f"
    ]
    sort_cols = [name for name in actual if name not in float_cols] + float_cols

    def sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.astype(dict.fromkeys(float_cols, float))
        return pdf.sort_values(
            sort_cols,
            key=lambda c: c.round(6) if c.name in float_cols else c,
            ignore_index=True,
        )

    pd.testing.assert_frame_equal(
        sort_rows(actual), sort_rows(expected), check_dtype=False, atol=atol, rtol=rtol
    )


def physical_plan(table: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        table.explain(mode)
    return output.getvalue()
