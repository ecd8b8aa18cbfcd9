"""Parse raw CSV price files using each file's own header.

Spark's CSV reader applies one column order to a whole folder, but column order varies by vendor.
Files are therefore read as text lines, which also lets a large file be split across tasks, and each
line is joined to its file's column layout.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downdraft.conventions import column_names
from downdraft.functions import text_fields
from downdraft.operators.indicators import INDICATOR_COLUMNS
from downdraft.plans.joins import LookupTable
from downdraft.plans.staging import stage
from downdraft.sources.tables import SCHEMAS

# Maps CSV header names to output column names.
HEADERS = {
    "Date": "date_text",
    "Company": "symbol",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
}
TEXT_COLUMNS = ("date_text", "symbol")
RESERVED_NAMES = (
    *HEADERS.values(),
    "line_id",
    "line_text",
    "file_name",
    "status",
    *INDICATOR_COLUMNS,
)

ALL = "all"
ExtraNumericColumns = Mapping[str, str] | Literal["all"] | None


def read_price_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a CSV file, a folder of CSV files, or a ``.parquet`` archive of lines.

    The columns are ``line_id``, ``file_name`` and ``line_text``. Line IDs are unique, and the header
    has the lowest ID in each file.
    """
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["price_lines"]).parquet(str(path))
    # A large file's splits can be read in any order, so offset the IDs in all but its first split.
    id_offset = F.when(F.col("_metadata.file_block_start") > 0, 2**62).otherwise(0)
    lines_df = spark.read.text(str(path)).select(
        (F.monotonically_increasing_id() + id_offset).alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )
    # Materialize the IDs: they depend on how files are assigned to tasks, which varies with the executor count.
    return stage(lines_df)


@dataclass(frozen=True)
class PriceFiles:
    """A batch of price files: the raw lines and the column positions from each file's header."""

    lines: DataFrame
    headers: Mapping[str, str]
    layouts: LookupTable

    @classmethod
    def from_lines(
        cls, lines: DataFrame, extra_columns: ExtraNumericColumns = None
    ) -> PriceFiles:
        """Parse each file's header to determine its column layout.

        ``extra_columns`` maps additional numeric headers to column names, e.g. ``{"Dividends": "dividends"}``.
        Pass ``ALL`` to include every additional header from files that have a date column.
        """
        header_ids = LookupTable.build(
            lines.groupBy("file_name").agg(F.min("line_id").alias("line_id")), "line_id"
        )
        names = text_fields.split_fields(F.col("line_text")).alias("_names")
        headers_df = header_ids.matching(lines).select(
            "file_name", F.col("line_id").alias("_header_id"), names
        )
        if extra_columns == ALL:
            headers_df = stage(headers_df)
            names_df = (
                headers_df.filter(F.array_contains("_names", "Date"))
                .select(F.explode("_names"))
                .distinct()
            )
            extra_columns = column_names(
                sorted({name for (name,) in names_df.collect()} - HEADERS.keys()),
                RESERVED_NAMES,
            )
        headers = {**HEADERS, **(extra_columns or {})}
        positions = {
            _position_column_name(name): F.array_position("_names", header)
            for header, name in headers.items()
        }
        layouts_df = stage(headers_df.withColumns(positions).drop("_names"))
        return cls(lines, headers, header_ids.derive(layouts_df, "file_name"))

    @property
    def extra_numbers(self) -> dict[str, str]:
        return {
            header: name
            for header, name in self.headers.items()
            if header not in HEADERS
        }

    @property
    def numbers(self) -> list[str]:
        return [name for name in self.headers.values() if name not in TEXT_COLUMNS]

    def files(self) -> DataFrame:
        """Return one row per file, showing whether it has a date column and which headers are missing."""
        missing = (
            F.when(F.col(_position_column_name(name)) == 0, header)
            for header, name in self.headers.items()
        )
        return self.layouts.table.select(
            "file_name",
            (F.col(_position_column_name("date_text")) > 0).alias("has_date"),
            F.concat_ws(",", *missing).alias("missing_columns"),
        )

    def rows(self) -> DataFrame:
        """Parse each non-empty data line into a typed row with ``ts`` and a date parsing ``status``.

        The status is ``no_date_column``, ``missing``, ``unreadable`` or ``ok``.
        """
        names = list(self.headers.values())
        fields_df = (
            self.layouts.attach(self.lines.filter("line_text != ''"))
            .filter("line_id != _header_id")
            .withColumn("_fields", text_fields.split_fields(F.col("line_text")))
            .withColumns(
                {
                    name: F.expr(
                        f"get(_fields, int({_position_column_name(name)}) - 1)"
                    )
                    for name in names
                }
            )
            .withColumns(
                {
                    name: text_fields.null_if_missing(F.col(name))
                    for name in TEXT_COLUMNS
                }
            )
        )
        casts = {
            name: text_fields.to_finite_number(F.col(name)) for name in self.numbers
        }
        casts["volume"] = text_fields.to_whole_number(F.col("volume"))
        casts["ts"] = text_fields.to_utc_instant(F.col("date_text"))
        status = (
            F.when(F.col(_position_column_name("date_text")) == 0, "no_date_column")
            .when(F.isnull("date_text"), "missing")
            .when(F.isnull("ts"), "unreadable")
            .otherwise("ok")
        )
        return fields_df.withColumns(casts).select(
            "line_id", "file_name", *names, "ts", status.alias("status")
        )


def _position_column_name(name: str) -> str:
    """Return the name of the layout column holding a field's 1-based position (0 if absent from the header)."""
    return f"_place_of_{name}"
