"""Ingest CSV price files as clean bars and publish feature files from them."""

from __future__ import annotations

import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downdraft.conventions import BAR_VALUES
from downdraft.operators.cleaning import drop_incomplete, sorted_preview
from downdraft.operators.file_audit import ACCEPTED, audit_files
from downdraft.operators.indicators import MODEL_INDICATORS, add_indicators, bar_number
from downdraft.plans.ranges import Ordering
from downdraft.plans.staging import scratch_scope, stage
from downdraft.sources.feature_files import read_feature_files, write_feature_files
from downdraft.sources.price_files import (
    ALL,
    ExtraNumericColumns,
    PriceFiles,
    read_price_lines,
)
from downdraft.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

# Source files have no bar id, so timestamp ties are broken by the bar's values. line_id only breaks
# ties between exact duplicates, so the order does not depend on how rows are split across files.
VALUE_ORDERING = Ordering(
    "symbol", ("ts", "close", "open", "high", "low", "volume", "line_id")
)


@dataclass(frozen=True)
class PriceLoadResult:
    """The result of loading price files: ``per_file`` audit counts and all ``rows`` from the accepted files.

    ``extra_numbers`` maps each retained extra header to its column name; ``left_out`` lists the excluded headers.
    """

    per_file: DataFrame
    rows: DataFrame
    extra_numbers: Mapping[str, str]
    left_out: Sequence[str]

    @property
    def audit(self) -> DataFrame:
        return self.per_file.drop("n_missing")

    @property
    def bars(self) -> DataFrame:
        """The complete rows, with no deduplication, gap filling or value correction."""
        return drop_incomplete(self.rows).drop("line_id")

    @property
    def refused_files(self) -> DataFrame:
        return self.audit.where(F.col("status") != ACCEPTED)

    @property
    def missing_values(self) -> DataFrame:
        """Missing-value counts per column, before incomplete rows are dropped."""
        accepted_files = self.per_file.where(F.col("status") == ACCEPTED)
        counts = accepted_files.select(F.explode("n_missing").alias("column_name", "n"))
        return (
            counts.where("n > 0")
            .groupBy("column_name")
            .agg(F.sum("n").alias("n_missing"))
        )

    @property
    def preview(self) -> DataFrame:
        return sorted_preview(drop_incomplete(self.rows), ordering=VALUE_ORDERING).drop(
            "line_id"
        )

    def numbered_bars(self) -> DataFrame:
        """Return the complete rows for the modelling stages, with each row's position in its series as ``bar_id``."""
        numbered_df = add_indicators(
            drop_incomplete(self.rows), [bar_number()], VALUE_ORDERING
        )
        return stage(
            numbered_df.select(F.col("bar_no").alias("bar_id"), *self.bars.columns)
        )

    def publish(self, path: str) -> None:
        """Write the ``audit``, ``missing_values`` and ``bars`` tables under ``path``."""
        for name, df in {
            "audit": self.audit,
            "missing_values": self.missing_values,
            "bars": self.bars,
        }.items():
            StoredTable(df.sparkSession, f"{path}/{name}").replace(df)

    def publish_audit(self, path: str) -> None:
        """Write only the ``audit`` table under ``path``."""
        StoredTable(self.audit.sparkSession, f"{path}/audit").replace(self.audit)
        logger.info("stored the audit of every file at %s/audit", path)

    def publish_features(self, path: str) -> DataFrame:
        """Publish the audit, write the complete rows with ``bar_no`` and indicators as CSV, and read them back."""
        self.publish_audit(path)
        features_df = add_indicators(
            drop_incomplete(self.rows),
            [*MODEL_INDICATORS, bar_number()],
            VALUE_ORDERING,
        )
        other_cols = features_df.drop("symbol", "bar_no", "line_id").columns
        folder = write_feature_files(
            features_df.select("symbol", "bar_no", *other_cols), path
        )
        logger.info("wrote the feature files to %s", folder)
        return read_feature_files(features_df.sparkSession, path)

    def extra_values(self, bars: DataFrame) -> DataFrame:
        """Unpivot the extra columns of this load's bars into ``column_name`` (the CSV header) and ``value``."""
        headers = F.lit(list(self.extra_numbers)).cast("array<string>")
        values = F.map_from_arrays(
            headers, F.array(*self.extra_numbers.values()).cast("array<double>")
        )
        return bars.select(
            "symbol", "ts", *BAR_VALUES, F.explode(values).alias("column_name", "value")
        )

    def log_problems(self) -> None:
        """Log rejected files (fetched one partition at a time), extra columns and missing-value counts."""
        for file in self.refused_files.select("file_name", "status").toLocalIterator():
            logger.warning("refused %s: %s", file.file_name, file.status)
        if self.extra_numbers or self.left_out:
            logger.warning(
                "further columns kept: %s; left out: %s",
                self.extra_numbers,
                list(self.left_out),
            )
        if missing := dict(self.missing_values.collect()):
            logger.warning("missing values by column: %s", missing)

    def show_preview(self) -> None:
        """Print the first five clean bars to standard error."""
        print(
            self.preview.toArrow().to_pandas().to_string(index=False), file=sys.stderr
        )


def load_prices(
    spark: SparkSession, input_path: str, extra_numbers: ExtraNumericColumns = None
) -> PriceLoadResult:
    """Read and validate the price files at ``input_path``, and log rejected files and missing values.

    ``extra_numbers`` selects extra columns to keep. ``ALL`` keeps every extra column with a numeric
    value in at least one accepted file. Rows without a numeric value in a kept column are incomplete.
    The lines are parsed once and staged, since the audit must be complete before any row is used.
    """
    files = PriceFiles.from_lines(read_price_lines(spark, input_path), extra_numbers)
    parsed_df = stage(files.rows())
    excluded_headers = (
        _find_non_numeric_headers(files, parsed_df) if extra_numbers == ALL else []
    )
    parsed_df = parsed_df.drop(*(files.headers[header] for header in excluded_headers))
    files = replace(
        files,
        headers={
            header: name
            for header, name in files.headers.items()
            if header not in excluded_headers
        },
    )

    data_cols = ["symbol", "ts", *files.numbers]
    audit_df = stage(audit_files(files.files(), parsed_df, profiled=data_cols))
    accepted_files = files.layouts.derive(
        audit_df.where(F.col("status") == ACCEPTED).select("file_name"), "file_name"
    )
    result = PriceLoadResult(
        audit_df,
        accepted_files.attach(parsed_df).select(*data_cols, "line_id"),
        files.extra_numbers,
        excluded_headers,
    )
    result.log_problems()
    return result


def _find_non_numeric_headers(files: PriceFiles, parsed_df: DataFrame) -> list[str]:
    extra_cols = list(files.extra_numbers.values())
    accepted_files = audit_files(files.files(), parsed_df, profiled=extra_cols).where(
        F.col("status") == ACCEPTED
    )
    count_exprs = (
        F.sum(F.col("n_rows") - F.col("n_missing")[name]).alias(name)
        for name in extra_cols
    )
    numeric_counts = accepted_files.agg(F.count("*"), *count_exprs).first()
    return [
        header
        for header, name in files.extra_numbers.items()
        if not numeric_counts[name]
    ]


@scratch_scope()
def build_feature_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    extra_numbers: ExtraNumericColumns = None,
) -> DataFrame:
    """Clean the price files, add ``bar_no`` and the indicators, publish the result as CSV and read it back.

    The file audit is stored alongside the feature files, under ``audit``.
    """
    return load_prices(spark, input_path, extra_numbers).publish_features(output_path)
