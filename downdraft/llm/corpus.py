"""Corpus table schemas, the document sort key, and collision-free temporary columns."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downdraft.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Return a key that identifies a document and sorts by id (nulls last), then by text hash."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


class TempColumnScope:
    """Track temporary columns on a DataFrame, naming them to avoid collisions with its existing columns."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        existing_names = {name.lower() for name in rows.columns}
        self._free_names = (
            name for i in count() if (name := f"_work{i}") not in existing_names
        )
        self._used_names: list[str] = []

    def _new_name(self) -> str:
        self._used_names.append(next(self._free_names))
        return self._used_names[-1]

    def add(self, value: Column) -> Column:
        """Compute ``value`` once per row in a temporary column, and return that column."""
        name = self._new_name()
        self.rows = self.rows.withColumn(name, value)
        return F.col(name)

    def look_up(self, lookup_df: DataFrame, **join_keys: Column) -> Column:
        """Left-join a table with one row per key. Return a struct of its non-key columns, null for unmatched rows.

        Join keys should come from ``add``, otherwise the sort recomputes them for every comparison. The lookup
        table grows with the corpus, so a merge hint stops Spark from broadcasting it based on its compressed size.
        """
        key_aliases = {key: self._new_name() for key in join_keys}
        struct_name = self._new_name()
        value_struct = F.struct(
            *(name for name in lookup_df.columns if name not in join_keys)
        )
        aliased_df = lookup_df.select(
            *(F.col(key).alias(name) for key, name in key_aliases.items()),
            value_struct.alias(struct_name),
        )
        join_conditions = [
            value == F.col(key_aliases[key]) for key, value in join_keys.items()
        ]
        self.rows = self.rows.join(aliased_df.hint("merge"), join_conditions, "left")
        return F.col(struct_name)

    def result(self, **outputs: Column) -> DataFrame:
        """Add the output columns, replacing any of the same name, and drop the temporary columns."""
        return self.rows.withColumns(outputs).drop(*self._used_names)
