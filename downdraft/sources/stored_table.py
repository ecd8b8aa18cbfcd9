"""A Parquet table that supports atomic overwrites and merges."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downdraft.functions.keys import lexicographic_le
from downdraft.plans.joins import LookupTable
from downdraft.sources.tables import write_parquet
from downdraft.sources.versions import Manifest, VersionLog

MAX_CHANGE_SETS = 16

# Stores the position from which a change set overwrites each series. Data scans skip this subfolder.
_STARTS = "_series/starts"
_ENDS = "_series/ends"


class StoredTable:
    """A merge-on-read table made up of a base folder and subsequent change sets.

    A merge upserts rows by ``keys``. If the table also has an ``order``, each key identifies a series,
    and a merge overwrites that series from the first merged row onward. Readers then need only one
    start position per series and change set. These are joined as a ``LookupTable``, so long series are
    never shuffled, and the rest are shuffled only when there are too many positions to broadcast.

    With ``end_rows``, each version also stores a copy of that many trailing rows of each series it wrote,
    so incremental processing can avoid scanning the history. Merges into such a table must not delete rows.

    A merge writes only its own rows, so its cost scales with the change rather than the table. Once there
    are more than ``MAX_CHANGE_SETS`` change sets, they are compacted into one, or into a new base if they
    are larger in total than the current base. Extra keyword arguments to ``replace`` and ``merge`` are
    stored as version metadata and returned by ``facts``; jobs use them to detect work already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        end_rows: int = 0,
    ):
        self._spark = spark
        self._versions = VersionLog(spark, path)
        self._keys = list(keys)
        self._order = list(order)
        self._end_rows = end_rows

    def version(self) -> int:
        """Return the current version, which is the number of committed overwrites and merges."""
        return self._versions.count()

    def exists(self) -> bool:
        return self.version() > 0

    def facts(self) -> dict[str, Any]:
        return (self._versions.latest() or {}).get("facts", {})

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows. ``key_filter`` filters rows by key before versions are reconciled."""
        manifest = self._latest()
        return self._current(manifest, manifest["folders"], key_filter)

    def end_rows(self) -> int:
        """Return the number of trailing rows per series that the table stores a copy of."""
        return self._latest().get("end_rows", 0)

    def ends(self) -> DataFrame:
        """Return the last ``end_rows`` rows of each series in the current version."""
        return self._ends(self._latest()).drop("_version")

    def replace(self, rows: DataFrame, **facts: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        series_config = {
            "keys": self._keys,
            "order": self._order,
            "end_rows": self._end_rows,
        }
        layout = {"schema": rows.schema.jsonValue(), **series_config}
        self._versions.publish(
            {**layout, "folders": [self._write_base(layout, rows)], "facts": facts}
        )
        return self.read()

    def merge(
        self, rows: DataFrame, withdrawn: DataFrame | None = None, **facts: Any
    ) -> DataFrame:
        """Merge ``rows`` into the table and return them as stored.

        A series is also truncated from its first row in ``withdrawn`` onward, even without replacement rows.
        """
        if not self._keys or (withdrawn is not None and not self._order):
            raise ValueError(
                "a table needs keys to be merged into, and an order to be withdrawn from"
            )
        if not self.exists():
            return self.replace(rows, **facts)
        manifest = self._latest()
        folder = self._write_change_set(manifest, rows, withdrawn)
        self._versions.publish(
            {
                **manifest,
                "folders": self._compacted(manifest, [*manifest["folders"], folder]),
                "facts": facts,
            }
        )
        return self._current(manifest, [folder])

    def _latest(self) -> Manifest:
        manifest = self._versions.require_latest()
        if self._keys and (manifest["keys"], manifest["order"]) != (
            self._keys,
            self._order,
        ):
            raise ValueError(
                f"{self._versions.root.path} holds a table with other keys: {manifest['keys']}"
            )
        return manifest

    def _write(self, rows: DataFrame) -> str:
        folder = self._versions.new_folder()
        write_parquet(rows, self._versions.path_of(folder), compact=True)
        return folder

    def _write_base(self, note: Manifest, rows: DataFrame) -> str:
        folder = self._write(rows)
        if note.get("end_rows"):
            self._write_ends(note, folder, self._current(note, [folder]))
        return folder

    def _write_change_set(
        self, note: Manifest, rows: DataFrame, withdrawn: DataFrame | None
    ) -> str:
        version = F.lit(self.version() + 1).alias("_version")
        folder = self._write(rows.to(_schema_from_manifest(note)).select("*", version))
        if self._order:
            positions_df = self._scan(_schema_from_manifest(note), [folder]).select(
                *self._keys, *self._order
            )
            if withdrawn is not None:
                positions_df = positions_df.unionByName(
                    withdrawn.select(positions_df.columns)
                )
            starts_df = positions_df.groupBy(*self._keys).agg(
                F.min(F.struct(*self._order)).alias("start")
            )
            write_parquet(
                starts_df.select(*self._keys, "start.*", version),
                self._versions.path_of(f"{folder}/{_STARTS}"),
            )
        if note.get("end_rows"):
            starts_df = self._replaced(note, [folder])
            retained_df = _exclude_replaced_rows(note, self._ends(note), starts_df)
            preceding_df = retained_df.join(starts_df, self._keys, "left_semi").drop(
                "_version"
            )
            self._write_ends(
                note,
                folder,
                self._current(note, [folder])
                .unionByName(preceding_df)
                .select("*", version),
            )
        return folder

    def _write_ends(self, note: Manifest, folder: str, rows: DataFrame) -> None:
        recency_rank = F.row_number().over(
            Window.partitionBy(*note["keys"]).orderBy(*map(F.desc, note["order"]))
        )
        tails_df = rows.withColumn("_from_end", recency_rank).filter(
            F.col("_from_end") <= note["end_rows"]
        )
        write_parquet(
            tails_df.drop("_from_end"),
            self._versions.path_of(f"{folder}/{_ENDS}"),
            compact=True,
        )

    def _ends(self, note: Manifest) -> DataFrame:
        tails_df = self._scan(
            _schema_from_manifest(note),
            [f"{folder}/{_ENDS}" for folder in note["folders"]],
        )
        if change_sets := note["folders"][1:]:
            tails_df = _exclude_replaced_rows(
                {**note, "order": []}, tails_df, self._replaced(note, change_sets)
            )
        return tails_df

    def _compacted(self, note: Manifest, folders: list[str]) -> list[str]:
        """Compact the change sets if there are more than ``MAX_CHANGE_SETS``, and return the resulting folders."""
        base, *change_sets = folders
        if len(change_sets) <= MAX_CHANGE_SETS:
            return folders
        size_of = self._versions.root.size_of
        if sum(map(size_of, change_sets)) > size_of(base):
            return [
                self._write_base(note, self._current(note, folders).hint("rebalance"))
            ]
        changes_df = self._current(note, change_sets).hint("rebalance")
        return [
            base,
            self._write_change_set(
                note, changes_df, withdrawn=self._replaced(note, change_sets)
            ),
        ]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(schema.add("_version", "integer"))
        return reader.parquet(*map(self._versions.path_of, folders))

    def _replaced(self, note: Manifest, change_sets: Sequence[str]) -> DataFrame:
        """Return the keys the change sets overwrite, with their version and, for series, the start position."""
        if not note["order"]:
            return self._scan(_schema_from_manifest(note), change_sets)
        position_schema = StructType(
            [_schema_from_manifest(note)[name] for name in note["keys"] + note["order"]]
        )
        return self._scan(
            position_schema, [f"{folder}/{_STARTS}" for folder in change_sets]
        )

    def _current(
        self,
        note: Manifest,
        folders: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read ``folders``, excluding rows superseded by a later folder in the list."""
        rows = key_filter(self._scan(_schema_from_manifest(note), folders))
        if folders[1:]:
            replaced = key_filter(self._replaced(note, folders[1:]))
            if note["order"]:
                rows = LookupTable.measure(replaced, *note["keys"]).join(
                    rows, partial(_exclude_replaced_rows, note)
                )
            else:
                rows = _exclude_replaced_rows(note, rows, replaced)
        return rows.select(_schema_from_manifest(note).names)


def _exclude_replaced_rows(
    note: Manifest, rows: DataFrame, replaced: DataFrame
) -> DataFrame:
    join_conditions = [
        F.col(f"new.{key}") == F.col(f"old.{key}") for key in note["keys"]
    ]
    join_conditions.append(F.expr("new._version > coalesce(old._version, 0)"))
    if note["order"]:
        start_position, row_position = (
            [F.col(f"{side}.{name}") for name in note["order"]]
            for side in ("new", "old")
        )
        join_conditions.append(lexicographic_le(start_position, row_position))
    return rows.alias("old").join(replaced.alias("new"), join_conditions, "left_anti")


def _schema_from_manifest(note: Manifest) -> StructType:
    return StructType.fromJson(note["schema"]).toNullable()
