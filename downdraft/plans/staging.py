"""Stage intermediate tables in the cluster's shared checkpoint folder.

A staged table is computed once regardless of how often it is read, survives executor loss, and
supports column pruning in later scans.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downdraft.sources.filesystem import TemporaryFolder
from downdraft.sources.tables import write_parquet

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_REPORT_ROWS = 100_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="downdraft-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is removed when the ``scratch_scope`` or application exits."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created in this context on exit. All results must be published before then."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def short_lived(make: Callable[[], T]) -> Iterator[T]:
    """Yield ``make()`` and remove its scratch folders on exit. Folders created in the ``with`` body are kept."""
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            result = make()
        finally:
            _scope.reset(token)
        yield result


def stage(df: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize ``df`` in a scratch folder with ``write_parquet`` and read it back."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    write_parquet(df, path, compact)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting a Python worker."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_report(report: DataFrame) -> DataFrame:
    """Eagerly materialize a small report to avoid recomputing it on later reads."""
    rows = report.limit(MAX_REPORT_ROWS + 1).toArrow()
    return (
        stage(report)
        if len(rows) > MAX_REPORT_ROWS
        else report.sparkSession.createDataFrame(rows, report.schema)
    )
