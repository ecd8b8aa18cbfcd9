"""Tests that wide feature tables are written with a codec that compresses numeric columns well."""

from __future__ import annotations
from downdraft.operators.datasets import classification_datasets
from downdraft.plans import staging
from downdraft.sources.stored_table import StoredTable
from tests.builders import numbered
from tests.measuring import get_column_codecs


def test_respects_session_codec_override(bars, configure, tmp_path):
    configure("spark.sql.parquet.compression.codec", "gzip")
    StoredTable(bars.sparkSession, str(tmp_path)).replace(bars)
    assert get_column_codecs("close", tmp_path) == {"GZIP"}


def test_shared_dataset_table_uses_zstd(features, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "shared_folder", lambda _: str(tmp_path))
    classification_datasets(features, [1])
    assert get_column_codecs("rsi_14", tmp_path) == {"ZSTD"}
