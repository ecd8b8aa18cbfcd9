"""Tests for CSV price file ingestion. The files and their malformed fields are synthetic."""

from __future__ import annotations

import logging
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from downdraft.conventions import BAR_VALUES
from downdraft.jobs.ingest import build_feature_files, load_prices
from downdraft.plans.staging import create_small_df
from downdraft.queries.price_files import load_and_clean
from downdraft.sources.outputs import OUTPUT_SETTING
from downdraft.sources.price_files import ALL, PriceFiles, read_price_lines
from downdraft.sources.stored_table import StoredTable
from downdraft.sources.tables import SCHEMAS, table_path
from tests import brute_force
from tests.comparing import assert_same_rows, to_pandas

DELIVERY = {
    "a.csv": """\ufeffDate,Company,Open,High,Low,Close,Volume
2020-01-03 00:00:00-05:00,B,50,51,49,50,100
2020-07-01 00:00:00-04:00,A,102,103,101,102,200.0

2020-01-06 00:00:00-05:00,A,100,101,99,NA,400
2020-01-07 00:00:00-05:00,B,50,51,49,50
""",
    "b.csv": """Volume,Close,Low,High,Open,"Company",Note,Date\r
300,100,99,101,100,A,x,2020-01-02T05:00:00Z,surplus\r
300,100,99,101,100,A,x,2020-01-02T05:00:00Z\r
""",
    "bad_date.csv": "Date,Company,Open,High,Low,Close,Volume\n2020-01-02,C,1,1,1,1,1\n2020-02-30,C,1,1,1,1,1\n",
    "header_only.csv": "Date,Company,Close\n",
    "no_date.csv": "date,Company,Open,High,Low,Close,Volume\n2020-01-02,D,1,1,1,1,1\n",
}


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir()
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def parse_texts(spark, parser, texts) -> dict:
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def test_load_prices_audits_and_cleans_malformed_files(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        result = load_prices(spark, write_files(tmp_path / "in", DELIVERY))

    assert {Path(row.file_name).name: row[1:] for row in result.audit.collect()} == {
        "a.csv": ("accepted", "", 4, 0, 2, 2),
        "b.csv": ("accepted", "", 2, 0, 0, 2),
        "bad_date.csv": ("bad_date", "", 2, 1, 0, 0),
        "header_only.csv": ("accepted", "Open,High,Low,Volume", 0, 0, 0, 0),
        "no_date.csv": ("no_date_column", "Date", 1, 0, 1, 0),
    }
    assert (
        "bad_date.csv: bad_date" in caplog.text
        and "no_date.csv: no_date_column" in caplog.text
    )
    assert dict(result.missing_values.collect()) == {"close": 1, "volume": 1}
    preview = to_pandas(result.preview).itertuples()
    assert [
        (bar.row_no, bar.symbol, f"{bar.ts:%m-%d %H}", bar.volume) for bar in preview
    ] == [
        (1, "A", "01-02 05", 300),
        (2, "A", "01-02 05", 300),
        (3, "A", "07-01 04", 200),
        (4, "B", "01-03 05", 100),
    ]


def test_headers_are_detected_after_partition_count_changes(spark, tmp_path, configure):
    configure("spark.sql.files.minPartitionNum", 1)
    files = PriceFiles.from_lines(
        read_price_lines(spark, write_files(tmp_path / "in", DELIVERY))
    )
    expected = to_pandas(files.rows())
    configure("spark.sql.files.minPartitionNum", 50)
    assert_same_rows(files.rows(), expected)


def test_build_feature_files_handles_files_split_across_partitions(
    spark, panel, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    rows = panel.drop(columns="bar_id").assign(dividends=0.5)
    csv_rows = rows.rename(columns={"ts": "date", "symbol": "company"}).rename(
        columns=str.title
    )
    files = {
        "one.csv": csv_rows[::2].to_csv(index=False),
        "two.csv": csv_rows.iloc[1::2, ::-1].to_csv(index=False),
    }
    input_dir = write_files(tmp_path / "in", files)
    actual = build_feature_files(
        spark, input_dir, f"{tmp_path}/out", {"Dividends": "dividends"}
    )

    expected = brute_force.feature_table(rows, ["symbol", "ts", "close", *BAR_VALUES])
    expected.insert(1, "bar_no", expected.groupby("symbol").cumcount() + 1)
    assert_same_rows(actual, expected)


def test_logs_and_audits_all_rejected_files_and_previews_five_bars(
    spark, tmp_path, configure, caplog, capsys
):
    configure(OUTPUT_SETTING, tmp_path / "outputs")
    valid_lines = [
        "Date,Company,Open,High,Low,Close,Volume",
        *(f"2020-01-0{day},ACME,1,1,1,1,1" for day in range(1, 8)),
    ]
    lines = [
        *(("good.csv", line) for line in valid_lines),
        *((f"refused_{i}.csv", "Close") for i in range(27)),
    ]
    lines_df = create_small_df(
        spark, [(i, *line) for i, line in enumerate(lines)], SCHEMAS["price_lines"]
    )
    lines_df.write.parquet(table_path(tmp_path, "price_lines"))

    assert load_and_clean(spark, str(tmp_path)).count() == 7
    audit_df = StoredTable(spark, f"{tmp_path}/outputs/load_and_clean/audit").read()
    assert (
        audit_df.where("status = 'no_date_column'").count()
        == caplog.text.count("no_date_column")
        == 27
    )
    assert capsys.readouterr().err.count("ACME") == 5


def test_infers_extra_numeric_columns(spark, tmp_path):
    header = "Date,Company,Open,High,Low,Close,Volume"
    bar = "A,1,1,1,1,1"
    files = {
        "a.csv": f"{header},Stock Splits,Venue,OBV\n2020-01-01,{bar},2,main,7\n2020-01-02,{bar},NA,main,7\n",
        "b.csv": f"OBV,{header}\n8,2020-01-03,{bar}\n",
        "refused.csv": f"{header},Venue,Dividends\nsoon,{bar},3,3\n",
    }
    result = load_prices(spark, write_files(tmp_path / "in", files), ALL)
    assert result.extra_numbers == {"OBV": "obv_2", "Stock Splits": "stock_splits"}
    assert result.left_out == ["Dividends", "Venue"]
    assert dict(result.missing_values.collect()) == {"stock_splits": 2}
    features = result.publish_features(f"{tmp_path}/out")
    assert dict(
        result.extra_values(features).select("column_name", "value").collect()
    ) == {"OBV": 7, "Stock Splits": 2}
