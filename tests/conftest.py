from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from downdraft.operators.cleaning import drop_incomplete
from downdraft.operators.datasets import (
    Dataset,
    classification_datasets,
    regression_datasets,
)
from downdraft.operators.indicators import add_indicators
from downdraft.plans.ranges import RANGE_ROWS_SETTING
from downdraft.plans.staging import stage
from downdraft.session import build_session
from tests.builders import make_bars_df, make_market_bars


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # task_totals looks up every stage of its jobs, but Spark retains only 1,000 stages by default.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def short_ranges(configure) -> None:
    """Lower the range size so that series of a few hundred bars are split across tasks."""
    configure(RANGE_ROWS_SETTING, 120)


@pytest.fixture(scope="session")
def panel() -> pd.DataFrame:
    return make_market_bars()


@pytest.fixture(scope="session")
def raw_bars(spark: SparkSession, panel: pd.DataFrame) -> DataFrame:
    return stage(make_bars_df(spark, panel))


@pytest.fixture(scope="session")
def bars(raw_bars: DataFrame) -> DataFrame:
    return drop_incomplete(raw_bars)


@pytest.fixture(scope="session")
def features(bars: DataFrame) -> DataFrame:
    return stage(add_indicators(bars))


@pytest.fixture(scope="session")
def drop_datasets(features: DataFrame) -> dict[int, Dataset]:
    return classification_datasets(features)


@pytest.fixture(scope="session")
def fall_dataset(features: DataFrame) -> Dataset:
    return regression_datasets(features)[1]
