"""Builders for small test tables. All symbols and prices are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from downdraft.conventions import BAR_KEY, BAR_VALUES, PRICES
from downdraft.models.dense import NORM_FIELDS
from downdraft.plans.staging import create_small_df
from downdraft.sources.tables import SCHEMAS

START = pd.Timestamp("2020-01-01", tz="UTC")


def day(offset: int) -> pd.Timestamp:
    return START + pd.Timedelta(days=offset)


def make_series(
    symbol: str, closes: Sequence[float], volumes: Sequence[int] | int = 100
) -> pd.DataFrame:
    """Build daily bars with high = close + 1 and low = close - 1."""
    close = np.asarray(closes, float)
    ts = pd.date_range(START, periods=len(close))
    return pd.DataFrame(
        {
            "symbol": symbol,
            "ts": ts,
            "open": close,
            "high": close + 1,
            "low": close - 1,
            "close": close,
        }
    ).assign(volume=volumes)


def numbered(*frames: pd.DataFrame) -> pd.DataFrame:
    bars = pd.concat(frames, ignore_index=True)
    return bars.assign(bar_id=bars.index + 1)[[*BAR_KEY, *BAR_VALUES]]


def make_bars_df(spark: SparkSession, bars: pd.DataFrame) -> DataFrame:
    """Create a DataFrame with the ``price_bars`` schema. NaN prices stay NaN; other missing values become null."""
    columns = {
        name: pa.array(bars[name], from_pandas=name not in PRICES)
        for name in (*BAR_KEY, *BAR_VALUES)
    }
    return spark.createDataFrame(pa.table(columns), SCHEMAS["price_bars"])


def make_random_walk(symbol: str, length: int, seed: int) -> pd.DataFrame:
    """Generate a noisy series in which most volume spikes are followed by a price drop of about 8%."""
    rng = np.random.default_rng(seed)
    is_spike = rng.random(length) < 0.1
    returns = rng.normal(0.008, 0.015, length)
    returns[1:] -= 0.09 * (is_spike & (rng.random(length) < 0.85))[:-1]
    volumes = (rng.uniform(800, 1200, length) * np.where(is_spike, 5, 1)).astype(int)
    bars = make_series(
        symbol, np.round(100 * np.cumprod(1 + returns - returns.mean()), 2), volumes
    )
    noisy_prices = {
        name: bars[name] + rng.normal(0, 0.5, length).round(2)
        for name in ("open", "high", "low")
    }
    return bars.assign(**noisy_prices)


def make_market_bars() -> pd.DataFrame:
    """Generate about 3,700 bars with a learnable signal, plus duplicates, restatements, late arrivals and nulls."""
    lengths = {
        "ACME": 700,
        "acme ": 500,
        'Brandt "B", Öl 商会': 600,
        "HEAVY": 1200,
        "ZED": 600,
        "BRIEF": 30,
        "ONCE": 1,
    }
    bars = pd.concat(
        [make_random_walk(*spec, seed) for seed, spec in enumerate(lengths.items())],
        ignore_index=True,
    )
    bars.loc[200:225, ["close", "volume"]] = bars.close[199], 0
    bars.loc[900, "close"] = 0.0
    restated = bars.sample(30, random_state=1).assign(
        close=lambda pdf: pdf.close + 0.25
    )
    bars = pd.concat(
        [bars, restated, bars.sample(10, random_state=2)], ignore_index=True
    )

    is_late = np.random.default_rng(3).random(len(bars)) < 0.02
    loaded_at = bars.ts + pd.to_timedelta(np.where(is_late, 400, 0), "D")
    bars = numbered(bars.iloc[loaded_at.argsort(kind="stable")]).astype(
        {"volume": "Int64"}
    )
    for i, name in enumerate(["symbol", "ts", *BAR_VALUES]):
        bars.loc[[100 + 37 * i, 2000 + 53 * i], name] = None
    return bars


def make_saved_model(
    model_id: int,
    stage: str,
    horizon: int,
    name: str,
    features: list[str],
    hidden_sizes: list[int],
    normalised: bool = False,
) -> dict:
    """Build a ``saved_models`` row with random weights and a scaler that roughly fits ``make_market_bars``."""
    rng = np.random.default_rng(model_id)
    feature_stats = {
        "open": (90.0, 30.0),
        "volume": (1400.0, 1200.0),
        "rsi_14": (55.0, 20.0),
        "macd": (0.0, 2.0),
    }
    means, scales = zip(
        *(feature_stats.get(feature, (5e4, 1e5)) for feature in features), strict=True
    )
    layers = []
    for n_inputs, n_units in pairwise([len(features), *hidden_sizes, 1]):
        has_norm = normalised and len(layers) < len(hidden_sizes)
        layer = {
            "weights": rng.normal(size=(n_units, n_inputs)).tolist(),
            "bias": rng.normal(size=n_units).tolist(),
        }
        norm_params = {
            key: rng.uniform(0.5, 2, n_units).tolist() if has_norm else None
            for key in NORM_FIELDS
        }
        layers.append(layer | norm_params)
    metadata = {
        "model_id": model_id,
        "stage": stage,
        "horizon": horizon,
        "model": name,
        "features": features,
    }
    return {**metadata, "means": list(means), "scales": list(scales), "layers": layers}


def make_models_df(spark: SparkSession, models: Sequence[dict]) -> DataFrame:
    return create_small_df(
        spark, [model.values() for model in models], SCHEMAS["saved_models"]
    )
