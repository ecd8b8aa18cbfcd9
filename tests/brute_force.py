"""Plain single-machine versions of the calculations, written from their definitions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from downdraft.operators.indicators import INDICATOR_COLUMNS

SERIES_ORDER = ["symbol", "ts", "bar_id"]


def _trailing(values: pd.Series, rows: int, function) -> pd.Series:
    return values.rolling(rows).apply(function, raw=True)


def _sample_sd(values: np.ndarray) -> float:
    return values.std(ddof=1)


def _over(numerator: pd.Series, denominator: pd.Series) -> pd.Series:
    return numerator / denominator.where(denominator != 0)


def smooth(values: pd.Series, span: int) -> pd.Series:
    averages = [values.iloc[0]]
    for value in values.iloc[1:]:
        averages.append(averages[-1] + (value - averages[-1]) * 2 / (span + 1))
    return pd.Series(averages, values.index)


def _series_features(bars: pd.DataFrame) -> pd.DataFrame:
    close = bars.close
    volume = bars.volume.astype(float)
    change = close.diff().fillna(0)
    gain = {lag: _over(close, close.shift(lag)) - 1 for lag in (1, 3, 5)}
    mean = _trailing(close, 20, np.mean)
    spread = _trailing(close, 20, _sample_sd)
    line = smooth(close, 12) - smooth(close, 26)
    return bars.assign(
        sma_20=mean,
        ema_20=smooth(close, 20),
        rsi_14=100
        * _over(
            _trailing(change.clip(lower=0), 14, np.sum),
            _trailing(change.abs(), 14, np.sum),
        ),
        bollinger_upper_20=mean + 2 * spread,
        bollinger_lower_20=mean - 2 * spread,
        macd=line,
        macd_signal=smooth(line, 9),
        volatility_10=_trailing(gain[1], 10, _sample_sd),
        obv=(np.sign(change) * volume).cumsum(),
        **{f"lag_close_change_{lag}": 100 * values for lag, values in gain.items()},
        drawdown_pct=100 * (_over(close, close.cummax()) - 1),
        volume_spike_10=_over(volume, _trailing(volume, 10, np.mean)),
        price_to_sma_50=_over(close, _trailing(close, 50, np.mean)),
        volatility_ratio=_over(
            _trailing(gain[1], 5, _sample_sd), _trailing(gain[1], 20, _sample_sd)
        ),
    )


def feature_table(
    bars: pd.DataFrame, order: Sequence[str] = SERIES_ORDER
) -> pd.DataFrame:
    complete = (
        bars.dropna()
        .astype({"volume": int})
        .sort_values(list(order), ignore_index=True)
    )
    return pd.concat(_series_features(one) for _, one in complete.groupby("symbol"))


def outcome_table(bars: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """The scorable bars in series order, with the ``label``, ``fall`` and ``label_ts`` of a horizon."""
    rows = feature_table(bars)
    later = rows.groupby("symbol")[["close", "ts"]].shift(-horizon)
    label = (later.close < rows.close * 0.95).astype(float).where(later.close.notna())
    outcomes = rows.assign(
        label=label,
        fall=_over(rows.close - later.close, rows.close) * 100,
        label_ts=later.ts,
    )
    return outcomes.dropna(subset=list(INDICATOR_COLUMNS))


def logistic_optimum(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """The penalised optimum's coefficients, intercept last, and its objective per row."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(200):
        chance = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T @ (x * (chance * (1 - chance))[:, None]) + penalty
        weights -= 0.5 * np.linalg.solve(
            hessian, x.T @ (chance - y) + penalty @ weights
        )
    z = x @ weights
    return weights, (
        np.sum(np.log1p(np.exp(z)) - y * z) + weights @ penalty @ weights / 2
    ) / len(y)


def last_layer_value(model: dict, rows: pd.DataFrame) -> np.ndarray:
    """Apply a row of ``saved_models`` to unscaled feature rows."""
    x = (rows[list(model["features"])].to_numpy(float) - model["means"]) / model[
        "scales"
    ]
    for number, layer in enumerate(model["layers"]):
        x = (x.clip(min=0) if number else x) @ np.array(layer["weights"]).T + layer[
            "bias"
        ]
        if layer["norm_mean"] is not None:
            x = (x - layer["norm_mean"]) / np.sqrt(np.add(layer["norm_var"], 1e-5))
            x = x * layer["norm_gain"] + layer["norm_shift"]
    return x[:, 0]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )
