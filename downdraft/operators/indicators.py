"""Technical indicators.

Each factory function defines an indicator, and ``add_indicators`` computes any combination of them
in one shuffle, reusing shared windows::

    add_indicators(bars, [sma(50), rsi(), atr()])

Windows are measured in bars, not days, and are partitioned by symbol. A value is null until its window
is full and on division by zero. Bars must be complete (see ``drop_incomplete``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downdraft.conventions import require_columns, require_positive
from downdraft.plans.ranges import Ordering
from downdraft.plans.series import BY_SYMBOL, add_series_columns
from downdraft.plans.steps import (
    RollingStddev,
    RollingMean,
    RunningMax,
    RunningSum,
    Shifted,
    Stage,
    get_window_extent,
)

IS_PRECOMPUTED = "_settled"

_CHANGE = "coalesce(close - _previous_close, 0)"
_RETURN = "(try_divide(close, _previous_close) - 1)"


@dataclass(frozen=True)
class Indicator:
    """An indicator's output columns, defined as SQL ``formulas`` over bar columns and named helper columns.

    ``windows`` are helpers over bounded window frames. ``totals`` are cumulative over the full
    history, in stages that may depend on earlier ones. All may reference ``_previous_close``.
    """

    formulas: Mapping[str, str]
    windows: Stage = field(default_factory=dict)
    totals: Sequence[Stage] = ()
    inputs: Sequence[str] = ()


def sma(window: int = 20) -> Indicator:
    """Define the simple moving average (SMA) of the close."""
    mean, windows = _rolling_mean("close", "close", window)
    return Indicator({f"sma_{window}": mean}, windows)


def ema(span: int = 20) -> Indicator:
    """Define the exponential moving average (EMA), seeded with the first close, with alpha = 2/(span+1)."""
    residual, totals = _close_minus_ema(span)
    return Indicator({f"ema_{span}": f"close - {residual}"}, totals=[totals])


def rsi(window: int = 14) -> Indicator:
    """Define the relative strength index (RSI): gains as a percentage of absolute changes, using simple means."""
    mean_gain, gain_windows = _rolling_mean("gain", f"greatest({_CHANGE}, 0)", window)
    mean_abs_change, change_windows = _rolling_mean("move", f"abs({_CHANGE})", window)
    return Indicator(
        {f"rsi_{window}": f"100 * try_divide({mean_gain}, {mean_abs_change})"},
        {**gain_windows, **change_windows},
    )


def bollinger_bands(window: int = 20, num_stddevs: float = 2) -> Indicator:
    """Define bands ``num_stddevs`` sample standard deviations above and below the rolling mean close."""
    mean, mean_windows = _rolling_mean("close", "close", window)
    stddev, stddev_windows = _rolling_stddev("close", "close", window)
    formulas = {
        f"bollinger_upper_{window}": f"{mean} + {num_stddevs} * {stddev}",
        f"bollinger_lower_{window}": f"{mean} - {num_stddevs} * {stddev}",
    }
    return Indicator(formulas, {**mean_windows, **stddev_windows})


def macd(short_span: int = 12, long_span: int = 26, signal_span: int = 9) -> Indicator:
    """Define the MACD line (short EMA minus long EMA) and the signal line (EMA of the MACD line)."""
    short_residual, short_stage = _close_minus_ema(short_span)
    long_residual, long_stage = _close_minus_ema(long_span)
    macd_line = f"({long_residual} - {short_residual})"
    decay = _ema_decay(signal_span)
    if signal_span in (short_span, long_span):
        second_pass = {
            "_macd_signal": RunningSum(f"{1 - decay!r}D * {macd_line}", decay)
        }
        return Indicator(
            {"macd": macd_line, "macd_signal": "_macd_signal"},
            totals=[{**short_stage, **long_stage}, second_pass],
        )

    # Smoothing a residual (close - EMA) of decay p with a different decay q gives (1 - q) p / (p - q) times
    # its difference from the residual of decay q, so the signal needs no second pass over the MACD line.
    signal_residual, signal_stage = _close_minus_ema(signal_span)
    short_smoothed, long_smoothed = (
        f"{(1 - decay) * _ema_decay(span) / (_ema_decay(span) - decay)!r}D * ({residual} - {signal_residual})"
        for span, residual in ((short_span, short_residual), (long_span, long_residual))
    )
    formulas = {
        "macd": macd_line,
        "macd_signal": f"{long_smoothed} - ({short_smoothed})",
    }
    return Indicator(formulas, totals=[{**short_stage, **long_stage, **signal_stage}])


def volatility(window: int = 10) -> Indicator:
    """Define the rolling sample standard deviation of one-bar returns, as a fraction and not annualised."""
    stddev, windows = _rolling_stddev("return", _RETURN, window)
    return Indicator({f"volatility_{window}": stddev}, windows)


def rate_of_change(window: int = 10) -> Indicator:
    """Define the percent change of the close over the window."""
    return _percent_changes({f"roc_{window}": window})


def atr(window: int = 14) -> Indicator:
    """Define the average true range (ATR): the mean high-low range, extended to include the previous close."""
    true_range = (
        "greatest(high - low, abs(high - _previous_close), abs(low - _previous_close))"
    )
    mean, windows = _rolling_mean("true_range", true_range, window)
    return Indicator({f"atr_{window}": mean}, windows, inputs=["high", "low"])


def obv() -> Indicator:
    """Define on-balance volume (OBV): the running sum of volume, signed by the change in the close."""
    balance = RunningSum(f"sign({_CHANGE}) * volume")
    return Indicator(
        {"obv": "_volume_balance"},
        totals=[{"_volume_balance": balance}],
        inputs=["volume"],
    )


def lag_returns(lags: Sequence[int] = (1, 3, 5)) -> Indicator:
    """Define the percent change of the close over each lag."""
    return _percent_changes({f"lag_close_change_{lag}": lag for lag in lags})


def drawdown() -> Indicator:
    """Define the percent change from the running maximum close."""
    formula = "try_divide(close - _peak_close, _peak_close) * 100"
    return Indicator(
        {"drawdown_pct": formula}, totals=[{"_peak_close": RunningMax("close")}]
    )


def volume_spike(window: int = 10) -> Indicator:
    """Define the ratio of volume to its rolling mean, which includes the current bar."""
    mean, windows = _rolling_mean("volume", "volume", window)
    return Indicator(
        {f"volume_spike_{window}": f"try_divide(volume, {mean})"},
        windows,
        inputs=["volume"],
    )


def price_to_sma(window: int = 50) -> Indicator:
    """Define the ratio of the close to its simple moving average."""
    mean, windows = _rolling_mean("close", "close", window)
    return Indicator({f"price_to_sma_{window}": f"try_divide(close, {mean})"}, windows)


def volatility_ratio(short_window: int = 5, long_window: int = 20) -> Indicator:
    """Define the ratio of short-window to long-window volatility."""
    short_stddev, short_stage = _rolling_stddev("return", _RETURN, short_window)
    long_stddev, long_stage = _rolling_stddev("return", _RETURN, long_window)
    return Indicator(
        {"volatility_ratio": f"try_divide({short_stddev}, {long_stddev})"},
        {**short_stage, **long_stage},
    )


def bar_number() -> Indicator:
    """Define the 1-based row number of each bar within its series."""
    return Indicator(
        {"bar_no": "_bars_so_far"}, totals=[{"_bars_so_far": RunningSum("1")}]
    )


def _rolling_mean(label: str, term: str, window: int) -> tuple[str, Stage]:
    require_positive(window=window)
    name = f"_mean_{label}_{window}"
    return name, {name: RollingMean(term, window)}


def _rolling_stddev(label: str, term: str, window: int) -> tuple[str, Stage]:
    require_positive(window=window)
    name = f"_deviation_{label}_{window}"
    return name, {name: RollingStddev(term, window)}


def _percent_changes(lags: Mapping[str, int]) -> Indicator:
    require_positive(lags=list(lags.values()))
    formulas = {
        name: f"100 * (try_divide(close, _close_back_{lag}) - 1)"
        for name, lag in lags.items()
    }
    return Indicator(
        formulas,
        {f"_close_back_{lag}": Shifted("close", -lag) for lag in lags.values()},
    )


def _ema_decay(span: int) -> float:
    require_positive(span=span)
    return 1 - 2 / (span + 1)


def _close_minus_ema(span: int) -> tuple[str, Stage]:
    """Return the column name and stage for close - EMA, computed as a decaying sum of changes in the close."""
    name = f"_gap_to_ema_{span}"
    decay = _ema_decay(span)
    return name, {name: RunningSum(f"{decay!r}D * {_CHANGE}", decay)}


def _merge_mappings(mappings: Iterable[Mapping]) -> dict:
    return {name: value for mapping in mappings for name, value in mapping.items()}


def _build_cumulative_stages(indicators: Sequence[Indicator]) -> list[Stage]:
    return [
        _merge_mappings(stages)
        for stages in zip_longest(
            *(indicator.totals for indicator in indicators), fillvalue={}
        )
    ]


def _build_stages(
    indicators: Sequence[Indicator], totals: Sequence[Stage]
) -> list[Stage]:
    """Build the stages, merging the bounded windows into the first cumulative stage so they share one pass."""
    windows = _merge_mappings(
        [*(indicator.windows for indicator in indicators), *totals[:1]]
    )
    return [{"_previous_close": Shifted("close", -1)}, windows, *totals[1:]]


def get_output_columns(indicators: Sequence[Indicator]) -> list[str]:
    return [name for indicator in indicators for name in indicator.formulas]


def get_state_columns(indicators: Sequence[Indicator]) -> list[str]:
    """Return the names of the cumulative state columns that ``resume_indicators`` needs."""
    return list(_merge_mappings(_build_cumulative_stages(indicators)))


def get_lookback_rows(indicators: Sequence[Indicator]) -> int:
    """Return a lookback, in bars, that covers all the bounded windows."""
    return get_window_extent(_build_stages(indicators, []))[0]


# Indicators used as model features, in the column order of the feature table.
MODEL_INDICATORS = (
    sma(),
    ema(),
    rsi(),
    bollinger_bands(),
    macd(),
    volatility(),
    obv(),
    lag_returns(),
    drawdown(),
    volume_spike(),
    price_to_sma(),
    volatility_ratio(),
)
INDICATOR_COLUMNS = tuple(get_output_columns(MODEL_INDICATORS))
LOOKBACK_ROWS = get_lookback_rows(MODEL_INDICATORS)

# Number of bars at the start of each series before the longest model indicator window is full.
WARMUP_ROWS = get_window_extent(
    [_merge_mappings(indicator.windows for indicator in MODEL_INDICATORS)]
)[0]


def add_indicators(
    bars: DataFrame,
    indicators: Sequence[Indicator] = MODEL_INDICATORS,
    ordering: Ordering = BY_SYMBOL,
    keep_state: bool = False,
) -> DataFrame:
    """Append the indicator columns to every bar, plus those from ``get_state_columns`` if ``keep_state`` is set."""
    return _compute_indicators(
        bars, indicators, _build_cumulative_stages(indicators), ordering, keep_state
    )


def resume_indicators(
    bars: DataFrame,
    indicators: Sequence[Indicator] = MODEL_INDICATORS,
    ordering: Ordering = BY_SYMBOL,
) -> DataFrame:
    """Compute indicators and state incrementally, without reading the full history of each series.

    Each series in ``bars`` must start with its last ``get_lookback_rows`` unchanged bars (all of them,
    if there are fewer), flagged by the ``IS_PRECOMPUTED`` column. The last of these holds the stored
    state (see ``get_state_columns``), which is null on the others. Only newly computed bars are returned.
    """
    stored_names = {name: f"_stored{name}" for name in get_state_columns(indicators)}
    totals = [
        {
            name: replace(
                step, term=f"IF({IS_PRECOMPUTED}, {stored_names[name]}, {step.term})"
            )
            for name, step in stage.items()
        }
        for stage in _build_cumulative_stages(indicators)
    ]
    resumed_df = _compute_indicators(
        bars.withColumnsRenamed(stored_names),
        indicators,
        totals,
        ordering,
        keep_state=True,
    )
    return resumed_df.filter(f"NOT {IS_PRECOMPUTED}").drop(
        IS_PRECOMPUTED, *stored_names.values()
    )


def _compute_indicators(
    bars: DataFrame,
    indicators: Sequence[Indicator],
    totals: Sequence[Stage],
    ordering: Ordering,
    keep_state: bool,
) -> DataFrame:
    require_columns(
        bars,
        ["close", *(name for indicator in indicators for name in indicator.inputs)],
    )
    output_columns = get_output_columns(indicators)
    if len(set(output_columns)) < len(output_columns):
        raise ValueError(
            f"two indicators have the same output column: {output_columns}"
        )
    stages = _build_stages(indicators, totals)
    formulas = {
        name: F.expr(sql)
        for name, sql in _merge_mappings(
            indicator.formulas for indicator in indicators
        ).items()
    }
    helper_columns = _merge_mappings(stages).keys() - (
        _merge_mappings(totals) if keep_state else ()
    )
    return (
        add_series_columns(bars, *stages, ordering=ordering)
        .withColumns(formulas)
        .drop(*helper_columns)
    )
