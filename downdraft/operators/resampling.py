"""Resample intraday bars to daily bars, so horizons can be measured in trading days for every symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from downdraft.conventions import BAR_KEY, BAR_VALUES
from downdraft.functions.calendar import utc_date
from downdraft.operators.revisions import current_bars
from downdraft.plans.joins import LookupTable


def resample_daily(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and UTC day, with the ``price_bars`` schema.

    Each daily bar takes the timestamp and ID of the day's first bar. Incomplete bars are excluded,
    and bars delivered more than once are deduplicated to their latest version.
    """
    return _aggregate_ohlcv(
        current_bars(bars).groupBy("symbol", utc_date("ts"))
    ).select(*BAR_KEY, *BAR_VALUES)


def resample_by_trading_day(bars: DataFrame, markets: DataFrame) -> DataFrame:
    """Resample like ``resample_daily``, but per ``trading_day`` in the ``time_zone`` of each symbol's market.

    Uses the symbol's latest valid time zone, defaulting to UTC. A day starts an hour before local midnight,
    because feeds with different daylight saving transition dates timestamp daily bars an hour early.
    """
    noon_parts = (F.lit(part) for part in (2000, 1, 1, 12, 0, 0))
    valid_markets = markets.filter(
        F.try_make_timestamp(*noon_parts, "time_zone").isNotNull()
    )
    tz_lookup = LookupTable.build(
        valid_markets.groupBy("symbol").agg(
            F.max_by("time_zone", "listing_id").alias("time_zone")
        ),
        "symbol",
    )
    bars_with_tz = tz_lookup.join(
        current_bars(bars), lambda df, lookup_df: df.join(lookup_df, "symbol", "left")
    )
    trading_day = utc_date(
        F.from_utc_timestamp("ts", F.col("time_zone")) + F.expr("INTERVAL 1 HOUR")
    ).alias("trading_day")
    grouped_bars = bars_with_tz.fillna("UTC", ["time_zone"]).groupBy(
        "symbol", "time_zone", trading_day
    )
    return _aggregate_ohlcv(grouped_bars).select(
        *BAR_KEY, *BAR_VALUES, "trading_day", "time_zone"
    )


def _aggregate_ohlcv(grouped_bars: GroupedData) -> DataFrame:
    return grouped_bars.agg(
        F.min_by("bar_id", "ts").alias("bar_id"),
        F.min("ts").alias("ts"),
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
    )
