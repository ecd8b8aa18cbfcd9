"""Calendar fields in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_month_start(ts: Column | str) -> Column:
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def utc_year_start(year: int) -> Column:
    return F.expr(f"make_timestamp({year}, 1, 1, 0, 0, 0, 'UTC')")
