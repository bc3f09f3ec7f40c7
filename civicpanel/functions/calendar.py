"""Calendar column expressions, all JVM-side and codegen-friendly.

Days are ``DateType`` values taken from wall-clock timestamps, so no time-zone shift
can move an event to another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp (null stays null)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def day_name(day: Column | str) -> Column:
    """English three-letter weekday, ``Mon`` to ``Sun``."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "E")


def is_weekend(day: Column | str) -> Column:
    """1.0 on Saturday and Sunday, 0.0 on other days, null for a null day."""
    d = F.col(day) if isinstance(day, str) else day
    return F.when(d.isNull(), F.lit(None).cast("double")).when(
        F.dayofweek(d).isin(1, 7), F.lit(1.0)
    ).otherwise(F.lit(0.0))


def year_of(day: Column | str) -> Column:
    return F.year(F.col(day) if isinstance(day, str) else day)


def month_of(day: Column | str) -> Column:
    return F.month(F.col(day) if isinstance(day, str) else day)


def month_range_filter(ts: Column | str, year: int, month: int) -> Column:
    """Rows of one calendar month as a half-open range, which Parquet can push down."""
    c = F.col(ts) if isinstance(ts, str) else ts
    next_year, next_month = (year + 1, 1) if month == 12 else (year, month + 1)
    start = F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{next_year:04d}-{next_month:02d}-01 00:00:00").cast("timestamp_ntz")
    return (c >= start) & (c < end)
