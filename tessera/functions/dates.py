"""Date and time columns: parsing zone-less text and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice and hourly-demand date layouts accepted by default, in the order tried.
DEFAULT_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")


def parse_ntz(c: str | Column, formats: tuple[str, ...] = DEFAULT_FORMATS) -> Column:
    """Parse text to a zone-less timestamp, trying each format; null when none fits.

    ``try_to_timestamp`` validates each layout, so the strict NTZ parse in the
    chosen branch never raises.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for fmt in formats:
        ok = F.try_to_timestamp(col, F.lit(fmt)).isNotNull()
        val = F.to_timestamp_ntz(col, F.lit(fmt))
        expr = F.when(ok, val) if expr is None else expr.when(ok, val)
    return expr


def parse_month(c: str | Column) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM' text to the first day of that month; null when invalid."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.try_to_date(col, "yyyy-MM-dd"), "month")


def year_month(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def weekday_sun0(ts: Column) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar parts of a timestamp as integer columns (weekday: Sunday = 0)."""
    return {
        "year_month": year_month(ts),
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "weekday": weekday_sun0(ts),
        "hour": F.hour(ts).cast("int"),
    }
