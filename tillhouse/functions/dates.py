"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts_col}) / {_SECONDS_PER_DAY})))"
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * _SECONDS_PER_DAY)


def format_year(date_col: Column | str) -> Column:
    """Format a date as ``yyyy``."""
    return F.lpad(F.year(date_col).cast("string"), 4, "0")


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``MM``."""
    return F.lpad(F.month(date_col).cast("string"), 2, "0")


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.concat(format_year(date_col), F.lit("-"), format_month(date_col))


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted string."""
    return F.trunc(date_col, "month")


def order_month_partitions() -> dict[str, Column]:
    """Return the ``year`` and ``month`` partition columns derived from ``order_date``."""
    return {"year": format_year("order_date"), "month": format_month("order_date")}
