"""Date functions: calendar keys, boundary-counting differences and English names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """``YYYYMMDD`` integer key of a date or timestamp."""
    d = F.to_date(_c(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_between(start, end) -> Column:
    """Calendar days from ``date(start)`` to ``date(end)``: midnights crossed."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def years_between(start, end) -> Column:
    """Year boundaries crossed: ``year(end) - year(start)`` (31 Dec to 1 Jan counts 1)."""
    return F.year(_c(end)) - F.year(_c(start))


def month_name(c) -> Column:
    """Full English month name ('July')."""
    return F.date_format(_c(c), "MMMM")


def add_days(c, n: int) -> Column:
    """Shift a date or timestamp by ``n`` days, keeping the time of day."""
    return F.timestamp_add("DAY", F.lit(n), _c(c))
