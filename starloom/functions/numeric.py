"""Exact decimal arithmetic for line amounts.

Spark's ``round`` on decimals rounds half away from zero, as the source does. Constants are
decimal literals so products keep every digit (``1 - discount`` stays ``decimal(6,4)``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def one() -> Column:
    """The decimal literal 1 (``decimal(1,0)``), so ``one() - discount`` keeps 4 places."""
    return F.lit(Decimal(1))


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount4(c) -> Column:
    """A single-precision discount's value rounded half away from zero to 4 places."""
    return _c(c).cast("decimal(5,4)")


def net_line_amount(quantity="quantity", unit_price="unit_price", discount="discount") -> Column:
    """Net amount of a landed order line: discount rounded to 4 places, then exact product."""
    return _c(quantity).cast("decimal(5,0)") * _c(unit_price) * (one() - discount4(discount))
