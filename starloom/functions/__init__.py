"""Column expressions with the source system's semantics (text, dates, decimals)."""

from starloom.functions.dates import (
    date_key,
    days_between,
    month_name,
    years_between,
)
from starloom.functions.numeric import discount4, net_line_amount, one
from starloom.functions.text import (
    char_pad,
    cut,
    equals_ci,
    lower_per_char,
    length_rtrim,
    upper_per_char,
)

__all__ = [
    "char_pad",
    "cut",
    "date_key",
    "days_between",
    "discount4",
    "equals_ci",
    "length_rtrim",
    "lower_per_char",
    "month_name",
    "net_line_amount",
    "one",
    "upper_per_char",
    "years_between",
]
