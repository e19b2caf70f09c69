"""Text functions with the semantics of the mart's source database.

The source compares text ignoring case and trailing spaces while keeping accents, measures
length without trailing spaces, truncates on a cast to a bounded type and treats NULL as
empty in concatenation. Every function here is a built-in Spark expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Collation with the source's comparison rules: case-insensitive, trailing spaces ignored,
#: accents significant.
CI_RTRIM = "UTF8_LCASE_RTRIM"
CI = "UTF8_LCASE"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def length_rtrim(c) -> Column:
    """Number of characters without trailing spaces (``LEN``)."""
    return F.length(F.rtrim(_c(c)))


def cut(c, n: int) -> Column:
    """Cast to a bounded text type: keep the first ``n`` characters."""
    return F.substring(_c(c), 1, n)


def char_pad(c, n: int) -> Column:
    """Cast to ``CHAR(n)``: cut to ``n`` characters, then right-pad with spaces."""
    return F.rpad(_c(c), n, " ")


def substring_window(c, start: int, length: int) -> Column:
    """1-based slice covering positions ``start .. start+length-1`` (``SUBSTRING``).

    Positions before 1 are part of the window but hold no characters, so ``start=0,
    length=3`` yields two characters.
    """
    first = max(start, 1)
    count = max(start + length - first, 0)
    return _c(c).substr(F.lit(first), F.lit(count))


def charindex_ci(c, needle: str) -> Column:
    """1-based position of ``needle`` ignoring case, 0 when absent (``CHARINDEX``)."""
    return F.instr(F.collate(_c(c), CI), needle)


def replace_ci(c, search: str, replacement: str) -> Column:
    """Replace every case-insensitive match, left to right without overlap (``REPLACE``)."""
    replaced = F.replace(F.collate(_c(c), CI), F.lit(search), F.lit(replacement))
    return F.collate(replaced, "UTF8_BINARY")


def concat_null_empty(*cols) -> Column:
    """Concatenate with NULL counted as empty (``CONCAT``); never NULL."""
    return F.concat_ws("", *[_c(c) for c in cols])


def equals_ci(c, value) -> Column:
    """Equality ignoring case and trailing spaces, keeping accents and leading spaces."""
    other = value if isinstance(value, Column) else F.lit(value)
    return F.collate(_c(c), CI_RTRIM) == F.collate(other, CI_RTRIM)


def code_match_key(c) -> Column:
    """Join key for codes compared ignoring case and trailing spaces."""
    return F.lower(F.rtrim(_c(c)))


def _per_char(c: Column, fn) -> Column:
    """Apply a case mapping one character at a time, keeping characters whose mapping is
    not a single character. Only strings whose whole-string mapping changes length take
    the per-character path."""
    chars = F.regexp_extract_all(c, F.lit("(?s)."), 0)
    mapped = F.transform(chars, lambda ch: F.when(F.length(fn(ch)) == 1, fn(ch)).otherwise(ch))
    whole = fn(c)
    return F.when(F.length(whole) == F.length(c), whole).otherwise(F.array_join(mapped, ""))


def upper_per_char(c) -> Column:
    """Upper-case each character; characters with no single-character upper form stay (ß)."""
    return _per_char(_c(c), F.upper)


def lower_per_char(c) -> Column:
    """Lower-case each character; characters with no single-character lower form stay.

    Lower-casing a whole text would turn a capital sigma at the end of a word into its final form."""
    return _per_char(F.translate(_c(c), "Σ", "σ"), F.lower)


def like_ci(c, pattern: str) -> Column:
    """Whole-value match of a ``%``/``_`` pattern ignoring case; other characters literal."""
    escaped = pattern.replace("\\", "\\\\")
    return _c(c).ilike(escaped)
