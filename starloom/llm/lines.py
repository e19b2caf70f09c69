"""Dropping lines that occur in many documents, such as navigation, banners and notices.

Lines are exploded and hashed, the documents per hash counted, and each text put together again from
the positions of the lines that stay.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize

#: Comes after every document id; rows without an id count as one document with this id.
LAST_ID = 2**63 - 1


def fingerprint(value: Column) -> Column:
    """128 bits that stand for ``value``: enough for trillions of different values."""
    return F.struct(F.xxhash64(F.lit(1), value).alias("a"), F.xxhash64(F.lit(2), value).alias("b"))


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: all but outer white space and ASCII case."""
    key = F.trim(line, F.lit(" \t\n\v\f\r"))
    ascii_only = F.char_length(key) == F.octet_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, max_docs: int = 1) -> DataFrame:
    """``docs`` with lines found in more than ``max_docs`` documents left only in the first of them.

    First is the smallest ``doc_id``. Keys shorter than ``min_chars`` code points never count as
    repeated. ``text`` holds the lines that stay; ``n_lines`` (before) and ``n_dropped`` are added, in
    place of columns of these names. A null or empty text is one empty line. Rows with the same
    ``doc_id`` are one document, and so are all rows without one, which comes last.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc"),
        F.coalesce("text", F.lit("")).alias("body"),
    ).withColumn("version", F.xxhash64("body"))  # tells rows of one id apart

    lines = rows.select("doc", "version", F.posexplode(F.split("body", "\n")).alias("position", "line"))
    keys = (
        lines.withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "version", "position", fingerprint(F.col("key")).alias("key"))
    )
    documents = F.count_distinct("doc") if max_docs > 1 else F.when(F.min("doc") < F.max("doc"), 2).otherwise(1)
    repeated = keys.groupBy("key").agg(F.min("doc").alias("first"), documents.alias("n")).where(F.col("n") > max_docs)
    # Written first, so that the join can split the rows of a line that is in most documents.
    repeated = materialize(repeated)
    dropped = (
        keys.join(repeated, "key")
        .where(F.col("doc") > F.col("first"))
        .groupBy("doc", "version")
        .agg(F.collect_set("position").alias("dropped"))
    )
    numbers = F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1)
    kept = F.transform(F.array_except(numbers, "dropped"), lambda i: F.get("lines", i))
    return (
        rows.join(dropped, ["doc", "version"], "left")
        .withColumn("lines", F.split("body", "\n"))
        .withColumn("n_lines", F.size("lines").cast("bigint"))
        .withColumn("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint"))
        .withColumn("body", F.when(F.col("dropped").isNull(), F.col("body")).otherwise(F.array_join(kept, "\n")))
        .select("row.*", *(F.col(c).alias(f"new {c}") for c in ("body", "n_lines", "n_dropped")))
        .withColumns({"text": F.col("new body"), "n_lines": F.col("new n_lines"), "n_dropped": F.col("new n_dropped")})
        .drop("new body", "new n_lines", "new n_dropped")
    )
