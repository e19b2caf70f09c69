"""Newest landed version of keyed rows, and exact-repeat handling within a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts at a time, about 300 MB of memory.
ROWS_PER_TASK = 500_000


def in_bounded_parts(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` dealt out by ``key`` to so many partitions that each stays small, however large the table is.

    Small tables are left as they are. The count reads no columns of a stored table."""
    parts = -(-df.count() // rows_per_task)
    return df.repartition(parts, key) if parts > df.sparkSession.sparkContext.defaultParallelism else df


def newest_batch_rows(df: DataFrame, key: str | list[str], batch_col: str = "etl_execution") -> DataFrame:
    """Rows of each key from the largest batch holding that key (all such rows kept).

    One shuffle on the key; the window's partition holds one key's rows, whose size is
    bounded by how often that key was landed, not by how many rows the key's customer has.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys)
    return (
        df.withColumn("_top", F.max(batch_col).over(w))
        .where(F.col(batch_col) == F.col("_top"))
        .drop("_top")
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """Each order's rows from its newest landing, exact repeats counted once."""
    return newest_batch_rows(in_bounded_parts(orders, "order_id"), "order_id").dropDuplicates()


def current_lines(lines: DataFrame) -> DataFrame:
    """Each order's lines from the newest line landing holding the order, exact repeats once."""
    return newest_batch_rows(in_bounded_parts(lines, "order_id"), "order_id").dropDuplicates()


def single_version(df: DataFrame, key: str | list[str], value_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split keyed rows into (one row per key whose rows all agree, keys with differing rows).

    Exact repeats count once. The aggregation compares the smallest and largest value
    struct per key, so it partially aggregates before the shuffle and a hot key costs no
    more than any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(c) for c in value_cols])
    grouped = df.groupBy(*keys).agg(F.min(packed).alias("_lo"), F.max(packed).alias("_hi"))
    agree = grouped.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    clean = agree.select(*keys, *[F.col("_lo")[c].alias(c) for c in value_cols])
    conflicts = grouped.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*keys)
    return clean, conflicts
