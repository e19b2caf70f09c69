"""Surrogate keys: contiguous numbers after an existing maximum, in a total order.

A global ``row_number()`` window would pull every row through one task. Instead rows are
range-partitioned on the order columns (ties land in one partition), sorted, and written once
with their place in their partition. Only one count per partition is needed to turn these places
into numbers, so the rows move once.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize_table

#: ``monotonically_increasing_id`` holds the partition above these bits and the place in it below.
PLACE_BITS = 33


def number_rows(
    df: DataFrame,
    order_cols: list,
    name: str = "row_number",
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... in the order of ``order_cols``.

    ``start`` may be a literal or a scalar column expression (an existing maximum). Equal
    order values receive distinct, arbitrary consecutive numbers.

    The range sampler's seed changes with every execution, so the partitioned rows are written
    (compressed, to the shared work folder) before they are counted and numbered.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    placed = ranged.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = materialize_table(placed, "numbered").withColumn("_part", F.shiftright("_place", PLACE_BITS))
    counts = sorted(placed.groupBy("_part").count().collect())  # one row per partition
    before = accumulate((n for _, n in counts), initial=0)
    offsets = df.sparkSession.createDataFrame([(part, n) for (part, _), n in zip(counts, before)], "_part bigint, _offset bigint")
    number = (start if isinstance(start, Column) else F.lit(start)).cast("bigint") + F.col("_offset")
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_part").withColumn(name, number + place + 1).drop("_part", "_place", "_offset")


def assign_new_keys(
    existing_keys: DataFrame, key_col: str, candidates: DataFrame, order_cols: list, name: str
) -> DataFrame:
    """Number ``candidates`` after the largest ``key_col`` of ``existing_keys`` (0 when empty)."""
    top = existing_keys.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("_m")).first()["_m"]
    return number_rows(candidates, order_cols, name=name, start=int(top))
