"""Slowly changing dimensions replayed set-based over every landed batch at once.

Applying batches one after another has a closed form. After any batch that holds a key, the
key's open version carries exactly that batch's values (a new version takes all incoming
values; a type 1 change only happens when the type 2 columns already agree). So each batch's
change is found by comparing the key's row with its previous applied row (``lag`` over the
key's batches), versions open at ``new`` and ``type2`` rows, and a version's final values are
those of its last row. One shuffle by key replaces a loop of joins per batch, and the window
partition of a key holds at most one row per batch, however hot the key is elsewhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.operators.versions import single_version

#: Start of every key's first version, so facts older than the first load still resolve.
INITIAL_START = dt.date(1900, 1, 1)


def classify_changes(
    staged: DataFrame,
    key: str,
    type1: list[str],
    type2: list[str],
    batch_info: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Per key and batch, the change the replay applies.

    ``staged`` holds ``key``, the tracked columns and ``etl_execution``; ``batch_info`` one row
    per batch with ``etl_execution``, ``batch_rank`` and ``run_date``. Exact repeats count
    once; a key with differing rows in a batch is skipped for that batch and reported in the
    second result. ``change`` is 'new', 'type2', 'type1' or 'unchanged'.

    The batch table has one row per landing run and is broadcast, so no whole batch lands in one task. Rows move
    once, by their key, and are sorted once, which serves both the comparison within a batch and the one between
    batches.
    """
    cols = list(type2) + list(type1)
    different = staged.select(key, "etl_execution", *cols).repartition(key).dropDuplicates()
    different = different.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(key, "etl_execution")))
    clean = different.where("_rows = 1").drop("_rows")
    conflicts = different.where("_rows > 1").select(key, "etl_execution").dropDuplicates()
    batches = staged.sparkSession.createDataFrame(batch_info.collect(), batch_info.schema)
    clean = clean.join(F.broadcast(batches.select("etl_execution", "batch_rank", "run_date")), "etl_execution")
    w = Window.partitionBy(key).orderBy("etl_execution")
    geo = F.struct(*[F.col(c) for c in type2]) if type2 else F.lit(None)
    rest = F.struct(*[F.col(c) for c in type1]) if type1 else F.lit(None)
    prev_geo = F.lag(geo).over(w)
    prev_rest = F.lag(rest).over(w)
    first = F.row_number().over(w) == 1
    change = (
        F.when(first, "new")
        .when(F.lit(bool(type2)) & ~geo.eqNullSafe(prev_geo), "type2")
        .when(F.lit(bool(type1)) & ~rest.eqNullSafe(prev_rest), "type1")
        .otherwise("unchanged")
    )
    return clean.withColumn("change", change), conflicts


def versions_from_changes(changes: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Type 2 versions from classified rows.

    Columns: key, tracked columns (final values), ``start_date``, ``end_date``, ``open_exec``,
    ``open_rank``, ``close_exec``, ``close_rank``.
    """
    w = Window.partitionBy(key).orderBy("etl_execution")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.col("change").isin("new", "type2")
    start = F.when(F.col("change") == "new", F.lit(INITIAL_START)).otherwise(F.col("run_date"))
    staged = changes.withColumns(
        {
            "_opens": opens,
            "_start": F.last(F.when(opens, start), ignorenulls=True).over(upto),
            "_open_exec": F.last(F.when(opens, F.col("etl_execution")), ignorenulls=True).over(upto),
            "_open_rank": F.last(F.when(opens, F.col("batch_rank")), ignorenulls=True).over(upto),
            "_next_opens": F.lead(opens).over(w),
            "_next_date": F.lead("run_date").over(w),
            "_next_exec": F.lead("etl_execution").over(w),
            "_next_rank": F.lead("batch_rank").over(w),
        }
    )
    last_of_version = F.col("_next_opens").isNull() | F.col("_next_opens")
    closed = F.coalesce(F.col("_next_opens"), F.lit(False))
    return staged.where(last_of_version).select(
        key,
        *cols,
        F.col("_start").alias("start_date"),
        F.when(closed, F.col("_next_date")).alias("end_date"),
        F.col("_open_exec").alias("open_exec"),
        F.col("_open_rank").alias("open_rank"),
        F.when(closed, F.col("_next_exec")).alias("close_exec"),
        F.when(closed, F.col("_next_rank")).alias("close_rank"),
    )


def key_versions(versions: DataFrame, key: str, key_name: str) -> DataFrame:
    """Surrogate key per version in order of (opening batch, natural key): keys handed out by
    earlier batches never move when later batches are replayed."""
    return number_rows(versions, ["open_exec", key], name=key_name, start=0)


def scd1_rows(changes: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Type 1 dimension rows: last applied values per key, with the first batch that held it."""
    packed = F.struct(*[F.col(c) for c in cols])
    agg = changes.groupBy(key).agg(
        F.max_by(packed, "etl_execution").alias("_v"),
        F.min("etl_execution").alias("open_exec"),
        F.min("batch_rank").alias("open_rank"),
    )
    return agg.select(key, *[F.col("_v")[c].alias(c) for c in cols], "open_exec", "open_rank")


def as_of_rank(history: DataFrame, rank: F.Column | int) -> DataFrame:
    """The dimension as it stood after the first ``rank`` batches (versions opened by then;
    versions closed later are still open)."""
    r = rank if isinstance(rank, F.Column) else F.lit(rank)
    return history.where(F.col("open_rank") <= r).withColumn(
        "end_date", F.when(F.col("close_rank") <= r, F.col("end_date"))
    )


def batch_counts(changes: DataFrame) -> DataFrame:
    """Per batch: rows applied, new keys, modified keys (type 1 or type 2)."""
    return changes.groupBy("etl_execution").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("change") == "new", 1).otherwise(0)).cast("bigint").alias("new"),
        F.sum(F.when(F.col("change").isin("type1", "type2"), 1).otherwise(0)).cast("bigint").alias("modified"),
    )


def merge_batch(
    history: DataFrame,
    staged: DataFrame,
    key: str,
    type1: list[str],
    type2: list[str],
    key_name: str,
    exec_id: int,
    run_date,
    batch_rank: int,
) -> tuple[DataFrame, DataFrame]:
    """Apply one newly landed batch to a dimension history: (next history, classified batch).

    ``history`` has the versions as :func:`versions_from_changes` and :func:`key_versions`
    build them (open versions have a NULL ``end_date``); ``staged`` holds the batch's staged
    rows. Only the batch and the open versions are joined, so a run costs the size of the
    batch plus the open versions, not the landed history. The result equals replaying all
    batches at once.
    """
    cols = list(type2) + list(type1)
    clean, _ = single_version(staged, key, cols)
    open_v = history.where(F.col("end_date").isNull())
    closed = history.where(F.col("end_date").isNotNull())
    prev = open_v.select(key, *[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_has"))
    j = clean.join(prev, key, "left")
    geo_same = F.lit(True)
    for c in type2:
        geo_same = geo_same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    rest_same = F.lit(True)
    for c in type1:
        rest_same = rest_same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    change = (
        F.when(F.col("_has").isNull(), "new")
        .when(~geo_same, "type2")
        .when(~rest_same, "type1")
        .otherwise("unchanged")
    )
    classified = j.withColumn("change", change).select(
        key, *cols, "change",
        F.lit(exec_id).cast("bigint").alias("etl_execution"),
        F.lit(run_date).alias("run_date"),
        F.lit(batch_rank).alias("batch_rank"),
    )
    touched = classified.where(F.col("change").isin("type1", "type2")).select(key, "change", *[F.col(c).alias(f"_n_{c}") for c in cols])
    o = open_v.join(touched, key, "left")
    is2 = F.col("change") == "type2"
    is1 = F.col("change") == "type1"
    kept_open = o.select(
        *[
            F.when(is1, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in cols
            else F.when(is2, F.lit(run_date)).otherwise(F.col(c)).alias(c) if c == "end_date"
            else F.when(is2, F.lit(exec_id).cast("bigint")).otherwise(F.col(c)).alias(c) if c == "close_exec"
            else F.when(is2, F.lit(batch_rank)).otherwise(F.col(c)).alias(c) if c == "close_rank"
            else F.col(c)
            for c in history.columns
        ]
    )
    opened = classified.where(F.col("change").isin("new", "type2")).select(
        key,
        *cols,
        F.when(F.col("change") == "new", F.lit(INITIAL_START)).otherwise(F.lit(run_date)).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(exec_id).cast("bigint").alias("open_exec"),
        F.lit(batch_rank).alias("open_rank"),
        F.lit(None).cast("bigint").alias("close_exec"),
        F.lit(None).cast("int").alias("close_rank"),
    )
    top = history.agg(F.coalesce(F.max(key_name), F.lit(0))).first()[0]
    keyed = number_rows(opened, [key], name=key_name, start=int(top))
    nxt = closed.unionByName(kept_open.select(*history.columns)).unionByName(keyed.select(*history.columns))
    return nxt, classified
