"""Fitting a batch that landed late into the versions that later batches have already made."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.operators.scd import classify_changes, versions_from_changes
from starloom.operators.versions import single_version


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, (left[c].eqNullSafe(right[c]) for c in columns))


def touched_keys(history: DataFrame, late: DataFrame, key: str, columns: list[str], execution: int) -> DataFrame:
    """Keys whose versions the ``late`` rows of batch ``execution`` change.

    A row that equals the version it falls into changes nothing: it neither splits that version nor holds other
    values than its last batch.
    """
    then = history.where((F.col("open_exec") < execution) & (F.col("close_exec").isNull() | (F.col("close_exec") > execution)))
    return late.join(then, (late[key] == then[key]) & _same(late, then, columns), "left_anti").select(key)


def splice_batch(
    history: DataFrame, rows: DataFrame, batches: DataFrame, key: str, type1: list[str], type2: list[str], key_name: str, execution: int
) -> DataFrame:
    """``history`` as it would be if batch ``execution`` had come in time.

    ``rows`` holds the staged rows of the batches applied so far and of the late one, ``batches`` one row for each
    of these. Only keys that the late batch changes are replayed; all others keep their rows. A version that
    exists before and after, known by its key and start, keeps its surrogate key; new ones get keys that no version
    had.
    """
    columns = type2 + type1
    late, _ = single_version(rows.where(F.col("etl_execution") == execution), key, columns)
    touched = touched_keys(history, late, key, columns, execution).persist()
    changes, _ = classify_changes(rows.join(touched, key, "left_semi"), key, type1, type2, batches)
    # Versions of one key can share a start when two batches ran on a day, so they are also counted.
    same_start = Window.partitionBy(key, "start_date").orderBy("open_exec")
    versions = versions_from_changes(changes, key, columns).withColumn("nth", F.row_number().over(same_start))
    known = history.join(touched, key, "left_semi").withColumn("nth", F.row_number().over(same_start))
    versions = versions.join(known.select(key, "start_date", "nth", key_name), [key, "start_date", "nth"], "left")
    top = history.agg(F.max(key_name)).first()[0] or 0
    added = number_rows(versions.where(F.col(key_name).isNull()).drop(key_name), ["open_exec", key], name=key_name, start=top)

    def moved(rank: str, opened: str) -> Column:  # later batches move up by one place
        return (F.col(rank) + (F.col(opened) > execution).cast("int")).alias(rank)

    ranks = {"open_rank": moved("open_rank", "open_exec"), "close_rank": moved("close_rank", "close_exec")}
    untouched = history.join(touched, key, "left_anti").select(*(ranks.get(c, F.col(c)) for c in history.columns))
    respliced = versions.where(F.col(key_name).isNotNull()).select(*history.columns).unionByName(added.select(*history.columns))
    return untouched.unionByName(respliced)


def version_changes(before: DataFrame, after: DataFrame, key: str, key_name: str) -> DataFrame:
    """Every version of either state, known by ``key`` and ``start_date``, and what became of it.

    ``change`` is 'added', 'removed', 'changed' (in any column but the surrogate key) or 'kept'. The other columns
    are those of ``after``, or of ``before`` where the version was removed.
    """
    values = [c for c in after.columns if c not in (key, "start_date", key_name)]

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, "start_date", F.struct(*after.columns).alias(name), F.struct(*values).alias(f"{name}_values"))

    both = packed(before, "old").join(packed(after, "new"), [key, "start_date"], "full")
    change = (
        F.when(F.col("new").isNull(), "removed")
        .when(F.col("old").isNull(), "added")
        .when(~F.col("old_values").eqNullSafe(F.col("new_values")), "changed")
        .otherwise("kept")
    )
    return both.select(change.alias("change"), F.coalesce("new", "old").alias("version")).select("change", "version.*")
