"""Integrity checks: required values, keys, references, value checks and text widths.

Each check returns the offending rows (or groups) rather than failing, so a load can both
report and quarantine; every check is one aggregation or anti-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_required(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any required column."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``copies``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def orphans(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent_column`` value."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def failed_checks(checks: dict[str, Column]) -> dict[str, Column]:
    """Boolean 'fails' columns: a check that evaluates to NULL passes."""
    return {name: F.coalesce(~cond, F.lit(False)) for name, cond in checks.items()}


def overlong_values(df: DataFrame, widths: dict[str, int], keys: list[str]) -> DataFrame:
    """One row per (keys, column, value) whose value has more characters than its width.

    The columns are unpivoted with ``stack`` so every width check is one pass."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in widths)
    long = df.select(*keys, F.expr(f"stack({len(widths)}, {pairs}) AS (column_name, value)"))
    width_map = F.create_map(*[x for c, w in widths.items() for x in (F.lit(c), F.lit(w))])
    long = long.withColumn("width", width_map[F.col("column_name")]).withColumn("length", F.length("value"))
    return long.where(F.col("value").isNotNull() & (F.col("length") > F.col("width")))


def conversion_violations(extract: DataFrame, declared: T.StructType, key: str) -> DataFrame:
    """Values of a text ``extract`` that a strict load would fail on: those that don't fit their declared types.

    All columns are checked in one pass. One row per distinct ``key``, column and value, with the number of ``rows``
    that share it. NULL fits every type, and so does any text a text column.
    """
    typed = [f for f in declared.fields if not isinstance(f.dataType, T.StringType)]
    checks = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f.name).alias("value"),
            F.lit(f.dataType.simpleString()).alias("declared_type"),
            (F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias("violated"),
        )
        for f in typed
    ]
    broken = extract.select(F.col(key).try_cast(declared[key].dataType).alias(key), F.inline(F.filter(F.array(*checks), lambda c: c["violated"])))
    return broken.groupBy(key, "column_name", "value", "declared_type").agg(F.count("*").alias("rows"))
