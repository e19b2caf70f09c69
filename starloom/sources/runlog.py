"""The run log: one row per flow run with who ran it, where, when and how many rows moved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import local_machine, local_user

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("user_name", T.StringType()),
        T.StructField("machine_name", T.StringType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("rows_total", T.LongType()),
        T.StructField("rows_new", T.LongType()),
        T.StructField("rows_modified", T.LongType()),
    ]
)


def next_run_id(log: DataFrame) -> int:
    """One more than the largest logged run id (1 for an empty log)."""
    top = log.agg(F.max("run_id")).first()[0]
    return int(top or 0) + 1


def log_runs(wh, first_id: int, runs: list[tuple], started_at: dt.datetime | None = None) -> None:
    """Append one run-log row for each (flow, rows in total, new rows, modified rows), with rising run ids."""
    started = started_at or dt.datetime.now()
    rows = [(first_id + i, local_user(), local_machine(), flow, started, *counts) for i, (flow, *counts) in enumerate(runs)]
    wh.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(wh.path("logs", "etl_runs"))


def latest_runs(log: DataFrame) -> DataFrame:
    """Newest run of each flow: latest_run_id, its started_at and the number of runs.

    ``max_by`` keeps this a single aggregation (partial aggregation before the shuffle);
    a NULL flow name forms its own group.
    """
    return log.groupBy(F.col("package_name").alias("flow")).agg(
        F.max("run_id").alias("latest_run_id"),
        F.max_by("started_at", "run_id").alias("started_at"),
        F.count(F.lit(1)).alias("runs"),
    )
