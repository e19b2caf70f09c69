"""The mart refresh: land, stage, bring the dimensions up to date and load the new sales.

Flows run one after another and stop at the first that fails; its error goes to the log. Every finished flow is
recorded, so a resumed refresh goes on where the last one stopped.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import DEFAULT_LOAD_TIME, run_in_order, writer
from starloom.jobs.facts import read_fact, write_fact
from starloom.jobs.landing import LANDING_FLOWS, land_flow
from starloom.jobs.maintained import stored_dimensions, update_dimension
from starloom.jobs.staging import STAGING_FLOWS, run_staging
from starloom.plans import facts as FA
from starloom.session import path_exists
from starloom.sources.landing import Warehouse, batch_ids
from starloom.sources.runlog import log_runs, next_run_id

RESULT = "flow string, rows_in bigint, rows_new bigint, rows_modified bigint"


class Progress:
    """Finished flows of the refreshes with one load time, as a small table in the warehouse."""

    def __init__(self, wh: Warehouse, load_time: dt.datetime, resume: bool):
        self.spark, self.path = wh.spark, wh.path("logs", "refresh_" + load_time.strftime("%Y%m%dT%H%M%S"))
        rows = self.spark.read.parquet(self.path).collect() if path_exists(self.spark, self.path) else []
        last = max((r["attempt"] for r in rows), default=0)
        self.attempt = max(last, 1) if resume else last + 1
        self.finished = {r["flow"]: (r["rows_in"], r["rows_new"], r["rows_modified"]) for r in rows if r["attempt"] == self.attempt}

    def record(self, flow: str, counts: tuple) -> None:
        row = self.spark.createDataFrame([(flow, *counts, self.attempt)], RESULT + ", attempt int")
        row.write.mode("append").parquet(self.path)


def load_new_sales(wh: Warehouse) -> tuple[int, int, int]:
    """Append the landing rounds that the fact lacks: (staged rows, appended rows, 0).

    The log of rounds says which is the last one loaded; the high-water date and the largest key come from the
    fact. Only orders and lines of newer rounds are read.
    """
    land = FA.Landing.from_warehouse(wh)
    log = wh.path("logs", "fact_sales_rounds")
    first, high_water, top_key, mode = 1, FA.FIRST_HIGH_WATER, 0, "overwrite"
    if path_exists(wh.spark, log):
        last = wh.spark.read.parquet(log).agg(F.max("etl_execution")).first()[0]
        first = 1 + sum(b <= last for b in batch_ids(land.orders))
        newest = read_fact(wh).agg(F.max("order_date_key").alias("day"), F.max("fact_sales_key").alias("key")).first()
        if newest["key"]:
            high_water, top_key = dt.datetime.strptime(str(newest["day"]), "%Y%m%d").date(), newest["key"]
        mode = "append"
    load = FA.incremental_load(land, stored_dimensions(wh), from_round=first, first_high_water=high_water)
    if not load.rounds:
        return 0, 0, 0
    rounds = load.accounting().collect()  # one row per landing run
    write_fact(wh, load.fact(top_key).drop("round_rank"), mode=mode)
    load.rejects().write.mode(mode).parquet(wh.path("facts", "fact_sales_rejects"))
    wh.spark.createDataFrame(rounds, load.accounting().schema).write.mode(mode).parquet(log)
    return sum(r["staged"] for r in rounds), sum(r["loaded"] for r in rounds), 0


def refresh_flows(wh: Warehouse, load_time: dt.datetime, extracts: dict[str, DataFrame]) -> list:
    """Name and function of every flow, in order; each returns (rows read, rows new, rows modified)."""

    def land(flow):
        rows = land_flow(wh, flow, load_time, extracts=extracts).rows_landed
        return rows, rows, 0

    def stage(flow):
        _, staged, rejected = run_staging(wh, flow, load_time, next_run_id(wh.run_log()))
        return staged + rejected, staged, 0

    def logged(flow, load):
        started = dt.datetime.now()
        counts = load()
        log_runs(wh, next_run_id(wh.run_log()), [(flow, counts[1] + counts[2], *counts[1:])], started)
        return counts

    def dimension(name):
        landed = FA.Landing.from_warehouse(wh)
        if name == "product":
            update_dimension(wh, landed, "supplier")  # products and their suppliers land together
        return update_dimension(wh, landed, name)

    flows = [(f"land_{f}", partial(land, f)) for f in LANDING_FLOWS] + [(f, partial(stage, f)) for f in STAGING_FLOWS]
    flows += [(f"dim_{d}", partial(logged, f"dim_{d}", partial(dimension, d))) for d in ("customer", "employee", "product", "shipper")]
    return [*flows, ("fact_sales", partial(logged, "fact_sales", partial(load_new_sales, wh)))]


def mart_refresh(
    spark: SparkSession,
    source: str,
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
    root: str | None = None,
    resume: bool = False,
    extracts: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Run the whole refresh; one row per flow that ran, with the rows it read, added and changed.

    ``extracts`` holds new source rows by landing table (``land_orders``, ...); a table without any lands its
    newest snapshot again. With unchanged sources, dimensions and fact gain no rows. ``resume`` continues the last
    refresh with this load time after its last finished flow.
    """
    wh = writer(spark, source, root)
    progress = Progress(wh, load_time, resume)
    done = run_in_order(refresh_flows(wh, load_time, extracts or {}), progress.finished, progress.record)
    return spark.createDataFrame([(flow, *counts) for flow, counts in done], RESULT)
