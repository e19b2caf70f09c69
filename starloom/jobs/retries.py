"""Loading sales with a queue for those whose keys have not arrived yet.

A load takes in the landing rounds that are new to it. Sales that only miss a key wait in the queue, with the keys
they wait for, and are tried again in each later round. What a load adds is logged before the fact grows: if a
load stops in between, the next one finishes it, so every sale loads exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.jobs.facts import fact_is_empty, read_fact, write_fact
from starloom.plans import facts as FA
from starloom.session import materialize_table, path_exists
from starloom.sources.landing import Warehouse

#: What a staged sale keeps in the queue.
STAGED = ["order_id", "product_id", "customer_code", "employee_id", "shipper_id", "order_date", "quantity", "unit_price", "discount"]
SURROGATES = ["customer_key", "product_key", "employee_key", "shipper_key", "supplier_key"]
RESULT = ["order_id", "product_id", "customer_code", "missing", "queued_execution", "extended_amount"]
STATE = "round int, high_water date, folder string, last_key bigint"


def _state(wh: Warehouse) -> Row | None:
    log = wh.path("logs", "sales_queue")
    return wh.spark.read.parquet(log).orderBy(F.desc("round")).first() if path_exists(wh.spark, log) else None


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _finish(wh: Warehouse, state: Row) -> None:
    """Append the rows that the state names, unless the fact has them."""
    top_key = 0 if fact_is_empty(wh) else read_fact(wh).agg(F.max("fact_sales_key")).first()[0]
    if top_key < state["last_key"]:
        write_fact(wh, wh.spark.read.parquet(f"{state['folder']}/added"), mode="append" if top_key else "overwrite")


def retried(waiting: DataFrame, staged: DataFrame, dims: FA.Dimensions, rounds: range) -> tuple[DataFrame, DataFrame]:
    """(queued sales whose keys resolve in one of ``rounds``, those that still wait).

    ``waiting`` has a unique ``queue_id`` and its ``round_rank``; ``staged`` the rounds in which orders were staged
    again with sales to load. Sales that an order had queued before such a round are no longer tried, nor kept.
    """
    orders = materialize_table(waiting.select("order_id").distinct(), "waiting-orders")
    again = staged.select("order_id", F.col("round_rank").alias("again")).join(orders, "order_id", "left_semi").distinct()
    replaced = waiting.select("queue_id", "order_id", "round_rank").join(again, "order_id").where("again > round_rank")
    replaced = replaced.groupBy("queue_id").agg(F.min("again").alias("again"))
    first = F.greatest(F.col("round_rank") + 1, F.lit(rounds.start))
    last = F.least(F.col("again") - 1, F.lit(rounds.stop - 1))  # the smaller one that isn't null
    # Written, as is what it finds: the sales that still wait are worked out from both.
    tried = materialize_table(waiting.join(replaced, "queue_id", "left").withColumns({"first": first, "last": last}), "tried-sales")
    tries = tried.where("first <= last").select("queue_id", *STAGED, F.explode(F.sequence("first", "last")).alias("round_rank"))
    resolved = FA.resolve_keys(tries, dims).where("eligible")
    values = [c for c in resolved.columns if c not in ("queue_id", "round_rank")]
    loaded = resolved.groupBy("queue_id").agg(F.min(F.struct("round_rank", *values)).alias("sale")).select("queue_id", "sale.*")
    loaded = materialize_table(loaded, "found-sales")
    left = tried.where("again is null").select(*waiting.columns).join(loaded, "queue_id", "left_anti")
    return loaded, left


def load_sales_with_retries(wh: Warehouse, land: FA.Landing) -> DataFrame:
    """Load the new landing rounds, and queued sales whose keys have arrived since; one row per sale ever queued.

    A queued sale is loaded with the keys of the first round that knows them all, whatever its date, and doesn't
    move the high-water date. If its order is staged again before that, the new version replaces it. Returns
    ``order_id``, ``product_id``, ``customer_code``, ``missing`` (the keys it waited for), ``queued_execution``,
    ``loaded_execution`` (null while it waits) and ``extended_amount``; replaced sales are not listed.
    """
    spark, state = wh.spark, _state(wh)
    if state:
        _finish(wh, state)
    done, high_water = (state["round"], state["high_water"]) if state else (0, FA.FIRST_HIGH_WATER)
    dims = FA.Dimensions.build(land)
    load = FA.incremental_load(land, dims, from_round=done + 1, first_high_water=high_water)
    if load.rounds:
        evaluated = load.evaluated
        folder = f"{wh.path('facts', 'sales_queue')}/{load.rounds[-1][0]:06d}-{dt.datetime.now():%Y%m%dT%H%M%S%f}"
        executions = spark.createDataFrame([r[:2] for r in load.rounds], "round_rank int, execution bigint")

        unresolved = evaluated.where("status = 'rejected' and not (_bad_quantity or _bad_price or _bad_discount)")
        queued = unresolved.select(
            F.expr("uuid()").alias("queue_id"),
            *STAGED,
            "round_rank",
            F.col("reasons").alias("missing"),
            F.col("round_exec").alias("queued_execution"),
            FA.extended_amount().alias("extended_amount"),
        )
        if state:
            queued = queued.unionByName(spark.read.parquet(f"{state['folder']}/waiting"))
        queued = _written(queued, f"{folder}/queued")  # the random ids must not change any more

        past = evaluated.where("_day > high_water")
        loaded, waiting = retried(queued, past, dims, range(load.rounds[0][0], load.rounds[-1][0] + 1))
        loaded = _written(loaded.select("queue_id", "round_rank", "_day", *STAGED, *SURROGATES), f"{folder}/loaded")
        waiting.write.parquet(f"{folder}/waiting")
        outcome = loaded.select("queue_id", "round_rank").join(executions, "round_rank").join(queued.drop("round_rank"), "queue_id")
        outcome.select(*RESULT, F.col("execution").alias("loaded_execution")).write.parquet(f"{folder}/retried")

        top_key = 0 if fact_is_empty(wh) else read_fact(wh).agg(F.max("fact_sales_key")).first()[0]
        columns = ["round_rank", "_day", *STAGED, *SURROGATES]
        sales = evaluated.where("status = 'loaded'")
        added = _written(FA.fact_rows(sales.select(*columns).union(loaded.select(*columns)), top_key).drop("round_rank"), f"{folder}/added")
        newest, last_key = sales.agg(F.max("_day")).first()[0], added.agg(F.max("fact_sales_key")).first()[0]
        row = (load.rounds[-1][0], max(high_water, newest or high_water), folder, last_key or top_key)
        spark.createDataFrame([row], STATE).write.mode("append").parquet(wh.path("logs", "sales_queue"))
        _finish(wh, _state(wh))
    folders = [r["folder"] for r in spark.read.parquet(wh.path("logs", "sales_queue")).collect()]  # one per load
    waiting = spark.read.parquet(f"{_state(wh)['folder']}/waiting").withColumn("loaded_execution", F.lit(None).cast("bigint"))
    outcome = spark.read.parquet(*(f"{folder}/retried" for folder in folders)).unionByName(waiting.select(*RESULT, "loaded_execution"))
    return outcome.select(*RESULT[:-1], "loaded_execution", RESULT[-1])
