"""The sales fact kept current from the order and line landing streams, and the batch form of
the daily totals that :mod:`starloom.streaming.daily_totals` maintains incrementally.

Both streams are read as one union (a tag says which table a row came from). Every micro-batch
appends its rows to an arrival table (rewritten per batch id, so a replayed batch is idempotent).
Once all available input has arrived, the rounds that it touched are loaded, each of them once. The
final state therefore equals the batch result however the streams were cut or restarted, and the
work does not grow with the number of micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numeric import net_line_amount
from starloom.operators.versions import current_lines, current_orders
from starloom.session import path_exists
from starloom.streaming.sink import committed_versions, write_version


def tagged_union(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One stream of both landing tables; ``_table`` names the origin of each row."""
    o = orders.withColumn("_table", F.lit("land_orders"))
    l = lines.withColumn("_table", F.lit("land_order_details"))
    return o.unionByName(l, allowMissingColumns=True)


def arrived(spark: SparkSession, root: str, table: str, columns: list[str]) -> DataFrame:
    """Rows of ``table`` that have arrived, with the ``batch_id`` of their micro-batch."""
    return spark.read.parquet(f"{root}/arrived").where(F.col("_table") == table).select(*columns, "batch_id")


def record_arrivals(batch: DataFrame, root: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{root}/arrived/batch_id={batch_id}")


def stream_arrivals(
    spark: SparkSession, orders_source: str, lines_source: str, order_schema, line_schema, root: str, max_files_per_trigger: int
) -> int | None:
    """Record everything that is available in both streams; returns the newest micro-batch, None before the first."""
    orders = spark.readStream.schema(order_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(orders_source)
    lines = spark.readStream.schema(line_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(lines_source)
    query = (
        tagged_union(orders, lines)
        .writeStream.foreachBatch(lambda batch, batch_id: record_arrivals(batch, root, batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, f"{root}/arrived"):
        return None
    return spark.read.parquet(f"{root}/arrived").agg(F.max("batch_id")).first()[0]


def daily_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order date: orders with lines, lines and net amount over current lines."""
    o = current_orders(orders).where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    l = current_lines(lines).select("order_id", net_line_amount().alias("amount"))
    j = l.join(o, "order_id")
    return j.groupBy(F.to_date("order_date").alias("order_date")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("decimal(38,8)").alias("net_amount"),
    )


ORDER_COLUMNS = [
    "order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date", "ship_via", "freight",
    "ship_name", "ship_address", "ship_city", "ship_region", "ship_postal_code", "ship_country", "etl_load", "etl_execution",
]
LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount", "etl_load", "etl_execution"]


def replace_rounds(rows: DataFrame, path: str, rounds: list[tuple[int, int, int]]) -> None:
    """Write each round's rows in place of what its folder held, also where no rows are left.

    The rows are read once for all rounds."""
    spark = rows.sparkSession
    for rank, *_ in rounds:
        if path_exists(spark, folder := f"{path}/round_rank={rank}"):
            spark.createDataFrame([], rows.drop("round_rank").schema).write.mode("overwrite").parquet(folder)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("round_rank").parquet(path)


def run_fact_stream(
    spark: SparkSession, orders_source: str, lines_source: str, order_schema, line_schema, landing, root: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Load the sales fact from both landing streams; dimensions come from ``landing``
    (a :class:`starloom.plans.facts.Landing` whose order and line tables are replaced by the
    arrived stream rows). A round loads once both its batches have arrived.

    A run only loads the rounds at or after the earliest round that its rows belong to: fact and
    rejects are kept by round, the high-water date and the largest key before that round come
    from the committed fact, and only the affected rounds are overwritten. The last micro-batch
    that the fact holds is logged after that, so a run that stops half-way is made up for by the next.
    """
    from dataclasses import replace

    from starloom.plans.facts import FACT_SCHEMA, FIRST_HIGH_WATER, batch_ranks, incremental_load

    fact_path, log, stored = f"{root}/fact_sales", f"{root}/loaded", FACT_SCHEMA + ", round_rank int"
    newest = stream_arrivals(spark, orders_source, lines_source, order_schema, line_schema, root, max_files_per_trigger)
    done = max(committed_versions(spark, log), default=-1)
    if newest is not None and newest > done:
        o, l = arrived(spark, root, "land_orders", ORDER_COLUMNS), arrived(spark, root, "land_order_details", LINE_COLUMNS)
        first = None
        for rows in (o, l):
            touched = rows.where(F.col("batch_id") > done).select("etl_execution").distinct()
            rank = touched.join(batch_ranks(rows), "etl_execution").agg(F.min("batch_rank")).first()[0]
            first = min((r for r in (first, rank) if r is not None), default=None)
        high_water, top_key = FIRST_HIGH_WATER, 0
        if first is not None and path_exists(spark, fact_path):
            row = spark.read.schema(stored).parquet(fact_path).where(F.col("round_rank") < first).agg(F.max("order_date_key").alias("d"), F.max("fact_sales_key").alias("k")).first()
            if row["d"] is not None:
                high_water = dt.date(row["d"] // 10000, row["d"] // 100 % 100, row["d"] % 100)
                top_key = row["k"]
        if first is not None:
            arrivals = replace(landing, orders=o.drop("batch_id"), lines=l.drop("batch_id"))
            load = incremental_load(arrivals, from_round=first, first_high_water=high_water)
            replace_rounds(load.fact(top_key), fact_path, load.rounds)
            replace_rounds(load.rejects("round_rank"), f"{root}/fact_sales_rejects", load.rounds)
        write_version(spark.createDataFrame([(first,)], "first_round int"), log, newest)
    if not path_exists(spark, fact_path):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(stored).parquet(fact_path).drop("round_rank")


def _daily_totals_sql() -> str:
    from starloom.jobs.reports import CURRENT_LINES_SQL

    return f"""
WITH {CURRENT_LINES_SQL}
SELECT CAST(o.order_date AS DATE) AS order_date, count(DISTINCT a.order_id) AS orders, count(*) AS lines,
       CAST(sum(a.amount) AS DECIMAL(38,8)) AS net_amount
FROM amounts a JOIN cur_orders o USING (order_id) WHERE o.order_date IS NOT NULL GROUP BY 1
"""


#: Daily totals over current lines: what the stream converges to.
DAILY_SALES_TOTALS_SQL = _daily_totals_sql()
