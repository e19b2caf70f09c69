"""How orders come in and go out: the backlog at every month's end, and the times at which orders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import reader
from starloom.operators.versions import newest_batch_rows


def open_order_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Orders placed, shipped, open and overdue at the end of every month from the first to the last order.

    Orders are first counted by the months in which they were placed, fell due and were shipped; the months
    themselves are worked out from these few counts. A shipped date before the order date counts as that date.
    """
    orders = newest_batch_rows(reader(spark, source).landing("land_orders"), "order_id").groupBy("order_id")
    orders = orders.agg(*(f(F.to_date(c)).alias(c) for f, c in ((F.min, "order_date"), (F.max, "shipped_date"), (F.max, "required_date"))))
    orders = orders.where("order_date is not null")
    shipped = F.when(F.col("shipped_date").isNotNull(), F.greatest("shipped_date", "order_date"))
    due = F.when(F.col("required_date").isNotNull(), F.greatest("required_date", "order_date"))
    months = {"placed": F.col("order_date"), "shipped": shipped, "due": due}
    counted = orders.groupBy(*(F.trunc(day, "month").alias(name) for name, day in months.items())).agg(
        F.count("*").alias("orders"), F.min("order_date").alias("oldest")
    )
    last = counted.agg(F.max("placed").alias("last"))  # one row
    counted = counted.crossJoin(last)

    # An order is open at the end of each month from the one it is placed in to the one before it is shipped.
    until = F.least(F.add_months("shipped", -1), "last")
    opened = counted.where(F.col("placed") <= until).withColumn("month", F.explode(F.sequence("placed", until, F.expr("interval 1 month"))))
    opened = opened.groupBy("month").agg(
        F.sum("orders").alias("open_orders"), F.sum(F.when(F.col("due") <= F.col("month"), F.col("orders"))).alias("overdue"), F.min("oldest").alias("oldest")
    )
    calendar = counted.agg(F.min("placed").alias("first"), F.max("last").alias("last")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    moved = [counted.groupBy(F.col(name).alias("month")).agg(F.sum("orders").alias(name)) for name in ("placed", "shipped")]
    found = calendar.join(moved[0], "month", "left").join(moved[1], "month", "left").join(opened, "month", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("placed", "shipped", "open_orders", "overdue")]
    return found.select("month", *counts, F.datediff(F.last_day("month"), "oldest").alias("oldest_days"))


def order_intake_profile(spark: SparkSession, source: str, hours: int = -5) -> DataFrame:
    """Orders by weekday and half-hour in local time, which is ``hours`` from that of the order dates.

    A date at midnight exactly has no time of day, so its order is left out.
    """
    orders = newest_batch_rows(reader(spark, source).landing("land_orders"), "order_id").groupBy("order_id").agg(F.min("order_date").alias("at"))
    timed = orders.where(F.col("at") != F.date_trunc("day", "at"))
    local = timed.select(F.timestamp_add("HOUR", F.lit(hours), "at").alias("at"))
    half_hour = (F.minute("at") - F.minute("at") % 30).alias("minute")
    return local.groupBy(F.date_format("at", "EEEE").alias("weekday"), F.hour("at").alias("hour"), half_hour).agg(
        F.count("*").alias("orders"), F.count_distinct(F.to_date("at")).alias("days")
    )


# -- reference SQL (DuckDB dialect) stating what the reports return ---------------------------------
OPEN_ORDER_BACKLOG_SQL = """
WITH o AS (SELECT order_id, CAST(min(order_date) AS DATE) AS placed, CAST(max(shipped_date) AS DATE) AS sent, CAST(max(required_date) AS DATE) AS due
           FROM (SELECT *, max(etl_execution) OVER (PARTITION BY order_id) AS newest FROM land_orders)
           WHERE etl_execution = newest GROUP BY order_id HAVING min(order_date) IS NOT NULL),
     s AS (SELECT placed, due, CASE WHEN sent IS NOT NULL THEN greatest(sent, placed) END AS sent FROM o),
     m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(placed)), date_trunc('month', max(placed)), INTERVAL 1 MONTH)) AS DATE) AS month FROM s)
SELECT month, count(*) FILTER (date_trunc('month', placed) = month) AS placed, count(*) FILTER (date_trunc('month', sent) = month) AS shipped,
       count(*) FILTER (coalesce(sent > last_day(month), true)) AS open_orders,
       count(*) FILTER (coalesce(sent > last_day(month), true) AND due <= last_day(month)) AS overdue,
       CAST(date_diff('day', min(placed) FILTER (coalesce(sent > last_day(month), true)), last_day(month)) AS INTEGER) AS oldest_days
FROM m JOIN s ON placed <= last_day(month) GROUP BY month
"""

ORDER_INTAKE_PROFILE_SQL = """
WITH o AS (SELECT order_id, min(order_date) AS placed FROM (SELECT *, max(etl_execution) OVER (PARTITION BY order_id) AS newest FROM land_orders)
           WHERE etl_execution = newest GROUP BY order_id),
     l AS (SELECT placed - INTERVAL 5 HOUR AS t FROM o WHERE placed <> date_trunc('day', placed))
SELECT dayname(t) AS weekday, CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) // 30 * 30 AS INTEGER) AS minute,
       count(*) AS orders, count(DISTINCT CAST(t AS DATE)) AS days
FROM l GROUP BY ALL
"""
