"""Different customers in any span of months, estimated from one small sketch per month.

A sketch stands for the set of a month's customers and can be united with others, which counts customers of several
months once. Sketches are kept by month, and a new landing renews those of the months it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.common import writer
from starloom.operators.versions import newest_batch_rows
from starloom.session import materialize_table, path_exists
from starloom.sources.landing import Warehouse

#: Logarithm of the number of values a sketch keeps: counts up to 16,384 are exact, larger ones within about 1 %.
PRECISION = 14


def _month() -> Column:
    return F.trunc(F.to_date("order_date"), "month")


def refresh_monthly_sketches(wh: Warehouse) -> DataFrame:
    """Renew the sketches of all months with an order in a landing that is new to them: ``month`` and ``sketch``."""
    spark, orders = wh.spark, wh.landing("land_orders")
    path, log = wh.path("tables", "monthly_customers"), wh.path("logs", "monthly_customers")
    done = spark.read.parquet(log).agg(F.max("etl_execution")).first()[0] if path_exists(spark, log) else None
    newest = orders.agg(F.max("etl_execution")).first()[0]
    if newest is not None and newest != done:
        if done is not None:
            # A new version of an order may leave the month of an older one, so both are renewed.
            changed = orders.where(F.col("etl_execution") > done).select("order_id").distinct()
            months = materialize_table(orders.join(changed, "order_id").select(_month().alias("month")).distinct().dropna(), "renewed-months")
            orders = orders.join(orders.join(F.broadcast(months), _month() == F.col("month")).select("order_id").distinct(), "order_id")
        current = newest_batch_rows(orders, "order_id").select(_month().alias("month"), F.upper(F.rtrim("customer_id")).alias("code")).dropna()
        sketches = current.groupBy("month").agg(F.theta_sketch_agg("code", PRECISION).alias("sketch"))
        if done is not None:
            sketches = months.join(sketches, "month", "left")  # a month that lost all its orders gets no sketch
        sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
        spark.createDataFrame([(newest,)], "etl_execution bigint").write.mode("append").parquet(log)
    return spark.read.schema("sketch binary, month date").parquet(path).where("sketch is not null")


def customers_in_spans(sketches: DataFrame, spans: tuple[int, ...]) -> DataFrame:
    """Different customers in each span of months that ends with a month of ``sketches``; months without one add nothing."""
    spans = F.explode(F.array(*map(F.lit, spans))).alias("span_months")
    later = F.explode(F.sequence(F.lit(0), F.col("span_months") - 1)).alias("later")
    parts = sketches.select("month", "sketch", spans).select("*", later).withColumn("month", F.add_months("month", F.col("later")))
    united = parts.join(sketches.select("month"), "month", "left_semi").groupBy("month", "span_months").agg(F.theta_union_agg("sketch", PRECISION).alias("sketch"))
    customers = F.theta_sketch_estimate("sketch").cast("double")
    return united.select(F.year("month").alias("year"), F.month("month").alias("month"), "span_months", customers.alias("customers"))


def monthly_customer_sketches(spark: SparkSession, source: str, spans: tuple[int, ...] = (1, 3, 12), root: str | None = None) -> DataFrame:
    """Estimated number of different customers in the 1, 3 and 12 months up to each month, from stored sketches."""
    return customers_in_spans(refresh_monthly_sketches(writer(spark, source, root)), spans)
