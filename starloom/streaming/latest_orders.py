"""The latest landed version of every order, maintained from the order landing stream.

Each micro-batch records the newest version of its own orders. Once all available input is there,
these versions are merged into the table of all orders, in which the largest ``(etl_execution,
etl_load, row)`` of an order wins. So the answer does not depend on how the stream was cut into
micro-batches or in which order files arrived, and the table is written once per run. The checkpoint
and the number of the last micro-batch merged make restarts resume without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.streaming.sink import committed_versions, read_version, write_version

LATEST_ORDER_COLUMNS = ["order_id", "customer_id", "employee_id", "order_date", "shipped_date", "ship_via", "freight", "etl_execution"]


def latest_order_versions(rows: DataFrame) -> DataFrame:
    """Per order id the row of its largest batch, ties broken by the largest load time."""
    rest = [c for c in LATEST_ORDER_COLUMNS if c not in ("order_id", "etl_execution")]
    best = F.max(F.struct("etl_execution", "etl_load", *rest)).alias("v")
    return rows.groupBy("order_id").agg(best).select("order_id", "v.*")


def merge_changes(spark: SparkSession, target: str) -> DataFrame | None:
    """Merge the recorded versions that the table lacks into it; returns the table, None before the first."""
    changes, table = f"{target}/changes", f"{target}/latest"
    done = max(committed_versions(spark, table), default=-1)
    new = [v for v in committed_versions(spark, changes) if v > done]
    if new:
        rows = spark.read.parquet(*(f"{changes}/v={v}" for v in new))
        stored = read_version(spark, table)
        write_version(latest_order_versions(rows if stored is None else rows.unionByName(stored)), table, new[-1])
    latest = read_version(spark, table)
    return latest.select(*LATEST_ORDER_COLUMNS) if latest else None


def run_latest_orders(
    spark: SparkSession, source: str, schema, target: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Process every landed order file available under ``source`` and return the table."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda rows, batch_id: write_version(latest_order_versions(rows), f"{target}/changes", batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return merge_changes(spark, target)
