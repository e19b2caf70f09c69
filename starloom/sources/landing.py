"""The landing layer: append-only source extracts stamped with a load time and run id.

A :class:`Warehouse` names where each layer lives. Landing tables may come from two places:
a read-only *source* folder of extracts (``<table>.parquet``) that an upstream system already
landed, and the warehouse's own ``landing/<table>`` folders that this library appends to,
partitioned by ``etl_execution`` so that reading one batch prunes every other partition.
Readers always see the union, so a batch landed here is indistinguishable from one landed
upstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import path_exists

#: Landing tables of the sales mart and their natural keys.
LANDING_KEYS = {
    "land_customers": ["customer_id"],
    "land_employees": ["employee_id"],
    "land_suppliers": ["supplier_id"],
    "land_categories": ["category_id"],
    "land_products": ["product_id"],
    "land_shippers": ["shipper_id"],
    "land_orders": ["order_id"],
    "land_order_details": ["order_id", "product_id"],
}

#: Flattened product landing (product with its category and supplier names).
FLAT_PRODUCTS = "land_products_flat"

STAMP_COLUMNS = ["etl_load", "etl_execution"]


class Warehouse:
    """Locations of the mart's layers.

    ``source`` is an optional read-only folder of landed extracts (one parquet per table);
    ``root`` is the writable folder for everything this library produces.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, source: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.source = source.rstrip("/") if source else None

    # -- paths -----------------------------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        if not self.root:
            raise ValueError("this warehouse has no writable root")
        return f"{self.root}/{layer}/{table}"

    def _source_file(self, table: str) -> str | None:
        if not self.source:
            return None
        path = f"{self.source}/{table}.parquet"
        return path if path_exists(self.spark, path) else None

    # -- readers ---------------------------------------------------------------------------
    def landing(self, table: str) -> DataFrame:
        """All landed rows of ``table``: upstream extracts plus batches landed by this library."""
        parts = []
        src = self._source_file(table)
        if src:
            parts.append(self.spark.read.parquet(src))
        own = self.path("landing", table) if self.root else None
        if own and path_exists(self.spark, own):
            own_df = self.spark.read.parquet(own)
            own_df = own_df.withColumn("etl_execution", F.col("etl_execution").cast("bigint"))
            if parts:
                own_df = own_df.select(*parts[0].columns)
            parts.append(own_df)
        if not parts:
            raise FileNotFoundError(f"no landed data for {table}")
        return reduce(lambda a, b: a.unionByName(b), parts)

    def has_landing(self, table: str) -> bool:
        if self._source_file(table):
            return True
        return bool(self.root) and path_exists(self.spark, self.path("landing", table))

    def run_log(self) -> DataFrame:
        """The run log: upstream ``etl_runs`` plus runs logged by this library."""
        parts = []
        src = self._source_file("etl_runs")
        if src:
            parts.append(self.spark.read.parquet(src))
        own = self.path("logs", "etl_runs") if self.root else None
        if own and path_exists(self.spark, own):
            parts.append(self.spark.read.parquet(own))
        if not parts:
            from starloom.sources.runlog import RUN_LOG_SCHEMA

            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def batch_ids(df: DataFrame) -> list[int]:
    """Distinct landed batch ids of a landing table, ascending.

    One value per landing run reaches the Spark driver; on a partitioned table this reads
    partition values only.
    """
    rows = df.select("etl_execution").distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def batch(df: DataFrame, etl_execution: int) -> DataFrame:
    """Rows of one landed batch (a literal filter, so it prunes partitions and row groups)."""
    return df.where(F.col("etl_execution") == F.lit(etl_execution))


def latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the newest landed batch."""
    ids = batch_ids(df)
    if not ids:
        return df.limit(0)
    return batch(df, ids[-1])


def earliest_batch(df: DataFrame) -> DataFrame:
    """Rows of the oldest landed batch."""
    ids = batch_ids(df)
    if not ids:
        return df.limit(0)
    return batch(df, ids[0])


def batch_ranks(df: DataFrame) -> DataFrame:
    """One row per landed batch: ``etl_execution`` and ``batch_rank`` (1 = oldest).

    The distinct runs are aggregated before ranking, so the ranking window sees one row per
    landing run, never the table's rows.
    """
    runs = df.select("etl_execution").where(F.col("etl_execution").isNotNull()).distinct()
    return runs.withColumn("batch_rank", F.row_number().over(Window.orderBy("etl_execution")).cast("int"))


def with_batch_rank(df: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Add ``batch_rank`` = 1 for the oldest landed batch, 2 for the next, ...

    The table of ranks has one row per landing run and is broadcast: a shuffle on ``etl_execution``
    would send a whole batch, possibly a third of the table, to one task.
    """
    ids = batch_ids(df) if ids is None else ids
    ranks = df.sparkSession.createDataFrame([(b, i) for i, b in enumerate(ids, 1)], "etl_execution bigint, batch_rank int")
    return df.join(F.broadcast(ranks), "etl_execution", "left").select(*df.columns, "batch_rank")


def without_stamps(df: DataFrame) -> DataFrame:
    """Drop the landing stamp columns."""
    return df.drop(*STAMP_COLUMNS)


def batch_dates(df: DataFrame) -> DataFrame:
    """Per batch: ``run_date`` = date of the batch's smallest ``etl_load``."""
    return df.groupBy("etl_execution").agg(F.to_date(F.min("etl_load")).alias("run_date"))
