"""Dimension jobs: replays of landed batches into the mart's dimensions, and their audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.jobs.common import reader, writer
from starloom.operators.versions import single_version
from starloom.plans import dimensions as D
from starloom.sources.landing import Warehouse, batch, batch_ids, earliest_batch


def _write_dimension(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    path = wh.path("dimensions", name)
    df.write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def dim_date_build(spark: SparkSession, source: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Date dimension over the landed order dates (or the given bounds)."""
    if start is not None and end is not None:
        return D.dim_date(spark, start, end)
    return D.dim_date_from_orders(reader(spark, source).landing("land_orders"))


def dim_initial_load(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Seed the customer dimension (and the shipper dimension) from the first landed batches.

    Conflicting customer ids are written beside the dimension for review."""
    wh = writer(spark, source, root)
    seeded, conflicts = D.initial_customer_dim(earliest_batch(wh.landing("land_customers")))
    conflicts.write.mode("overwrite").parquet(wh.path("dimensions", "dim_customer_conflicts"))
    shippers = D.dim_shipper(earliest_batch(wh.landing("land_shippers")))
    _write_dimension(wh, "dim_shipper", shippers)
    return _write_dimension(wh, "dim_customer", seeded)


def _replay_job(wh: Warehouse, name: str, dim: DataFrame, changes: DataFrame | None, conflicts: DataFrame | None, log: DataFrame | None):
    if changes is not None:
        from starloom.operators.scd import batch_counts

        batch_counts(changes).write.mode("overwrite").parquet(wh.path("logs", f"{name}_batches"))
    if conflicts is not None:
        conflicts.write.mode("overwrite").parquet(wh.path("dimensions", f"{name}_conflicts"))
    if log is not None:
        log.write.mode("overwrite").parquet(wh.path("dimensions", f"{name}_changes"))
    written = _write_dimension(wh, name, dim)
    if changes is not None:
        changes.unpersist()
    return written


def dim_customer_scd2(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Hybrid type 2 customer dimension replayed from every landed customer batch."""
    wh = writer(spark, source, root)
    landed = wh.landing("land_customers")
    replay = D.customer_replay(landed)
    replay.changes = replay.changes.persist()
    history = D.key_versions(
        D.versions_from_changes(replay.changes, "customerid_nk", D.CUSTOMER_TYPE1 + D.CUSTOMER_TYPE2), "customerid_nk", "customer_key"
    )
    # versions with the batches that opened and closed them: the dimension as of any batch
    history.write.mode("overwrite").parquet(wh.path("dimensions", "dim_customer_history"))
    dim = wh.spark.read.parquet(wh.path("dimensions", "dim_customer_history"))
    dim = dim.withColumn("is_current", F.col("end_date").isNull()).select(*D.CUSTOMER_DIM_COLUMNS)
    log = replay.changes.where(F.col("change").isin("type1", "type2")).select(
        "customerid_nk", "etl_execution", F.col("change").alias("change_type"), *D.CUSTOMER_TYPE1[:4],
        "city", "region", "postal_code", "country", F.col("run_date").alias("changed_on"),
    )
    return _replay_job(wh, "dim_customer", dim, replay.changes, replay.conflicts, log)


def dim_supplier_scd2(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Type 2 supplier dimension replayed from every landed supplier batch."""
    wh = writer(spark, source, root)
    replay = D.supplier_replay(wh.landing("land_suppliers"))
    replay.changes = replay.changes.persist()
    return _replay_job(wh, "dim_supplier", D.dim_supplier(replay), replay.changes, replay.conflicts, None)


def dim_product_scd1(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Type 1 product dimension replayed from flattened product batches."""
    wh = writer(spark, source, root)
    replay, dim = D.product_dimension(wh.landing("land_products"), wh.landing("land_categories"), wh.landing("land_suppliers"))
    log = D.scd1_change_log(replay, "productid_nk", D.PRODUCT_TRACKED)
    out = dim.select("product_key", "productid_nk", *D.PRODUCT_TRACKED)
    return _replay_job(wh, "dim_product", out, replay.changes, replay.conflicts, log)


def dim_shipper_scd1(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Type 1 shipper dimension replayed from landed shipper batches."""
    wh = writer(spark, source, root)
    replay, dim = D.shipper_dimension(wh.landing("land_shippers"))
    log = D.scd1_change_log(replay, "shipperid_nk", ["company_name"])
    return _replay_job(wh, "dim_shipper", dim.select("shipper_key", "shipperid_nk", "company_name"), replay.changes, replay.conflicts, log)


def dim_employee_scd1(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Type 1 employee dimension replayed from staged employee batches."""
    wh = writer(spark, source, root)
    replay, dim = D.employee_dimension(wh.landing("land_employees"))
    log = D.scd1_change_log(replay, "employeeid_nk", D.EMPLOYEE_TRACKED)
    out = dim.select("employee_key", "employeeid_nk", *D.EMPLOYEE_TRACKED)
    return _replay_job(wh, "dim_employee", out, replay.changes, replay.conflicts, log)


def scd_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Every change the customer replay applies, by code and batch."""
    return D.customer_change_log(reader(spark, source).landing("land_customers"))


def customer_dim_as_of(spark: SparkSession, source: str, as_of: dt.date = dt.date(2022, 6, 30)) -> DataFrame:
    """The customer version valid on ``as_of`` for every customer known by then."""
    hist = D.customer_history(reader(spark, source).landing("land_customers"))
    return D.customer_as_of(hist, as_of).select(
        "customerid_nk", "company_name", "city", "region", "country", "start_date", "end_date"
    )


def audit_customer_versions(dim: DataFrame) -> DataFrame:
    """Problems in a type 2 customer dimension, one row per (code, problem, start_date).

    'overlap' and 'gap' compare each version with the previous one of its code; 'open_count'
    flags codes with no or several open versions; 'inverted' an end on or before the start;
    'current_flag' a flag disagreeing with the end date; 'key_repeat' a key used twice.
    """
    w = Window.partitionBy("customerid_nk").orderBy("start_date", F.asc_nulls_last("end_date"))
    prev_end = F.lag("end_date").over(w)
    has_prev = F.row_number().over(w) > 1
    seq = dim.withColumns({"_prev_end": prev_end, "_has_prev": has_prev})
    prev_open = seq.where(F.col("_has_prev") & F.col("_prev_end").isNull())
    problems = [
        seq.where(F.col("_has_prev") & (F.col("start_date") < F.col("_prev_end"))).select(
            "customerid_nk", F.lit("overlap").alias("problem"), "start_date"
        ),
        # a previous version left open also overlaps the one after it
        prev_open.select("customerid_nk", F.lit("overlap").alias("problem"), "start_date"),
        seq.where(F.col("_has_prev") & (F.col("start_date") > F.col("_prev_end"))).select(
            "customerid_nk", F.lit("gap").alias("problem"), "start_date"
        ),
        dim.groupBy("customerid_nk")
        .agg(F.count(F.when(F.col("end_date").isNull(), 1)).alias("_open"))
        .where(F.col("_open") != 1)
        .select("customerid_nk", F.lit("open_count").alias("problem"), F.lit(None).cast("date").alias("start_date")),
        dim.where(F.col("end_date") <= F.col("start_date")).select(
            "customerid_nk", F.lit("inverted").alias("problem"), "start_date"
        ),
        dim.where(~F.col("is_current").eqNullSafe(F.col("end_date").isNull())).select(
            "customerid_nk", F.lit("current_flag").alias("problem"), "start_date"
        ),
    ]
    # counted before any join, since one broken key may be on a large part of the dimension
    repeated = dim.groupBy("customer_key").count().where("count > 1").select("customer_key")
    problems.append(dim.join(repeated, "customer_key").select("customerid_nk", F.lit("key_repeat").alias("problem"), "start_date"))
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out.distinct()


def assign_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Keys for customer codes first seen in the newest batch, after the existing maximum."""
    from starloom.operators.keys import number_rows

    landed = reader(spark, source).landing("land_customers")
    ids = batch_ids(landed)
    older = landed.where(F.col("etl_execution") < ids[-1]).select("customer_id").distinct()
    # existing codes hold keys 1..n in code order, so the largest existing key is their count
    top = older.count()
    new_codes = batch(landed, ids[-1]).select("customer_id").distinct().join(older, "customer_id", "left_anti")
    return number_rows(new_codes, ["customer_id"], name="customer_key", start=int(top))


def new_customer_keys(spark: SparkSession, source: str) -> DataFrame:
    """Customer codes of the newest snapshot that no earlier snapshot held."""
    landed = reader(spark, source).landing("land_customers")
    ids = batch_ids(landed)
    newest = batch(landed, ids[-1])
    older = landed.where(F.col("etl_execution") < ids[-1]).select("customer_id")
    fresh = newest.join(older, "customer_id", "left_anti")
    return fresh.groupBy("customer_id").agg(F.min_by("company_name", "etl_load").alias("company_name"))


#: Columns compared by the snapshot diff, type 2 first, each group in reporting order.
DIFF_TYPE2 = ["city", "region", "country"]
DIFF_TYPE1 = ["company_name", "contact_name", "contact_title", "address", "postal_code"]


def customer_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Classify every code of the two newest customer snapshots."""
    landed = reader(spark, source).landing("land_customers")
    ids = batch_ids(landed)
    cols = DIFF_TYPE2 + DIFF_TYPE1

    def snapshot(exec_id):
        clean, conflicts = single_version(batch(landed, exec_id), "customer_id", cols)
        return clean, conflicts

    new_clean, new_conf = snapshot(ids[-1])
    old_clean, old_conf = (snapshot(ids[-2]) if len(ids) > 1 else (new_clean.limit(0), new_conf.limit(0)))
    n = new_clean.select("customer_id", F.struct(*cols).alias("n"))
    o = old_clean.select("customer_id", F.struct(*cols).alias("o"))
    conflicts = new_conf.unionByName(old_conf).distinct().withColumn("_conflict", F.lit(True))
    both = n.join(o, "customer_id", "full").join(conflicts, "customer_id", "full")
    differs = {c: ~F.col("n")[c].eqNullSafe(F.col("o")[c]) for c in cols}
    t2 = F.array(*[F.when(differs[c], F.lit(c)) for c in DIFF_TYPE2])
    t1 = F.array(*[F.when(differs[c], F.lit(c)) for c in DIFF_TYPE1])
    changed = F.array_join(F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in cols])), ",")
    kind = (
        F.when(F.col("_conflict"), "conflict")
        .when(F.col("o").isNull(), "new")
        .when(F.col("n").isNull(), "removed")
        .when(F.size(F.array_compact(t2)) > 0, "type2")
        .when(F.size(F.array_compact(t1)) > 0, "type1")
        .otherwise("unchanged")
    )
    out = both.withColumn("change_type", kind)
    return out.select(
        "customer_id",
        "change_type",
        F.when(F.col("change_type").isin("new", "removed", "conflict"), F.lit(None).cast("string"))
        .otherwise(changed)
        .alias("changed_columns"),
    )


# -- reference SQL (DuckDB dialect) stating what the key and date jobs return --------------------
NEW_CUSTOMER_KEYS_SQL = """
WITH newest AS (SELECT * FROM land_customers WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers))
SELECT customer_id, arg_min(company_name, etl_load) AS company_name FROM newest
WHERE customer_id NOT IN (SELECT customer_id FROM land_customers
                          WHERE etl_execution < (SELECT max(etl_execution) FROM land_customers))
GROUP BY customer_id
"""

ASSIGN_SURROGATE_KEYS_SQL = """
WITH older AS (SELECT DISTINCT customer_id FROM land_customers
               WHERE etl_execution < (SELECT max(etl_execution) FROM land_customers)),
     fresh AS (SELECT DISTINCT customer_id FROM land_customers
               WHERE etl_execution = (SELECT max(etl_execution) FROM land_customers)
                 AND customer_id NOT IN (SELECT customer_id FROM older))
SELECT customer_id, (SELECT count(*) FROM older) + row_number() OVER (ORDER BY customer_id COLLATE "C") AS customer_key
FROM fresh
"""

DIM_DATE_BUILD_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date FROM range(
    (SELECT CAST(min(order_date) AS DATE) FROM land_orders),
    (SELECT CAST(max(order_date) AS DATE) FROM land_orders) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, date,
       CAST(day(date) AS TINYINT) AS day, CAST(month(date) AS TINYINT) AS month, monthname(date) AS month_name,
       CAST(quarter(date) AS TINYINT) AS quarter, CAST(year(date) AS SMALLINT) AS year,
       CAST(weekofyear(date) AS TINYINT) AS week_of_year, dayofweek(date) IN (0, 6) AS is_weekend
FROM days
"""
