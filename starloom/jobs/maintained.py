"""Dimensions kept in the warehouse: each load applies only the batches that are new to them.

A load writes the dimension's next state to a new folder and logs that folder last, so readers always find a
complete state and a load that stops half-way changes nothing. Older states stay until someone deletes them.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starloom.jobs.common import reader, writer
from starloom.operators.scd import batch_counts, classify_changes, key_versions, merge_batch, versions_from_changes
from starloom.operators.splice import splice_batch, version_changes
from starloom.operators.versions import single_version
from starloom.plans import dimensions as D
from starloom.plans import facts as FA
from starloom.session import path_exists
from starloom.sources.landing import Warehouse, with_batch_rank
from starloom.sources.runlog import log_runs, next_run_id


class Spec(NamedTuple):
    key: str
    surrogate: str
    overwritten: list[str]  # type 1 columns
    versioned: list[str]  # type 2 columns


DIMENSIONS = {
    "customer": Spec("customerid_nk", "customer_key", D.CUSTOMER_TYPE1, D.CUSTOMER_TYPE2),
    "supplier": Spec("supplierid_nk", "supplier_key", [], D.SUPPLIER_TRACKED),
    "product": Spec("productid_nk", "product_key", D.PRODUCT_TRACKED, []),
    "employee": Spec("employeeid_nk", "employee_key", D.EMPLOYEE_TRACKED, []),
    "shipper": Spec("shipperid_nk", "shipper_key", ["company_name"], []),
}


def dimension_rows(land: FA.Landing, name: str) -> tuple[DataFrame, DataFrame]:
    """(staged rows of every landed batch, one row per batch) of a dimension."""
    if name == "customer":
        return D.customer_dim_rows(land.customers), D.batch_info(land.customers)
    if name == "supplier":
        return D.supplier_dim_rows(land.suppliers), D.batch_info(land.suppliers)
    if name == "product":
        return D.product_rows(land.products, land.categories, land.suppliers), D.batch_info(land.products)
    if name == "employee":
        return D.employee_rows(land.employees), D.batch_info(land.employees)
    shippers = land.shippers.select(F.col("shipper_id").alias("shipperid_nk"), "company_name", "etl_execution")
    return shippers, D.batch_info(land.shippers)


#: ``applied`` lists the landing runs that a state holds.
STATE = "dimension string, last_batch bigint, batches int, folder string, applied array<bigint>"


def newest_state(wh: Warehouse, name: str) -> Row | None:
    """Folder of the newest complete state, its newest batch and the batches it holds."""
    log = wh.path("logs", "dimension_states")
    if not path_exists(wh.spark, log):
        return None
    states = wh.spark.read.schema(STATE).parquet(log).where(F.col("dimension") == name)
    return states.orderBy(F.desc("last_batch"), F.desc("batches")).first()


def _save_state(wh: Warehouse, name: str, history: DataFrame, applied: list[int]) -> DataFrame:
    folder = f"{wh.path('dimensions', name)}/{uuid.uuid4().hex}"
    history.write.parquet(folder)
    state = wh.spark.createDataFrame([(name, max(applied), len(applied), folder, sorted(applied))], STATE)
    state.write.mode("append").parquet(wh.path("logs", "dimension_states"))
    return wh.spark.read.parquet(folder)


def update_dimension(wh: Warehouse, land: FA.Landing, name: str) -> tuple[int, int, int]:
    """Apply the landed batches that the dimension lacks: (rows read, new keys, applied changes).

    New batches are merged against the open versions. One that is older than the state's newest is spliced into
    the versions of the keys that it changes. A late product batch would pair all later ones with other categories
    and suppliers, so then, and without a state, the whole history is replayed in one pass.
    """
    spec = DIMENSIONS[name]
    rows, info = dimension_rows(land, name)
    batches = sorted(info.collect(), key=lambda b: b["etl_execution"])
    state = newest_state(wh, name)
    applied = list(state["applied"] or []) if state else []
    late = [b["etl_execution"] for b in batches if applied and b["etl_execution"] < applied[-1] and b["etl_execution"] not in applied]
    if applied and not (late and name == "product"):
        history, counts = wh.spark.read.parquet(state["folder"]), []
        for execution in late:
            applied = sorted([*applied, execution])
            known = [b for b in batches if b["etl_execution"] in applied]
            ranked = wh.spark.createDataFrame([(b["etl_execution"], b["run_date"], n) for n, b in enumerate(known, 1)], info.schema)
            before = history
            history = splice_batch(history, rows, ranked, spec.key, spec.overwritten, spec.versioned, spec.surrogate, execution)
            history = _save_state(wh, name, history, applied)
            changed = version_changes(before, history, spec.key, spec.surrogate).groupBy("change").count().collect()
            changed = {r["change"]: r["count"] for r in changed}
            counts.append({"new": changed.get("added", 0), "modified": changed.get("changed", 0)})
        for n, b in enumerate(batches[len(applied) :], len(applied) + 1):
            staged = rows.where(F.col("etl_execution") == b["etl_execution"]).drop("etl_execution")
            history, merged = merge_batch(
                history, staged, spec.key, spec.overwritten, spec.versioned, spec.surrogate, b["etl_execution"], b["run_date"], n
            )
            counts += batch_counts(merged).collect()
            applied = [*applied, b["etl_execution"]]
            history = _save_state(wh, name, history, applied)
        rows = rows.where((F.col("etl_execution") > state["last_batch"]) | F.col("etl_execution").isin(late))
    else:
        changes = classify_changes(rows, spec.key, spec.overwritten, spec.versioned, info)[0].persist()
        versions = versions_from_changes(changes, spec.key, spec.versioned + spec.overwritten)
        _save_state(wh, name, key_versions(versions, spec.key, spec.surrogate), [b["etl_execution"] for b in batches])
        counts = batch_counts(changes).collect()
        changes.unpersist()
    return rows.count(), sum(c["new"] for c in counts), sum(c["modified"] for c in counts)


def stored_dimensions(wh: Warehouse) -> FA.Dimensions:
    """The newest state of every dimension, with the batches that opened and closed each version."""
    states = {f"{name}s": wh.spark.read.parquet(newest_state(wh, name)["folder"]) for name in DIMENSIONS}
    products = with_batch_rank(wh.landing("land_products"))
    suppliers, _ = single_version(products, ["batch_rank", "product_id"], ["supplier_id"])
    return FA.Dimensions(**states, product_suppliers=suppliers)


def _classified(spark: SparkSession, source: str, name: str) -> tuple[DataFrame, DataFrame]:
    rows, info = dimension_rows(FA.Landing.from_warehouse(reader(spark, source)), name)
    spec = DIMENSIONS[name]
    return classify_changes(rows, spec.key, spec.overwritten, spec.versioned, info)[0], info


def dim_load_accounting(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """New and modified keys of every dimension load, batch by batch; each load is a run in the run log."""
    wh = writer(spark, source, root)
    parts = []
    for name in DIMENSIONS:
        changes, info = _classified(spark, source, name)
        counted = info.select("etl_execution").join(batch_counts(changes), "etl_execution", "left")
        new, modified = F.coalesce("new", F.lit(0)), F.coalesce("modified", F.lit(0))
        parts.append(
            counted.select(
                F.lit(name).alias("dimension"), "etl_execution", new.alias("new_rows"), modified.alias("modified_rows"), (new + modified).alias("total_rows")
            )
        )
    path = wh.path("logs", "dimension_loads")
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(path)
    loads = spark.read.parquet(path)
    # one row per dimension and landing run
    runs = [(f"dim_{r.dimension}", r.total_rows, r.new_rows, r.modified_rows) for r in loads.orderBy("etl_execution", "dimension").collect()]
    log_runs(wh, next_run_id(wh.run_log()), runs)
    return loads


def overwritten_value_history(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Every value that product, employee and shipper loads overwrote: what changed, from what, to what."""
    wh = writer(spark, source, root)
    parts = []
    for name in ("product", "employee", "shipper"):
        changes, _ = _classified(spark, source, name)
        spec = DIMENSIONS[name]
        by_key = Window.partitionBy(spec.key).orderBy("etl_execution")
        pairs = [
            F.struct(F.lit(c).alias("attribute"), F.lag(c).over(by_key).alias("old_value"), F.col(c).alias("new_value")) for c in spec.overwritten
        ]
        values = changes.withColumn("values", F.array(*pairs)).where("change = 'type1'").select(
            F.lit(name).alias("dimension"), F.col(spec.key).cast("bigint").alias("natural_key"), "etl_execution", F.inline("values")
        )
        parts.append(values.where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
    path = wh.path("logs", "overwritten_values")
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_changes_of_late_batches(wh: Warehouse, land: FA.Landing) -> DataFrame:
    """Bring the kept customer dimension up to date; one row per version held before or after, with its ``change``."""

    def versions() -> DataFrame:
        history = wh.spark.read.parquet(newest_state(wh, "customer")["folder"])
        return history.withColumn("is_current", F.col("end_date").isNull()).select(*D.CUSTOMER_DIM_COLUMNS)

    before = versions()
    update_dimension(wh, land, "customer")
    return version_changes(before, versions(), "customerid_nk", "customer_key").select("change", *D.CUSTOMER_DIM_COLUMNS)
