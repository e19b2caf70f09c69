"""Sales fact plans: incremental rounds behind a high-water date, and a full rebuild.

Incremental loading is sequential in appearance only. A staged row of round ``k`` loads when
its keys resolve, it passes the checks and its order date is after ``H(k)``, the latest
order date loaded before the round. Since every eligible row of a round later than ``H(k)``
loads, ``H(k+1) = max(H(k), M(k))`` where ``M(k)`` is the latest eligible date of round ``k``;
so ``H`` is a running maximum over a per-round table with one row per landing round. All
rounds are therefore resolved in one distributed pass, and only that tiny per-round table is
broadcast back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.numeric import one
from starloom.functions.text import code_match_key
from starloom.operators.keys import number_rows
from starloom.operators.versions import newest_batch_rows, single_version
from starloom.plans import dimensions as D
from starloom.plans.staging import has_required, sales_candidates, sales_rejects_from_candidates, staged_code, staged_sales_from_candidates
from starloom.session import materialize_table, run_together
from starloom.sources.landing import batch_ids, batch_ranks, with_batch_rank

#: High-water date before anything is loaded.
FIRST_HIGH_WATER = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

FACT_COLUMNS = [
    "fact_sales_key",
    "order_date_key",
    "customer_key",
    "product_key",
    "employee_key",
    "shipper_key",
    "supplier_key",
    "order_number",
    "order_qty",
    "unit_price",
    "discount",
    "extended_amount",
]

FACT_SCHEMA = (
    "fact_sales_key bigint, order_date_key int, customer_key bigint, product_key bigint, employee_key bigint, shipper_key bigint, "
    "supplier_key bigint, order_number bigint, order_qty int, unit_price decimal(19,4), discount decimal(5,4), extended_amount decimal(19,4)"
)

#: Reject reasons in reporting order: unresolved keys, then failed checks.
REASONS = ["customer", "supplier", "employee", "product", "shipper", "quantity", "price", "discount"]


@dataclass
class Landing:
    """The landed tables a fact load reads; a dimension load needs its own only."""

    orders: DataFrame | None = None
    lines: DataFrame | None = None
    customers: DataFrame | None = None
    suppliers: DataFrame | None = None
    products: DataFrame | None = None
    categories: DataFrame | None = None
    employees: DataFrame | None = None
    shippers: DataFrame | None = None

    @classmethod
    def from_warehouse(cls, wh) -> "Landing":
        tables = ["orders", "order_details", "customers", "suppliers", "products", "categories", "employees", "shippers"]
        return cls(*run_together(*(partial(wh.landing, f"land_{t}") for t in tables)))


@dataclass
class Dimensions:
    """Dimension histories with the batch rank that opened (and closed) each row."""

    customers: DataFrame
    suppliers: DataFrame
    products: DataFrame
    employees: DataFrame
    shippers: DataFrame
    product_suppliers: DataFrame
    replays: dict | None = None

    @classmethod
    def build(cls, land: Landing) -> "Dimensions":
        """Replay every dimension once; ``replays`` keeps each replay's classified changes
        (persisted, since both the keys and the per-batch counts read them)."""
        from starloom.operators.scd import key_versions, versions_from_changes

        def product_suppliers():
            rows = with_batch_rank(land.products).select("batch_rank", "product_id", "supplier_id")
            return single_version(rows.dropDuplicates(), ["batch_rank", "product_id"], ["supplier_id"])[0]

        def versioned(replay, key, tracked, surrogate):
            replay.changes = replay.changes.persist()
            return replay, key_versions(versions_from_changes(replay.changes, key, tracked), key, surrogate)

        ps, (cr, customers), (sr, suppliers), (pr, products), (er, employees), (shr, shippers) = run_together(
            product_suppliers,
            lambda: versioned(D.customer_replay(land.customers), "customerid_nk", D.CUSTOMER_TYPE1 + D.CUSTOMER_TYPE2, "customer_key"),
            lambda: versioned(D.supplier_replay(land.suppliers), "supplierid_nk", D.SUPPLIER_TRACKED, "supplier_key"),
            lambda: D.product_dimension(land.products, land.categories, land.suppliers),
            lambda: D.employee_dimension(land.employees),
            lambda: D.shipper_dimension(land.shippers),
        )
        return cls(
            customers=customers,
            suppliers=suppliers,
            products=products,
            employees=employees,
            shippers=shippers,
            product_suppliers=ps,
            replays={"dim_customer": cr, "dim_supplier": sr, "dim_product": pr, "dim_employee": er, "dim_shipper": shr},
        )


def landing_rounds(df: DataFrame, batches: list[int], rounds: list[tuple[int, int, int]]) -> DataFrame:
    """Rows of the ``batches`` that belong to the rounds (rank, order batch, line batch), with ``round_rank`` and
    ``round_exec``. Older batches are not read."""
    ranks = [(b, k, execution) for b, (k, execution, _) in zip(batches, rounds)]
    ranks = df.sparkSession.createDataFrame(ranks, "etl_execution bigint, round_rank int, round_exec bigint")
    newer = df.where(F.col("etl_execution") >= min(batches, default=0))
    return newer.join(F.broadcast(ranks), "etl_execution")  # one row per landing run


def _valid(version: DataFrame, rows: DataFrame) -> F.Column:
    """Whether a version was the one of a row's ``_day``, as the first ``round_rank`` batches left it."""
    end = F.when(version["close_rank"] <= rows["round_rank"], version["end_date"])
    return (version["open_rank"] <= rows["round_rank"]) & (version["start_date"] <= rows["_day"]) & (rows["_day"] < F.coalesce(end, F.lit(OPEN_END)))


def with_order_keys(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach the keys that an order determines, as the dimensions stood after ``round_rank`` batches.

    Customers match by code ignoring case and trailing spaces, on the version valid on the order's ``_day``;
    employees and shippers by id. Unresolved keys stay NULL."""
    s = rows.withColumn("_code", code_match_key("customer_code"))
    c = dims.customers.select(
        code_match_key("customerid_nk").alias("_code"), "customer_key", "start_date", "end_date", "open_rank", "close_rank"
    )
    s = s.join(c, (s["_code"] == c["_code"]) & _valid(c, s), "left").drop("_code", "start_date", "end_date", "open_rank", "close_rank")
    for dim, nk, key, col in (
        (dims.employees, "employeeid_nk", "employee_key", "employee_id"),
        (dims.shippers, "shipperid_nk", "shipper_key", "shipper_id"),
    ):
        d = dim.select(F.col(nk).alias("_nk"), key, F.col("open_rank").alias("_open"))
        s = s.join(d, (s[col] == d["_nk"]) & (d["_open"] <= s["round_rank"]), "left").drop("_nk", "_open")
    return s


def with_product_keys(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach ``product_key`` and ``_supplier``: the id of the supplier that the product carries in the same-ranked
    product batch.

    All that is known of a product stands in one row, so the sales move once, by their product."""
    supplied = dims.product_suppliers.where("batch_rank is not null and supplier_id is not null").groupBy("product_id")
    supplied = supplied.agg(F.map_from_entries(F.collect_list(F.struct("batch_rank", "supplier_id"))).alias("_supplied"))
    products = dims.products.select(F.col("productid_nk").alias("product_id"), F.col("product_key").alias("_key"), F.col("open_rank").alias("_open"))
    known = products.join(supplied, "product_id", "full")
    return rows.join(known, "product_id", "left").withColumns(
        {
            "product_key": F.when(F.col("_open") <= F.col("round_rank"), F.col("_key")),
            "_supplier": F.try_element_at("_supplied", F.col("round_rank")),
        }
    ).drop("_key", "_open", "_supplied")


def with_supplier_keys(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach ``supplier_key``: the version of the sale's ``_supplier`` that was valid on its ``_day``.

    There are few suppliers, so their versions come to the sales. Carried along with a product, they would widen
    every sale that moves."""
    v = dims.suppliers.select("supplierid_nk", "supplier_key", "start_date", "end_date", "open_rank", "close_rank")
    found = rows.join(v, (rows["_supplier"] == v["supplierid_nk"]) & _valid(v, rows), "left")
    return found.select(*rows.drop("_supplier").columns, "supplier_key")


def checked(keyed: DataFrame) -> DataFrame:
    """Add the checks, the ``reasons`` against a sale and ``eligible``."""
    s = keyed.withColumns(
        {
            "_bad_quantity": F.coalesce(~(F.col("quantity") > 0), F.lit(False)),
            "_bad_price": F.coalesce(~(F.col("unit_price") > 0), F.lit(False)),
            "_bad_discount": F.coalesce(~F.col("discount").between(0, 1), F.lit(False)),
        }
    )
    flags = {
        "customer": F.col("customer_key").isNull(),
        "supplier": F.col("supplier_key").isNull(),
        "employee": F.col("employee_key").isNull(),
        "product": F.col("product_key").isNull(),
        "shipper": F.col("shipper_key").isNull(),
        "quantity": F.col("_bad_quantity"),
        "price": F.col("_bad_price"),
        "discount": F.col("_bad_discount"),
    }
    reasons = F.concat_ws(",", *[F.when(flags[r], F.lit(r)) for r in REASONS])
    return s.withColumns({"reasons": reasons, "eligible": ~reduce(or_, flags.values())})


def resolve_keys(staged: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach surrogate keys to staged sales as the dimensions stood after ``round_rank`` batches, and check them."""
    dated = staged.withColumn("_day", F.to_date("order_date"))
    return checked(with_supplier_keys(with_product_keys(with_order_keys(dated, dims), dims), dims))


def evaluated_sales(orders: DataFrame, lines: DataFrame, dims: Dimensions, on: tuple = (), carry: tuple = ()) -> DataFrame:
    """Every staged sale of the orders and lines with its keys and checks. The keys are written once since several
    steps read them; the checks follow from them.

    Orders and products are looked up before they meet: there are fewer orders than sales, and lines are narrow. For
    the same reason an order's ``_day`` is found before its sales are.
    ``round_rank`` must be among the columns ``on`` both sides, or among those that are ``carry``-ed from the order.
    """
    keys = ("_day", "customer_key", "employee_key", "shipper_key")
    # An order that lacks a value has no sales to load.
    heads = orders.where(has_required()).withColumns({"customer_code": staged_code(), "shipper_id": F.col("ship_via"), "_day": F.to_date("order_date")})
    heads = heads.select("order_id", *on, *carry, "customer_id", "employee_id", "ship_via", "order_date", "_day", "customer_code", "shipper_id")
    heads = with_order_keys(heads, dims)
    if "round_rank" in on:
        lines = with_product_keys(lines, dims)
        cands = sales_candidates(heads, lines, on, (*carry, *keys), ("product_key", "_supplier"))
        keys = (*keys, "product_key", "_supplier")
    else:
        cands = sales_candidates(heads, lines, on, (*carry, *keys))
    staged = staged_sales_from_candidates(cands, F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint"), keep=(*on, *carry, *keys))
    staged = staged.drop("net_amount", "etl_load", "etl_execution")
    keyed = with_supplier_keys(staged if "round_rank" in on else with_product_keys(staged, dims), dims)
    return checked(materialize_table(keyed, "evaluated-sales"))


def _with_high_water(rounds: DataFrame, first: dt.date) -> DataFrame:
    """``high_water`` before each round, from the ``newest`` eligible date of every round."""
    before = Window.orderBy("round_rank").rowsBetween(Window.unboundedPreceding, -1)  # one row per landing run
    return rounds.withColumn("high_water", F.greatest(F.lit(first), F.max("newest").over(before)))


def apply_high_water(resolved: DataFrame, first_high_water: dt.date = FIRST_HIGH_WATER) -> DataFrame:
    """Add ``high_water`` (before the row's round) and ``status`` ('loaded', 'late', 'rejected')."""
    per_round = resolved.groupBy("round_rank").agg(F.max(F.when(F.col("eligible"), F.col("_day"))).alias("newest"))
    rows = _with_high_water(per_round, first_high_water).select("round_rank", "high_water").collect()  # one per landing round
    marks = resolved.sparkSession.createDataFrame(rows, "round_rank int, high_water date")
    status = (
        F.when(F.col("_day") <= F.col("high_water"), "late")
        .when(F.col("eligible"), "loaded")
        .otherwise("rejected")
    )
    return resolved.join(F.broadcast(marks), "round_rank").withColumn("status", status)


def extended_amount() -> F.Column:
    """Net amount of a staged sale, exact and rounded half away from zero."""
    amount = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * (one() - F.col("discount"))
    return F.round(amount, 4).cast("decimal(19,4)")


def shape_fact(loaded: DataFrame, *more: str) -> DataFrame:
    """Loaded rows shaped as fact rows, with any ``more`` of their columns, but without the fact's own surrogate
    key (reports that only group by dimension keys need nothing more)."""
    return loaded.select(
        *more,
        "round_rank",
        date_key("_day").alias("order_date_key"),
        "customer_key",
        "product_key",
        "employee_key",
        "shipper_key",
        "supplier_key",
        F.col("order_id").alias("order_number"),
        F.col("quantity").cast("int").alias("order_qty"),
        F.col("unit_price").cast("decimal(19,4)").alias("unit_price"),
        F.col("discount").cast("decimal(5,4)").alias("discount"),
        extended_amount().alias("extended_amount"),
    )


def fact_rows(loaded: DataFrame, start_key: int | F.Column = 0) -> DataFrame:
    """Shape loaded rows as fact rows with contiguous keys after ``start_key``.

    Rows are shaped after they have moved: until then they are narrower, and are read twice."""
    keys = ["customer_key", "product_key", "employee_key", "shipper_key", "supplier_key"]
    sales = loaded.select("round_rank", "_day", *keys, "order_id", "quantity", "unit_price", "discount")
    order = ["round_rank", "order_id", "product_key", "quantity", "unit_price", "discount"]
    keyed = number_rows(sales, order, name="fact_sales_key", start=start_key)
    return shape_fact(keyed, "fact_sales_key").select(*FACT_COLUMNS, "round_rank")


@dataclass
class IncrementalLoad:
    """Every round of an incremental load: resolved rows with status, and the staging rejects."""

    evaluated: DataFrame
    quarantined: DataFrame
    rounds: list[tuple[int, int, int]]  # rank, order batch, line batch
    first_high_water: dt.date = FIRST_HIGH_WATER

    def fact(self, start_key: int = 0) -> DataFrame:
        return fact_rows(self.evaluated.where(F.col("status") == "loaded"), start_key)

    def loaded(self) -> DataFrame:
        """Loaded rows shaped as facts, without ``fact_sales_key``."""
        return shape_fact(self.evaluated.where(F.col("status") == "loaded"))

    def accounting(self) -> DataFrame:
        """What became of the staged rows of each round, rounds without any included."""
        counted = self.evaluated.groupBy("round_rank").agg(
            F.max(F.when(F.col("eligible"), F.col("_day"))).alias("newest"),
            F.count(F.lit(1)).alias("staged"),
            F.count(F.when(F.col("status") == "loaded", 1)).alias("loaded"),
            F.count(F.when(F.col("status") == "late", 1)).alias("skipped_late"),
            F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        )
        rounds = self.evaluated.sparkSession.createDataFrame([r[:2] for r in self.rounds], "round_rank int, etl_execution bigint")
        per_round = _with_high_water(rounds.join(counted, "round_rank", "left"), self.first_high_water)
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("staged", "loaded", "skipped_late", "rejected")]
        return per_round.select("etl_execution", "high_water", *counts)

    def rejects(self, *more: str) -> DataFrame:
        """Rejected rows with their reasons, and any ``more`` columns of the evaluated rows."""
        r = self.evaluated.where(F.col("status") == "rejected")
        return r.select(
            F.col("round_exec").alias("etl_execution"),
            "order_id",
            "product_id",
            "customer_code",
            "order_date",
            "reasons",
            *more,
        )


def incremental_load(
    land: Landing,
    dims: Dimensions | None = None,
    from_round: int = 1,
    first_high_water: dt.date = FIRST_HIGH_WATER,
) -> IncrementalLoad:
    """Replay landing rounds into the fact, as successive incremental loads would.

    ``from_round`` and ``first_high_water`` resume a load: rounds before ``from_round`` are
    already in the fact, whose latest order date is ``first_high_water``.
    """
    dims = dims or Dimensions.build(land)
    batches = zip(batch_ids(land.orders), batch_ids(land.lines))
    rounds = [(k, *both) for k, both in enumerate(batches, 1) if k >= from_round]
    orders, lines = landing_rounds(land.orders, [r[1] for r in rounds], rounds), landing_rounds(land.lines, [r[2] for r in rounds], rounds)
    on = ("round_rank", "round_exec")
    evaluated = apply_high_water(evaluated_sales(orders, lines, dims, on), first_high_water)
    quarantined = sales_rejects_from_candidates(sales_candidates(orders, lines, on), keep=on)
    return IncrementalLoad(evaluated, quarantined, rounds, first_high_water)


def newest_orders(orders: DataFrame) -> DataFrame:
    """The order columns that sales need from each order's newest batch, with its rank as ``round_rank``, written once.

    Where that batch holds differing rows, load times aside, the order is ``conflicted`` and has no values. A digest
    stands for the columns that only take part in this comparison, so the long ones don't move.
    """
    used = ["customer_id", "employee_id", "ship_via", "order_date"]
    others = [F.col(c).cast("string").alias(c) for c in orders.columns if c not in ("order_id", "etl_execution", "etl_load", *used)]
    digest = F.unhex(F.substring(F.sha2(F.to_json(F.struct(*others)), 256), 1, 32)) if others else F.lit(None)
    newest = newest_batch_rows(orders.select("order_id", "etl_execution", *used, digest.alias("_others")), "order_id")
    newest = with_batch_rank(newest, batch_ids(orders)).withColumnRenamed("batch_rank", "round_rank")
    one, conflicted = single_version(newest, "order_id", ["round_rank", *used, "_others"])
    one, conflicted = one.drop("_others").withColumn("conflicted", F.lit(False)), conflicted.withColumn("conflicted", F.lit(True))
    return materialize_table(one.unionByName(conflicted, allowMissingColumns=True), "newest-orders")


def rebuilt_sales(land: Landing, dims: Dimensions) -> tuple[DataFrame, DataFrame]:
    """(evaluated sales, rejects) from each order's newest landed version and its newest lines.

    Orders whose newest batch holds differing rows, load times aside, are rejected as 'order_versions'.
    """

    def newest(lines: DataFrame) -> DataFrame:
        return newest_batch_rows(lines, "order_id").drop("etl_load").dropDuplicates()

    orders = newest_orders(land.orders)
    resolved = evaluated_sales(orders.where("not conflicted"), newest(land.lines), _final(dims), carry=("round_rank",))
    # Few orders lack a value or contradict themselves, so only their lines are looked up again.
    flawed = materialize_table(orders.where(F.col("conflicted") | ~has_required()), "flawed-orders")
    one, conflicted = flawed.where("not conflicted"), flawed.where("conflicted").select("order_id")
    lines = newest(land.lines.join(flawed.select("order_id"), "order_id", "left_semi"))
    rejects = resolved.where(~F.col("eligible")).select("order_id", "product_id", "customer_code", "order_date", "reasons")
    quarantine = sales_rejects_from_candidates(sales_candidates(one, lines)).select(
        "order_id", "product_id", F.lit(None).cast("string").alias("customer_code"), F.lit(None).cast("timestamp_ntz").alias("order_date"), "reason"
    ).withColumnRenamed("reason", "reasons")
    conflicts = conflicted.join(lines, "order_id").select(
        "order_id", "product_id", F.lit(None).cast("string").alias("customer_code"), F.lit(None).cast("timestamp_ntz").alias("order_date"), F.lit("order_versions").alias("reasons")
    )
    return resolved, rejects.unionByName(quarantine).unionByName(conflicts)


def full_rebuild(land: Landing, dims: Dimensions | None = None) -> tuple[DataFrame, DataFrame]:
    """(fact, rejects) as :func:`rebuilt_sales` finds them, with new keys for the fact."""
    resolved, rejects = rebuilt_sales(land, dims or Dimensions.build(land))
    return fact_rows(resolved.where("eligible")).drop("round_rank"), rejects


def _final(dims: Dimensions) -> Dimensions:
    """Dimensions with every batch applied: ranks compare below any round."""
    def flatten(df: DataFrame) -> DataFrame:
        out = df.withColumn("open_rank", F.lit(0))
        if "close_rank" in df.columns:
            out = out.withColumn("close_rank", F.when(F.col("close_rank").isNotNull(), F.lit(0)))
        return out

    return Dimensions(
        customers=flatten(dims.customers),
        suppliers=flatten(dims.suppliers),
        products=flatten(dims.products),
        employees=flatten(dims.employees),
        shippers=flatten(dims.shippers),
        product_suppliers=dims.product_suppliers,
    )
