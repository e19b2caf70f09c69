"""Staging plans: the latest landed batch cleaned, renamed and bounded.

Widths follow the staging tables of the mart. Text is cut, never trimmed or re-cased, so a
strict load and this one keep the same characters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numeric import discount4, one
from starloom.functions.text import char_pad, cut

#: Region written when the source has none.
DEFAULT_REGION = "SR"

#: Staging widths of the customer columns (characters).
CUSTOMER_WIDTHS = {
    "customer_id": 5,
    "company_name": 40,
    "contact_name": 40,
    "contact_title": 40,
    "address": 60,
    "city": 15,
    "region": 15,
    "country": 15,
    "postal_code": 10,
}

STAGED_SALES_COLUMNS = [
    "customer_code",
    "employee_id",
    "product_id",
    "shipper_id",
    "order_date",
    "order_id",
    "quantity",
    "unit_price",
    "discount",
    "net_amount",
    "etl_load",
    "etl_execution",
]

#: Columns whose NULL sends a sales candidate to quarantine, in reporting order.
SALES_REQUIRED = ["customer_id", "employee_id", "ship_via", "order_date"]


def _stamps(load_time, run_id) -> list:
    """Stamp columns: a literal load time and run id, or column expressions over the input
    (pass ``F.col("etl_load"), F.col("etl_execution")`` to keep the landed stamps)."""
    if isinstance(load_time, dt.datetime):
        load = F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")
    elif isinstance(load_time, dt.date):
        load = F.lit(load_time.isoformat()).cast("timestamp_ntz")
    else:
        load = load_time
    run = F.lit(run_id).cast("bigint") if isinstance(run_id, int) else run_id
    return [load.alias("etl_load"), run.cast("bigint").alias("etl_execution")]


def stage_customers(landed: DataFrame, load_time, run_id) -> DataFrame:
    """Customer staging rows: 5-character code, bounded text, default region."""
    out = landed.select(
        char_pad(cut("customer_id", 5), 5).alias("customer_code"),
        cut("contact_name", 40).alias("contact_name"),
        cut("company_name", 40).alias("company_name"),
        cut("contact_title", 40).alias("contact_title"),
        cut("address", 60).alias("address"),
        cut("city", 15).alias("city"),
        cut(F.coalesce(F.col("region"), F.lit(DEFAULT_REGION)), 15).alias("region"),
        cut("country", 15).alias("country"),
        cut("postal_code", 10).alias("postal_code"),
        *_stamps(load_time, run_id),
    )
    return out


def stage_employees(landed: DataFrame, load_time, run_id) -> DataFrame:
    """Employee staging rows with ``full_name`` = first + space + last (NULL part empty)."""
    first = cut("first_name", 20)
    last = cut("last_name", 40)
    out = landed.select(
        "employee_id",
        last.alias("last_name"),
        first.alias("first_name"),
        F.concat_ws("", first, F.lit(" "), last).alias("full_name"),
        cut("address", 120).alias("address"),
        cut("city", 15).alias("city"),
        cut(F.coalesce(F.col("region"), F.lit(DEFAULT_REGION)), 15).alias("region"),
        cut("country", 15).alias("country"),
        cut("postal_code", 10).alias("postal_code"),
        *_stamps(load_time, run_id),
    )
    return out


def flatten_products(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products with their category and supplier names (inner joins; repeats multiply).

    Products whose category or supplier is NULL or unknown are dropped. Categories and
    suppliers are small reference tables, so adaptive execution broadcasts them once their
    runtime size is known to be under the broadcast threshold.
    """
    c = categories.select("category_id", "category_name")
    s = suppliers.select("supplier_id", F.col("company_name"))
    return products.join(c, "category_id").join(s, "supplier_id").select(
        "product_id",
        "product_name",
        "company_name",
        "category_name",
        "quantity_per_unit",
        "unit_price",
        "units_in_stock",
        "units_on_order",
        "reorder_level",
        "discontinued",
    )


def stage_products(flat: DataFrame, load_time, run_id) -> DataFrame:
    """Product staging rows from flattened products."""
    out = flat.select(
        "product_id",
        cut("product_name", 50).alias("product_name"),
        "unit_price",
        cut("category_name", 15).alias("category_name"),
        cut("company_name", 40).alias("supplier_name"),
        *_stamps(load_time, run_id),
    )
    return out


def stage_shippers(landed: DataFrame, load_time, run_id) -> DataFrame:
    """Shipper staging rows."""
    return landed.select("shipper_id", "company_name", *_stamps(load_time, run_id))


def sales_candidates(orders: DataFrame, lines: DataFrame, on: tuple = (), carry: tuple = (), line_carry: tuple = ()) -> DataFrame:
    """Every pair of an order row and a line row with the same order id (repeats multiply).

    ``on`` adds join columns present on both sides (such as a landing round), ``carry`` further columns of the
    order and ``line_carry`` of the line."""
    o = orders.select("order_id", *on, *carry, "customer_id", "employee_id", "ship_via", "order_date")
    l = lines.select("order_id", *on, "product_id", "unit_price", "quantity", "discount", *line_carry)
    return o.join(l, ["order_id", *on])


def has_required() -> F.Column:
    """Whether an order has every value that its sales need."""
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in SALES_REQUIRED))


def staged_code() -> F.Column:
    """The customer code of an order as staged."""
    return char_pad(cut("customer_id", 5), 5)


def _missing_required() -> F.Column:
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in SALES_REQUIRED])


def staged_sales_from_candidates(cands: DataFrame, load_time, run_id, keep: tuple = ()) -> DataFrame:
    """Candidates with every required value, shaped as sales staging rows (plus ``keep``)."""
    ok = cands.where(has_required())
    d4 = discount4("discount")
    out = ok.select(
        staged_code().alias("customer_code"),
        "employee_id",
        "product_id",
        F.col("ship_via").alias("shipper_id"),
        "order_date",
        "order_id",
        F.col("quantity").cast("int").alias("quantity"),
        F.round("unit_price", 2).cast("decimal(15,2)").alias("unit_price"),
        d4.alias("discount"),
        F.round(F.col("quantity").cast("decimal(5,0)") * F.col("unit_price") * (one() - d4), 2)
        .cast("decimal(15,2)")
        .alias("net_amount"),
        *_stamps(load_time, run_id),
        *keep,
    )
    return out


def sales_rejects_from_candidates(cands: DataFrame, keep: tuple = ()) -> DataFrame:
    """Candidates missing a required value, with the NULL columns listed in order."""
    bad = cands.where(~has_required())
    return bad.select("order_id", "product_id", "quantity", _missing_required().alias("reason"), *keep)


def stage_sales(orders: DataFrame, lines: DataFrame, load_time, run_id) -> tuple[DataFrame, DataFrame]:
    """(staged sales, quarantined candidates) from one order batch and one line batch."""
    cands = sales_candidates(orders, lines)
    return staged_sales_from_candidates(cands, load_time, run_id), sales_rejects_from_candidates(cands)
