"""Summaries kept up to date equal those taken over everything at once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.jobs import facts, star_summary
from starloom.sources.landing import Warehouse


def test_star_summary_takes_in_every_sale_once(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "odd")
    wh = Warehouse(spark, root=tempfile.mkdtemp(prefix="mart-"), source=folder)
    facts.fact_sales_incremental(spark, folder, wh.root)
    star = {tuple(r) for r in facts.star_sales_by_dimension(spark, folder).collect()}
    summary = star_summary.refresh_star_summary(wh).collect()
    assert {tuple(r)[:-1] for r in summary} == star and not any(r.late_lines for r in summary)

    top = facts.read_fact(wh).agg(F.max("fact_sales_key")).first()[0]
    summary = star_summary.maintained_star_summary(spark, folder, wh.root)
    customers, products = star_summary._names(wh)
    whole = facts.read_fact(wh).join(customers, "customer_key").join(products, "product_key")
    day = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")
    whole = whole.groupBy(F.year(day), F.month(day), "customerid_nk", "productid_nk").agg(
        F.count("*"), F.sum("order_qty"), F.sum("extended_amount"), F.count_if(F.col("fact_sales_key") > top)
    )
    expected = {tuple(r) for r in whole.collect()}
    assert {tuple(r) for r in summary.collect()} == expected and any(r[-1] for r in expected)

    monkeypatch.setattr(star_summary, "_totals", None)  # a refresh without new sales takes nothing in
    assert {tuple(r) for r in star_summary.refresh_star_summary(wh).collect()} == expected
