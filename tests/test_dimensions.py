"""The set-based dimension replays against a sequential batch-by-batch replay."""

from __future__ import annotations

import os

import pytest
from starloom.plans import dimensions as D
from starloom.sources.landing import Warehouse
from tests.replay import cut, replay_type2

TYPE2 = ["city", "region", "country"]
TYPE1 = ["company_name", "contact_name", "contact_title", "address", "postal_code"]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(spark, folder, table):
    return [r.asDict() for r in Warehouse(spark, source=folder).landing(table).collect()]


def test_supplier_scd2_matches_sequential_replay(spark, folder):
    rows = _rows(spark, folder, "land_suppliers")

    def stage(r):
        return r["supplier_id"], {
            "company_name": cut(r["company_name"], 40),
            "contact_name": cut(r["contact_name"], 30),
            "contact_title": cut(r["contact_title"], 30),
            "address": cut(r["address"], 60),
            "city": cut(r["city"], 15),
            "region": cut(r["region"] if r["region"] is not None else "SR", 15),
            "postal_code": cut(r["postal_code"], 10),
            "country": cut(r["country"], 15),
        }

    tracked = D.SUPPLIER_TRACKED
    versions, _ = replay_type2(rows, stage, tracked, [])
    expected = sorted((k, v["start_date"], v["end_date"]) for k, vs in versions.items() for v in vs)
    dim = D.dim_supplier(D.supplier_replay(Warehouse(spark, source=folder).landing("land_suppliers"))).collect()
    assert sorted((r["supplierid_nk"], r["start_date"], r["end_date"]) for r in dim) == expected


def test_date_dimension_calendar_attributes(spark):
    import datetime as dt

    rows = {r["date_key"]: r for r in D.dim_date(spark, dt.date(2020, 12, 30), dt.date(2021, 1, 3)).collect()}
    assert len(rows) == 5
    assert rows[20210101]["week_of_year"] == 53
    assert rows[20210102]["is_weekend"] and rows[20210103]["is_weekend"] and not rows[20201230]["is_weekend"]
    assert rows[20201231]["month_name"] == "December" and rows[20201231]["quarter"] == 4
