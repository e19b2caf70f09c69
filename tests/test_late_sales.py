"""Sales behind the high-water date, and what became of every order."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.jobs import maintained
from starloom.jobs.provision import provision_warehouse
from starloom.plans import facts as FA
from starloom.sources.landing import Warehouse


def test_each_dimension_load_is_counted_and_its_overwrites_kept(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    loads = maintained.dim_load_accounting(spark, folder)
    new = {r["dimension"]: r["new"] for r in loads.groupBy("dimension").agg(F.sum("new_rows").alias("new")).collect()}
    dims = FA.Dimensions.build(FA.Landing.from_warehouse(Warehouse(spark, source=folder)))
    for name, spec in maintained.DIMENSIONS.items():
        assert new[name] == getattr(dims, f"{name}s").select(spec.key).distinct().count()
    # the newest overwrite of each attribute is what the dimension shows now
    history = maintained.overwritten_value_history(spark, folder).where("dimension = 'employee'")
    newest = history.groupBy("natural_key", "attribute").agg(F.max_by("new_value", "etl_execution").alias("value")).collect()
    shown = {r["employeeid_nk"]: r for r in dims.employees.collect()}
    assert all(shown[r["natural_key"]][r["attribute"]] == r["value"] for r in newest)
