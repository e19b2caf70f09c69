"""The version audit finds every kind of broken history in a dimension built here."""

from __future__ import annotations

import datetime as dt

from starloom.jobs.dimensions import audit_customer_versions

D = dt.date
SCHEMA = "customer_key long, customerid_nk string, start_date date, end_date date, is_current boolean"


def test_audit_reports_each_problem(spark):
    # made-up, deliberately broken versions, one problem per customer code
    rows = [
        (1, "OKAY ", D(1900, 1, 1), D(2020, 1, 2), False),
        (2, "OKAY ", D(2020, 1, 2), None, True),
        (3, "OVERL", D(1900, 1, 1), D(2021, 1, 2), False),
        (4, "OVERL", D(2020, 1, 2), None, True),
        (5, "GAPPY", D(1900, 1, 1), D(2020, 1, 2), False),
        (6, "GAPPY", D(2021, 1, 2), None, True),
        (7, "TWOOP", D(1900, 1, 1), None, True),
        (8, "TWOOP", D(2020, 1, 2), None, True),
        (9, "INVRT", D(2020, 1, 2), D(2019, 1, 2), False),
        (10, "INVRT", D(2019, 1, 2), None, True),
        (11, "FLAGS", D(1900, 1, 1), None, False),
        (12, "KEYRP", D(1900, 1, 1), None, True),
        (12, "KEYR2", D(1900, 1, 1), None, True),
    ]
    got = {tuple(r) for r in audit_customer_versions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert ("OVERL", "overlap", D(2020, 1, 2)) in got
    assert ("GAPPY", "gap", D(2021, 1, 2)) in got
    assert ("TWOOP", "open_count", None) in got and ("TWOOP", "overlap", D(2020, 1, 2)) in got
    assert ("INVRT", "inverted", D(2020, 1, 2)) in got
    assert ("FLAGS", "current_flag", D(1900, 1, 1)) in got
    assert ("KEYRP", "key_repeat", D(1900, 1, 1)) in got and ("KEYR2", "key_repeat", D(1900, 1, 1)) in got
    assert not any(code == "OKAY " for code, _, _ in got)
