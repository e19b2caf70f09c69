"""Sequential, batch-by-batch replays in plain Python: the slow, obvious reading of each
dimension's rules, used to check the set-based replays."""

from __future__ import annotations

import datetime as dt

START = dt.date(1900, 1, 1)


def cut(v, n):
    return None if v is None else v[:n]


def stage_customer(r):
    code = None if r["customer_id"] is None else r["customer_id"][:5].ljust(5)
    return code, {
        "company_name": cut(r["company_name"], 40),
        "contact_name": cut(cut(r["contact_name"], 40), 30),
        "contact_title": cut(cut(r["contact_title"], 40), 30),
        "address": cut(r["address"], 60),
        "city": cut(r["city"], 15),
        "region": cut(r["region"] if r["region"] is not None else "SR", 15),
        "postal_code": cut(r["postal_code"], 10),
        "country": cut(r["country"], 15),
    }


def batches(rows):
    by = {}
    for r in rows:
        by.setdefault(r["etl_execution"], []).append(r)
    return [(b, by[b]) for b in sorted(by)]


def single_rows(staged):
    """Per key the one distinct value tuple, dropping keys with differing rows."""
    seen = {}
    for k, v in staged:
        seen.setdefault(k, set()).add(tuple(sorted(v.items())))
    return {k: dict(next(iter(vs))) for k, vs in seen.items() if len(vs) == 1}


def replay_type2(rows, stage, type2, type1):
    """Apply batches in order; returns versions as dicts with start_date/end_date."""
    versions = {}  # key -> list of version dicts
    changes = []
    for b, batch_rows in batches(rows):
        run_date = min(r["etl_load"] for r in batch_rows).date()
        clean = single_rows([stage(r) for r in batch_rows])
        for key, vals in clean.items():
            vs = versions.get(key)
            if not vs:
                versions[key] = [dict(vals, start_date=START, end_date=None)]
                continue
            open_v = vs[-1]
            if any(open_v[c] != vals[c] for c in type2):
                open_v["end_date"] = run_date
                vs.append(dict(vals, start_date=run_date, end_date=None))
                changes.append((key, b, "type2", vals, run_date))
            elif any(open_v[c] != vals[c] for c in type1):
                for c in type1:
                    open_v[c] = vals[c]
                changes.append((key, b, "type1", vals, run_date))
    return versions, changes


def replay_type1(rows, stage, tracked):
    dim = {}
    for _, batch_rows in batches(rows):
        clean = single_rows([stage(r) for r in batch_rows])
        for key, vals in clean.items():
            if key not in dim or any(dim[key][c] != vals[c] for c in tracked):
                dim[key] = vals
    return dim
