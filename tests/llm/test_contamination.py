"""Benchmark passages in made-up documents, against a plain search for every window."""

import random
import re

import pytest

from starloom.llm import contamination
from starloom.llm.contamination import find_contamination, remove_contamination

SCHEMA = "doc_id bigint, text string, items int, spans string"


def plain(docs, benchmark, window):
    """By document: number of words, words in any window, and ids of the items found."""
    words = {k: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or "")) for k, t in docs.items()}
    windows = {}
    for item, text in benchmark:
        part = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        for i in range(max(1, len(part) - window + 1) if part else 0):
            windows.setdefault(tuple(part[i : i + window]), set()).add(item)
    found = {}
    for doc, text in words.items():
        hit, seen = set(), set()
        for length in set(map(len, windows)):
            for i in range(len(text) - length + 1):
                owners = windows.get(tuple(text[i : i + length]))
                if owners:
                    hit |= set(range(i, i + length))
                    seen |= owners
        found[doc] = (len(text), len(hit), sorted(seen))
    return found


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_every_window_is_found(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK", block)
    draw = random.Random(5)

    def text(n):
        return "".join(draw.choice(["Wo ", "rd, ", "éa\n", "x1-", "X1 ", "ÀÉ "]) for _ in range(n))

    docs = {i: text(draw.randint(0, 300)) for i in range(40)} | {40: None, 41: "", 42: " -- ", 43: "wo " * 30_000}
    benchmark = [(str(i), text(draw.choice([1, 3, 8, 20, 40]))) for i in range(30)]
    benchmark += [("30", docs[3][40:200]), ("31", docs[3][40:200]), ("32", None), ("33", "..."), ("", "x1 wo x1 rd")]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in docs.items()], SCHEMA)
    rows = rows.union(rows.where("doc_id = 3"))
    items = spark.createDataFrame([(int(i) if i else None, t) for i, t in benchmark], "item_id int, text string")
    got = find_contamination(rows, items, 6).collect()
    assert len(got) == len(docs) + 1
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == plain(docs, benchmark, 6)
    assert find_contamination(rows.limit(0), items).count() == 0
    assert {r.n_hit for r in find_contamination(rows, items.limit(0)).collect()} == {0}


def test_passages_are_taken_out(spark):
    item = "What is the capital of the made up country called Zembla?"
    rows = [(1, f"Before this. {item.upper()} After that.", 1, "x"), (2, "Nothing of it.", 1, "x"), (None, None, 1, "x")]
    cleaned = remove_contamination(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(7, item)], "item_id int, text string"))
    assert {r.doc_id: (r.text, r["items"]) for r in cleaned.collect()} == {1: ("Before this. ? After that.", ["7"]), 2: ("Nothing of it.", []), None: (None, [])}
