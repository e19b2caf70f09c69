"""The Merkle tree of made-up documents, against one built node by node."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.llm.manifest import dataset_manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, root int"


def digest(value):
    return sha256(value.encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[3], row[2], row[4], text]
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """Root of ``nodes``, and for each one the digests beside its way."""
    beside, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, group in enumerate(groups):
            first = i // 16 * 16
            for leaf in group:
                beside[leaf] += "".join(nodes[first:i] + nodes[i + 1 : first + 16])
        groups = [sum(groups[i : i + 16], []) for i in range(0, len(groups), 16)]
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], beside


@pytest.mark.parametrize("levels", [3, 1])
def test_equals_a_plain_tree(spark, levels):
    sizes = {None: 3, "a": 1, "b": 17, "B": 600, "é": 16, "": 2} | {f"s{i}": 1 for i in range(20)}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 7
            rows.append((number, f"Text É {number}" if number % 4 else None, "en" if number % 3 else None, source, number % 5 or None, 1))
    rows.append((number + 7, "Long text. " * 40_000, "en", "b", 5, 1))
    docs = spark.createDataFrame(rows, SCHEMA)
    received = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in dataset_manifest(docs, received, levels).collect()}

    trees = {}
    for source in sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(r for r in rows if r[3] == source)
        trees[source] = own, climb([leaf(r, r[1]) for r in own])
    root, above = climb([top for _, (top, _) in trees.values()])
    for (own, (top, beside)), outer in zip(trees.values(), above):
        for row, inner in zip(own, beside):
            found = got.pop(row[0])
            assert (found.leaf, found.subroot, found.root, found.proof) == (leaf(row, row[1]), top, root, inner + outer)
            assert found.verified == (row[0] % 2 == 1 or row[1] is None) == (found.folded_root == root)
    assert not got


def test_small_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a", None, None, None, 1), (None, "a", None, None, None, 1), (None, "b", None, None, None, 1)], SCHEMA)
    got = dataset_manifest(docs).collect()
    assert len(got) == 3 and all(r.verified and r.doc_id is None for r in got)
    only = dataset_manifest(docs.where("text = 'b'")).first()
    assert (only.leaf, only.proof, only.verified) == (only.root, "", True)
    assert dataset_manifest(docs.limit(0)).count() == 0
