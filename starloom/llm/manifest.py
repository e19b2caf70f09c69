"""A Merkle tree over a set of documents: one digest that stands for all, and a proof for each document.

The documents of a source, in the order of their ids, are the leaves of its tree, and the sources' roots are the
leaves of the tree above. Trees are reduced by blocks of consecutive nodes. On the way back each block gets the
nodes that its proofs need from outside, is reduced once more to find those within, and follows every leaf up to
the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.session import materialize_table

#: Consecutive nodes that become one on the next level.
WIDTH = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = "tree bigint, position bigint, size bigint, digest string"
OUTER = "tree bigint, position bigint, before array<string>, after array<string>"


def leaf_digest(text: Column) -> Column:
    """Digest of a document with this ``text``: every field with its length before it, null as '-'."""
    fields = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields)), 256)


def parent(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()


def reduced(digests: list[str], size: int, levels: int) -> list[list[str]]:
    """The nodes of a block level by level, up to the only one, in a tree of ``size`` nodes on the block's level."""
    found = [digests]
    while size > 1 and len(found) <= levels:
        below, size = found[-1], -(-size // WIDTH)
        found.append([parent("".join(below[i : i + WIDTH])) for i in range(0, len(below), WIDTH)])
    return found


def siblings(level: list[str]) -> list[tuple[str, str]]:
    """For each node, the digests before and after it that share its parent."""
    runs = ["".join(level[i : i + WIDTH]) for i in range(0, len(level), WIDTH)]
    size = len(level[0])
    return [(run[: j * size], run[(j + 1) * size :]) for run in runs for j in range(len(run) // size)]


def paths(nodes: pd.DataFrame, outer: pd.DataFrame, levels: int) -> list[list[tuple[str, str]]]:
    """For each of a block's nodes, in order, what stands beside its way to the root, level by level."""
    above = list(zip(outer["before"][0], outer["after"][0]))
    beside = [siblings(level) for level in reduced(nodes["digest"].tolist(), int(nodes["size"][0]), levels)[:-1]]
    return [[level[i // WIDTH**n] for n, level in enumerate(beside)] + above for i in range(len(nodes))]


def _blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.expr(f"position div {WIDTH**levels}")).groupBy("tree", "block")


def climb(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """``nodes`` and, for every ``levels`` levels of their trees, what they are reduced to; at last one node for each tree."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"][0])
        top = reduced(block.sort_values("position")["digest"].tolist(), size, levels)[-1]
        return pd.DataFrame({"tree": key[0], "position": key[1], "size": -(-size // WIDTH**levels), "digest": top})

    tiers = [nodes]
    while len(tiers) == 1 or largest > 1:
        below = tiers[-1].select("tree", "position", "size", "digest")
        tiers.append(materialize_table(_blocks(below, levels).applyInPandas(reduce, NODE), "merkle-nodes"))
        largest = -(-largest // WIDTH**levels)
    return tiers


def descend(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """What stands beside the way of all ``nodes``, given the same for the nodes that their blocks are reduced to."""

    def extend(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position", ignore_index=True)
        ways = paths(block, outer, levels)
        return pd.DataFrame({**block[["tree", "position"]], "before": [[b for b, _ in w] for w in ways], "after": [[a for _, a in w] for w in ways]})

    return _blocks(nodes, levels).cogroup(outer.groupBy("tree", "position")).applyInPandas(extend, OUTER)


def folded(digest: str, way: list[tuple[str, str]]) -> list[str]:
    """What a leaf's ``digest`` becomes on each level of its way to the root."""
    found = [digest]
    for before, after in way:
        found.append(parent(before + found[-1] + after))
    return found


def prove(block: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The proofs of a block's leaves, and the roots that their received digests lead to."""
    block = block.sort_values("position", ignore_index=True)
    ways, depth, size = paths(block, outer, levels), 0, int(block["size"][0])
    while size > 1:
        depth, size = depth + 1, -(-size // WIDTH)
    original = folded(block["digest"][0], ways[0])  # all leaves of a source share these
    return pd.DataFrame(
        {
            "doc_id": block["doc_id"],
            "source": block["source"],
            "leaf": block["digest"],
            "subroot": original[depth],
            "root": original[-1],
            "proof": ["".join(before + after for before, after in way) for way in ways],
            "folded_root": [folded(digest, way)[-1] for digest, way in zip(block["received"], ways)],
        }
    )


def dataset_manifest(docs: DataFrame, received: Column | None = None, levels: int = 3) -> DataFrame:
    """The place of every document in the Merkle tree of ``docs``, and whether it is still the same.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, any of which may be null; a null
    source comes first, and documents with the same id are ordered by their digests. ``received`` is the text as
    it is now, the ``text`` itself unless given. Returns ``doc_id``, ``source``, ``leaf``, ``subroot`` (of the
    source), ``root``, ``proof`` (the digests beside the leaf's way, from its level up and from left to right),
    ``folded_root`` (that the received text leads to with this proof) and ``verified``. ``levels`` of the tree are reduced at a time,
    by blocks of ``16**levels`` nodes.
    """
    text = F.col("text")
    leaves = docs.select("doc_id", "source", leaf_digest(text).alias("digest"), leaf_digest(text if received is None else received).alias("received"))
    leaves = number_rows(leaves, ["source", "doc_id", "digest"], name="number")
    trees = leaves.groupBy("source").agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    trees = materialize_table(number_rows(trees, ["tree"], name="place"), "merkle-trees")
    leaves = leaves.join(trees.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    leaves = leaves.select("tree", (F.col("number") - F.col("tree")).alias("position"), "size", "digest", "received", "source", F.col("doc_id").cast("string"))
    leaves = materialize_table(leaves, "merkle-leaves")
    largest, count = trees.agg(F.max("size"), F.count("*")).first()
    tiers = climb(leaves, largest or 0, levels)

    roots = tiers[-1].join(trees.select("tree", "place"), "tree")
    roots = roots.select(F.lit(0).cast("bigint").alias("tree"), (F.col("place") - 1).alias("position"), F.lit(count).cast("bigint").alias("size"), "digest")
    above = climb(roots, count, levels)
    outer = above[-1].select("tree", "position", *(F.array().cast("array<string>").alias(name) for name in ("before", "after")))
    for nodes in reversed(above[:-1]):
        outer = descend(nodes, outer, levels)
    places = trees.select(F.col("tree").alias("of"), (F.col("place") - 1).alias("position"))
    outer = outer.join(places, "position").select(F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("position"), "before", "after")
    for nodes in reversed(tiers[1:-1]):
        outer = descend(nodes, outer, levels)
    schema = "doc_id string, source string, leaf string, subroot string, root string, proof string, folded_root string"
    both = _blocks(leaves, levels).cogroup(outer.groupBy("tree", "position"))
    found = both.applyInPandas(lambda block, outer: prove(block, outer, levels), schema)
    id_type = docs.schema["doc_id"].dataType
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type)).withColumn("verified", F.col("folded_root") == F.col("root"))
