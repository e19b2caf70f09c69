"""Groups of nearly equal embeddings, found by sorted passes of random hyperplanes.

A pass draws random hyperplanes, writes on which side of each a vector lies as one bit, and sorts all
vectors by these bits. Vectors at a small angle often share the leading bits, which puts them side by side:
each vector is compared with its neighbours as far as these bits are the same. What one pass separates,
another brings together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import slices, table, vectors
from starloom.llm.components import connected_components
from starloom.llm.lines import fingerprint
from starloom.operators.keys import number_rows
from starloom.session import materialize

BITS = 40  # that vectors are sorted by
ROWS = 512  # compared at a time


def bits_for(rows: int, window: int) -> int:
    """Leading bits that leave about ``window`` of ``rows`` evenly spread vectors side by side."""
    return min(30, max(1, int(math.log2(max(2, rows) / window))))


def passes_for(bits: int, min_cosine: float, missed: float) -> int:
    """Passes after which a pair at ``min_cosine`` has been apart in all of them with chance ``missed``."""
    together = (1 - math.acos(min_cosine) / math.pi) ** bits
    return math.ceil(math.log(missed) / math.log(1 - together)) if together < 1 else 1


def _with_keys(groups: DataFrame, passes: int) -> DataFrame:
    """``vec`` and ``keys``, the bits that it is sorted by in every pass."""

    def keys(batches):
        for batch in slices(batches):
            _, matrix = vectors(batch["embedding"])
            found = np.empty((len(matrix), passes), np.int64)
            for number in range(passes):
                planes = np.random.default_rng(number).standard_normal((BITS, matrix.shape[1]))
                found[:, number] = (matrix @ planes.T > 0) @ (1 << np.arange(BITS))
            yield table(vec=batch["vec"], keys=pa.FixedSizeListArray.from_arrays(found.ravel(), passes).cast(pa.list_(pa.int64())))

    return groups.select("vec", "embedding").mapInArrow(keys, "vec bigint, keys array<bigint>")


def _connecting(near: np.ndarray) -> list[tuple[int, int]]:
    """Few of the links in a symmetric matrix, which connect what all of them do."""
    found, left = [], near.any(axis=1)
    while left.any():
        start = int(left.argmax())
        left[start] = False
        reached = near[start] & left
        while reached.any():
            found += [(start, int(i)) for i in np.flatnonzero(reached)]
            left &= ~reached
            reached = near[reached].any(axis=0) & left
    return found


def _neighbours(keyed: DataFrame, shift: int, block: int) -> DataFrame:
    """Vectors in sorted order, cut into blocks: ``vec``, ``turn``, ``prefix``, ``own`` block, and the blocks ``low`` and ``high`` to compare.

    Every block is compared with itself. Where vectors with the same leading bits run on into further
    blocks, each of these is also compared with the others.
    """
    placed = number_rows(keyed.select("vec", F.posexplode("keys").alias("turn", "key")), ["turn", "key", "vec"], name="place")
    placed = placed.select("vec", "turn", F.shiftright("key", shift).alias("prefix"), F.expr(f"(place - 1) div {block}").alias("own"))
    spans = placed.groupBy("turn", "prefix").agg(F.min("own").alias("first"), F.max("own").alias("last")).where("first < last")
    reached = F.explode(F.sequence("first", "last"))
    pairs = spans.withColumn("own", reached).withColumn("other", reached).where("own != other").drop("first", "last")
    met = placed.withColumn("other", F.col("own")).unionByName(placed.join(pairs, ["turn", "prefix", "own"]))
    return met.select("vec", "turn", "prefix", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def near_vector_groups(rows: DataFrame, min_cosine: float = 0.95, window: int = 32, missed: float = 1e-3, block: int = 4096) -> DataFrame:
    """Per row ``vec_id``, ``n_links``, ``component_id`` and ``kept``, for ``vec_id`` and ``embedding``.

    Two vectors are linked if their cosine, in double precision, is ``min_cosine`` or more and they share
    the leading bits of a pass; equal vectors always are. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept`` marks that one. Vectors that
    are null, zero or hold a null or non-finite component link with nothing, nor do rows without a
    ``vec_id``. Repeated rows count as further equal vectors. Other columns are ignored.

    Equal vectors are compared as one. The number of leading bits follows the number of vectors, so that about
    ``window`` neighbours share them, and the number of passes follows that of the bits: a pair at exactly
    ``min_cosine`` is missed with a chance of about ``missed``. That also holds where far more vectors lie
    close by, since a vector's window reaches as far as the bits are the same, across blocks of ``block``.
    """
    usable = "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").withColumn("value", F.expr(f"if({usable}, 1, null)"))
    rows = rows.withColumn("value", F.when(F.col("value") == 1, fingerprint(F.col("embedding"))))
    groups = materialize(
        rows.where("value is not null").groupBy("value").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    bits = bits_for(groups.count(), window)
    shift = BITS - bits
    keyed = materialize(_with_keys(groups, passes_for(bits, min_cosine, missed)))

    def compare(met: pa.Table) -> pa.Table:
        met = met.sort_by([("turn", "ascending"), ("prefix", "ascending")])
        within = met["low"][0] == met["high"][0]
        vec, turn, prefix, own, copies = (met[c].to_numpy() for c in ("vec", "turn", "prefix", "own", "copies"))
        keys = np.stack(met["keys"].to_numpy()) >> shift
        _, matrix = vectors(met["embedding"].combine_chunks())
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # keeps the squares in range
        matrix /= np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))
        counts, links = np.zeros(len(vec), np.int64), []
        bounds = np.flatnonzero(np.diff(turn, prepend=-1, append=-1) | np.diff(prefix, prepend=-1, append=-1))
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start == 1:
                continue
            near = np.empty((end - start, end - start), bool)
            for first in range(start, end, ROWS):
                some = slice(first, min(first + ROWS, end))
                part = near[first - start : some.stop - start]
                np.greater_equal(matrix[some] @ matrix[start:end].T, min_cosine, out=part)
                if not within:
                    part &= own[some, None] != own[start:end]
                for earlier in keys[:, : turn[start]].T if part.any() else ():  # a pair counts in the first pass that it shares
                    part &= earlier[some, None] != earlier[start:end]
            np.fill_diagonal(near, False)
            near &= near.T
            for first in range(start, end, ROWS):
                counts[first : min(first + ROWS, end)] = near[first - start : first - start + ROWS] @ copies[start:end]
            links += [(vec[start + a], vec[start + b]) for a, b in _connecting(near)]
        linked = np.flatnonzero(counts)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        nothing = np.zeros(len(a), np.int64)
        return pa.table({"a": np.append(vec[linked], a), "b": pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(b)]), "n": np.append(counts[linked], nothing)})

    members = _neighbours(keyed, shift, block).join(groups.select("vec", "copies", "embedding"), "vec").join(keyed, "vec")
    found = materialize(members.groupBy("low", "high").applyInArrow(compare, "a bigint, b bigint, n bigint"))
    linked = found.where("b is null").groupBy(F.col("a").alias("vec")).agg(F.sum("n").alias("n"))
    components = connected_components(found.where("b is not null").select("a", "b")).toDF("vec", "component")
    known = groups.select("value", "vec", "copies").join(linked, "vec", "left").join(components, "vec", "left")
    found = rows.select("vec_id", "value").join(known, "value", "left")
    component = F.coalesce("component", "vec", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
