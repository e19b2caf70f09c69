"""Near-duplicate documents by order MinHash and banded alignment.

A sketch of a text takes the two smallest hashes among its shingles, each labelled with how often it
occurred before, and keeps them in text order. Two texts agree in a sketch only if they share these
shingles in the same order, which follows their edit similarity. Texts that agree in a band of sketches are
first aligned with the text of that band that has most such neighbours, which joins most of them. Those that
are still apart are then aligned with each other, block against block.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import slices, table, words
from starloom.llm.components import connected_components
from starloom.session import materialize

MIX = np.uint64(0x9E3779B97F4A7C15)
MARKS = re.compile(r"[\W_]+")


def shingles(column: pa.Array, length: int) -> list[np.ndarray]:
    """The labelled shingles of each text: hashes of ``length`` words and of their earlier occurrences.

    Case and punctuation don't count. A shorter text is one shingle; a text without words has none.
    """
    bounds, codes, distinct = words(column)
    plain = [MARKS.sub("", w.lower()) for w in distinct]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in plain), np.uint64, len(plain))[codes]
    found = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = hashes[start:end]
        own = own[own != 0]
        size = min(length, len(own))
        rolled = np.zeros(len(own) - size + 1 if size else 0, np.uint64)
        for i in range(size):
            rolled = (rolled ^ own[i : i + len(rolled)]) * MIX
            rolled ^= rolled >> np.uint64(29)
        order = np.argsort(rolled, kind="stable")
        runs = rolled[order]
        earlier = np.arange(len(runs)) - np.searchsorted(runs, runs)
        rolled[order] += earlier.astype(np.uint64) * MIX
        found.append(rolled)
    return found


def sketch_bands(labelled: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` sketches."""
    odd = np.random.default_rng(5).integers(1 << 62, size=(bands * rows, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = (labelled ^ (labelled >> np.uint64(31))) * odd
    each = np.arange(len(odd))
    first = mixed.argmin(axis=1)
    mixed[each, first] = np.iinfo(np.uint64).max
    second = mixed.argmin(axis=1)
    sketches = (labelled[np.minimum(first, second)] * MIX) ^ labelled[np.maximum(first, second)]
    band = np.zeros(bands, np.uint64)
    for i in range(rows):
        band = (band ^ sketches[i::rows]) * MIX
        band ^= band >> np.uint64(32)
    return band


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that can be aligned in order, over all shingles of both texts.

    Pairs further from the diagonal than texts with a similarity of ``least`` can shift are left out.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (len(a) + len(b)) * (1 - least) / (1 + least) + 1
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    if np.all(at_b[1:] > at_b[:-1]):
        aligned = len(at_b)
    else:
        from bisect import bisect_left

        ends: list[int] = []  # smallest last position of an ordered run, by length
        for position in at_b.tolist():
            slot = bisect_left(ends, position)
            ends[slot : slot + 1] = [position]
        aligned = len(ends)
    return aligned / max(1, len(a) + len(b) - aligned)


def _blocks_apart(members: DataFrame, block: int) -> DataFrame:
    """The pairs of blocks in which texts of one band value meet all those of other components.

    Takes and returns ``first``, ``band``, ``value`` and ``component``; ``low`` and ``high`` name a pair of
    blocks and ``own`` the text's own one. The largest component of a band value is never compared with itself.
    """
    sizes = members.groupBy("band", "value", "component").agg(F.count("*").alias("n"))
    apart = sizes.groupBy("band", "value").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    apart = apart.select("band", "value", "main.component", F.ceil((F.col("n") - F.col("main.n")) / block).alias("others"), F.ceil(F.col("main.n") / block).alias("mains"))
    met = members.join(apart.withColumnRenamed("component", "main"), ["band", "value"])
    in_main, spot = F.col("component") == F.col("main"), F.xxhash64("first", "band")
    met = met.withColumn("own", F.when(in_main, F.col("others") + F.pmod(spot, "mains")).otherwise(F.pmod(spot, "others")))
    last = F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    return met.select("first", "band", "value", "component", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def near_text_groups(
    docs: DataFrame, length: int = 5, min_similarity: float = 0.8, bands: int = 20, rows: int = 2, block: int = 256
) -> DataFrame:
    """``doc_id``, ``group_id`` (the smallest ``doc_id`` of its group) and ``kept`` for every row.

    Groups are connected by links between texts whose aligned similarity over shingles of ``length`` words is
    ``min_similarity`` or more; texts that are equal, case and punctuation aside, are always in one group. Any
    two texts that agree in one of ``bands`` bands of ``rows`` sketches are in one group or have been aligned.
    Texts without words, nulls among them, are equal. Rows without a ``doc_id`` stay on their own and are kept.
    Rows with the same ``doc_id`` are one document. Other columns are ignored.
    """

    def sketch(batches):
        for batch in slices(batches):
            found = shingles(batch["text"], length)
            content = [xxhash.xxh3_128_digest(x.tobytes()) for x in found]
            values = [sketch_bands(x, bands, rows).view(np.int64) if len(x) else [] for x in found]
            yield table(doc=batch["doc_id"], content=content, bands=pa.array(values, pa.list_(pa.int64())))

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = materialize(texts.mapInArrow(sketch, "doc bigint, content binary, bands array<bigint>"))
    contents = sketched.groupBy("content").agg(F.min("doc").alias("first"), F.first("bands").alias("bands"))
    members = contents.select("first", F.posexplode("bands").alias("band", "value"))
    shared = members.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, ["band", "value"]))
    weights = members.groupBy("first").agg(F.sum("n").alias("weight"))
    hubs = members.join(weights, "first").groupBy("band", "value").agg(F.max(F.struct("weight", "first")).alias("hub"))
    pairs = members.join(hubs, ["band", "value"]).select(F.col("first").alias("a"), F.col("hub.first").alias("b")).where("a != b").distinct()

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([aligned_similarity(x, y, min_similarity) for x, y in zip(shingles(a, length), shingles(b, length))], pa.float64())

    compared = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    links = materialize(compared.where(similarity("text_a", "text_b") >= min_similarity).select("a", "b"))

    def join_apart(met: pa.Table) -> pa.Table:
        first, component, own = (met[c].to_numpy() for c in ("first", "component", "own"))
        band, within = met["band"][0].as_py(), met["low"][0] == met["high"][0]
        found = shingles(met["text"].combine_chunks(), length)
        size = np.fromiter(map(len, found), np.int64, len(found))
        sketches = np.stack([sketch_bands(x, bands, rows) if len(x) else np.zeros(bands, np.uint64) for x in found])
        joined = []
        for i in range(1, len(found)):
            # Each pair is aligned in the first band it shares, and only if its lengths allow the similarity.
            open_pairs = (component[:i] != component[i]) & (within | (own[:i] != own[i])) & ((sketches[:i] == sketches[i]).argmax(axis=1) == band)
            open_pairs &= np.minimum(size[:i], size[i]) >= min_similarity * np.maximum(size[:i], size[i])
            for j in np.flatnonzero(open_pairs):
                if component[i] != component[j] and aligned_similarity(found[i], found[j], min_similarity) >= min_similarity:
                    joined.append((first[i], first[j]))
                    component = np.where(component == component[j], component[i], component)
        return pa.table({"a": pa.array([a for a, _ in joined], pa.int64()), "b": pa.array([b for _, b in joined], pa.int64())})

    # The best-connected text of a band has been aligned with all others there.
    rest = members.join(hubs, ["band", "value"]).where("first != hub.first").join(connected_components(links).toDF("first", "component"), "first", "left")
    rest = materialize(rest.select("first", "band", "value", F.coalesce("component", "first").alias("component")))
    met = _blocks_apart(rest, block).join(texts.toDF("first", "text"), "first")
    links = links.union(met.groupBy("band", "value", "low", "high").applyInArrow(join_apart, "a bigint, b bigint"))
    copies = sketched.join(contents.select("content", "first"), "content").select("doc", "first").distinct()
    groups = connected_components(links.union(copies.where("doc != first")))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).join(groups.toDF("doc_id", "group_id"), "doc_id", "left")
    group = F.coalesce("group_id", "doc_id")
    return found.select("doc_id", group.alias("group_id"), F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))
