"""Removing passages that other documents hold as well.

Texts are cut into short pieces, at places that depend only on the words around them and so are the same in
every copy. Runs of consecutive pieces are hashed. Runs found more than once stay where they come first, and
the pieces of all their other places go.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import slices, table
from starloom.llm.lines import LAST_ID
from starloom.session import materialize, materialize_table

#: A word with the white space after it, or the white space that a text begins with.
WORD = re.compile(r"\S+\s*|\s+")
#: Sentences are also cut after each word that has this many on both sides and the smallest hash among them.
REACH = 3
#: Bits that remember which runs are repeated.
SLOTS = 1 << 27
FACTORS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]], np.uint64)
INVERSE = np.array([[pow(int(f), -1, 1 << 64)] for f in FACTORS[:, 0]], np.uint64)


@lru_cache(4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 1 to ``size`` of both factors, and 0 to ``size`` of their inverses."""
    powers = np.cumprod(np.repeat(FACTORS, size, axis=1), axis=1, dtype=np.uint64)
    back = np.cumprod(np.repeat(INVERSE, size, axis=1), axis=1, dtype=np.uint64)
    return powers, np.hstack([np.ones((2, 1), np.uint64), back])


class Hashes(dict):
    """By word: 63 bits of hash, and a last bit that tells whether a sentence ends there.

    That is at a full stop, question or exclamation mark, and at a line break.
    """

    def __missing__(self, word: str) -> int:
        plain = word.rstrip()
        ends = plain[-1:] in (".", "!", "?") or "\n" in word[len(plain) :]
        self[word] = found = xxhash.xxh3_64_intdigest(plain) & ~1 | ends
        return found


def cuts(words: np.ndarray) -> np.ndarray:
    """Where pieces begin and end, for the ``Hashes`` of a text's words."""
    ends, hashes = (words & np.uint64(1)).astype(bool), words >> np.uint64(1)
    sentence = np.cumsum(ends) - ends
    lowest = np.ones(len(words), bool)
    lowest[:REACH] = lowest[-REACH:] = False
    for step in range(1, min(REACH, len(words) - 1) + 1):
        together = sentence[step:] == sentence[:-step]
        lowest[:-step] &= together & (hashes[:-step] <= hashes[step:])
        lowest[step:] &= together & (hashes[step:] <= hashes[:-step])
    inner = np.flatnonzero((ends | lowest)[:-1]) + 1
    return np.concatenate([[0], inner, [len(words)]])


def runs_of(text: str, run: int, min_words: int, known: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word (exclusive) of each run in ``text``, in order, and 128 bits for each.

    From each cut the shortest run of ``run`` pieces and ``min_words`` words or more is taken, and also the
    shortest one up to each end of a sentence, so that a passage is covered to its last sentence. White space
    and case don't count.
    """
    words = np.fromiter(map(known.__getitem__, WORD.findall(text.lower().lstrip())), np.uint64)
    at = cuts(words) if len(words) else np.zeros(1, np.int64)
    each = np.arange(len(at))
    stop = np.maximum(each + run, np.searchsorted(at, at + min_words))
    start = np.minimum(each - run, np.searchsorted(at, at - min_words, "right") - 1)
    ends = np.append(False, (words & np.uint64(1)).astype(bool))[at]
    ends[-1] = True
    forward, backward = stop < len(at), (start >= 0) & ends
    pairs = np.concatenate([each[forward] * len(at) + stop[forward], start[backward] * len(at) + each[backward]])
    first, last = np.divmod(np.unique(pairs), len(at))
    first, last = at[first], at[last]
    plain = words >> np.uint64(1)
    plain = np.stack([plain, (plain ^ (plain >> np.uint64(29))) * FACTORS[0]])
    powers, back = _powers(1 << max(14, len(words).bit_length()))
    sums = np.zeros((2, len(words) + 1), np.uint64)
    np.cumsum(plain * powers[:, : len(words)], axis=1, out=sums[:, 1:])
    return first, last, ((sums[:, last] - sums[:, first]) * back[:, first]).T


def without(text: str, numbers: list[int], run: int, min_words: int) -> str:
    """``text`` without the words that the runs with these numbers cover."""
    first, last, _ = runs_of(text, run, min_words, Hashes())
    words = WORD.findall(text)
    skipped = int(words[0].isspace())
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, first[numbers] + skipped, 1)
    np.add.at(edges, last[numbers] + skipped, -1)
    return "".join(w for w, covered in zip(words, np.cumsum(edges)) if not covered)


def repeated_hashes(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the values of ``a`` that occur more than once, by their last bits.

    It has the same size for any number of rows. Other values with the same bits are found in it too.
    """
    repeated = hashes.groupBy("a").count().where("count > 1").withColumn("slot", F.expr(f"a & {SLOTS - 1}"))
    words = repeated.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    words, bitmap = words.toArrow(), np.zeros(SLOTS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def drop_repeated_passages(docs: DataFrame, run: int = 3, min_words: int = 20) -> DataFrame:
    """``docs`` without the pieces of text covered by any run that occurred before.

    A run's first place is the one in the smallest ``doc_id``, and there the earliest; it stays. ``text``
    holds what is left and ``n_dropped``, in place of a column of this name, the number of repeated
    runs. Texts without a repeated run stay as they are; null stays null. Rows with the same ``doc_id``
    are told apart by their texts, equal rows are treated alike, and rows without a ``doc_id`` come last.
    """

    def hashed(batches):
        for batch in slices(batches):
            known = Hashes()
            yield batch, [runs_of(text, run, min_words, known)[2].view(np.int64) for text in batch["text"].to_pylist()]

    def hashes(batches):
        for _, found in hashed(batches):
            yield table(a=np.concatenate(found)[:, 0])

    def places(batches):
        bitmap = repeated.value
        for batch, found in hashed(batches):
            size = [len(each) for each in found]
            both, position = np.concatenate(found), np.concatenate([np.arange(n, dtype=np.int32) for n in size])
            slot = both[:, 0].view(np.uint64) & np.uint64(SLOTS - 1)
            kept = bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
            row = np.repeat(np.arange(batch.num_rows), size)[kept]
            yield table(
                doc=batch["doc"].to_numpy()[row],
                version=batch["version"].to_numpy()[row],
                position=position[kept],
                a=np.ascontiguousarray(both[kept, 0]),
                b=np.ascontiguousarray(both[kept, 1]),
            )

    @F.arrow_udf("string")
    def rebuilt(text: pa.Array, numbers: pa.Array) -> pa.Array:
        pairs = zip(text.to_pylist(), numbers.to_pylist())
        return pa.array([without(t, n, run, min_words) if n else t for t, n in pairs], pa.string())

    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    texts = rows.where("text is not null").select("doc", "version", "text")
    # Most runs occur once. These are told apart by half of their bits, so that only the others are kept with their places.
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_hashes(texts.select("text").mapInArrow(hashes, "a bigint")))
    found = materialize_table(texts.mapInArrow(places, "doc bigint, version bigint, position int, a bigint, b bigint"), "repeated-runs")
    repeated.destroy()
    place = F.struct("doc", "position", "version")
    first = found.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    # Written first, so that the join can split the rows of a passage that is in most documents.
    first = materialize(first.select("a", "b", "first"))
    starts = (
        found.join(first, ["a", "b"])
        .where(place > F.col("first"))
        .groupBy("doc", "version")
        .agg(F.collect_set("position").alias("starts"))
    )
    return (
        rows.join(starts, ["doc", "version"], "left")
        .select("row.*", F.col("text").alias("old text"), F.col("starts").alias("old starts"))
        .withColumn("text", rebuilt("old text", "old starts"))
        .withColumn("n_dropped", F.coalesce(F.size("old starts"), F.lit(0)).cast("bigint"))
        .drop("old text", "old starts")
    )
