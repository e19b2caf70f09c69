"""Log probabilities of texts under a hashed maximum-entropy language model.

The softmax is factored by word classes: the model predicts the class of the next word from the words
before it, and a word within its class by frequency. Classes are groups of word endings that keep the same
company, so they reflect language and grammar and also cover words never seen. The features of a position
are the word before, the two words before, the word before that one (a skip), and the endings of both,
hashed into one table of weights.

Word counts cover all training texts and stay distributed. Only the most frequent words, a bounded number,
are sent to the tasks; the others are joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import slices, table, words
from starloom.session import materialize

ENDINGS = 512  # hashed last two letters; 0 is the end of a text
CLASSES = 32  # 0 is the end of a text
ROWS = 1 << 15  # of weights
STEP = 16_384  # positions that share a gradient update
END_WORD = xxhash.xxh3_64_intdigest(b" end of text ")
MIX = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The words of some texts, each text followed by its end."""

    bounds: np.ndarray
    codes: np.ndarray
    words: np.ndarray  # by code: hash
    endings: np.ndarray  # by code

    @classmethod
    def of(cls, column: pa.Array) -> Tokens:
        bounds, codes, distinct = words(column)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        plain = pc.utf8_rtrim(pa.array(distinct, pa.string()), ".,;:!?\"')*")
        last = pc.utf8_slice_codeunits(plain, -2).dictionary_encode()
        kinds = np.array([1 + xxhash.xxh3_64_intdigest(e) % (ENDINGS - 1) for e in last.dictionary.to_pylist()], np.int64)
        return cls(
            bounds + np.arange(len(bounds)),
            np.insert(codes, bounds[1:], len(distinct)),
            np.append(hashes, np.uint64(END_WORD)),
            np.append(kinds[last.indices.to_numpy()], 0),
        )

    def features(self) -> np.ndarray:
        """Rows of the weight table for each position, one line per feature."""
        start = np.zeros(len(self.codes) + 2, bool)
        start[self.bounds[:-1]] = True
        word, ending = self.words[self.codes], self.endings[self.codes]
        before, ending_before = np.roll(word, 1), np.roll(ending, 1)
        before[start[:-2]], ending_before[start[:-2]] = END_WORD, 0
        skip, ending_skip = np.roll(before, 1), np.roll(ending_before, 1)
        skip[start[:-2]], ending_skip[start[:-2]] = END_WORD, 0
        free = np.uint64(ROWS - 2 * ENDINGS)
        hashed = [(x * MIX >> np.uint64(20)) % free for x in (before, skip + np.uint64(1), before ^ (skip * MIX))]
        return np.stack([ending_before, ending_skip + ENDINGS, *(h.astype(np.int64) + 2 * ENDINGS for h in hashed)])


class Model(NamedTuple):
    counts: DataFrame  # word (hash), n
    frequent: np.ndarray  # hashes of the most frequent words, ascending
    frequent_counts: np.ndarray
    classes: np.ndarray  # by ending
    weights: np.ndarray  # by row and class
    class_log_sizes: np.ndarray  # log10 of tokens + words + 1, by class
    tokens: int
    words: int


def _sums(weights: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per position the sum of weights for each class, 0 at most, and these as odds."""
    sums = weights[features[0]]
    for row in features[1:]:
        sums += weights[row]
    sums -= sums.max(axis=1, keepdims=True)
    odds = np.exp(sums)
    return sums, odds


def _count(texts: DataFrame) -> DataFrame:
    """How often each word occurs, and (``word`` null) each pair of endings in a row."""

    def run(batches):
        pairs = np.zeros(ENDINGS * ENDINGS, np.int64)
        for batch in slices(batches, 6_000_000):
            tokens = Tokens.of(batch["text"])
            endings = tokens.endings[tokens.codes]
            pairs += np.bincount(endings[:-1] * ENDINGS + endings[1:], minlength=len(pairs))
            n = np.bincount(tokens.codes, minlength=len(tokens.words))
            yield table(word=tokens.words[n > 0].view(np.int64), ending=tokens.endings[n > 0], n=n[n > 0])
        found = np.flatnonzero(pairs)
        yield table(word=pa.nulls(len(found), pa.int64()), ending=found, n=pairs[found])

    return texts.mapInArrow(run, "word bigint, ending bigint, n bigint").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _classes(pairs: np.ndarray) -> np.ndarray:
    """Group endings that have similar neighbours on both sides, by weighted k-means."""
    size = pairs.sum(axis=1)
    near = np.hstack([np.sqrt(p / np.maximum(1, p.sum(axis=1, keepdims=True))) for p in (pairs, pairs.T)])
    centres = near[np.argsort(-size[1:], kind="stable")[: CLASSES - 1] + 1]
    for _ in range(25):
        group = (near @ centres.T - np.square(centres).sum(axis=1) / 2).argmax(axis=1)
        share = (group == np.arange(len(centres))[:, None]) * size
        total = share.sum(axis=1, keepdims=True)
        centres = np.where(total > 0, share @ near / np.maximum(1, total), centres)
    group += 1
    group[0] = 0
    return group


def _train(texts: DataFrame, classes: np.ndarray, weights: np.ndarray, rate: float = 0.3) -> np.ndarray:
    """One round of gradient updates: each task updates its own copy, and the copies are averaged by use."""
    shared = texts.sparkSession.sparkContext.broadcast((classes, weights))

    def run(batches):
        classes, own = shared.value[0], shared.value[1].copy()
        squares, used = np.full((ROWS, 1), 1e-6, np.float32), np.zeros(ROWS, np.int64)
        for batch in slices(batches, 6_000_000):
            tokens = Tokens.of(batch["text"])
            features, target = tokens.features(), classes[tokens.endings[tokens.codes]]
            for start in range(0, len(target), STEP):
                rows, right = features[:, start : start + STEP], target[start : start + STEP]
                odds = _sums(own, rows)[1]
                error = odds / -odds.sum(axis=1, keepdims=True)
                error[np.arange(len(right)), right] += 1
                for row in rows:
                    order = np.argsort(row, kind="stable")
                    ordered = row[order]
                    first = np.flatnonzero(np.diff(ordered, prepend=-1))
                    changed, slope = ordered[first], np.add.reduceat(error[order], first)
                    squares[changed] += np.square(slope).mean(axis=1, keepdims=True)
                    own[changed] += np.float32(rate) * slope / np.sqrt(squares[changed])
                    used[changed] += np.diff(first, append=len(row))
        rows = np.flatnonzero(used)
        yield table(row=rows, used=used[rows], **{f"w{i}": own[rows, i] for i in range(CLASSES)})

    columns = [f"w{i}" for i in range(CLASSES)]
    schema = ", ".join(["row bigint", "used bigint", *(f"{c} float" for c in columns)])
    means = [(F.sum(F.col(c) * F.col("used")) / F.sum("used")).alias(c) for c in columns]
    found = texts.mapInArrow(run, schema).groupBy("row").agg(*means).toPandas()
    trained = weights.copy()
    trained[found["row"]] = found[columns].to_numpy(np.float32)
    return trained


def fit(docs: DataFrame, rounds: int = 1, frequent: int = 300_000) -> Model:
    """Learn from the whole ``text`` of every row; null counts as empty, repeated rows count repeatedly.

    ``frequent`` bounds the words whose counts are sent to every task.
    """
    texts = docs.select("text")
    counted = materialize(_count(texts))
    found = counted.where("word is null").select("ending", "n").toPandas()
    pairs = np.zeros(ENDINGS * ENDINGS)
    pairs[found["ending"]] = found["n"]
    classes = _classes(pairs.reshape(ENDINGS, ENDINGS))
    weights = np.zeros((ROWS, CLASSES), np.float32)
    for _ in range(rounds):
        weights = _train(texts, classes, weights)

    counts = counted.where("word is not null")
    sizes = counts.groupBy("ending").agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).toPandas()
    by_class = np.bincount(classes[sizes["ending"].astype(int)], sizes["tokens"] + sizes["words"], CLASSES) + 1
    # The words that occur 2**power times or more, for the smallest power that leaves few enough.
    powers = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).toPandas()
    fits = powers["power"][powers["count"].cumsum() <= frequent]
    top = counts.where(F.col("n") >= 2 ** int(fits.min() if len(fits) else 62)).select("word", "n").toPandas()
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Model(
        counts.select("word", "n"),
        hashes[order],
        top["n"].to_numpy(np.int64)[order],
        classes,
        weights,
        np.log10(by_class),
        int(sizes["tokens"].sum()),
        int(sizes["words"].sum()),
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of the whole text of every row.

    Tokens are the words between ASCII white space, A-Z in lower case, and the end of the text; ``n_known`` of
    them occur in the training texts. ``score`` is the model's log10 probability of the text, and
    ``base_score`` that of a model which knows word frequencies only, one more for each word and for all
    unknown words together. A null or empty text is just its end. Every row is scored on its own, whether or
    not its ``doc_id`` is null or repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(counts=None))

    def run(batches):
        m, row = shared.value, TaskContext.get().partitionId() << 33
        for batch in slices(batches, 6_000_000):
            tokens = Tokens.of(batch["text"])
            features, target = tokens.features(), m.classes[tokens.endings[tokens.codes]]
            context = -m.class_log_sizes[target]
            for start in range(0, len(target), STEP):
                right = target[start : start + STEP]
                sums, odds = _sums(m.weights, features[:, start : start + STEP])
                context[start : start + STEP] += (sums[np.arange(len(right)), right] - np.log(odds.sum(axis=1))) / np.log(10)
            at = np.minimum(np.searchsorted(m.frequent, tokens.words), len(m.frequent) - 1)
            n = np.where(m.frequent[at] == tokens.words, m.frequent_counts[at], 0) if len(at) and len(m.frequent) else np.zeros(len(tokens.words))
            own = n[tokens.codes]
            starts, size = tokens.bounds[:-1], np.diff(tokens.bounds)
            numbers, ids = np.arange(row, row + len(size)), batch["doc_id"]
            row += len(size)
            yield table(
                row=numbers,
                doc_id=ids,
                word=(numbers.astype(np.uint64) * MIX).view(np.int64),
                times=np.zeros(len(size), np.int64),
                n_tokens=size,
                n_known=np.add.reduceat((own > 0).astype(np.int64), starts),
                words=np.add.reduceat(np.log10(own + 1), starts),
                context=np.add.reduceat(context, starts),
            )
            rare = own == 0
            texts = np.repeat(np.arange(len(size)), size)[rare]
            pairs, times = np.unique(texts * len(n) + tokens.codes[rare], return_counts=True)
            nothing = np.zeros(len(pairs))
            yield table(
                row=numbers[pairs // len(n)],
                doc_id=ids.take(pa.array(pairs // len(n))),
                word=tokens.words[pairs % len(n)].view(np.int64),
                times=times,
                n_tokens=nothing.astype(np.int64),
                n_known=nothing.astype(np.int64),
                words=nothing,
                context=nothing,
            )

    schema = "row bigint, doc_id bigint, word bigint, times bigint, n_tokens bigint, n_known bigint, words double, context double"
    parts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)
    words_score = F.sum(F.col("words") + F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1))
    return (
        parts.join(model.counts, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            words_score.alias("words"),
            F.sum("context").alias("context"),
        )
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            (F.col("words") - F.col("n_tokens") * F.log10(F.lit(model.tokens + model.words + 1.0))).alias("base_score"),
            (F.col("words") + F.col("context")).alias("score"),
        )
    )
