"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios.

The features of a text are the hashed n-grams it contains. Each is scaled by how much more often it
occurs in toxic than in other texts, and a logistic regression is fitted on the scaled features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import slices, table
from starloom.session import materialize

BITS = 20
LENGTHS = range(3, 8)
MIX = np.uint64(0x9E3779B97F4A7C15)

#: By byte: letters in lower case, other ASCII characters as a space, the rest as it is.
FOLD = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)], np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """The bucket of every character n-gram of ``text``, with repeats."""
    data = FOLD[np.frombuffer(f" {text or ''} ".encode(), np.uint8)]
    found, rolling = [], np.zeros(len(data) + 1, np.uint64)
    for length in range(1, LENGTHS.stop):
        rolling = rolling[:-1] * MIX + data[length - 1 :] + np.uint64(1)
        if length in LENGTHS:
            found.append((rolling * MIX) >> np.uint64(64 - BITS))
        if len(rolling) < 2:
            break
    return np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)


class Model(NamedTuple):
    weights: np.ndarray  # by bucket: log-count ratio times coefficient
    bias: float

    def score(self, text: str | None) -> float:
        buckets = ngrams(text)
        buckets = np.unique(buckets[self.weights[buckets] != 0])
        return float(1 / (1 + np.exp(-self.bias - self.weights[buckets].sum())))


def _log_count_ratios(rows: DataFrame, min_rows: int, min_ratio: float) -> np.ndarray:
    """By bucket, the log of its share of toxic rows over its share of others; 0 if rare or near to 0."""

    def count(batches):
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                counts[toxic, np.unique(ngrams(text))] += 1
        buckets = np.flatnonzero(counts.any(axis=0))
        yield table(bucket=buckets, clean=counts[0, buckets], toxic=counts[1, buckets])

    size = rows.agg(F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")).first()
    toxic, clean = F.sum("toxic"), F.sum("clean")
    ratio = F.log((toxic + 1) / (size.toxic + 2)) - F.log((clean + 1) / (size.clean + 2))
    counts = rows.mapInArrow(count, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket")
    found = counts.agg(ratio.alias("ratio"), (toxic + clean).alias("n")).where((F.col("n") >= min_rows) & (F.abs("ratio") >= min_ratio))
    ratios = np.zeros(1 << BITS)
    for batch in found.select("bucket", "ratio").toArrow().to_batches():
        ratios[batch["bucket"].to_numpy()] = batch["ratio"].to_numpy()
    return ratios


def _fit(buckets: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, steps: int = 1000) -> Model:
    """Logistic regression on the scaled features by gradient steps with momentum."""
    rows, columns = np.repeat(np.arange(len(toxic)), [len(b) for b in buckets]), np.concatenate(buckets)
    used, columns = np.unique(columns, return_inverse=True)
    scale = ratios[used]
    values = scale[columns]
    weight, speed = np.zeros(len(used)), np.zeros(len(used))
    bias, rate = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)), 1 / max(1.0, np.square(values).sum() / len(toxic))
    for _ in range(steps):
        sums = np.bincount(rows, weight[columns] * values, len(toxic)) + bias
        error = toxic - 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        speed = 0.9 * speed + np.bincount(columns, error[rows] * values, len(used)) / len(toxic) - 1e-5 * weight
        weight += rate * speed
        bias += error.mean()
    weights = np.zeros(1 << BITS)
    weights[used] = weight * scale
    return Model(weights, float(bias))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, min_rows: int = 5, min_ratio: float = 2.0) -> Model:
    """Fit on labelled rows: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1), ``docs`` the texts.

    At most ``max_rows`` labels are used, those with the smallest hashes of their ids. Features found in
    fewer than ``min_rows`` of these rows, or with a log-count ratio nearer to 0 than ``min_ratio``, carry no
    weight. Labels that are null or of an unknown document are ignored. Without any, all scores are 0.5.
    """
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = materialize(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    ratios = _log_count_ratios(rows, min_rows, min_ratio)

    def present(batches):
        for batch in batches:
            found = [b[ratios[b] != 0] for b in map(ngrams, batch["text"].to_pylist())]
            yield table(toxic=batch["toxic"], buckets=[np.unique(b).astype(np.int32) for b in found])

    sample = rows.mapInArrow(present, "toxic int, buckets array<int>").toArrow()
    if not sample.num_rows:
        return Model(np.zeros(1 << BITS), 0.0)
    buckets = [np.asarray(b, np.int64) for b in sample["buckets"].to_numpy()]
    return _fit(buckets, sample["toxic"].to_numpy(), ratios)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and higher for toxic texts, in place of a column of this name.

    Whole texts are scored, and nothing but the text counts; null is scored as an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(text):
        import pyarrow as pa

        return pa.array([shared.value.score(t) for t in text.to_pylist()], pa.float64())

    return docs.withColumn("score", scores("text"))
