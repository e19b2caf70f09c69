"""Exact search for the largest inner products, by distributed histograms.

Every query is scored against all rows, again and again, but only counts leave the tasks: each pass
narrows the range that holds a query's k-th best score, until that score is known. A last pass returns
the rows that reach it. No pass keeps or moves all scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import slices, table, vectors
from starloom.operators.keys import number_rows
from starloom.session import fresh_dir

BINS = 256
ROWS = 512  # scored at a time
RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"


class Queries(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # the k-th best score lies in [low, low + BINS * width of a bin)
    above: np.ndarray  # number of scores beyond that range


def quantised(column, scale: int) -> tuple[np.ndarray, np.ndarray]:
    positions, matrix = vectors(column)
    return positions, np.floor(matrix * scale)


def _scores(batches, queries: Queries, scale: int):
    """Ids of candidates and their scores by query; a query's own row scores below everything."""
    for batch in slices(batches):
        positions, matrix = quantised(batch["embedding"], scale)
        ids = batch["vec_id"].to_numpy()[positions]
        width = min(matrix.shape[1], queries.vectors.shape[1])
        for start in range(0, len(ids), ROWS):
            part = ids[start : start + ROWS]
            scores = queries.vectors[:, :width] @ matrix[start : start + ROWS, :width].T
            scores[queries.ids[:, None] == part] = -np.inf
            yield part, scores


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> list[np.ndarray]:
    """The k best rows of each query, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [x[rank < k] for x in (query, ids, scores)]


def _narrow(rows: DataFrame, queries: Queries, width: int, k: int, scale: int) -> Queries:
    """One pass: count scores in bins of ``width`` and keep each query's bin with the k-th best."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)

    def count(batches):
        q = shared.value
        counts = np.zeros(len(q.ids) * BINS, np.int64)
        first = np.arange(len(q.ids))[:, None] * BINS
        for _, scores in _scores(batches, q, scale):
            bins = np.floor((scores - q.low[:, None]) / width)
            inside = (bins >= 0) & (bins < BINS)
            counts += np.bincount((first + np.where(inside, bins, 0).astype(np.int64))[inside], minlength=len(counts))
        counts = counts.reshape(-1, BINS)
        better = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (better < k))  # what is below a task's own k-th best can't matter
        yield table(query=query, bin=bins, n=counts[query, bins], above=q.above[query])

    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    found = (
        rows.mapInArrow(count, "query bigint, bin bigint, n bigint, above bigint")
        .groupBy("query", "bin")
        .agg(F.sum("n").alias("n"), F.max("above").alias("above"))
        .withColumn("reached", F.col("above") + F.sum("n").over(down))
        .where(F.col("reached") >= k)
        .groupBy("query")
        .agg(F.max(F.struct("bin", "reached", "n")).alias("at"))
        .select("query", "at.bin", F.expr("at.reached - at.n").alias("above"))
        .toPandas()
    )
    shared.destroy()
    low, above = queries.low.copy(), queries.above.copy()
    low[found["query"]] += found["bin"] * width
    above[found["query"]] = found["above"]
    return queries._replace(low=low, above=above)


def _search(rows: DataFrame, queries: Queries, k: int, scale: int, path: str) -> None:
    """Add the best rows of each query to the table at ``path``."""
    passes, span = 1, 2 * float(-queries.low.min()) + 1
    while BINS**passes < span:
        passes += 1
    for left in reversed(range(passes)):
        queries = _narrow(rows, queries, BINS**left, k, scale)
    shared = rows.sparkSession.sparkContext.broadcast(queries)

    def select(batches):
        q = shared.value
        best = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for ids, scores in _scores(batches, q, scale):
            query, row = np.nonzero(scores >= q.low[:, None])
            if len(query):
                new = (query, ids[row], scores[query, row])
                best = _best(*(np.concatenate(x) for x in zip(best, new)), k)
        query, ids, scores = best
        yield table(query=query, query_id=q.ids[query], vec_id=ids, score=scores.astype(np.int64))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (
        rows.mapInArrow(select, "query bigint, query_id bigint, vec_id bigint, score bigint")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
    found.write.mode("append").parquet(path)
    shared.destroy()


def top_products(rows: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, block: int = 4096) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``. Components are turned into ``floor(scale * x)``, so that
    scores are whole numbers and exact; they must stay below 2**53. Ties go to the smaller ``vec_id``, and a
    query never finds rows with its own id. All rows are returned where there are fewer than ``k``. Rows whose
    ``vec_id`` or vector is null, or whose vector holds a null or non-finite component, take no part. Repeated
    rows are found, and asked for, as often as they occur. Queries are taken in blocks of ``block``: each block's
    result is written to the shared work folder before the next is sent to all tasks.
    """
    rows, queries = (x.where("vec_id is not null").select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding") for x in (rows, queries))

    def largest(batches):
        for batch in slices(batches):
            most = np.abs(quantised(batch["embedding"], scale)[1]).max(axis=0, initial=0)
            yield table(dimension=np.arange(len(most)), most=most)

    found = rows.mapInArrow(largest, "dimension bigint, most double").groupBy("dimension").agg(F.max("most")).toPandas()
    reach = found.sort_values("dimension").iloc[:, 1].to_numpy()

    numbered = number_rows(queries, ["vec_id"], name="number")
    path = fresh_dir(rows.sparkSession, "top-products")
    rows.sparkSession.createDataFrame([], RESULT).write.parquet(path)
    for start in range(0, numbered.count(), block):
        part = numbered.where(F.col("number").between(start + 1, start + block)).select("vec_id", "embedding").toArrow().combine_chunks()
        positions, matrix = quantised(part["embedding"].combine_chunks(), scale)
        width = min(matrix.shape[1], len(reach))
        most = np.abs(matrix[:, :width]) @ reach[:width] + 1
        if most.max(initial=0) >= 2**53:
            raise ValueError("inner products of 2**53 and more can't be told apart")
        ids = part["vec_id"].to_numpy()[positions]
        if len(ids):
            state = Queries(ids, matrix, -most, np.zeros(len(ids), np.int64))
            _search(rows, state, k, scale, path)
    return rows.sparkSession.read.schema(RESULT).parquet(path)
