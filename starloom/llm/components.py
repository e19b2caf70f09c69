"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def _edges(df: DataFrame, high: str, low: str) -> DataFrame:
    return df.select(F.col(high).alias("high"), F.col(low).alias("low")).where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for links ``a``, ``b``.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
    one, then its smaller neighbours. That ends in a star around each component's smallest node. The
    number of links never grows, the number of steps grows with the logarithm of the number of nodes,
    and each step is written to the checkpoint folder. Nodes without links are not in the result.
    """
    edges = materialize(_edges(links.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")), "x", "y"))
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.selectExpr("high node", "low component").union(edges.selectExpr("low", "low").distinct())
        seen = state
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        edges = _edges(both.where("other > node").join(smallest, "node"), "other", "least")
        smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
        starred = edges.join(smallest, "high")
        edges = materialize(_edges(starred.select("low", "least").union(starred.select("high", "least")), "low", "least"))
