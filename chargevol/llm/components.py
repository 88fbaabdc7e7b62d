"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargevol.llm.tables import stage


class UnionFind:
    """Sets of the numbers from 0 to ``size``; a set's smallest number is its root."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)


def forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """An edge from each node to the smallest one it is connected with, but for that one itself."""
    nodes, numbers = np.unique(np.r_[a, b], return_inverse=True)
    sets = UnionFind(len(nodes))
    for x, y in zip(numbers[: len(a)].tolist(), numbers[len(a):].tolist()):
        sets.join(x, y)
    roots = nodes[[sets.root(x) for x in range(len(nodes))]] if len(nodes) else nodes
    return pd.DataFrame({"a": nodes, "b": roots})[nodes != roots]


def _forests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = pd.DataFrame({"a": np.zeros(0, "int64"), "b": np.zeros(0, "int64")})
    for frame in frames:
        both = pd.concat([held, frame])
        held = forest(both["a"].to_numpy(), both["b"].to_numpy())
    yield held


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (``a, b``): the smallest node it is connected with.

    Each task first unites its own edges, which leaves one edge per node.  Then all edges of
    a node are pointed at its smallest neighbour, again and again until nothing changes.
    Counts of a node's edges are combined before they are shuffled, so a node with very many
    is no bottleneck.
    """
    edges = stage(edges.select("a", "b").where("a <> b").mapInPandas(_forests, "a long, b long").distinct(), "edges")
    before = None
    while True:
        # Every edge has its larger end in `a`. Point the larger end's other neighbours at the smallest one.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        pointed = joined.select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))
        )).alias("e")).select("e.*").where("a <> b").distinct()
        # Follow the smallest neighbour one step further.
        further = pointed.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        edges = stage(
            pointed.join(further, "b", "left").select("a", F.coalesce("least", "b").alias("b"))
            .unionByName(pointed.join(further, "b").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "edges",
        )
        now = edges.agg(F.count("*"), F.count_distinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before and now[0] == now[1]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
