"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted to a bounded sample; every vector is then filed under one of its
leaves.  A query walks the tree best bin first: a priority queue holds the branches seen
so far, and the one nearest to the query is opened next.  How many leaves a query visits
is calibrated: some queries are answered by brute force, and the visits are widened until
the leaves visited hold the wanted share of the true neighbours.  A query whose leaves
hold too few vectors for a full answer goes on to further ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm import vectors as V
from chargevol.llm.tables import stage, table

SAMPLE_ROWS = 20_000
BRANCHES = 8
ROWS_PER_LEAF = 100
CALIBRATION_QUERIES = 200
RECALL = 0.97


@dataclass
class Tree:
    """Nodes of unit centres.  A child is another node's number, or ``~leaf``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, branches: int = BRANCHES, rows_per_leaf: int = ROWS_PER_LEAF, seed: int = 0) -> Tree:
        tree, random = cls(), np.random.default_rng(seed)
        tree._grow(unit(sample), branches, rows_per_leaf, random)
        return tree

    def _grow(self, rows, branches, rows_per_leaf, random) -> int:
        node = len(self.centres)
        self.centres.append(spherical_means(rows, branches, random))
        self.children.append([])
        nearest = (rows @ self.centres[node].T).argmax(axis=1) if len(rows) else np.zeros(0, int)
        for branch in range(len(self.centres[node])):
            own = rows[nearest == branch]
            if rows_per_leaf < len(own) < len(rows):
                child = self._grow(own, branches, rows_per_leaf, random)
            else:
                child, self.leaves = ~self.leaves, self.leaves + 1
            self.children[node].append(child)
        return node

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        rows, leaf = unit(rows), np.zeros(len(rows), "int32")
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, members = todo.pop()
            nearest = (rows[members] @ self.centres[node].T).argmax(axis=1)
            for branch, child in enumerate(self.children[node]):
                own = members[nearest == branch]
                if child < 0:
                    leaf[own] = ~child
                elif len(own):
                    todo.append((child, own))
        return leaf

    def visits(self, query: np.ndarray, leaves: int, held: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first ``leaves`` leaves on a query's way, best first, and more until they have ``rows`` vectors.

        ``held`` counts the vectors of each leaf.
        """
        query, queue, seen, met = unit(np.asarray(query, "float64")[None])[0], [(0.0, 0)], [], 0
        while queue and (len(seen) < leaves or met < rows):
            _, node = heapq.heappop(queue)
            if node < 0:
                seen.append(~node)
                met += 0 if held is None else int(held[~node])
                continue
            for child, near in zip(self.children[node], (self.centres[node] @ query).tolist()):
                heapq.heappush(queue, (-near, child))
        return seen


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-300)


def spherical_means(rows: np.ndarray, k: int, random: np.random.Generator, turns: int = 12) -> np.ndarray:
    """At most ``k`` centres of unit vectors by k-means on the cosine."""
    distinct = np.unique(rows, axis=0)
    centres = distinct[random.permutation(len(distinct))[:k]]
    for _ in range(turns):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(len(centres))]) if len(centres) else centres
        held = np.bincount(nearest, minlength=len(centres)) > 0 if len(rows) else np.zeros(0, bool)
        centres = np.where(held[:, None], unit(sums), centres) if len(centres) else centres
    return centres


def cosines(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine of each query with each row.  Equal rows get equal values, wherever they stand."""
    products = np.einsum("qd,nd->qn", queries, rows)
    return products / (np.sqrt((queries * queries).sum(axis=1))[:, None] * np.sqrt((rows * rows).sum(axis=1)))


def _nearest(query_ids, queries, ids, rows, k: int) -> pd.DataFrame:
    found: list[tuple[int, int, float]] = []
    for start in range(0, len(query_ids) if len(ids) else 0, 256):
        some = query_ids[start:start + 256]
        for query_id, scores in zip(some, cosines(queries[start:start + 256], rows)):
            others = ids != query_id
            own_ids, scores = ids[others], scores[others]
            best = V.best_rows(own_ids, scores, k)
            found += zip([query_id] * len(best), own_ids[best].tolist(), scores[best].tolist())
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"score": "float64"})


def true_neighbours(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The exact answers to a few queries, by comparing them with all rows."""
    query_ids, asked = queries["vec_id"].to_numpy(), V.matrix(queries["embedding"])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield _nearest(query_ids, asked, frame["vec_id"].to_numpy(), V.matrix(frame["embedding"]), k)

    return V.ranked(rows.select("vec_id", "embedding").mapInPandas(run, V.FOUND), k)


def calibrated_visits(tree: Tree, filed: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """How many leaves to visit so that ``recall`` of the true neighbours are found."""
    some = queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES).toPandas()
    if some.empty:
        return 1
    truth = true_neighbours(filed, some, k).join(filed.select("vec_id", "leaf"), "vec_id").toPandas()
    place = {q: {leaf: n for n, leaf in enumerate(tree.visits(v, tree.leaves), 1)} for q, v in zip(some["vec_id"], some["embedding"])}
    needed = sorted(place[q][leaf] for q, leaf in zip(truth["query_id"], truth["leaf"]))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found by cosine.

    ``queries`` are rows of ``vectors`` (``vec_id, embedding``).  A query is never its
    own answer; ties go to smaller ids.  A leaf with many vectors, such as copies of one,
    is searched in several parts.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = Tree.fit(V.matrix(sample["embedding"]))

    @F.pandas_udf("int")
    def leaf_of(embedding: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf_of(V.matrix(embedding)))

    filed = stage(vectors.withColumn("leaf", leaf_of("embedding")), "filed-vectors")
    asked = filed.join(queries.select("vec_id"), "vec_id", "left_semi")
    leaves = calibrated_visits(tree, filed, asked, k, recall)

    # The tree bounds the number of leaves, so their sizes fit one small table.
    counts = filed.groupBy("leaf").count().toPandas()
    held = np.zeros(tree.leaves, "int64")
    held[counts["leaf"]] = counts["count"]

    @F.pandas_udf("array<int>")
    def visits(embedding: pd.Series) -> pd.Series:
        # One more than wanted, as the query itself may be among them.
        return pd.Series([tree.visits(v, leaves, held, k + 1) for v in embedding], dtype=object)

    sizes = filed.groupBy("leaf").agg(F.ceil(F.count("*") / V.BLOCK_ROWS).cast("int").alias("parts"))
    sizes = F.broadcast(sizes)
    rows = filed.join(sizes, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    probes = asked.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
                          F.explode(visits("embedding")).alias("leaf")).join(sizes, "leaf")
    probes = probes.select("query_id", "query", "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return _nearest(asking["query_id"].to_numpy(), V.matrix(asking["query"]), held["vec_id"].to_numpy(),
                        V.matrix(held["embedding"]), k)

    met = probes.groupBy("leaf", "part").cogroup(rows.groupBy("leaf", "part"))
    return V.ranked(met.applyInPandas(search, V.FOUND), k)


def nearest_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest found of every fiftieth embedding."""
    vectors = V.usable(table(spark, folder, "embeddings"), nonzero=True)
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
