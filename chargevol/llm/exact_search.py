"""Exact search for the largest inner products with a pivot table.

Distances from every vector to a set of pivots are computed once.  For a query, the
difference between its distance to a pivot and a vector's distance to that pivot is a
lower bound on the distance between the two, so the largest difference over all pivots
bounds their inner product from above.  Vectors are evaluated from the highest bound
down, until no bound reaches the score of the worst one kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm import vectors as V
from chargevol.llm.tables import stage, table

PIVOTS = 64
QUERIES_PER_BLOCK = 1024

# Vectors evaluated at once, while their bounds fall.
STEP = 512


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Each component times ``scale``, rounded down; inner products of these are exact."""
    return vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))


def pivot_table(vectors: DataFrame, pivots: int = PIVOTS) -> DataFrame:
    """The vectors with ``to_pivots``, their distances to ``pivots`` of them.

    The pivots are the vectors whose ids have the smallest hashes: as good as random,
    and the same in every run.
    """
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(pivots).toPandas()
    centres = V.matrix(chosen["embedding"])

    @F.pandas_udf("array<double>")
    def distances(embedding: pd.Series) -> pd.Series:
        return pd.Series(list(_distances(V.matrix(embedding), centres)), dtype=object)

    return vectors.withColumn("to_pivots", distances("embedding"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if not len(a):
        return np.zeros((0, len(b)))
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _search(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(queries) and len(rows):
            ids, data = rows["vec_id"].to_numpy(), V.matrix(rows["embedding"])
            table_ = np.ascontiguousarray(V.matrix(rows["to_pivots"], "float32").T)
            norms = (data * data).sum(axis=1)
            for query_id, query, near in zip(queries["vec_id"], V.matrix(queries["embedding"]), V.matrix(queries["to_pivots"])):
                gap = np.zeros(len(ids), "float32")
                for own, distance in zip(table_, near.astype("float32")):
                    np.maximum(gap, np.abs(own - distance), out=gap)
                square = query @ query
                # Slack for rounding: distances are kept in single precision.
                gap = np.maximum(gap.astype("float64") * (1 - 1e-5) - 1e-5 * (1 + near.max()), 0)
                bounds = (square + norms - gap * gap) / 2
                found += _evaluate(query_id, query, ids, data, bounds, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"score": "float64"})

    return search


def _evaluate(query_id, query, ids, data, bounds, k):
    bounds[ids == query_id] = -np.inf
    order = np.argsort(-bounds, kind="stable")
    best_ids, best = np.zeros(0, "int64"), np.zeros(0)
    for start in range(0, len(order), STEP):
        rows = order[start:start + STEP]
        if len(best) == k and bounds[rows[0]] < best[-1] or bounds[rows[0]] == -np.inf:
            break
        rows = rows[ids[rows] != query_id]
        all_ids, scores = np.r_[best_ids, ids[rows]], np.r_[best, data[rows] @ query]
        kept = V.best_rows(all_ids, scores, k)
        best_ids, best = all_ids[kept], scores[kept]
    return [(query_id, i, s) for i, s in zip(best_ids.tolist(), best.tolist())]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product.

    ``queries`` are rows of ``vectors`` (``vec_id, embedding`` of whole numbers).  A
    query is never its own answer; ties go to smaller ids.  Blocks of queries meet blocks
    of vectors, so no task holds more than one of each.
    """
    rows = stage(pivot_table(vectors), "pivot-table")
    asked = stage(rows.join(queries.select("vec_id"), "vec_id", "left_semi"), "pivot-queries")
    row_block, row_blocks = V.block(rows.count())
    query_block, query_blocks = V.block(asked.count(), QUERIES_PER_BLOCK)
    asked = asked.withColumn("q", query_block).withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    rows = rows.withColumn("r", row_block).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    met = asked.groupBy("q", "r").cogroup(rows.groupBy("q", "r"))
    return V.ranked(met.applyInPandas(_search(k), V.FOUND), k)


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256 per component."""
    vectors = whole_numbers(V.usable(table(spark, folder, "embeddings")))
    found = largest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return found.withColumn("score", F.col("score").cast("long"))
