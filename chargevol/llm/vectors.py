"""Vectors as rows: choosing usable ones, dealing them into blocks, and keeping the best of each query."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one block that a task compares with queries at a time.
BLOCK_ROWS = 8192

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, nonzero: bool = False) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be compared.

    Left out are missing and empty vectors, such with missing or non-finite components,
    those of another length than most, and with ``nonzero`` those of zeros only.
    """
    infinite = F.lit(float("inf"))

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)

    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
    if nonzero:
        rows = rows.where(F.exists("embedding", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    return rows.where(F.size("embedding") == F.lit(length or 0))


def matrix(column: pd.Series, dtype: str = "float64") -> np.ndarray:
    return np.stack(column.to_numpy()).astype(dtype) if len(column) else np.zeros((0, 0), dtype)


def best_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        rows = np.flatnonzero(scores >= least)
    else:
        rows = np.arange(len(scores))
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query among what its blocks have found, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def block(rows: int, size: int = BLOCK_ROWS) -> tuple[Column, int]:
    """A number for each row that deals ``rows`` rows evenly into blocks, and the count of blocks."""
    blocks = -(-rows // size) or 1
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), blocks
