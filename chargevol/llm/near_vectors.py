"""Groups of near-duplicate vectors: all pairs whose cosine reaches a limit are linked.

A cosine of unit vectors is a distance between them, so the limit allows each pair a squared
distance.  The vectors are rotated and split into blocks of few components, and each block gets
a share of that distance.  Two vectors that are near enough as a whole keep within the share in
at least one block.  So each block is joined by range on its own:

1. Vectors are cut into slabs by the block's widest direction.  A vector also visits the slab
   before its own if it is near the border.  Slabs of any size are dealt into parts, and each task
   compares two parts.
2. Pairs within the block's share are candidates.  A pair that several blocks find belongs to the
   first of them, and is checked there on the whole vectors, in double precision.
3. A task returns how many links each vector has, and just enough of them to connect what they
   connect.  Pairs never leave it.

Equal vectors are compared once.  Coordinates are compared as whole numbers, so every task finds
the same candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm import vectors as V
from chargevol.llm.components import components
from chargevol.llm.tables import stage, table

ALIKE = 0.95
BLOCKS = 4

# Steps to a length of 1. Squares of whole coordinates stay exact in single precision.
STEPS = 512

# Vectors of a slab that a task compares with as many others, and those it looks at together.
PART_ROWS, ROWS_AT_ONCE = 32_768, 512

# Parts that the copies of one vector are dealt into.
SALTS = 32


def unit(embeddings: pd.Series) -> np.ndarray:
    rows = V.matrix(embeddings)
    # The largest component is divided out first, so that squares neither vanish nor overflow.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True) if len(rows) else rows
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True)) if len(rows) else rows


def directions(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Principal directions of the vectors' unit forms as columns, widest first, and the spread along each."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            rows = unit(frame["embedding"])
            if len(rows):
                total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            at = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"i": at[0], "j": at[1], "x": total.ravel()})

    sums = vectors.select("embedding").mapInPandas(run, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x")).toPandas()
    width = int(np.sqrt(len(sums)))
    moments = np.zeros((width, width))
    moments[sums["i"], sums["j"]] = sums.iloc[:, 2]
    spread, axes = np.linalg.eigh(moments)
    return axes[:, ::-1], np.maximum(spread[::-1], 0)


class Blocks:
    """How rotated vectors are split, and the squared distance each block allows, in whole steps."""

    def __init__(self, vectors: DataFrame, alike: float, blocks: int = BLOCKS):
        axes, spread = directions(vectors)
        blocks = max(1, min(blocks, len(axes)))
        # Directions are dealt out by spread, so that each block has its share of the wide ones.
        order = np.argsort(np.arange(len(axes)) % blocks, kind="stable")
        self.axes = axes[:, order]
        self.ends = np.cumsum([0, *np.bincount(np.arange(len(axes)) % blocks, minlength=blocks)])
        share = np.array([spread[order][a:b].sum() for a, b in self.spans()]) + 1e-3 * spread.sum() + 1e-12
        # Rounding moves each coordinate's difference by one step at most.
        reach = STEPS * np.sqrt(2 - 2 * alike) + np.sqrt(len(axes)) + 1
        self.allowed = reach**2 * share / share.sum()
        self.slab = np.ceil(2 * np.sqrt(self.allowed)).astype(int)

    def spans(self) -> list[tuple[int, int]]:
        return list(zip(self.ends[:-1], self.ends[1:]))

    def placed(self, vectors: DataFrame) -> DataFrame:
        """Adds ``turned``, the whole coordinates, and the ``cells`` a vector visits: ``block, slab, own``."""
        reach = np.sqrt(self.allowed)

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                turned = np.rint(unit(frame["embedding"]).reshape(len(frame), -1) @ self.axes * STEPS).astype("int16")
                first = turned[:, self.ends[:-1]].astype(int)
                slab = first // self.slab
                border = first - slab * self.slab <= reach
                cells = [
                    [(b, s, True) for b, s in enumerate(own)] + [(b, own[b] - 1, False) for b in np.flatnonzero(near).tolist()]
                    for own, near in zip(slab.tolist(), border)
                ]
                yield frame.assign(turned=list(turned), cells=cells)

        schema = "vec_id long, copies long, embedding array<double>, turned array<short>, "
        return vectors.select("vec_id", "copies", "embedding").mapInPandas(
            run, schema + "cells array<struct<block:int,slab:int,own:boolean>>"
        )


def _within(turned: np.ndarray, allowed: float):
    """Tells whether rows are within a squared distance of others, in one product of matrices.

    Half the squares take part as two more components.  All sums are exact, in any order.
    """
    half, ones = (turned * turned).sum(axis=1, keepdims=True) / 2, np.ones((len(turned), 1), "float32")
    left, right = np.hstack([turned, -half, ones]), np.hstack([turned, ones, -half])
    least = np.float32(-allowed / 2)
    return lambda one, two: left[one] @ right[two].T >= least


def spanning(links: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from each id to the smallest it is connected with, by a table of links between ids ``one`` and ``two``."""
    least_one, least_two, none = one.copy(), two.copy(), np.iinfo("int64").max
    while True:
        new_one = np.minimum(least_one, np.where(links, least_two, none).min(axis=1))
        new_two = np.minimum(least_two, np.where(links, new_one[:, None], none).min(axis=0))
        if (new_one == least_one).all() and (new_two == least_two).all():
            ids, least = np.r_[one, two], np.r_[least_one, least_two]
            return ids[ids != least], least[ids != least]
        least_one, least_two = new_one, new_two


def _compare(blocks: Blocks, alike: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, _, first, second = key
        turned, whole = V.matrix(rows["turned"], "float32"), unit(rows["embedding"])
        ids, copies, own = (rows[c].to_numpy() for c in ("vec_id", "copies", "own"))
        left, right = (np.flatnonzero(rows["part"] == p) for p in (first, second))
        within = [_within(turned[:, a:z], blocks.allowed[b]) for b, (a, z) in enumerate(blocks.spans()[:block + 1])]
        number, ends = np.zeros(len(rows), "int64"), []
        for start in range(0, len(left), ROWS_AT_ONCE):
            some = left[start:start + ROWS_AT_ONCE]
            others = right[start:] if first == second else right
            near = within[block](some, others)
            if first == second:
                near[:, :len(some)] &= np.tri(len(some), k=-1, dtype=bool).T
            one, two = some[near.any(axis=1)], others[near.any(axis=0)]
            # Only candidates' rows and columns are left. Pairs of visitors and of earlier blocks are found elsewhere.
            links = whole[one] @ whole[two].T >= alike
            links &= own[one][:, None] | own[two]
            links &= within[block](one, two)
            if first == second:
                links &= one[:, None] < two
            for earlier in within[:block]:
                links &= ~earlier(one, two)
            if links.any():
                np.add.at(number, one, links @ copies[two])
                np.add.at(number, two, copies[one] @ links)
                ends.append(np.stack(spanning(links, ids[one], ids[two])))
        linked = np.flatnonzero(number)
        a, b = np.concatenate(ends, axis=1) if ends else np.zeros((2, 0), "int64")
        return pd.DataFrame({
            "a": np.r_[ids[linked], a], "b": np.r_[ids[linked], b], "n": np.r_[number[linked], np.zeros(len(a), "int64")],
        })

    return run


def links(vectors: DataFrame, alike: float = ALIKE) -> DataFrame:
    """Links between different vectors (``vec_id, copies, embedding``), as rows ``a, b, n``.

    Rows with ``a = b`` add ``n`` to that vector's number of links, where each linked vector counts with
    its copies.  The other rows connect what the links connect.
    """
    blocks = Blocks(vectors, alike)
    rows = stage(blocks.placed(vectors), "vector-blocks")
    visits = rows.select("*", F.explode("cells").alias("cell")).select("*", "cell.*").drop("cells", "cell")
    # One row for each slab of each block: their number depends on the limit, not on the data.
    sizes = visits.groupBy("block", "slab").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    dealt = visits.join(F.broadcast(sizes), ["block", "slab"])
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")})
    return dealt.groupBy("block", "slab", "first", "second").applyInPandas(_compare(blocks, alike), "a long, b long, n long")


def near_duplicates(vectors: DataFrame, alike: float = ALIKE) -> DataFrame:
    """``vec_id, n_links, component_id`` of all rows of a table with ``vec_id`` and ``embedding``.

    ``n_links`` counts the other vectors with a cosine of at least ``alike`` (over 0), and
    ``component_id`` is the smallest id that links lead to.  Vectors that are missing, empty, zero, of
    another length than most or have missing or non-finite components link with nothing.  A
    ``vec_id`` should stand for one vector; if it is repeated, each of its rows counts as a vector, and all get
    the same result.
    """
    usable = V.usable(vectors, nonzero=True)
    different = stage(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    if different.isEmpty():
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = stage(links(different, alike), "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    groups = components(found.where("a <> b")).select(F.col("node").alias("vec_id"), "component")
    result = different.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", "embedding", "copies",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    result = stage(result, "linked-vectors")
    outcome = ["vec_id", "n_links", "component_id"]
    # Copies take the result of the one that stood for them; very many copies of one vector are dealt into parts.
    copied = result.where("copies > 1").drop("vec_id").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    copies = usable.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")).join(copied, ["embedding", "salt"])
    known = result.where("copies = 1").select(*outcome).unionByName(copies.select(*outcome))
    known = known.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the smallest id of each group is kept."""
    groups = near_duplicates(table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
