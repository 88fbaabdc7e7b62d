"""Groups of near-duplicate documents.

Two documents are linked if their sets of five-word shingles are at least 75 % alike
(shared shingles against all of both).  Groups are what links connect.

1. Documents with equal sets are represented by one of them.
2. Each set gets a SuperMinHash signature, cut into bands in several ways.  Sets that agree
   in a whole band are candidates; each points at the smallest of its band, so a band of any size
   makes no list of pairs.  What these pointers connect is a *family*: it holds all
   documents that might be linked, and some that aren't.
3. Within each family, all pairs are compared on their full sets.  A large family is
   dealt into chunks, and each pair of chunks is a task of its own.
4. Union-find joins the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm import shingles
from chargevol.llm.components import UnionFind, components
from chargevol.llm.tables import released, row_key, runs, stage, table, texts
from chargevol.operators.lookups import bounded_broadcast

# A signature has BANDS * BAND_SLOTS values, and is cut into BANDS bands in each of CUTS ways.
# Two sets of similarity 0.75 share no band in about one case of 77 million; with one cut, of 2,400.
BANDS, BAND_SLOTS, CUTS = 48, 6, 3

# Least similarity, as a fraction.
ALIKE = (75, 100)

# Documents of one family that a task compares with as many others.
CHUNK_DOCS = 1000


def band_digests(signature: np.ndarray) -> np.ndarray:
    """A digest of each band of each signature.

    The first cut takes neighbouring values, the others values that lie apart, so that no two
    bands share more than one value.  What misses all bands of one cut can still agree in another's.
    """
    places, digests = shingles.numbered(BAND_SLOTS, 5000), []
    across = np.arange(BANDS * BAND_SLOTS).reshape(BAND_SLOTS, BANDS)
    for cut in range(CUTS):
        slots = np.stack([np.roll(row, (cut - 1) * i) for i, row in enumerate(across)], axis=1) if cut else across.reshape(BANDS, BAND_SLOTS)
        digests.append((signature.view("uint64")[:, slots] * places).sum(axis=2, dtype="uint64"))
    return shingles.mixed(np.concatenate(digests, axis=1) + shingles.numbered(CUTS * BANDS, 7000)).view("int64")


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles``, a digest of the set (``d1, d2``) and the signature's ``bands`` for each document."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in runs(frame["text"].tolist(), shingles.BATCH_DOCS, shingles.BATCH_CHARACTERS):
                some = frame.iloc[part]
                owner, hashes = shingles.shingle_sets(some["text"].tolist())
                count = np.bincount(owner, minlength=len(some))
                digest = np.zeros((2, len(some)), "uint64")
                for half, salt in zip(digest, shingles.numbered(2, 6000)):
                    np.add.at(half, owner, shingles.mixed(hashes + salt))
                signature = shingles.super_minhash(owner, hashes, len(some), BANDS * BAND_SLOTS)
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].to_numpy(), "n_shingles": count, "d1": digest[0].view("int64"),
                    "d2": digest[1].view("int64"), "bands": list(band_digests(signature)),
                })

    schema = "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>"
    return texts(docs).where(F.col("doc_id").isNotNull()).mapInPandas(released(run), schema)


def families(sets: DataFrame) -> DataFrame:
    """``node, component`` of the documents that share a band with another one.

    A document's pointers, one a band at most, meet in one task, so that it is left with one edge there
    and not with one in each task that holds some of its bands.
    """
    banded = sets.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    pointers = banded.join(shared, "band").select(F.col("doc_id").alias("a"), "b").where("a <> b")
    return components(pointers.repartition("a"))


def links_within(doc_ids: np.ndarray, texts_: list[str], alike: tuple[int, int] = ALIKE) -> tuple[list[int], list[int]]:
    """Links that connect all documents whose full sets are alike; not every such pair, but the same groups."""
    sets = []
    for run in runs(texts_, shingles.BATCH_DOCS, shingles.BATCH_CHARACTERS):
        some = texts_[run]
        owner, hashes = shingles.shingle_sets(some)
        sets += np.split(hashes, np.cumsum(np.bincount(owner, minlength=len(some)))[:-1])
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(numbers, kind="stable")]
    ends = np.cumsum(np.bincount(numbers))
    starts = ends - np.bincount(numbers)
    groups, a, b = UnionFind(len(sets)), [], []
    for doc, own in enumerate(np.split(numbers, np.cumsum(sizes)[:-1])):
        if not len(own):
            continue
        common = np.bincount(np.concatenate([holders[starts[s]:ends[s]] for s in own]), minlength=len(sets))[:doc]
        union = sizes[doc] + sizes[:doc] - common
        for other in np.flatnonzero(alike[1] * common >= alike[0] * union).tolist():
            if groups.root(doc) != groups.root(other):
                groups.join(doc, other)
                a.append(int(doc_ids[doc]))
                b.append(int(doc_ids[other]))
    return a, b


def confirmed_links(docs: DataFrame, family: DataFrame) -> DataFrame:
    """Links (``a, b``) on full sets between documents of the same family."""
    sizes = family.groupBy("component").agg(F.ceil(F.count("*") / CHUNK_DOCS).cast("int").alias("chunks"))
    placed = family.join(sizes, "component").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    held = texts(docs).join(bounded_broadcast(placed), F.col("doc_id") == F.col("node"))
    met = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "component", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two"), "doc_id", "text"
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        a, b = links_within(rows["doc_id"].to_numpy(), rows["text"].tolist())
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return met.groupBy("component", "one", "two").applyInPandas(compare, "a long, b long")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document with an id.

    ``component_id`` is the smallest id of the document's group.  A document without
    words is alone in its group; one of fewer than five words has its whole sequence as
    its only shingle.  Rows that share an id must share their text.
    """
    rows = stage(sketches(docs), "sketches")
    full = rows.where("n_shingles > 0")
    first = stage(full.groupBy("d1", "d2").agg(F.min("doc_id").alias("first")), "distinct-sets")
    sets = full.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = confirmed_links(docs, stage(families(sets), "families"))
    groups = components(links).select(F.col("node").alias("first"), "component")
    known = first.join(groups, "first", "left").select("d1", "d2", F.coalesce("component", "first").alias("component_id"))
    return rows.join(known, ["d1", "d2"], "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component_id")), "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group, that with the smallest id; all columns are kept.

    Rows are told apart by a number of their own, so they may repeat or lack a
    ``doc_id``; one without an id stays only if no row of its group has one.  Of rows
    without words, only repetitions of the same id and text go.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row_id"), row_key().alias("row_key"), F.struct("*").alias("row"))
    rows = stage(numbered, "numbered-documents")
    groups = duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    groups = groups.select(F.col("doc_id").alias("row_id"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group"))
    keys = rows.select("row_id", "row_key", "row.doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    wordless = F.when(F.col("group").isNull(), F.col("row_key"))
    kept = keys.join(groups, "row_id").groupBy("group", wordless.alias("wordless")).agg(F.min_by("row_id", order).alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").select("row.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document, and whether it stands for that group."""
    groups = duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
