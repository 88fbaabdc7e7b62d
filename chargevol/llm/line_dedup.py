"""Dropping lines that many documents share, kept up to date as documents come and go.

The index has two parts.  An exact table counts, for each line, the documents that
hold it.  Cuckoo filters, one per shard of the lines' hashes, hold the *common* lines:
those with enough documents.  Both take insertions and deletions: adding documents
raises counts and removing them lowers counts, and a line that crosses the threshold
enters or leaves its shard's filter.  Removing what was added restores the index.
Should a filter overflow, all are made anew from the exact table, with more shards.

To clean documents, the filters first turn away nearly all lines that aren't common;
the rest are looked up in the exact table, which alone decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm.tables import row_key, stage, table, texts

MIN_DOCUMENTS = 10

# Common lines per shard that a filter is made for; it has room for twice as many.
SHARD_LINES = 65_536

# Filters are shipped to all executors up to this size together. Beyond it, lines are sent to their shard's filter.
FILTER_BYTES_LIMIT = 128 << 20

# Lines that one task holds against a copy of their shard's filter.
FILTERED_LINES = 250_000

# Parts into which the documents of one common line are dealt for the look-up.
LOOKUP_PARTS = 16

_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What makes lines equal: a digest of the line without outer blanks, A-Z in lower case.

    Null for a line without other characters, which is never common.
    """
    bare = F.translate(F.btrim(line, F.lit(_BLANKS)), _UPPER, _LOWER)
    return F.when(bare != "", F.md5(bare))


def keyed_lines(docs: DataFrame) -> DataFrame:
    """``row_key`` and the ``keys`` of all lines of every document."""
    return texts(docs).select(row_key().alias("row_key"), F.transform(F.split("text", "\n"), line_key).alias("keys"))


def count_documents(keyed: DataFrame) -> DataFrame:
    """``key`` and ``n_docs`` of every line in :func:`keyed_lines`; each row counts as one document."""
    keys = keyed.select(F.explode(F.array_distinct(F.array_compact("keys"))).alias("key"))
    return keys.groupBy("key").agg(F.count("*").alias("n_docs"))


class CuckooFilter:
    """A set of 64-bit hashes that may report a few it doesn't hold, with deletion.

    Each hash has a 32-bit fingerprint in one of two buckets of four.  When an
    insertion finds no place the filter is full, and reports every hash from then on.
    """

    SLOTS, KICKS = 4, 500

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def for_lines(cls, lines: int) -> CuckooFilter:
        buckets = 1 << max(3, (lines // 2).bit_length())
        return cls(np.zeros((buckets, cls.SLOTS), "<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u4").reshape(-1, cls.SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.cells.tobytes()

    @property
    def full(self) -> bool:
        return len(self.cells) == 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bits = hashes.astype("int64").view("uint64")
        prints = np.maximum(bits >> np.uint64(32), 1).astype("uint32")
        first = (bits & np.uint64(len(self.cells) - 1)).astype("int64")
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ (((prints * np.uint64(0x5BD1E995)) >> np.uint64(7)).astype("int64") & (len(self.cells) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(hashes), bool)
        prints, one, two = self._places(hashes)
        return ((self.cells[one] == prints[:, None]) | (self.cells[two] == prints[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        for print_, one, two in zip(*self._places(hashes)) if not self.full else ():
            if not self._put(print_, one, two):
                self.cells = self.cells[:0]
                return

    def _put(self, print_, one, two) -> bool:
        for bucket in (one, two):
            free = np.flatnonzero(self.cells[bucket] == 0)
            if len(free):
                self.cells[bucket, free[0]] = print_
                return True
        bucket = one
        for kick in range(self.KICKS):
            slot = kick % self.SLOTS
            print_, self.cells[bucket, slot] = self.cells[bucket, slot], print_
            bucket = int(self._other(np.array([bucket]), np.array([print_]))[0])
            free = np.flatnonzero(self.cells[bucket] == 0)
            if len(free):
                self.cells[bucket, free[0]] = print_
                return True
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Takes out hashes that were inserted before."""
        for print_, one, two in zip(*self._places(hashes)) if not self.full else ():
            for bucket in (one, two):
                held = np.flatnonzero(self.cells[bucket] == print_)
                if len(held):
                    self.cells[bucket, held[0]] = 0
                    break


@dataclass(frozen=True)
class LineIndex:
    """``counts``: ``key, n_docs``.  ``filters``: ``shard, filter`` with the common lines' hashes."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int


def _shard(hash_: str, shards: int) -> Column:
    return F.pmod(F.shiftright(hash_, 20), F.lit(shards)).cast("int")


def _filters(changes: DataFrame, filters: DataFrame | None, shards: int) -> DataFrame:
    """Filters after ``changes`` (``key``, and ``enters`` true or false)."""
    hashed = changes.select(F.xxhash64("key").alias("hash"), "enters")
    hashed = hashed.withColumn("shard", _shard("hash", shards))

    def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else CuckooFilter.for_lines(2 * SHARD_LINES)
        new = new.sort_values("hash")
        held.delete(new["hash"][~new["enters"]].to_numpy())
        held.insert(new["hash"][new["enters"]].to_numpy())
        shard = (old if len(old) else new)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "filter": [held.to_bytes()]})

    before = filters if filters is not None else changes.sparkSession.createDataFrame([], "shard int, filter binary")
    grouped = before.groupBy("shard").cogroup(hashed.groupBy("shard"))
    return stage(grouped.applyInPandas(update, "shard int, filter binary"), "line-filters")


def build_index(keyed: DataFrame, min_docs: int = MIN_DOCUMENTS) -> LineIndex:
    """The index of a corpus's :func:`keyed_lines`.  Lines are common in at least ``min_docs`` documents."""
    return _index(stage(count_documents(keyed), "line-counts"), min_docs)


def _index(counts: DataFrame, min_docs: int) -> LineIndex:
    common = counts.where(F.col("n_docs") >= min_docs).select("key", F.lit(True).alias("enters"))
    shards = -(-common.count() // SHARD_LINES) or 1
    return LineIndex(counts, _filters(common, None, shards), shards, min_docs)


def update_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
    """The index after the :func:`keyed_lines` of documents were added or removed.

    Removed ones must have been in it.
    """
    changes = []
    for docs, sign in ((added, 1), (removed, -1)):
        if docs is not None:
            changes.append(count_documents(docs).select("key", (F.col("n_docs") * sign).alias("change")))
    if not changes:
        return index
    changed = changes[0] if len(changes) == 1 else changes[0].unionByName(changes[1])
    changed = changed.groupBy("key").agg(F.sum("change").alias("change"))
    both = index.counts.join(changed, "key", "full").select(
        "key",
        F.coalesce("n_docs", F.lit(0)).alias("before"),
        (F.coalesce("n_docs", F.lit(0)) + F.coalesce("change", F.lit(0))).alias("n_docs"),
    )
    both = stage(both, "line-counts")
    was, now = F.col("before") >= index.min_docs, F.col("n_docs") >= index.min_docs
    crossing = both.where(was != now).select("key", now.alias("enters"))
    filters = _filters(crossing, index.filters, index.shards)
    counts = both.where("n_docs > 0").select("key", "n_docs")
    if not filters.where(F.octet_length("filter") == 0).isEmpty():
        return _index(counts, index.min_docs)
    return LineIndex(counts, filters, index.shards, index.min_docs)


def _reported_lines(lines: DataFrame, index: LineIndex) -> DataFrame:
    """The ``lines`` (``row_key, line, key``) whose ``key`` is reported by its shard's filter."""
    size = index.filters.agg(F.sum(F.octet_length("filter"))).first()[0] or 0
    if size > FILTER_BYTES_LIMIT:
        return _lines_sent_to_filters(lines, index)
    shards = index.shards
    held = lines.sparkSession.sparkContext.broadcast({r.shard: bytes(r.filter) for r in index.filters.collect()})

    @F.pandas_udf("boolean")
    def reported(hashes: pd.Series) -> pd.Series:
        values = hashes.to_numpy("int64")
        shard_of = (values >> 20) % shards
        found = np.zeros(len(values), bool)
        for shard, data in held.value.items():
            own = shard_of == shard
            if own.any():
                found[own] = CuckooFilter.from_bytes(data).contains(values[own])
        return pd.Series(found)

    return lines.where(reported(F.xxhash64("key")))


def _lines_sent_to_filters(lines: DataFrame, index: LineIndex) -> DataFrame:
    """As :func:`_reported_lines`, each line going to where its shard's filter is.

    A shard with many lines, such as that of a line most documents hold, is dealt over
    parts with a copy of the filter each.
    """
    hashed = lines.withColumn("hash", F.xxhash64("key")).withColumn("shard", _shard("hash", index.shards))
    parts = stage(hashed.groupBy("shard").agg(F.ceil(F.count("*") / FILTERED_LINES).cast("int").alias("parts")), "filter-parts")
    dealt = hashed.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("row_key", "line"), F.col("parts")).cast("int"))
    copies = index.filters.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def reported(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        # A shard without common lines has no filter.
        held = np.zeros(len(rows), bool)
        if len(rows) and len(filters):
            held = CuckooFilter.from_bytes(filters["filter"].iloc[0]).contains(rows["hash"].to_numpy())
        return rows.loc[held, ["row_key", "line", "key"]]

    met = dealt.select("shard", "part", "hash", "row_key", "line", "key").groupBy("shard", "part").cogroup(
        copies.select("shard", "part", "filter").groupBy("shard", "part")
    )
    return met.applyInPandas(reported, "row_key string, line int, key string")


def drop_common_lines(docs: DataFrame, keyed: DataFrame, index: LineIndex) -> DataFrame:
    """The documents without their common lines; all their columns are kept.

    ``keyed`` holds the documents' :func:`keyed_lines`.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, in place of any columns of
    those names.  A missing text is an empty one: a single line.  The lines of rows
    that share a ``doc_id`` are judged row by row.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit(""))).drop("n_lines", "n_dropped")
    whole = F.col("doc.text")
    lines = keyed.select("row_key", F.posexplode("keys").alias("line", "key"))
    lines = _reported_lines(lines.where(F.col("key").isNotNull()), index)
    # One line may be in most documents: its rows are dealt over several parts, each with a copy of its count.
    lines = lines.withColumn("part", F.pmod(F.xxhash64("row_key"), F.lit(LOOKUP_PARTS)).cast("int"))
    common = index.counts.where(F.col("n_docs") >= index.min_docs).select(
        "key", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_PARTS - 1))).alias("part")
    )
    dropped = lines.join(common, ["key", "part"]).groupBy("row_key").agg(F.collect_set("line").alias("dropped_lines"))

    # Spark sees the size of the written table, and ships it to all tasks only if it is small.
    dropped = stage(dropped, "dropped-lines")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines")
        return F.array_join(F.transform(kept, lambda i: F.element_at(lines, i + 1)), "\n")

    # The text is split once, as the only element that the outer function sees.
    cleaned = F.element_at(F.transform(F.array(F.split(whole, "\n")), rest), 1)
    some = F.col("dropped_lines").isNotNull()
    # The given columns stay together in one, so none of theirs can clash with those added here.
    joined = docs.select(row_key().alias("row_key"), F.struct("*").alias("doc")).join(dropped, "row_key", "left")
    return joined.select(
        *[F.when(some, cleaned).otherwise(whole).alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns],
        F.size(F.split(whole, "\n")).cast("long").alias("n_lines"),
        F.when(some, F.size("dropped_lines")).otherwise(0).cast("long").alias("n_dropped"),
    )


def dedup_lines(docs: DataFrame, min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without the lines that at least ``min_docs`` of them hold."""
    keyed = stage(keyed_lines(docs), "line-keys")
    return drop_common_lines(docs, keyed, build_index(keyed, min_docs))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the remaining text's digest of every document."""
    cleaned = dedup_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
