"""Packing documents into training sequences of a fixed length.

Hierarchical best fit: every task packs its own pieces, longest first, each into
the fullest sequence that still takes it.  Nearly full sequences are done.  The
emptiest others go on as single items to fewer tasks, which pack them together in
the same way, and so on up to one task.

After best fit at most one sequence of a task is less than half full, and two
sequences that are more than half full never fit together.  So a task passes on
only its few emptiest ones, and no task reads more than ``ITEMS_PER_TASK`` items.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm import tokens
from chargevol.llm.tables import released, stage, table, texts

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0

ITEMS_PER_TASK = 50_000
PASSED_ON = 64


def token_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``length``.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds little-endian 32-bit
    ids.  Only documents longer than ``length`` have several pieces.  A missing or
    empty text has only the end id; each row counts as a document of its own.
    ``tokenizer_file`` is a file of the ``tokenizers`` library whose pieces never
    span white space.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokens.WordTable(definition)
        for batch in tokens.slices(batches):
            ids, ends = tokens.ids_by_position(batch.column("words"), known)
            rows: list[tuple] = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), length)):
                    part = own[start:start + length]
                    rows.append((doc_id, piece, start, len(part), part.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    words = texts(docs).select("doc_id", tokens.words_without_space("text").alias("words"))
    return words.mapInArrow(released(encode), "doc_id long, piece int, start long, length long, ids binary")


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each item, and each bin's fill.  Items are placed in the given order."""
    open_bins: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin with room r is open
    placed, fills = [], []
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fills)
            fills.append(0)
        fills[chosen] += size
        left = room - size
        if left:
            open_bins.setdefault(left, []).append(chosen)
            rooms |= 1 << left
        placed.append(chosen)
    return placed, fills


def _pack_task(level: int, capacity: int, passed_on: int):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames) or [pd.DataFrame()], ignore_index=True)
        if rows.empty:
            return
        rows = rows.sort_values(["sequence_id", "offset"], ignore_index=True)
        items = rows.groupby("sequence_id", sort=True)["length"].sum()
        order = np.lexsort((items.index.to_numpy(), -items.to_numpy()))
        sizes = items.to_numpy()[order]
        placed, fills = best_fit(sizes.tolist(), capacity)
        placed, fills = np.array(placed), np.array(fills)
        # Where each item starts in its new sequence: the sum of those placed there before.
        by_bin = np.argsort(placed, kind="stable")
        before = np.cumsum(sizes[by_bin]) - sizes[by_bin]
        first = np.r_[True, placed[by_bin][1:] != placed[by_bin][:-1]]
        base = np.empty(len(sizes), "int64")
        base[by_bin] = before - np.maximum.accumulate(np.where(first, before, 0))
        emptiest = np.argsort(fills, kind="stable")[:passed_on]
        goes_on = np.zeros(len(fills), bool)
        goes_on[emptiest] = fills[emptiest] < capacity
        item = np.empty(len(sizes), "int64")
        item[order] = np.arange(len(sizes))
        at = item[items.index.get_indexer(rows["sequence_id"])]
        prefix = (level << 56) | (TaskContext.get().partitionId() << 32)
        rows["offset"] += base[at]
        rows["sequence_id"] = placed[at] + prefix
        rows["open"] = goes_on[placed[at]]
        yield rows

    return pack


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Places pieces into sequences of at most ``capacity``: adds ``sequence_id`` and ``offset``.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and any other columns but
    ``sequence_id`` and ``offset``.  Only lengths are packed; the other columns are joined
    to the result.  Each row is packed once, repeated rows too.  An empty table gives an empty one.
    """
    given = stage(pieces.select(F.monotonically_increasing_id().alias("item"), F.struct("*").alias("piece")), "pieces")
    nowhere = F.lit(0).cast("long").alias("offset")
    rows = given.select("item", F.col("piece.length").cast("long").alias("length"), F.col("item").alias("sequence_id"), nowhere)
    schema = "item long, length long, sequence_id long, offset long, open boolean"
    done, level, items = [], 0, given.count()
    while True:
        tasks = -(-items // items_per_task) or 1
        last = tasks == 1
        dealt = rows.repartition(tasks, "sequence_id") if tasks > 1 else rows.coalesce(1)
        packed = stage(dealt.mapInPandas(_pack_task(level, capacity, 0 if last else PASSED_ON), schema), "packed")
        done.append(packed.where(~F.col("open")).drop("open"))
        if last:
            break
        rows, level = packed.where("open").drop("open"), level + 1
        items = rows.select("sequence_id").distinct().count()
    placed = done[0]
    for more in done[1:]:
        placed = placed.unionByName(more)
    return given.join(placed, "item").select("piece.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens in sequences of 2048: where each piece lies, and a checksum of its ids."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(table(spark, folder, "documents"), file)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
