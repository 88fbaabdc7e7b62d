"""Reading the corpus tables and staging intermediates."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.session import stage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of a document table, a missing text being empty.

    Only these two columns are read, so others may have any names.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def row_key() -> Column:
    """Tells document rows apart, even such as share a ``doc_id``; equal rows share their key."""
    return F.concat_ws("/", "doc_id", F.xxhash64("text"))


def runs(texts_: list[str], most: int, characters: int) -> Iterator[slice]:
    """Cuts a list into runs of at most ``most`` texts and ``characters`` together, or of one longer text."""
    start = held = 0
    for i, text in enumerate(texts_):
        if i > start and (i - start == most or held + len(text) > characters):
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if texts_:
        yield slice(start, len(texts_))


def released(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Lets a function over batches return its memory to the system when it is through.

    Python workers stay alive between tasks, and would otherwise hold on to much of what they once used.
    """

    def and_release(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        library = ctypes.CDLL(None)
        if hasattr(library, "malloc_trim"):
            library.malloc_trim(0)

    return and_release


__all__ = ["released", "row_key", "runs", "stage", "table", "texts"]
