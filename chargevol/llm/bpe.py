"""Encoding texts to byte-pair token ids, and decoding ids to texts.

Encoding goes through distinct words (see :mod:`chargevol.llm.tokens`).  Decoding
joins ids with the vocabulary's table of pieces: the table has one row per id, so it
is small whatever the corpus, and each task joins its batches with it in Arrow.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm import tokens
from chargevol.llm.tables import released, stage, table, texts


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit) of every text, by a byte-level BPE file.

    The ids are those the ``tokenizers`` library gives without added special tokens.
    A missing or empty text has no ids; repeated rows are encoded each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokens.WordTable(definition)
        for batch in tokens.slices(batches):
            ids, ends = tokens.ids_by_position(batch.column("words"), known)
            own = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own, pa.binary())], ["doc_id", "ids"])

    words = texts(docs).select("doc_id", tokens.words_with_space("text").alias("words"))
    return words.mapInArrow(released(run), "doc_id long, ids binary")


def pieces_by_id(definition: str) -> pa.Array:
    """The bytes of each token id of a byte-level vocabulary; ids without a token have none."""
    parsed = json.loads(definition)
    byte_of = {character: byte for byte, character in enumerate(tokens.byte_characters())}
    pieces = {i: bytes(byte_of[c] for c in token) for token, i in parsed["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    return pa.array([pieces.get(i) for i in range(max(pieces) + 1)], pa.large_binary())


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``text`` to a table with an ``ids`` column as :func:`encode` makes it.

    Bytes that are no valid UTF-8 become replacement characters.  Missing ids give an
    empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("string")
    def join(column: pa.Array) -> pa.Array:
        pieces = pieces_by_id(definition) if "pieces" not in kept else kept["pieces"]
        kept["pieces"] = pieces
        lengths = np.fromiter((len(x.as_buffer()) // 4 if x.is_valid else 0 for x in column), "int64", len(column))
        ids = np.frombuffer(b"".join(x for x in column.to_pylist() if x), "<u4")
        found = pieces.take(pa.array(ids))
        if len(found) == 0:
            return pa.array([""] * len(column))
        starts = np.frombuffer(found.buffers()[1], "int64")[found.offset:][: len(found) + 1]
        ends = starts[np.r_[0, np.cumsum(lengths)]].tolist()
        data = memoryview(found.buffers()[2] or b"")
        return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])])

    kept: dict[str, pa.Array] = {}
    return encoded.withColumn("text", join("ids"))


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as token counts and digests of both.

    The ids are written in between, so that no task needs workers for both at once.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode(stage(encode(table(spark, folder, "documents"), file), "token-ids"), file)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
