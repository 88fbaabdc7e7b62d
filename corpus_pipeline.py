"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, works on everything the stage before it kept
and returns a table.  ``folder`` holds the labels that the quality classifier learns from.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargevol.llm import line_dedup, minhash, packing, quality, secrets
from chargevol.llm.tables import stage, table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` as the text is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; without labelled texts to learn from, none."""
    network = quality.train(docs, table(spark, folder, "labels"))
    if not network.trained:
        return docs.select(*COLUMNS)
    return quality.score(docs, network).where(F.col("score") >= quality.GOOD).select(*COLUMNS)


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops lines that many documents share."""
    return _documents(line_dedup.dedup_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return minhash.without_near_duplicates(docs).select(*COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts a mark in place of each secret."""
    return _documents(secrets.without_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, and where each piece lies in the training sequences."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality", good_documents),
    ("common lines", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each one's result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
