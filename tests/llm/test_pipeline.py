"""The corpus pipeline as a whole, and operators on tables whose other columns have the operators' own names."""

from __future__ import annotations

from chargevol.llm import line_dedup, secrets

import corpus_pipeline

PROSE = [" ".join(f"w{topic}{i * i % 97}" for i in range(150)) for topic in "abcde"]
CLASHING = ("row_key", "spans", "dropped_lines", "doc", "found", "keys", "part")


def test_documents_are_cleaned_and_packed(spark, tmp_path):
    # Made-up credentials stand in one text; the notice is a line that twelve texts share.
    texts = [*PROSE, PROSE[0], "password = hunter2222 " + PROSE[1][:300], None, *[f"Common notice\nown text {i} {i * 7}" for i in range(12)]]
    rows = [(i, text, "en", "web", 0) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(packed["doc_id"]) == [i for i in range(len(texts)) if i != 5]
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert all(len(ids) == 4 * length for ids, length in zip(packed["ids"], packed["length"]))
    cleaned = corpus_pipeline.without_secrets(spark, corpus_pipeline.without_common_lines(
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)), str(tmp_path))
    text_of = {r.doc_id: r.text for r in cleaned.collect()}
    assert text_of[8] == "own text 0 0"
    assert text_of[6] == "[removed] " + PROSE[1][:300]


def test_other_columns_keep_their_values_whatever_their_names(spark):
    rows = [(i, f"shared\nsecret: abcdef{i} end", *[f"{name}{i}" for name in CLASHING]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in CLASHING))
    for cleaned in (secrets.without_secrets(docs), line_dedup.dedup_lines(docs)):
        assert sorted(tuple(r) for r in cleaned.select("doc_id", *CLASHING).collect()) == sorted((r[0], *r[2:]) for r in rows)
