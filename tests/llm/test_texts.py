"""Operators on documents against brute force, over small rows that include odd ones."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chargevol.llm import bpe, line_dedup, minhash, packing, quality, secrets, suffixes

SCHEMA = "doc_id long, text string, length long, spans string"
PROSE = " ".join(f"word{i % 37}x{i * i % 101}" for i in range(400))

# Made-up texts for the tests: prose, near copies, control strings, accents, runs of blanks.
TEXTS = [
    None, "", " ", "one two", "One  TWO", PROSE, PROSE, PROSE.replace("word3x9", "changed", 1), PROSE[:900],
    "shared line\n" + PROSE[300:700], "<|endoftext|> don't  stop now\t\n\n café é ΣΣ İx",
    "ab" * 400, "\n\n", "x" * 30_000, *[f"  Shared LINE \nown {i}\n\nlast" for i in range(12)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 1, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return file, Tokenizer.from_file(file)


def test_byte_pairs_are_those_of_the_tokenizer_and_decode_to_the_text(docs, empty):
    file, library = tokenizer("byte_bpe_50k.json")
    for row in bpe.decode(bpe.encode(docs, file), file).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.text == text
    assert bpe.decode(bpe.encode(empty, file), file).count() == 0


def test_packing_places_every_token_once(docs, empty):
    file, library = tokenizer("word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(docs, file, length=64), capacity=64, items_per_task=40).toPandas()
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [0]
    assert set(rows["doc_id"]) == set(range(len(TEXTS)))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 2
    assert packing.pack(packing.token_pieces(empty, file)).count() == 0


def common(texts, least=10):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    count = Counter(k for text in texts for k in {key(x) for x in (text or "").split("\n")})
    return ["\n".join(x for x in (text or "").split("\n") if not key(x) or count[key(x)] < least) for text in texts]


def test_common_lines_go_and_nothing_else(docs, empty):
    rows = line_dedup.dedup_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(common(TEXTS)))
    assert {r.spans for r in rows} == {"clash"}
    assert line_dedup.dedup_lines(empty).count() == 0


def test_removing_documents_restores_the_line_index(docs):
    keyed = line_dedup.keyed_lines(docs)
    few, rest = keyed.where("row_key < '2'"), keyed.where("row_key >= '2'")
    before = line_dedup.build_index(few, 2)
    grown = line_dedup.update_index(before, added=rest)
    again = line_dedup.update_index(grown, removed=rest)
    counts = [sorted(map(tuple, i.counts.collect())) for i in (line_dedup.build_index(keyed, 2), grown, before, again)]
    assert counts[0] == counts[1] and counts[2] == counts[3]


def test_lines_are_sent_to_filters_too_large_to_ship(docs, monkeypatch):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES_LIMIT", 0)
    monkeypatch.setattr(line_dedup, "FILTERED_LINES", 5)
    keyed = line_dedup.keyed_lines(docs)
    index = line_dedup.build_index(keyed)
    lines = keyed.selectExpr("row_key", "posexplode(keys) AS (line, key)").where("key IS NOT NULL")
    reported = line_dedup._reported_lines(lines, index)
    assert 0 < reported.count() < lines.count()
    rows = line_dedup.drop_common_lines(docs, keyed, index).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(common(TEXTS)))


def test_overflowing_filters_are_made_anew(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 16)
    few, many = (spark.createDataFrame([(i, f"{name} {n}") for n in range(count) for i in (1, 2)], "doc_id long, text string")
                 for name, count in (("a", 10), ("b", 300)))
    few, many = line_dedup.keyed_lines(few), line_dedup.keyed_lines(many)
    before = line_dedup.build_index(few, 2)
    grown = line_dedup.update_index(before, added=many)
    again = line_dedup.update_index(grown, removed=many)
    assert before.shards == 1 < grown.shards
    for index, lines in ((grown, few.union(many)), (again, few)):
        held = {r.shard: line_dedup.CuckooFilter.from_bytes(r.filter) for r in index.filters.collect()}
        assert not any(f.full for f in held.values())
        rows = lines.selectExpr("xxhash64(keys[0]) AS hash").withColumn("shard", line_dedup._shard("hash", index.shards)).collect()
        assert all(held[r.shard].contains(np.array([r.hash])).all() for r in rows)
    assert sum(int((line_dedup.CuckooFilter.from_bytes(r.filter).cells > 0).sum()) for r in again.filters.collect()) == 10


def test_cuckoo_filter_holds_what_was_inserted_and_not_deleted():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 3000)
    held = line_dedup.CuckooFilter.for_lines(3000)
    held.insert(hashes)
    assert not held.full and held.contains(hashes).all()
    held.delete(hashes[:1000])
    assert held.contains(hashes[1000:]).all() and held.contains(hashes[:1000]).mean() < 0.01


def test_groups_connect_documents_with_alike_sets(docs, empty):
    sets = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 75 * len(one | two):
                    group[a] = group[b] = min(group[a], group[b])
    rows = minhash.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert minhash.duplicate_groups(empty).count() == 0


def test_cuts_share_few_values_of_a_signature():
    signature = np.random.default_rng(3).random((1, minhash.BANDS * minhash.BAND_SLOTS))
    before = minhash.band_digests(signature)
    for slot in (0, 7, 287):
        changed = signature.copy()
        changed[0, slot] = 2
        # Each value lies in one band of each cut.
        assert (minhash.band_digests(changed) != before).sum() == minhash.CUTS


def test_pointers_of_a_document_meet_in_one_task(spark, monkeypatch):
    # 40 made-up near copies: each differs from the first in one band of twelve.
    rows = [(i, [1000 * band + (i if band == i % 12 else 0) for band in range(12)]) for i in range(40)]
    options = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in options}
    monkeypatch.setattr(minhash, "components", lambda edges: edges)
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        pointers = minhash.families(spark.createDataFrame(rows, "doc_id long, bands array<long>"))
        places = pointers.select("a", F.spark_partition_id().alias("place")).distinct().collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sorted(r.a for r in places) == list(range(1, 40))


def test_one_row_of_each_group_stays_whatever_its_id(spark, empty):
    other = PROSE.upper().replace("WORD", "term")
    rows = [(7, PROSE, 1, "a"), (7, PROSE, 1, "a"), (None, PROSE, 1, "a"), (3, PROSE + " end", 1, "b"), (None, other, 1, "c"),
            (None, other, 1, "c"), (None, "alone without an id", 1, "d"), (5, "", 1, "e"), (5, "", 1, "e"), (6, None, 1, "f")]
    kept = minhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert kept.columns == ["doc_id", "text", "length", "spans"]
    assert Counter(map(tuple, kept.collect())) == Counter([rows[i] for i in (3, 4, 6, 7, 9)])
    assert minhash.without_near_duplicates(empty).count() == 0


def test_repeated_strings_go_from_all_places(docs, empty):
    data = [(text or "").encode() for text in TEXTS]
    count = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    rows = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeats(docs).collect()}
    for number, own in enumerate(data):
        covered = bytearray(len(own))
        for i in range(len(own) - 199):
            if count[own[i:i + 200]] > 1:
                covered[i:i + 200] = b"\1" * 200
        assert rows[number] == bytes(b for b, gone in zip(own, covered) if not gone)
    assert suffixes.remove_repeats(empty).count() == 0


def test_one_suffix_array_is_searched_for_the_strings_of_another():
    random = np.random.default_rng(2)
    data = random.integers(97, 100, 3000).astype("uint8")
    order = suffixes.suffix_array(data)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:].tobytes())
    wanted = np.stack([data[500:700], data[2800:3000], random.integers(97, 100, 200).astype("uint8")])
    assert suffixes.look_up(data, order, wanted).tolist() == [True, True, False]


def test_weak_parts_are_reported_only_with_their_complement(spark, empty):
    # Made-up credentials.
    opaque = "Zk3" + "aB9/" * 10
    texts = [f"login: someone and {opaque}", f"only {opaque}", "login: someone", "\U0001f600 api_key = 'abcdef1' x", None,
             f"login: someone {'far ' * 200} {opaque}", "token=abc", "AKIA" + "A1" * 8]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in secrets.find_secrets(rows).collect()}
    assert found == {
        0: [("login", "login: someone"), ("opaque", opaque)], 1: [], 2: [], 3: [("assign", "api_key = 'abcdef1")], 4: [],
        5: [], 6: [], 7: [("access", texts[7])],
    }
    clean = {r.doc_id: r.text for r in secrets.without_secrets(rows).collect()}
    assert clean[3] == "\U0001f600 [removed]' x" and clean[1] == texts[1] and clean[4] == ""
    assert secrets.find_secrets(empty).count() == 0


def test_values_are_found_right_after_their_name_or_prefix(spark):
    # Made-up credentials.
    access, value = "AKIA" + "B2" * 8, "wJ4r/Xq" + "bPx9R" * 6 + "kEY"
    before = ["AWS_SECRET_ACCESS_KEY=", "AccountKey=", "ghp_", "sk-", "key = '"]
    rows = [(i, f"AWS_ACCESS_KEY_ID={access}\n{name}{value}\n") for i, name in enumerate(before)]
    rows += [(9, f"{before[0]}{value}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    expected = {i: f"AWS_ACCESS_KEY_ID=[removed]\n{name}[removed]\n" for i, name in enumerate(before)}
    assert clean == expected | {9: rows[-1][1]}


def test_quality_is_learned_and_holds_for_other_texts(spark, sf01):
    documents, labels = (spark.read.parquet(os.path.join(sf01, f"{n}.parquet")) for n in ("documents", "labels"))
    rows = quality.scored_documents(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.93
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000)], "doc_id long, text string")
    network = quality.train(documents, labels.limit(0))
    assert all(0 <= r.score <= 1 for r in quality.score(odd, network).collect())


def test_without_labelled_texts_no_document_is_rejected(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, f"text {i}", "en", "web", 6) for i in range(9)], schema)
    spark.createDataFrame([(i, None) for i in range(9)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert sorted(kept.collect()) == sorted(docs.collect())
