"""Vector codes against plain k-means over the same whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from chargevol.llm import part_codes

PARTS, ENTRIES, ROUNDS = 2, 5, 2


def plain_codes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = rows.reshape(len(rows), PARTS, -1)
    books = parts[:ENTRIES].copy()
    for last in [False] * ROUNDS + [True]:
        squares = ((parts[:, None] - books[None]) ** 2).sum(axis=3)
        nearest = squares.argmin(axis=1)
        if last:
            return nearest, squares.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)
        for part in range(PARTS):
            for entry in range(len(books)):
                own = parts[nearest[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)


def test_codes_and_codebooks_are_those_of_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(part_codes, "POINTS_AT_ONCE", 50)
    rng = np.random.default_rng(3)
    near = rng.integers(-3, 4, (150, 6)) + 40
    rows = np.concatenate([rng.integers(-100, 100, (200, 6)), near, np.repeat(near[:1], 100, axis=0), np.zeros((9, 6), int)])
    rows[1] = rows[0]  # two equal entries: the first owns all their points
    table = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    codes, books = part_codes.compress(table.repartition(3), PARTS, ENTRIES, ROUNDS)
    found = {r.vec_id: (list(r.code), r.error) for r in codes.collect()}
    want_codes, want_errors, want_books = plain_codes(rows)
    assert found == {i: (c, e) for i, (c, e) in enumerate(zip(want_codes.tolist(), want_errors.tolist()))}
    assert (books == want_books).all()


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(7, [1.0, 2.0]), (7, [1.0, 2.0])], "vec_id long, embedding array<double>")
    codes, books = part_codes.compress(table, 2)
    assert [(r.vec_id, bytes(r.code), r.error) for r in codes.collect()] == [(7, b"\0\0", 0)] * 2
    assert books.tolist() == [[[1], [1]], [[2], [2]]]
    assert part_codes.compress(table.limit(0), 2)[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        part_codes.compress(table, 3)
