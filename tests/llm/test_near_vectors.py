"""Groups of alike vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from chargevol.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, copies string, n string"


def all_pairs(ids: list[int], rows: np.ndarray, alike: float) -> dict[int, tuple[int, int]]:
    rows = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = rows @ rows.T >= alike
    group = np.array(ids)
    while True:
        least = np.where(links, group, max(ids)).min(axis=1)
        if (least == group).all():
            return {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, links.sum(axis=1), group)}
        group = least


def test_links_and_groups_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "PART_ROWS", 60)  # several parts of each slab
    monkeypatch.setattr(near_vectors, "ROWS_AT_ONCE", 17)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 10))
    rows = np.concatenate([
        np.repeat(centres, 15, axis=0) + rng.normal(0, 0.28, (180, 10)),  # around the limit
        rng.normal(size=(100, 10)), np.repeat(centres[:1], 40, axis=0), centres[:3] * 1e-200,
    ])
    ids = rng.permutation(5 * len(rows))[:len(rows)].tolist()
    odd = [(-1, None), (-2, []), (-3, [0.0] * 10), (-4, [None] + [1.0] * 9), (-5, [float("nan")] * 10), (-6, [1.0])]
    given = [(i, row.tolist()) for i, row in zip(ids, rows)] + odd
    table = spark.createDataFrame([(*row, "clash", None) for row in given], SCHEMA).repartition(4)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(table).collect()}
    rows[-3:] *= 1e200
    assert found == all_pairs(ids, rows, near_vectors.ALIKE) | {i: (0, i) for i, _ in odd}


def test_no_vectors_have_no_groups(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert near_vectors.near_duplicates(nothing).count() == 0
    assert near_vectors.near_duplicates(spark.createDataFrame([(1, None, "", "")], SCHEMA)).collect() == [(1, 0, 1)]
