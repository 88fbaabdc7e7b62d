"""Vector searches against brute force, and conversations read back from their template."""

from __future__ import annotations

import numpy as np
import pytest

from chargevol.llm import chat, exact_search, neighbours
from chargevol.llm import vectors as V


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(3)
    rows = [(i, (random.standard_normal(8) + i % 7).tolist()) for i in range(600)]
    rows += [(i, rows[5][1]) for i in range(600, 700)]
    odd = [(700, None), (701, []), (702, [float("nan")] * 8), (703, [None] * 8), (704, [0.0] * 8), (705, [1.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_largest_products_are_exact(vectors):
    usable = exact_search.whole_numbers(V.usable(vectors)).toPandas()
    ids, data = usable["vec_id"].to_numpy(), np.stack(usable["embedding"])
    rows = exact_search.whole_numbers(V.usable(vectors))
    found = exact_search.largest_products(rows, rows.where("vec_id % 20 = 0"), 5).toPandas()
    assert found["query_id"].nunique() == 35
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = data @ data[ids == query][0]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert own["vec_id"].tolist() == ids[best].tolist()


def test_tree_search_finds_most_neighbours(spark, vectors):
    rows = V.usable(vectors, nonzero=True)
    asked = rows.where("vec_id % 20 = 0")
    found = neighbours.nearest(rows, asked).toPandas()
    truth = neighbours.true_neighbours(rows, asked.toPandas(), 5).toPandas()
    both = found.merge(truth, on=["query_id", "vec_id"])
    assert len(found) == len(truth) == 175 and len(both) >= 0.9 * len(truth)
    assert neighbours.nearest(rows.limit(0), rows.limit(0)).count() == 0


def test_a_query_far_from_all_clusters_gets_a_full_answer(spark):
    # Seven clusters of equal vectors, and one vector alone.
    places = np.eye(8).tolist()
    data = [(i, places[i % 7]) for i in range(700)] + [(700, places[7])]
    rows = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id % 10 = 0")).toPandas()
    assert found.groupby("query_id").size().to_dict() == {i: 5 for i in range(0, 701, 10)}
    assert (found["query_id"] != found["vec_id"]).all()


def test_branches_are_ranked_and_read_back(spark):
    # Made-up chat turns, some of which hold the template's own control strings.
    said = "a\\\n<\\|im_end|><|im_end|>\n</s>[INST]"
    rows = [(1, 1, None, "user", "hi", 1.0), (1, 2, 1, "assistant", said, 0.9), (1, 3, 1, "assistant", None, 0.5),
            (1, 4, 3, "us\ner\\", "c", 0.1), (2, 9, 8, None, "orphan", None), (None, 1, None, "user", "x", 1.0)]
    nodes = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    found = {(r.tree_id, r.rank): r for r in chat.format_trees(nodes, 5).collect()}
    assert set(found) == {(1, 1), (1, 2), (2, 1)}
    assert chat.read_back(found[1, 1].formatted) == [("user", "hi"), ("assistant", said)]
    assert chat.read_back(found[1, 2].formatted) == [("user", "hi"), ("assistant", ""), ("us\ner\\", "c")]
    loss = found[1, 1].loss
    assert [chat.unescaped(found[1, 1].formatted[s.start:s.end]) for s in loss] == [said]


def test_circular_replies_are_refused(spark):
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)]
    nodes = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    with pytest.raises(ValueError):
        chat.format_trees(nodes)
