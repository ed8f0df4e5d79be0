"""Hard negatives: equal to scoring every anchor with every row."""

import numpy as np
import pytest

from demandcast.llm import hard_negatives


def by_scoring_everything(rows, anchor_every=50):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.array([[int(np.floor(256 * float(x))) for x in r[1]] for r in rows])
    out = set()
    for anchor in np.flatnonzero(ids % anchor_every == 0):
        scores = vectors @ vectors[anchor]
        order = np.lexsort((ids, -scores))
        positives = [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]
        for p in positives:
            inside = [i for i in order if labels[i] != labels[anchor] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(ids[anchor], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(inside[:3])}
    return out


@pytest.mark.parametrize("clustered", [False, True])
def test_equals_scoring_everything(spark, scratch_dir, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 9)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 37)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8)) if clustered else np.zeros((6, 8))
    points = centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, 8)) * (0.02 if clustered else 1)
    points[100:250] = points[100]
    rows = [(n, [float(x) for x in v], int(rng.integers(0, 3))) for n, v in enumerate(points)]
    # Rows that take no part, and a repeated one.
    odd = [(950, None, 1), (1000, [1.0] * 8, None), (1050, [float("nan")] * 8, 1), (1100, [None] + [1.0] * 7, 1), (None, [1.0] * 8, 1), rows[5]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, id int")
    found = hard_negatives.mine_hard_negatives(table, f"{scratch_dir}/negatives{clustered}", anchor_every=25)
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_scoring_everything(rows, 25)


def test_empty_table_and_single_row(spark, scratch_dir):
    table = spark.createDataFrame([(0, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(table, f"{scratch_dir}/single").count() == 0
    assert hard_negatives.mine_hard_negatives(table.where("false"), f"{scratch_dir}/none").count() == 0


def test_tree_has_one_long_edge_between_each_two_clusters():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(4, 16)) * 1000)[np.repeat(np.arange(4), 50)] + rng.integers(0, 3, (200, 16))
    order, parents, edges = hard_negatives.spanning_tree(vectors)
    assert sorted(order) == list(range(200))
    assert all(parents[1:] < np.arange(1, 200))
    assert (edges > 100).sum() == 3
