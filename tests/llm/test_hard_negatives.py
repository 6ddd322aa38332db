"""Hard negatives against brute force, with ties, repeated rows, odd vectors and blocks of every shape."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadspark.llm import hard_negatives
from leadspark.llm.hard_negatives import Candidates, mine_hard_negatives


@pytest.mark.parametrize(("low", "high", "size"), [(-300, 300, 13), (-1, 0, 8), (0, 1, 3), (-(2**28), 2**28, 16), (-256, 255, 64), (0, 0, 5)])
def test_scores_are_inner_products(low, high, size):
    rng = np.random.default_rng(7)
    vectors, anchors = (rng.integers(low, high, (n, size), endpoint=True) for n in (5000, 9))
    found = np.concatenate([scores for _, scores in Candidates(vectors).scores(anchors)])
    assert (found == vectors @ anchors.T).all()


def brute_force(rows, steps, positives=5, negatives=5):
    sound = [(i, np.floor(np.array(v, np.float64) * steps).astype(int), label) for i, v, label in rows]
    found = set()
    for anchor, vector, label in sound:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, v, other in sound if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [(-s, i) for s, i, other in scored if other != label and -80 * score <= -100 * s <= -100 * score]
            found |= {(anchor, positive, k + 1, i, -score, s) for k, (s, i) in enumerate(near[:negatives])}
    return found


@pytest.mark.parametrize("block_rows", [65536, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", min(block_rows, 1024))
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(3, 6)) + 1
    # Coarse components make many ties; label 0 holds a third of all rows as copies.
    rows = [(k, (centres[k % 3] + rng.normal(size=6)).round(1).tolist(), k % 4) for k in range(400)]
    rows += [(k, rows[1][1], 0) for k in range(400, 600)]
    odd = [(700, None, 1), (710, [], 1), (720, [float("nan")] * 6, 1), (730, [None] * 6, 1), (740, [1.0] * 6, None), (None, [1.0] * 6, 1), (750, [1.0], 1)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, rank int")
    found = [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, steps=4).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == brute_force(rows, 4)


def test_repeated_ids_and_few_rows(spark):
    rows = [(10, [1.0, 0.0], 1), (10, [1.0, 0.0], 1), (10, [0.0, 1.0], 1), (3, [1.0, 1.0], 1), (4, [1.0, 0.9], 2), (4, [1.0, 0.9], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") == 10, steps=10).collect())
    assert found == [(10, 3, 1, 4, 100, 90), (10, 3, 1, 4, 100, 100), (10, 3, 2, 4, 100, 90), (10, 3, 2, 4, 100, 100)]
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0
    assert mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
