"""Calibrated scores against pooling neighbours one by one."""

import numpy as np
import pytest

from leadspark.plans import monitor
from leadspark.plans.calibration import NoLabelsError, calibrate_scores


def test_calibration_equals_pooling_neighbours(spark, sf001):
    version = monitor.resolve_version(spark, sf001, "202612", None)
    learned = sorted((r.predictions, r.target) for r in monitor.labelled_lines(spark, sf001, "202611", version).collect())
    pools = []  # mean response, lines, scores
    for score in sorted({s for s, _ in learned}):
        own = [t for s, t in learned if s == score]
        pools.append([sum(own) / len(own), len(own), [score]])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, n, scores = pools.pop()
            before = pools[-1]
            pools[-1] = [(before[0] * before[1] + mean * n) / (before[1] + n), before[1] + n, before[2] + scores]
    scores, means = zip(*[(s, p[0]) for p in pools for s in p[2]])
    found = calibrate_scores(spark, sf001).collect()
    assert len(found) > 100 and len({r.rec_id for r in found}) == len(found)
    assert np.allclose([r.prob_calibrated for r in found], np.interp([r.prob for r in found], scores, means), atol=1e-12)


def test_a_period_without_labels_teaches_nothing(spark, sf001):
    with pytest.raises(NoLabelsError):
        calibrate_scores(spark, sf001, learning_period="202612")
