"""The approximate queries stay within their stated error of the exact ones."""

import numpy as np

from leadspark.plans import monitor, prioritize


def test_approx_auc_is_close_and_counts_exact(spark, sf001):
    a, e = monitor.approx_auc(spark, sf001).first(), monitor.roc_auc(spark, sf001).first()
    assert abs(a.auc - e.auc) < 0.01 and (a.positives, a.negatives) == (e.positives, e.negatives)


def test_approx_psi_is_close_and_flag_agrees(spark, sf001):
    a, e = monitor.approx_psi(spark, sf001).first(), monitor.drift_status(spark, sf001).first()
    tolerance = max(0.01, 0.05 * e.psi_score)
    assert abs(a.psi - e.psi_score) <= tolerance
    near_limit = min(abs(e.psi_score - 0.10), abs(e.psi_score - 0.25)) <= tolerance
    assert near_limit or a.psi_flag == e.psi_flag


def test_approx_edges_lie_between_neighbouring_exact_quantiles(spark, sf001):
    values = np.sort(np.array([r.predictions for r in monitor.baseline_scores(spark, sf001).collect()]))
    n = len(values)

    def exact(q):
        pos = q * (n - 1)
        lo = int(np.floor(pos))
        hi = min(lo + 1, n - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)

    edges = monitor.approx_quantile_edges(spark, sf001).orderBy("edge_no").collect()
    assert [r.edge_no for r in edges] == list(range(11))
    assert all(exact(max(0.0, r.q - 0.001)) <= r.edge <= exact(min(1.0, r.q + 0.001)) for r in edges)
    assert [r.edge for r in edges] == sorted(r.edge for r in edges)


def test_sketch_groups_keep_the_laws(spark, sf001):
    rows = prioritize.approx_execution_groups(spark, sf001).collect()
    exact = {r.rec_id: r.grupo_ejec_tlv for r in prioritize.execution_groups(spark, sf001).collect()}
    same = sum(r.grupo_ejec_tlv == exact[r.rec_id] for r in rows)
    assert same >= 0.99 * len(rows)
    scored = sorted((r.puntuacion_tlv, r.grupo_ejec_tlv) for r in rows if r.puntuacion_tlv is not None)
    assert all(g1 >= g2 for (t1, g1), (t2, g2) in zip(scored, scored[1:]) if t2 > t1)
