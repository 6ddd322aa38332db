"""Audits, list changes, outcomes and drift trends: laws on the tables and expected values on built rows."""

import pytest
from pyspark.sql import functions as F

from leadspark.config import FEATURES
from leadspark.operators import drift
from leadspark.plans import monitor, outcomes, prepare, prioritize


def test_audit_accounts_for_every_line(spark, sf0001):
    rows = outcomes.delivery_audit(spark, sf0001).collect()
    listed = prioritize.contact_order(spark, sf0001).collect()
    delivered = {(r.rec_id, r.customer_orden) for r in rows if r.outcome == "delivered"}
    assert delivered == {(r.rec_id, r.orden) for r in listed}
    lines = {r.rec_id: r for r in prioritize.tlv_score(spark, sf0001).collect()}
    assert sorted(lines) == sorted(r.rec_id for r in rows)
    for r in rows:
        if r.outcome != "delivered":
            missing = lines[r.rec_id].puntuacion_tlv is None
            assert r.outcome == ("no_tlv" if missing else "missing_key" if r.key_value is None else "outranked")


def test_swapping_periods_swaps_new_with_dropped(spark, sf0001):
    there = outcomes.contact_list_changes(spark, sf0001).collect()
    back = outcomes.contact_list_changes(spark, sf0001, "202611", "202612").collect()
    other = {"new": "dropped", "dropped": "new", "kept": "kept"}
    assert {(r.coddoc, r.status, r.group_before, r.orden_after) for r in there} == {
        (r.coddoc, other[r.status], r.group_after, r.orden_before) for r in back
    }
    after = sum(r.status != "dropped" for r in there)
    assert after == prioritize.contact_list(spark, sf0001).count() and len(there) == len(back)


def test_captured_share_grows_to_one(spark, sf0001):
    periods = {}
    for r in outcomes.campaign_outcomes(spark, sf0001).orderBy("period", "grupo_ejec_tlv").collect():
        periods.setdefault(r.period, []).append(r)
    assert periods
    for rows in periods.values():
        captured = [r.captured for r in rows]
        assert captured == sorted(captured) and captured[-1] == (1.0 if sum(r.positives for r in rows) else 0.0)


def test_storing_other_periods_leaves_a_period_alone(spark, sf0001, tmp_path):
    latest = outcomes.latest_priority_output(spark, sf0001, out_dir=str(tmp_path / "all"))
    assert {r.period for r in latest.select("period").distinct().collect()} == {"202612"}
    groups = {(r.rec_id, r.grupo_ejec_tlv) for r in latest.collect()}
    assert groups == {(r.rec_id, r.grupo_ejec_tlv) for r in prioritize.execution_groups(spark, sf0001).collect()}
    with pytest.raises(LookupError):
        outcomes.open_priority_output(spark, str(tmp_path / "nothing"))


def test_feature_trend_agrees_with_one_period(spark, sf0001):
    trend = monitor.feature_psi_by_period(spark, sf0001).filter("partition = '202612'").collect()
    one = {r.feature: r.psi for r in monitor.feature_psi(spark, sf0001).collect()}
    assert len(trend) == len(one) == 58
    assert all(r.psi == pytest.approx(one[r.feature], abs=1e-12) for r in trend)


def test_signal_counts_and_bounds(spark, sf0001):
    rows = outcomes.feature_signal(spark, sf0001).collect()
    assert len(rows) == 58 and all(r.auc is None or 0.0 <= r.auc <= 1.0 for r in rows)
    assert all(r.positives <= r.usable for r in rows)


def test_groups_with_collapsed_baselines_get_their_own_edges(spark):
    baseline = spark.createDataFrame([("a", 1.0)] * 4 + [("b", float(v)) for v in range(40)], "g string, value double")
    actual = spark.createDataFrame([("a", 1.0), ("a", 11.0), ("b", 3.0), ("b", 30.0)], "g string, value double")
    got = {r.g: r.psi for r in drift.compare_grouped(baseline, actual, ["g"]).collect()}
    for g in "ab":
        alone = drift.compare(baseline.filter(F.col("g") == g), actual.filter(F.col("g") == g), "value").summary.first().psi
        assert got[g] == pytest.approx(alone, abs=1e-12)


def test_many_groups_against_one_collapsed_baseline(spark):
    baseline = spark.createDataFrame([(1.0,)] * 5, "v double")
    actual = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 1.0), ("b", 101.0), ("b", 50.0)], "g string, v double")
    for r in drift.compare_many(baseline, actual, ["g"], "v").collect():
        alone = drift.compare(baseline, actual.filter(F.col("g") == r.g), "v").summary.first().psi
        assert r.psi == pytest.approx(alone, abs=1e-12) and r.rows == (2 if r.g == "a" else 3)


def test_newest_version_metadata(spark, sf0001):
    info = prepare.model_info(spark, sf0001).first()
    assert info.version_id == prepare.latest_model(spark, sf0001).first().version_id
    assert info.decay_percent == pytest.approx(100 * (info.auc_train - info.auc_test) / info.auc_train)


def test_signal_reads_the_lines_once(spark, tmp_path):
    """Four made-up lines: one feature tells the responders, the others are missing everywhere."""
    first, others = FEATURES[0], [F.lit(None).cast("string").alias(f) for f in FEATURES[1:]]
    made = spark.createDataFrame([(1, "1", 0), (2, "2", 1), (3, "3.5", 1), (4, "n/a", 1)], f"rec_id long, {first} string, target int")
    made.select("*", F.lit(1).cast("long").alias("file_id"), *others).write.parquet(str(tmp_path / "campaign_base.parquet"))
    spark.createDataFrame([(1, "f", "202601", "training")], "file_id long, file_name string, partition string, mode string").write.parquet(str(tmp_path / "campaign_files.parquet"))
    signal = outcomes.feature_signal(spark, str(tmp_path))
    assert not signal.inputFiles()
    rows = {r.feature: r[1:] for r in signal.collect()}
    assert rows.pop(first) == (3, 2, 1.0, 1.0)
    assert len(rows) == 57 and set(rows.values()) == {(0, 0, None, 0.75)}
