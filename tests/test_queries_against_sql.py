"""Every job with a fixed result, compared with its reference SQL run by DuckDB."""

import pytest

from leadspark.plans import customers, customers_sql, monitor, monitor_sql, prepare, prepare_sql, prioritize, prioritize_sql, storage, storage_sql
from oracle import assert_same

PAIRS = {
    **{n: (prepare, prepare_sql) for n in [
        "encode_entity", "freshness_weight", "impute_business_values", "normalize_null_tokens",
        "parse_numeric_features", "round_model_inputs", "scan_history", "scan_period", "scan_scores",
        "check_training_labels", "feature_alignment_report", "auc_decay", "latest_model", "align_to_model_features",
        "reconcile_files", "validate_raw_lines", "feature_quality_report", "stratified_split",
        "prepare_training_sets", "prepare_period_sets", "align_train_test"]},
    **{n: (prioritize, prioritize_sql) for n in [
        "attach_scores", "tlv_score", "ordinal_rank_tlv", "execution_groups", "best_per_customer", "contact_order",
        "replica_layout", "prioritize_period", "group_distribution", "amount_by_group", "group_report",
        "campaign_kpis", "top_customers", "redeliver_period"]},
    **{n: (monitor, monitor_sql) for n in [
        "attach_labels", "scan_period_labels", "roc_auc", "recall_at_threshold", "score_deciles", "decile_counts",
        "recall_by_decile", "quantile_edges", "equal_width_edges", "psi_bin_shares", "psi_score", "drift_status",
        "monitor_period", "score_summary", "psi_by_period", "auc_by_period", "champion_challenger", "feature_psi",
        "retrain_decisions"]},
    **{n: (customers, customers_sql) for n in ["recover_customer_keys", "customer_history_features", "segment_performance"]},
    **{n: (storage, storage_sql) for n in ["store_period_scores", "load_raw_lines_incremental"]},
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, sf001, name):
    module, sql = PAIRS[name]
    assert_same(getattr(module, name)(spark, sf001), sf001, getattr(sql, name.upper() + "_SQL"))


def test_sketch_groups_match_exact_groups_sql(spark, sf001):
    assert_same(prioritize.approx_execution_groups(spark, sf001), sf001, prioritize_sql.EXECUTION_GROUPS_SQL)


@pytest.mark.parametrize("name", ["execution_groups", "contact_order", "replica_layout", "tlv_score", "best_per_customer"])
def test_prioritisation_on_odd_rows(spark, odd, name):
    assert_same(getattr(prioritize, name)(spark, odd), odd, getattr(prioritize_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["validate_raw_lines", "reconcile_files", "feature_quality_report", "normalize_null_tokens",
                                  "stratified_split"])
def test_preparation_on_odd_rows(spark, odd, name):
    assert_same(getattr(prepare, name)(spark, odd), odd, getattr(prepare_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["psi_score", "roc_auc", "decile_counts", "champion_challenger", "auc_by_period"])
def test_monitoring_on_odd_rows(spark, odd, name):
    assert_same(getattr(monitor, name)(spark, odd), odd, getattr(monitor_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["recover_customer_keys", "customer_history_features", "segment_performance"])
def test_customers_on_odd_rows(spark, odd, name):
    assert_same(getattr(customers, name)(spark, odd), odd, getattr(customers_sql, name.upper() + "_SQL"))


def test_null_training_labels_fail_the_checks(spark, odd):
    with pytest.raises(Exception, match="label"):
        prepare.check_training_labels(spark, odd).collect()
    with pytest.raises(Exception, match="label"):
        prepare.prepare_training_sets(spark, odd)


def test_missing_period_files_fail(spark, sf001):
    from leadspark.sources.lines import NoFilesError

    with pytest.raises(NoFilesError):
        prepare.scan_period(spark, sf001, "2026110")
    with pytest.raises(NoFilesError):
        prepare.prepare_period_sets(spark, sf001, "202610")
