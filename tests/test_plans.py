"""Physical plans: built-in expressions only, and filters that reach the Parquet scan."""

import pytest

from leadspark.plans import monitor, prepare, prioritize


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [prioritize.contact_order, prioritize.execution_groups, monitor.psi_by_period, monitor.auc_by_period,
     prepare.round_model_inputs, prepare.feature_quality_report, prepare.reconcile_files],
)
def test_no_python_udf_in_plan(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_version_and_period_filters_are_pushed_down(spark, sf0001):
    plan = plan_text(prepare.scan_scores(spark, sf0001))
    assert "PushedFilters: [IsNotNull(partition), IsNotNull(version_id), EqualTo(partition,202612)" in plan


def test_line_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(prioritize.attach_scores(spark, sf0001))
    scans = [line for line in plan.splitlines() if "campaign_base.parquet" in line]
    assert scans and all("nro_producto_6m" not in s for s in scans)
