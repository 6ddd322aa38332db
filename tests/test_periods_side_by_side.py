"""Outputs of several periods in one folder, and quantile edges at infinite values."""

import pytest
from pyspark.sql import functions as F

from leadspark.operators import drift
from leadspark.plans import prioritize


def test_a_second_period_leaves_the_first_complete(spark, sf0001, tmp_path):
    out = str(tmp_path / "runs")
    expected = {}
    for period in ("202611", "202612"):
        delivered = prioritize.prioritize_period(spark, sf0001, period, out_dir=out)
        expected[int(period)] = prioritize.scored_lines(spark, sf0001, period, None).count()
        assert delivered.count() > 0
    stored = spark.read.parquet(f"{out}/tlv_output").groupBy(F.col("scored_period").cast("int")).count()
    assert dict(map(tuple, stored.collect())) == expected


def test_lines_without_an_amount_still_need_a_score(spark, sf0001, tmp_path):
    scores = prioritize.scored_lines(spark, sf0001, "202612", None).select("rec_id", F.col("prob").alias("predictions"))
    one = scores.agg(F.min("rec_id")).first()[0]
    with pytest.raises(Exception, match="exactly one is required"):
        prioritize.prioritize_period(spark, sf0001, "202612", out_dir=str(tmp_path / "x"), scores=scores.where(F.col("rec_id") != one))


def test_edges_at_infinite_values(spark):
    values = spark.createDataFrame([(float("-inf"),), (float("-inf"),), (1.0,), (float("inf"),), (float("inf"),)], "v double")
    edges = [r[-1] for r in drift.quantile_edges(values, "v", 4).orderBy("edge_no").collect()]
    assert edges == [float("-inf"), float("-inf"), 1.0, float("inf"), float("inf")]
