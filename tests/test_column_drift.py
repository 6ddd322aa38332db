"""Quantile edges and drift of many columns against sorting each one."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadspark.operators import drift
from leadspark.operators.column_drift import compare_columns, edges_of_columns


def sorted_edges(values, k):
    ordered, found = sorted(values), []
    for j in range(k + 1):
        whole, part = divmod(j * (len(ordered) - 1), k)
        low, high = ordered[whole], ordered[whole + (part > 0)]
        found.append(low if low == high else low + (high - low) * (part / k))
    return found


@pytest.mark.parametrize(("rows", "k"), [(1, 10), (2, 10), (7, 3), (2500, 10)])
def test_edges_equal_sorting(spark, rows, k):
    rng = np.random.default_rng(rows)
    columns = [
        rng.normal(size=rows), np.exp(rng.normal(size=rows) * 30) * rng.choice([-1, 1], rows), rng.integers(-2, 3, rows) * 1.0,
        rng.uniform(1, 1.001, rows), np.where(rng.random(rows) < 0.9, -9999999.0, rng.random(rows)), rng.choice([0.0, -0.0, math.inf, -math.inf, 5e-324], rows),
    ]
    frame = spark.createDataFrame([(x.tolist(),) for x in np.stack(columns, axis=1)], "inputs array<double>").repartition(3)
    expected = [sorted_edges(x.tolist(), k) for x in columns]
    assert np.array_equal(edges_of_columns(frame, len(columns), k), expected, equal_nan=True)
    assert edges_of_columns(frame.limit(0), 2, k) == [[], []]


def test_drift_equals_comparing_column_by_column(spark):
    rng = np.random.default_rng(3)
    rows = [
        ((None, "a", "b")[k % 3], k % 2 == 0, [float(rng.normal() + k % 3), 7.0, float(k % 3 == 1), float(rng.integers(0, 40))])
        for k in range(3000)
    ]
    frame = spark.createDataFrame(rows, "sample string, history boolean, inputs array<double>")
    names = ["normal", "constant", "flag", "count"]
    found = {(r.sample, r.column): (r.rows, r.psi) for r in compare_columns(frame, names, "sample", "history", "inputs").collect()}
    assert set(found) == {(s, c) for s in "ab" for c in names}
    for (sample, column), (n, psi) in found.items():
        value = F.get("inputs", F.lit(names.index(column))).alias("value")
        one = drift.compare(frame.where("history").select(value), frame.where(F.col("sample") == sample).select(value), "value")
        assert n == 1000 and psi == pytest.approx(one.summary.first()["psi"], abs=1e-12)
