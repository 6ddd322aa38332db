"""Rows at given places of a sorted table, and groups without any TLV."""

import random

from pyspark.sql import functions as F

from leadspark.operators import priority as pr
from leadspark.operators.selection import row_at


def test_rows_at_places(spark):
    rng = random.Random(6)
    rows = [(rng.choice([0.0, 0.0, 1.5, float("nan"), float("inf"), rng.random() * 100]), k) for k in rng.sample(range(10**12), 900)]
    ordered = sorted(rows, key=lambda r: (r[0] != r[0], r[0] if r[0] == r[0] else 0, r[1]))
    frame = spark.createDataFrame(rows, "value double, key long").repartition(5)
    places = [1, 2, 30, 250, 251, 700, 899, 900]
    n, found = row_at(frame, F.col("value"), F.col("key"), lambda n: places)
    assert n == 900 and sorted(found) == places
    for p, (value, key) in found.items():
        expected = ordered[p - 1]
        assert str(value) == str(expected[0])
        assert key == expected[1] if key is not None else str(ordered[p - 2][0]) != str(value) or p == 1


def test_groups_without_any_tlv(spark):
    lines = spark.createDataFrame([(1, None), (2, None)], "rec_id long, puntuacion_tlv double")
    for grouped in (pr.with_groups(lines), pr.sketch_groups(lines), pr.with_groups(lines.limit(0))):
        assert {r.grupo_ejec_tlv for r in grouped.collect()} <= {None}
    one = pr.with_groups(lines.fillna(3.0).limit(1)).first()
    assert one.grupo_ejec_tlv == 10


def test_grouping_sorts_and_sends_nothing(spark):
    lines = spark.range(1000).selectExpr("id rec_id", "cast(id % 7 as double) puntuacion_tlv")
    plan = pr.with_groups(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
