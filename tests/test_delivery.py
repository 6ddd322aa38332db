"""Deliveries replace each other in one step, and numbers are claimed once."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from leadspark.config import DELIVERY_COLUMNS
from leadspark.session import claim_number, numbers_in


@pytest.fixture
def rows(spark):
    """Made-up delivery rows: ``rows(score)`` gives three customers of this score."""
    columns = [F.lit("1").alias(c) for c in DELIVERY_COLUMNS if c not in ("orden", "score")]
    return lambda score: spark.range(1, 4).select(F.col("id").alias("orden"), F.lit(score).alias("score"), *columns)


def test_numbers_are_claimed_once(spark, tmp_path):
    folder = str(tmp_path / "claims")
    with ThreadPoolExecutor(8) as pool:
        found = list(pool.map(lambda _: claim_number(spark, folder, above=15), range(24)))
    assert sorted(found) == list(range(16, 40)) == numbers_in(spark, folder)
    assert claim_number(spark, folder, 20) is None and claim_number(spark, folder, 99) == 99
