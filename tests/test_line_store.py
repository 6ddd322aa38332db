"""Jobs that read lines from the line store: same results, fewer folders, and new files are never missed."""

import os
import re

import pytest
from pyspark.sql import functions as F

from leadspark.plans import prepare, prioritize, storage
from leadspark.sources import lines
from oracle import normalised, spark_rows


@pytest.fixture(scope="module")
def base(sf0001, tmp_path_factory):
    """The small tables in a folder that can hold a store."""
    folder = tmp_path_factory.mktemp("base")
    for name in os.listdir(sf0001):
        os.symlink(os.path.join(sf0001, name), folder / name)
    return str(folder)


def test_jobs_read_the_stored_periods_only(spark, sf0001, base):
    storage.store_lines(spark, base)
    period = prepare.scan_period(spark, base)
    plan = period._jdf.queryExecution().executedPlan().toString()
    assert "line_store" in "".join(period.inputFiles()) and "campaign_base" not in "".join(period.inputFiles())
    assert re.search(r"PartitionFilters: \[[^\]]*period", plan) and "Aggregate" not in plan
    for job in (prepare.scan_period, prepare.scan_history, prepare.stratified_split, prioritize.execution_groups):
        assert normalised(spark_rows(job(spark, base))[1]) == normalised(spark_rows(job(spark, sf0001))[1])


def test_files_that_are_not_stored_come_from_the_raw_lines(spark, sf0001, base):
    storage.store_lines(spark, base)
    os.remove(os.path.join(base, "campaign_files.parquet"))
    files = spark.read.parquet(os.path.join(sf0001, "campaign_files.parquet"))
    # Made up: one more file, delivered after the store was filled.
    later = files.limit(1).withColumns({"file_id": F.lit(-5).cast("long"), "mode": F.lit("inference"), "partition": F.lit("202612")})
    files.unionByName(later).write.parquet(os.path.join(base, "campaign_files.parquet"))
    assert "campaign_base" in "".join(prepare.scan_period(spark, base).inputFiles())
    assert "line_store" in "".join(prepare.scan_period(spark, base, "202611").inputFiles())


@pytest.mark.parametrize("most_repeated", [0, 100])
def test_repeated_lines_are_left_out_without_shuffling_whole_lines(spark, sf0001, tmp_path, monkeypatch, most_repeated):
    monkeypatch.setattr(lines, "MOST_REPEATED", most_repeated)
    some = spark.read.parquet(os.path.join(sf0001, "campaign_base.parquet")).dropDuplicates(["rec_id"]).orderBy("rec_id").limit(60)
    # Made up: ten lines come three times, in one file and in another.
    again = some.orderBy("rec_id").limit(10)
    some.unionByName(again).coalesce(1).write.parquet(str(tmp_path / "campaign_base.parquet"))
    again.coalesce(1).write.mode("append").parquet(str(tmp_path / "campaign_base.parquet"))
    found = lines.distinct_lines_of(spark, str(tmp_path), some.select("file_id").distinct())
    assert normalised(spark_rows(found.select(*some.columns))[1]) == normalised(spark_rows(some)[1])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ("first(loaded_at" in plan) == (most_repeated == 0)
