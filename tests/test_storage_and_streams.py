"""Slice overwrite, resumable loading and the streaming jobs against their batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from leadspark.plans import storage
from leadspark.streaming import batches, raw_lines, score_drift


def test_rewriting_a_slice_replaces_only_that_slice(spark, tmp_path):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    first = spark.createDataFrame(
        [(1, 10, "202601", 0.1, t0), (2, 10, "202602", 0.2, t0), (3, 11, "202601", 0.3, t0)],
        "rec_id long, version_id long, partition string, predictions double, scored_at timestamp")
    path = str(tmp_path / "scores")
    storage.write_score_slices(first, path)
    again = spark.createDataFrame(
        [(1, 10, "202601", 0.9, t1), (1, 10, "202601", 0.95, t1), (4, 10, "202601", 0.4, t0)],
        "rec_id long, version_id long, partition string, predictions double, scored_at timestamp")
    storage.write_score_slices(again, path)
    got = {(r.rec_id, r.version_id): r.predictions for r in storage.read_score_slices(spark, path).collect()}
    assert got == {(1, 10): 0.95, (4, 10): 0.4, (2, 10): 0.2, (3, 11): 0.3}


def _with_files(spark, base_dir, folder, keep):
    """A copy of the delivered tables whose manifest lists only some files."""
    for table, rows in (("campaign_base", F.lit(True)), ("campaign_files", keep)):
        spark.read.parquet(os.path.join(base_dir, f"{table}.parquet")).filter(rows).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return str(folder)


def test_incremental_load_resumes_to_the_full_load_though_files_arrive_meanwhile(spark, sf0001, tmp_path):
    stopped = str(tmp_path / "stopped")
    early = _with_files(spark, sf0001, str(tmp_path / "early"), F.col("file_id") % 3 != 0)
    n_early = spark.read.parquet(os.path.join(early, "campaign_files.parquet")).count()
    n_files = spark.read.parquet(os.path.join(sf0001, "campaign_files.parquet")).count()
    first = storage.load_incremental(spark, early, stopped, batches=3, max_batches=1)
    assert 0 < first < n_early
    assert storage.load_incremental(spark, sf0001, stopped, batches=3) == n_files - first
    assert storage.load_incremental(spark, sf0001, stopped, batches=3) == 0
    full = str(tmp_path / "full")
    storage.load_incremental(spark, sf0001, full, batches=1)
    a = storage.read_staged(spark, stopped)
    b = storage.read_staged(spark, full)
    assert a.count() == b.count() == a.select("rec_id").distinct().count()
    assert same_rows(a, b)


def test_a_batch_stopped_before_its_files_are_recorded_is_repeated_in_place(spark, sf0001, tmp_path):
    stage = str(tmp_path / "stage")
    storage.load_incremental(spark, sf0001, stage, batches=2, max_batches=1)
    lines = storage.read_staged(spark, stage).count()
    # As if the run had stopped between writing the lines and recording the files.
    os.rename(os.path.join(stage, "loaded_files"), os.path.join(stage, "unrecorded"))
    storage.load_incremental(spark, sf0001, stage, batches=2, max_batches=1)
    assert storage.read_staged(spark, stage).count() == lines
    batches = {name for _, folders, _ in os.walk(os.path.join(stage, "staged_lines")) for name in folders if name.startswith("batch=")}
    assert batches == {"batch=0"}


def same_rows(a, b):
    """Both sides collected and compared as normalised multisets (the tables here are small)."""
    from oracle import normalised

    return a.columns == b.columns and normalised([tuple(r) for r in a.collect()]) == normalised(
        [tuple(r) for r in b.collect()]
    )


def _land(spark, df, folder, order, parts):
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(folder)


def test_line_stream_survives_a_restart_and_equals_batch(spark, sf0001, tmp_path):
    base = spark.read.parquet(os.path.join(sf0001, "campaign_base.parquet"))
    cut = base.agg(F.percentile_approx("rec_id", 0.5)).first()[0]
    landing = str(tmp_path / "landing")
    _land(spark, base.filter(F.col("rec_id") <= cut), os.path.join(landing, "part1"), "loaded_at", 3)
    table, ckpt = str(tmp_path / "typed"), str(tmp_path / "ckpt")
    raw_lines.start_line_stream(spark, landing + "/*", base.schema, table, ckpt, files_per_trigger=1).awaitTermination()
    _land(spark, base.filter(F.col("rec_id") > cut), os.path.join(landing, "part2"), "loaded_at", 3)
    # Lines that were stored before the restart come once more.
    _land(spark, base.filter(F.col("rec_id") <= cut).limit(40), os.path.join(landing, "part3"), "loaded_at", 1)
    again = raw_lines.start_line_stream(spark, landing + "/*", base.schema, table, ckpt, files_per_trigger=1)
    again.awaitTermination()
    assert all(not progress["stateOperators"] for progress in again.recentProgress)
    streamed = raw_lines.read_typed_lines(spark, table)
    batch = raw_lines.typed_lines(base.dropDuplicates(["rec_id"])).select(*raw_lines.TYPED_COLUMNS)
    assert streamed.count() == batch.count()
    assert same_rows(streamed, batch)


def test_a_stored_batch_skips_earlier_rows_and_a_retry_replaces_itself(spark, tmp_path):
    table = str(tmp_path / "table")

    def store(batch_id, *rows):
        batches.store_new_rows(spark.createDataFrame(rows, "id long, partition string"), batch_id, table, ["id"])

    store(0, (1, "202601"), (1, "202601"), (2, None))
    store(1, (1, "202601"), (2, None), (3, "202512"))
    store(1, (1, "202601"), (2, None), (3, "202512"))
    store(2, (3, "202512"))
    like = spark.createDataFrame([], "id long, partition string")
    got = [tuple(row) for row in batches.read_batches(like, table).select("id", "partition", "batch").collect()]
    assert sorted(got) == [(1, "202601", 0), (2, None, 0), (3, "202512", 1)]


def test_drift_stream_equals_batch_drift(spark, sf0001, tmp_path):
    scores = spark.read.parquet(os.path.join(sf0001, "period_scores.parquet"))
    landing = str(tmp_path / "landing")
    doubled = scores.unionByName(scores.limit(50))
    _land(spark, doubled, landing, "scored_at", 4)
    out = str(tmp_path / "out")
    score_drift.start_drift_stream(spark, landing, scores.schema, out, str(tmp_path / "ckpt"), files_per_trigger=1).awaitTermination()
    streamed = {(r.partition, r.version_id): (r.rows, round(r.psi_score, 9)) for r in score_drift.read_drift(spark, out).collect()}
    batch = {(r.partition, r.version_id): (r.rows, round(r.psi_score, 9)) for r in score_drift.drift_by_period(scores).collect()}
    assert streamed == batch
