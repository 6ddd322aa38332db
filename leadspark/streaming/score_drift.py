"""Streaming score drift: PSI per period and model version as score hand-offs arrive.

Each micro-batch's new (line, version) scores are stored by period, and drift against the fixed
baseline months is measured again for the periods that the batch touches; for all periods while
scores of the baseline months still arrive. So a batch reads its own periods and the baseline, not
everything seen. The latest measure of each period and version counts, and it depends only on the
set of scores, not on their arrival order.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadspark.config import DRIFT_BASELINE_PERIODS, PSI_BUCKETS
from leadspark.operators import drift as dr
from leadspark.streaming.batches import in_periods, read_batches, store_new_rows


def drift_by_period(
    scores: DataFrame,
    baseline_periods: tuple[str, str] = DRIFT_BASELINE_PERIODS,
    periods: Sequence[str | None] | None = None,
) -> DataFrame:
    """PSI of every period and version's scores, or of some periods', against the baseline months' scores."""
    lo, hi = baseline_periods
    scores = scores.select("rec_id", "version_id", "partition", F.col("predictions").cast("double").alias("predictions"))
    baseline = scores.filter(F.col("partition").between(lo, hi))
    actual = scores if periods is None else scores.filter(in_periods(periods))
    out = dr.compare_many(baseline, actual, ["partition", "version_id"], "predictions", PSI_BUCKETS)
    return out.select(
        "partition", "version_id", F.col("rows").cast("long"), F.col("psi").alias("psi_score"),
        dr.psi_flag(F.col("psi")).alias("psi_flag"),
    )


def start_drift_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the drift stream; results land in ``out_dir/drift``."""
    scores_dir = os.path.join(out_dir, "scores")
    drift_dir = os.path.join(out_dir, "drift")
    lo, hi = DRIFT_BASELINE_PERIODS

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        touched = store_new_rows(batch, batch_id, scores_dir, ["rec_id", "version_id"])
        if any(period is not None and lo <= period <= hi for period in touched):
            touched = None
        measured = drift_by_period(read_batches(batch, scores_dir), periods=touched)
        measured.write.mode("overwrite").parquet(os.path.join(drift_dir, f"batch={batch_id}"))

    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_drift(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest measure of each period and version."""
    latest = F.max(F.struct("batch", "rows", "psi_score", "psi_flag")).alias("_m")
    measures = spark.read.parquet(os.path.join(out_dir, "drift")).groupBy("partition", "version_id").agg(latest)
    return measures.select("partition", "version_id", "_m.rows", "_m.psi_score", "_m.psi_flag")
