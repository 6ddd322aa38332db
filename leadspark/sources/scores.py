"""Score hand-offs: the scores earlier scoring runs stored per line and model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.sources.tables import read_table


class NoScoresError(RuntimeError):
    """Raised when no model version scored the requested period."""


def default_version(spark: SparkSession, base_dir: str, period: str) -> int:
    """The lowest version id that scored ``period`` (the champion of that period)."""
    row = (
        read_table(spark, base_dir, "period_scores")
        .filter(F.col("partition") == F.lit(str(period)))
        .agg(F.min("version_id").alias("v"))
        .first()
    )
    if row is None or row["v"] is None:
        raise NoScoresError(f"no model version scored period {period}")
    return int(row["v"])


def resolve_version(spark: SparkSession, base_dir: str, period: str, version: int | None) -> int:
    return default_version(spark, base_dir, period) if version is None else int(version)


def version_scores(spark: SparkSession, base_dir: str, version: int) -> DataFrame:
    """All score rows of one model version; the version filter reaches the Parquet scan."""
    return (
        read_table(spark, base_dir, "period_scores")
        .filter(F.col("version_id") == F.lit(int(version)))
        .select("rec_id", "version_id", "partition", F.col("predictions").cast("double").alias("predictions"))
    )
