"""Model version registry: picking the newest version and recording new ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.config import VERSION_FOLDER_FORMAT, VERSION_FOLDER_PATTERN


class NoModelVersionError(LookupError):
    """Raised when no registered version has a valid training-time folder name."""


def folder_time(folder: str = "folder_name"):
    """The training time a version folder name states; null for suffixed or invalid names."""
    c = F.col(folder)
    return F.when(c.rlike(VERSION_FOLDER_PATTERN), F.try_to_timestamp(c, F.lit(VERSION_FOLDER_FORMAT)))


def latest_version(registry: DataFrame) -> DataFrame:
    """The newest version by folder-name time (ties to the larger id), whatever its quality.

    Returns one row ``version_id, folder_name, trained_at``; fails when no name qualifies.
    """
    candidates = registry.select("version_id", "folder_name", folder_time().alias("trained_at")).filter(
        F.col("trained_at").isNotNull()
    )
    top = candidates.orderBy(F.col("trained_at").desc(), F.col("version_id").desc()).limit(1)
    row = top.first()
    if row is None:
        raise NoModelVersionError("no registered model version has a valid training-time folder name")
    return top.sparkSession.createDataFrame([row], candidates.schema)
