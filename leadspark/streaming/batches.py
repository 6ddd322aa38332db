"""Tables that a stream fills micro-batch by micro-batch, keeping each row once without streaming state.

Every micro-batch writes a folder of its own, named by its id and partitioned by period. A row whose
key an earlier batch stored for the same period is left out. A batch that is retried after a failure
replaces its own folder, so nothing is lost or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.session import path_exists


def periods_of(batch: DataFrame) -> list[str | None]:
    """The distinct periods of a micro-batch: a few months at most."""
    return [row[0] for row in batch.select("partition").distinct().collect()]


def in_periods(periods: Sequence[str | None]) -> Column:
    """Whether a row belongs to one of the periods, null included; prunes the folders that are read."""
    known = F.col("partition").isin([p for p in periods if p is not None])
    return known | F.col("partition").isNull() if None in periods else known


def store_new_rows(batch: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str]) -> list[str | None]:
    """Stores the batch's rows with new keys and returns the periods that the batch touches."""
    periods = periods_of(batch)
    fresh = batch.dropDuplicates(list(keys))
    if path_exists(batch.sparkSession, table_dir):
        stored = read_batches(batch, table_dir).filter((F.col("batch") < batch_id) & in_periods(periods))
        fresh = fresh.join(stored.select(*keys), list(keys), "left_anti")
    folder = os.path.join(table_dir, f"batch={batch_id}")
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("partition").parquet(folder)
    return periods


def read_batches(like: DataFrame, table_dir: str) -> DataFrame:
    """The stored table, with the columns of ``like`` and the id of the ``batch`` that stored each row."""
    return like.sparkSession.read.schema(like.select("*", F.lit(0).cast("long").alias("batch")).schema).parquet(table_dir)
