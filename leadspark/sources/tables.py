"""Reading the workload's Parquet tables from a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("campaign_base", "campaign_files", "period_scores", "model_registry", "run_requests")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table as a lazy DataFrame; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


#: Rows that one row group of a file may hold; one task reads it.
ROW_GROUP_ROWS = 1_000_000


def spread_small(table: DataFrame, key: str) -> DataFrame:
    """A table that has too few row groups to keep all cores busy, dealt by ``key``; a larger one as it is.

    Counting a stored table reads no data. Only worth it before costly work on each row.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(key) if table.count() < ROW_GROUP_ROWS * cores else table
