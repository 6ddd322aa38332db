"""Delivered lines: the history lines, a scored period's lines, and their manifest.

A line belongs to the file that delivered it. History lines come from files whose manifest
mode is ``training``; a scored period's lines come from ``inference`` files named for exactly
that period. A line exported twice appears as exact copies and is kept once.

Where the base folder holds a line store (see ``plans.storage.store_lines``) with all files that a job
asks for, their lines are read from it: repeated lines are gone there already, and only the folders
of the periods asked for are opened.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.config import FEATURES, LABEL, TEXT_COLUMNS
from leadspark.session import path_exists
from leadspark.sources.tables import read_table

LINE_STORE = "line_store"
#: Line ids with copies that every task can hold; with more, whole lines are shuffled to find them.
MOST_REPEATED = 1_000_000


class NoFilesError(RuntimeError):
    """Raised when a job needs delivered files and the manifest has none."""


def distinct_lines_of(spark: SparkSession, base_dir: str, files: DataFrame) -> DataFrame:
    """Each distinct line of the given files, joined to its file's row; whole lines stay where they are read.

    Only line ids are shuffled. They find the repeated lines, and of each the place of the copy to keep.
    """
    base, files = read_table(spark, base_dir, "campaign_base"), F.broadcast(files.dropDuplicates(["file_id"]))
    placed = base.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index")).join(files, "file_id")
    repeated = placed.groupBy("rec_id").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select(F.col("rec_id").alias("_id"))
    if repeated.count() > MOST_REPEATED:
        return base.join(files, "file_id").dropDuplicates(["rec_id"])
    copies = placed.select("rec_id", "_place").join(F.broadcast(repeated), F.col("rec_id").eqNullSafe(F.col("_id")), "left_semi")
    kept = copies.groupBy(F.col("rec_id").alias("_id")).agg(F.min("_place").alias("_kept"))
    own = placed.join(F.broadcast(kept), F.col("rec_id").eqNullSafe(F.col("_id")), "left")
    return own.where(F.col("_kept").isNull() | (F.col("_kept") == F.col("_place"))).drop("_place", "_id", "_kept")


def manifest(spark: SparkSession, base_dir: str, mode: str | None = None, period: str | None = None) -> DataFrame:
    """Manifest rows, optionally only one mode and one exact period."""
    files = read_table(spark, base_dir, "campaign_files")
    if mode is not None:
        files = files.filter(F.col("mode") == F.lit(mode))
    if period is not None:
        files = files.filter(F.col("partition") == F.lit(str(period)))
    return files


def lines_of_files(
    spark: SparkSession, base_dir: str, files: DataFrame, what: str, require: bool = True, each: Callable[[DataFrame], DataFrame] = lambda lines: lines
) -> DataFrame:
    """Each distinct line of the given files, with its file's name, period and mode.

    ``each`` turns lines into what the job needs of them, ``rec_id`` included. It comes before repeated lines
    are left out, which is much cheaper for a few columns than for whole lines.
    """
    if require and files.isEmpty():
        raise NoFilesError(f"no {what} file in the manifest")
    stored = _stored_lines(spark, base_dir, files)
    if stored is not None:
        return each(stored)
    named = files.select("file_id", "file_name", F.col("partition").alias("file_partition"), "mode")
    return each(read_table(spark, base_dir, "campaign_base").join(named, "file_id")).dropDuplicates(["rec_id"])


def _stored_lines(spark: SparkSession, base_dir: str, files: DataFrame) -> DataFrame | None:
    """The files' lines from the base folder's line store, or None if it lacks the store or one of the files."""
    store = os.path.join(base_dir, LINE_STORE)
    if not path_exists(spark, os.path.join(store, "staged_lines")):
        return None
    loaded = spark.read.parquet(os.path.join(store, "loaded_files"))
    if not files.join(loaded, "file_id", "left_anti").isEmpty():
        return None
    periods = [r["partition"] for r in files.select("partition").distinct().collect()]
    lines = spark.read.parquet(os.path.join(store, "staged_lines")).filter(F.col("period").cast("string").isin(periods))
    return lines.select("rec_id", "file_id", "loaded_at", *TEXT_COLUMNS, *FEATURES, LABEL, "file_name", "file_partition").join(
        files.select("file_id", "mode"), "file_id"
    )


def history_lines(spark: SparkSession, base_dir: str, require: bool = True, **how: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Distinct lines of all training files; ``each`` as in :func:`lines_of_files`."""
    return lines_of_files(spark, base_dir, manifest(spark, base_dir, mode="training"), "training", require, **how)


def period_lines(spark: SparkSession, base_dir: str, period: str, require: bool = True, **how: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Distinct lines of the inference files of exactly ``period``; ``each`` as in :func:`lines_of_files`."""
    files = manifest(spark, base_dir, mode="inference", period=period)
    return lines_of_files(spark, base_dir, files, f"inference {period}", require, **how)


def all_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct delivered line, whatever its file."""
    return read_table(spark, base_dir, "campaign_base").dropDuplicates(["rec_id"])
