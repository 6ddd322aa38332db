"""Storage jobs: score hand-offs by version and period, and the resumable staged line table."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.config import FEATURES, LABEL, TEXT_COLUMNS
from leadspark.functions import features as fx
from leadspark.operators.ranking import running_totals
from leadspark.session import fresh_output_dir, path_exists
from leadspark.sources.delivered_csv import parse_files
from leadspark.sources.lines import LINE_STORE, distinct_lines_of
from leadspark.sources.tables import read_table

DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def latest_score_per_pair(scores: DataFrame) -> DataFrame:
    """One row per (rec_id, version_id): the latest ``scored_at`` wins, ties by larger prediction.

    A max over a struct: partial aggregation keeps one candidate per pair and map task.
    """
    best = F.max(F.struct("scored_at", "predictions", "partition")).alias("_b")
    return scores.groupBy("rec_id", "version_id").agg(best).select(
        "rec_id", "version_id", F.col("_b.partition").alias("partition"),
        F.col("_b.predictions").alias("predictions"), F.col("_b.scored_at").alias("scored_at"),
    )


def write_score_slices(scores: DataFrame, path: str) -> None:
    """Writes scores partitioned by version and period; only the slices present are replaced."""
    latest_score_per_pair(scores).write.mode("overwrite").options(**DYNAMIC).partitionBy(
        "version_id", "partition"
    ).parquet(path)


def read_score_slices(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.select(
        "rec_id", F.col("version_id").cast("long"), F.col("partition").cast("string"), "predictions", "scored_at"
    )


def store_period_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the score hand-offs by version and period and returns the stored table."""
    path = os.path.join(out_dir or fresh_output_dir(spark, "scores"), "period_scores")
    write_score_slices(read_table(spark, base_dir, "period_scores"), path)
    return read_score_slices(spark, path)


# Staged lines, loaded in batches of files.

STAGED_COLUMNS = (
    "rec_id", "file_id", "file_name", "file_partition", "loaded_at", "misfiled", *TEXT_COLUMNS, "features", LABEL,
)


#: Both the planned and the loaded files: which batch holds which file.
PLAN_SCHEMA = "file_id long, batch long"


def staged_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines (joined to their manifest row) in the stored layout: raw text kept, a column for each feature."""
    misfiled = F.col("partition").isNull() | (F.col("partition") != F.col("file_partition"))
    return lines.select(
        "rec_id", "file_id", "file_name", "file_partition", "loaded_at", misfiled.alias("misfiled"),
        *TEXT_COLUMNS, *FEATURES, F.col(LABEL).cast("int").alias(LABEL),
    )


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of this module, empty when it was never written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def plan_batches(spark: SparkSession, base_dir: str, plan_path: str, batches: int) -> None:
    """Deals delivered files that no batch holds yet into new batches, in delivery order.

    The batches hold about equal numbers of declared lines. Batches planned earlier never change.
    """
    planned = _stored(spark, plan_path, PLAN_SCHEMA)
    files = read_table(spark, base_dir, "campaign_files").groupBy("file_id").agg(
        F.min("delivered_at").alias("delivered_at"), (F.coalesce(F.sum("declared_rows"), F.lit(0)) + 1).cast("long").alias("lines")
    )
    pending = files.filter(F.col("file_id").isNotNull()).join(planned.select("file_id"), "file_id", "left_anti")
    if pending.isEmpty():
        return
    first = planned.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    so_far = running_totals(pending, [F.col("delivered_at").asc(), F.col("file_id").asc()], {"upto": F.col("lines")}, {"upto": "total"})
    number = F.floor((F.col("upto") - F.col("lines")) * F.lit(batches) / F.col("total"))
    so_far.select("file_id", (number + F.lit(first)).cast("long").alias("batch")).write.mode("append").parquet(plan_path)


def load_incremental(
    spark: SparkSession, base_dir: str, stage_dir: str, batches: int = 4, max_batches: int | None = None
) -> int:
    """Loads delivered files not yet recorded, in delivery order, and returns the number of files loaded.

    New files are dealt into at most ``batches`` batches, so the lines are scanned that often at
    most, however many files there are. Which files a batch holds is stored before it is loaded. A
    batch then overwrites exactly its own slices of the staged table (partitioned by period and
    batch) and records its file ids. So a run stopped anywhere repeats that batch without gaps or
    duplicates, also when more files have arrived meanwhile. ``max_batches`` stops a run early.
    """
    plan_path, ledger_path, table_path = (os.path.join(stage_dir, x) for x in ("planned_files", "loaded_files", "staged_lines"))
    plan_batches(spark, base_dir, plan_path, batches)
    planned = _stored(spark, plan_path, PLAN_SCHEMA)
    recorded = _stored(spark, ledger_path, PLAN_SCHEMA)
    # One row per batch; files stay distributed.
    open_batches = planned.join(recorded, ["file_id", "batch"], "left_anti").groupBy("batch").count().orderBy("batch").collect()
    files = read_table(spark, base_dir, "campaign_files").select("file_id", "file_name", F.col("partition").alias("file_partition"))
    loaded = 0
    for batch, n_files in open_batches[:max_batches]:
        own = planned.filter(F.col("batch") == batch)
        lines = distinct_lines_of(spark, base_dir, files.join(own, "file_id").drop("batch"))
        staged_lines(lines).withColumns({"period": F.col("file_partition"), "batch": F.lit(batch)}).write.mode("overwrite").options(
            **DYNAMIC
        ).partitionBy("period", "batch").parquet(table_path)
        own.write.mode("append").parquet(ledger_path)
        loaded += n_files
    return loaded


def read_staged(spark: SparkSession, stage_dir: str) -> DataFrame:
    stored = spark.read.parquet(os.path.join(stage_dir, "staged_lines"))
    return stored.withColumn("features", fx.raw_feature_map()).select(*STAGED_COLUMNS)


def store_lines(spark: SparkSession, base_dir: str) -> str:
    """Brings the base folder's line store up to date with the delivered files; returns its folder.

    Jobs over the same base folder then read lines from the store, by period and without repeated
    lines (see ``leadspark.sources.lines``). Files delivered later are read from the raw lines until
    the store is brought up to date again.
    """
    store = os.path.join(base_dir, LINE_STORE)
    load_incremental(spark, base_dir, store)
    return store


def load_raw_lines_incremental(
    spark: SparkSession, base_dir: str, stage_dir: str | None = None, batches: int = 4, stop_after: int | None = 1
) -> DataFrame:
    """Loads every delivered file into the staged line table, resuming where a run stopped.

    With ``stop_after``, a first run stops after that many batches and a second run resumes
    from the recorded files; the staged table is then the same as one full load.
    """
    stage_dir = stage_dir or fresh_output_dir(spark, "staged")
    if stop_after is not None:
        load_incremental(spark, base_dir, stage_dir, batches, max_batches=stop_after)
    load_incremental(spark, base_dir, stage_dir, batches)
    return read_staged(spark, stage_dir)


def with_digest(lines: DataFrame) -> DataFrame:
    """Adds a ``digest`` that only equal lines share; null and the text "null" differ."""
    return lines.withColumn("digest", F.unhex(F.sha2(F.to_json("line"), 256)))


def copies_on_each_side(lines: DataFrame) -> DataFrame:
    """How often each file's lines come among the delivered (``delivered`` is 1) and the staged ones; no text is shuffled."""
    copies = {"delivered": F.sum("delivered"), "staged": F.sum(1 - F.col("delivered"))}
    return lines.groupBy("file_id", "digest").agg(*[n.alias(side) for side, n in copies.items()])


def verify_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether the staged lines of each delivered CSV file are exactly the lines that the file holds.

    Lines are compared whole, repeats included, whatever their order. Those left over on either side are
    written under ``out_dir`` (a fresh folder by default), by side, with the number of their copies.
    """
    columns = (*TEXT_COLUMNS, *FEATURES, LABEL)
    files = read_table(spark, base_dir, "delivered_csv")

    def lines(own: DataFrame) -> DataFrame:
        """The lines of some of the files on both sides, each with a digest of all its values."""
        delivered = parse_files(own.select(F.col("file_id").cast("string").alias("file_name"), "content"), columns).select(
            F.col("file_name").cast("long").alias("file_id"), *columns[:-1], F.col(LABEL).try_cast("double").cast("int").alias(LABEL)
        )
        # Only the files kept in the landing area are compared: their ids are few next to the lines.
        staged = read_table(spark, base_dir, "campaign_base").join(F.broadcast(own.select("file_id")), "file_id", "left_semi")
        values = F.array(*[F.nullif(F.col(c).cast("string"), F.lit("")) for c in columns])
        both = delivered.select("file_id", values.alias("line"), F.lit(1).alias("delivered")).unionAll(staged.select("file_id", values.alias("line"), F.lit(0).alias("delivered")))
        return with_digest(both)

    # Lines are matched by their digests. The texts of those left over are then read again, from the files that have any.
    key = ["file_id", "digest"]
    counted = copies_on_each_side(lines(files)).persist(StorageLevel.MEMORY_AND_DISK)
    differing = counted.where("delivered != staged").select(*key)
    texts = lines(files.join(F.broadcast(differing.select("file_id").distinct()), "file_id", "left_semi")).select(*key, "line")
    texts = texts.join(differing, key, "left_semi").dropDuplicates(key)
    path = os.path.join(out_dir or fresh_output_dir(spark, "verify_load"), "compared_lines")
    matched = F.least("delivered", "staged")
    over = F.col("delivered") - F.col("staged")
    side = F.when(over > 0, "only_delivered").when(over < 0, "only_staged").otherwise("matched")
    # Matched lines are kept as numbers, lines left over with their text.
    counted.join(texts, key, "left").select(
        "file_id", "delivered", "staged", matched.alias("matched"), F.abs(over).alias("copies_over"), "line", side.alias("side")
    ).write.partitionBy("side").parquet(path)
    counted.unpersist()
    sums = spark.read.parquet(path).groupBy("file_id").agg(*[F.sum(c).alias(c) for c in ("delivered", "staged", "matched")])
    n = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("delivered", "staged", "matched")}
    return files.select("file_id", "file_name").join(sums, "file_id", "left").select(
        "file_id", "file_name", n["delivered"].alias("csv_lines"), n["staged"].alias("staged_lines"), n["matched"].alias("matched"),
        (n["delivered"] - n["matched"]).alias("only_delivered"), (n["staged"] - n["matched"]).alias("only_staged"),
        ((n["delivered"] == n["matched"]) & (n["staged"] == n["matched"])).alias("load_ok"),
    )


__all__ = ["FEATURES", "load_incremental", "load_raw_lines_incremental", "read_staged", "store_lines", "store_period_scores", "verify_load"]
