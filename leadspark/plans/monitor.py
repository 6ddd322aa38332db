"""Monitoring jobs: score drift against history and accuracy against labels.

The baseline of score drift is the handed-over scores of the history lines (lines of
training files); the actual sample is one model version's scores of a period's lines. The
labelled metrics use the period's lines that carry a target and a score of the version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.config import (
    DEFAULT_LABELLED_PERIOD,
    DEFAULT_SCORED_PERIOD,
    DRIFT_BASELINE_PERIODS,
    FEATURES,
    PSI_ALERT,
    PSI_BUCKETS,
)
from leadspark.functions.features import parsed_feature
from leadspark.operators import classification as cl
from leadspark.operators import drift as dr
from leadspark.operators.column_drift import compare_columns
from leadspark.operators.priority import delivery_file_name
from leadspark.session import ensure_checkpoint_dir, fresh_output_dir
from leadspark.sources.lines import NoFilesError, all_lines, history_lines, manifest, period_lines
from leadspark.sources.scores import resolve_version, version_scores
from leadspark.sources.tables import read_table, spread_small


def baseline_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every score row of a history line: ``rec_id, version_id, predictions``."""
    ids = history_lines(spark, base_dir).select("rec_id")
    return (
        read_table(spark, base_dir, "period_scores")
        .join(ids, "rec_id", "left_semi")
        .select("rec_id", "version_id", F.col("predictions").cast("double").alias("predictions"))
    )


def actual_scores(spark: SparkSession, base_dir: str, period: str, version: int | None) -> DataFrame:
    """The version's score rows of the period's lines: ``rec_id, version_id, predictions``."""
    v = resolve_version(spark, base_dir, period, version)
    ids = period_lines(spark, base_dir, period).select("rec_id")
    return version_scores(spark, base_dir, v).join(ids, "rec_id", "left_semi").select("rec_id", "version_id", "predictions")


def attach_labels(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """The version's score of each of the period's lines with the line's label, when it has one."""
    v = resolve_version(spark, base_dir, period, version)
    lines = period_lines(spark, base_dir, period).select("rec_id", F.col("target").cast("int").alias("target"))
    scores = version_scores(spark, base_dir, v).select("rec_id", "predictions")
    return scores.join(lines, "rec_id").select("rec_id", "predictions", "target")


def labelled_lines(spark: SparkSession, base_dir: str, period: str, version: int | None) -> DataFrame:
    return attach_labels(spark, base_dir, period, version).filter(F.col("target").isNotNull())


def scan_period_labels(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD) -> DataFrame:
    """Labels of the period's lines; no rows when the period has none."""
    return (
        period_lines(spark, base_dir, period)
        .filter(F.col("target").isNotNull())
        .select("rec_id", F.col("target").cast("int").alias("target"))
    )


def roc_auc(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """Exact ROC AUC of the version's scores against the period's labels."""
    return cl.roc_auc_one(labelled_lines(spark, base_dir, period, version))


def approx_auc(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """ROC AUC from a fine score histogram, for periods too large for an exact prefix sum."""
    return cl.approx_roc_auc(labelled_lines(spark, base_dir, period, version))


def recall_at_threshold(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None, threshold: float = 0.5
) -> DataFrame:
    """Share of the period's positives scoring at least ``threshold``."""
    return cl.recall_at(labelled_lines(spark, base_dir, period, version), threshold).select("recall_at_50", "positives")


def score_deciles(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """Score decile of each labelled line, decile 1 holding the highest scores."""
    return cl.with_deciles(labelled_lines(spark, base_dir, period, version)).select("rec_id", "predictions", "target", "decil")


def decile_counts(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """Lines and positives per score decile, empty deciles kept."""
    return cl.decile_counts(cl.with_deciles(labelled_lines(spark, base_dir, period, version)))


def recall_by_decile(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """Cumulative recall by score decile."""
    return cl.recall_by_decile(decile_counts(spark, base_dir, period, version))


def quantile_edges(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """Distinct exact quantile edges of the baseline scores, numbered 1..m ascending."""
    edges = dr.quantile_edges(baseline_scores(spark, base_dir), "predictions", PSI_BUCKETS)
    values = sorted({r["edge"] for r in edges.collect()})
    return spark.createDataFrame([(i + 1, e) for i, e in enumerate(values)], "edge_no int, edge double")


def approx_quantile_edges(
    spark: SparkSession, base_dir: str, accuracy: int = 100_000
) -> DataFrame:
    """Baseline score quantiles at j/10 from a mergeable sketch (relative rank error 1/accuracy)."""
    qs = [j / PSI_BUCKETS for j in range(PSI_BUCKETS + 1)]
    row = baseline_scores(spark, base_dir).agg(
        F.percentile_approx("predictions", qs, accuracy).alias("e")
    ).first()
    values = row["e"] or []
    return spark.createDataFrame(
        [(j, qs[j], float(v)) for j, v in enumerate(values)], "edge_no int, q double, edge double"
    )


def equal_width_edges(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """k+1 equal-width edges over the range of baseline and actual scores together."""
    both = baseline_scores(spark, base_dir).select("predictions").unionByName(
        actual_scores(spark, base_dir, period, version).select("predictions")
    )
    rng = both.agg(F.min("predictions").alias("lo"), F.max("predictions").alias("hi"))
    return rng.select(
        F.posexplode(dr.equal_width(F.col("lo"), F.col("hi"), PSI_BUCKETS)).alias("edge_no", "edge")
    ).select(F.col("edge_no").cast("int"), F.col("edge").cast("double"))


def _comparison(spark: SparkSession, base_dir: str, period: str, version: int | None) -> dr.Comparison:
    return dr.compare(
        baseline_scores(spark, base_dir),
        actual_scores(spark, base_dir, period, version),
        "predictions",
        PSI_BUCKETS,
    )


def psi_bin_shares(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """Per drift bin: edges, baseline and actual counts and floored shares."""
    return _comparison(spark, base_dir, period, version).bins


def psi_score(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """PSI of the period's scores against the history scores, with in-range and out-of-range counts."""
    return _comparison(spark, base_dir, period, version).summary


def approx_psi(spark: SparkSession, base_dir: str, period: str = DEFAULT_LABELLED_PERIOD, version: int | None = None) -> DataFrame:
    """PSI with bins from approximate baseline quantiles; one row: psi, psi_flag."""
    edges = [r["edge"] for r in approx_quantile_edges(spark, base_dir).orderBy("edge_no").collect()]
    comp = dr.compare(
        baseline_scores(spark, base_dir), actual_scores(spark, base_dir, period, version), "predictions", quantiles=edges
    )
    return comp.summary.select("psi", dr.psi_flag(F.col("psi")).alias("psi_flag"))


def drift_status(
    spark: SparkSession,
    base_dir: str,
    period: str = DEFAULT_LABELLED_PERIOD,
    version: int | None = None,
    threshold: float = PSI_ALERT,
) -> DataFrame:
    """Drift flag from fixed limits and the retraining decision from ``threshold``."""
    return psi_score(spark, base_dir, period, version).select(
        F.col("psi").alias("psi_score"),
        dr.psi_flag(F.col("psi")).alias("psi_flag"),
        (F.col("psi") >= F.lit(threshold)).alias("requires_retraining"),
    )


METRICS_SCHEMA = (
    "psi_score double, psi_flag string, requires_retraining boolean, actual_out_of_range bigint, "
    "labelled bigint, auc double, recall_at_50 double"
)


def flag_of(psi: float | None) -> str | None:
    if psi is None:
        return None
    return "OK" if psi < 0.10 else "WARN" if psi < PSI_ALERT else "ALERT"


def monitoring_metrics(
    comparison: dr.Comparison, labelled: DataFrame, threshold: float = PSI_ALERT
) -> DataFrame:
    """One metrics row from a drift comparison and the labelled lines.

    Each part is a one-row aggregate, so the row is assembled from collected scalars.
    """
    spark = labelled.sparkSession
    drift = comparison.summary.first()
    auc = cl.roc_auc_one(labelled).first()
    recall = cl.recall_at(labelled, 0.5).first()
    n = int(recall["labelled"]) if recall is not None else 0
    psi = drift["psi"]
    row = (
        psi,
        flag_of(psi),
        None if psi is None else bool(psi >= threshold),
        int(drift["actual_out_of_range"]),
        n,
        auc["auc"] if n else None,
        recall["recall_at_50"] if n else None,
    )
    return spark.createDataFrame([row], METRICS_SCHEMA)


def write_monitoring(spark: SparkSession, metrics: DataFrame, labelled: DataFrame, out_dir: str, period: str) -> dict:
    """Stores the period's metrics as one JSON record (null fields kept) and, with labels, its decile table.

    Both tables are kept by period: monitoring a period again replaces its own part only.
    """
    row = metrics.first().asDict()

    def by_period(table: DataFrame):
        tagged = table.withColumn("period", F.lit(str(period))).coalesce(1)
        return tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period")

    by_period(metrics).option("ignoreNullFields", False).json(os.path.join(out_dir, "monitoring_metrics"))
    if row["labelled"]:
        table = cl.recall_by_decile(cl.decile_counts(cl.with_deciles(labelled)))
        by_period(table).option("header", True).csv(os.path.join(out_dir, "recall_by_decile"))
    return row


def read_monitoring(spark: SparkSession, out_dir: str, period: str) -> DataFrame:
    """The period's stored metrics record."""
    stored = spark.read.schema(f"{METRICS_SCHEMA}, period string").json(os.path.join(out_dir, "monitoring_metrics"))
    return stored.filter(F.col("period") == str(period)).drop("period")


def monitor_period(
    spark: SparkSession,
    base_dir: str,
    period: str = DEFAULT_LABELLED_PERIOD,
    version: int | None = None,
    threshold: float = PSI_ALERT,
    out_dir: str | None = None,
) -> DataFrame:
    """Drift of the period's scores against history and, with labels, AUC, recall and decile recall.

    Writes the metrics record and the decile table under ``out_dir`` (a fresh folder under the
    session's output root by default) and returns the metrics row.
    """
    comparison = _comparison(spark, base_dir, period, version)
    labelled = labelled_lines(spark, base_dir, period, version)
    metrics = monitoring_metrics(comparison, labelled, threshold)
    out_dir = out_dir or fresh_output_dir(spark, "monitoring")
    write_monitoring(spark, metrics, labelled, out_dir, period)
    return read_monitoring(spark, out_dir, period)


def score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of handed-over scores per version and period."""
    return (
        read_table(spark, base_dir, "period_scores")
        .groupBy("version_id", "partition")
        .agg(
            F.count(F.lit(1)).alias("rows_scored"),
            F.avg("predictions").alias("score_mean"),
            F.min("predictions").cast("double").alias("score_min"),
            F.max("predictions").cast("double").alias("score_max"),
        )
    )


def psi_by_period(
    spark: SparkSession, base_dir: str, baseline_periods: tuple[str, str] = DRIFT_BASELINE_PERIODS
) -> DataFrame:
    """Drift trend: PSI of every period and version against fixed baseline months."""
    scores = read_table(spark, base_dir, "period_scores").select(
        "rec_id", "version_id", "partition", F.col("predictions").cast("double").alias("predictions")
    )
    lo, hi = baseline_periods
    baseline = scores.filter(F.col("partition").between(lo, hi))
    out = dr.compare_many(baseline, scores, ["partition", "version_id"], "predictions", PSI_BUCKETS)
    return out.select("partition", "version_id", F.col("rows").cast("long"), F.col("psi").alias("psi_score"),
                      dr.psi_flag(F.col("psi")).alias("psi_flag"))


def line_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label of each distinct delivered line that has one."""
    return all_lines(spark, base_dir).filter(F.col("target").isNotNull()).select(
        "rec_id", F.col("target").cast("int").alias("target")
    )


def auc_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backtest: AUC and recall at 0.5 of handed-over scores for every labelled period and version."""
    scores = read_table(spark, base_dir, "period_scores").select(
        "rec_id", "version_id", "partition", F.col("predictions").cast("double").alias("predictions")
    )
    labelled = scores.join(line_labels(spark, base_dir), "rec_id")
    keys = ["partition", "version_id"]
    auc = cl.roc_auc(labelled, by=keys)
    recall = cl.recall_at(labelled, 0.5, by=keys)
    return auc.join(recall.select(*keys, "recall_at_50", "labelled"), keys).select(
        *keys, F.col("labelled").cast("long"), "positives", "auc", "recall_at_50"
    )


def champion_challenger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Champion (lowest version) against challenger (highest) on periods both scored."""
    scores = read_table(spark, base_dir, "period_scores").select(
        "rec_id", "version_id", "partition", F.col("predictions").cast("double").alias("predictions")
    )
    pairs = (
        scores.groupBy("partition")
        .agg(F.min("version_id").alias("champion_version"), F.max("version_id").alias("challenger_version"),
             F.countDistinct("version_id").alias("_versions"))
        .filter(F.col("_versions") >= 2)
        .drop("_versions")
    )
    champ = scores.join(
        pairs.select("partition", F.col("champion_version").alias("version_id")), ["partition", "version_id"]
    ).select("partition", "rec_id", F.col("predictions").alias("champion"))
    chall = scores.join(
        pairs.select("partition", F.col("challenger_version").alias("version_id")), ["partition", "version_id"]
    ).select("partition", "rec_id", F.col("predictions").alias("challenger"))
    ensure_checkpoint_dir(spark)
    common = champ.join(chall, ["partition", "rec_id"]).join(line_labels(spark, base_dir), "rec_id", "left").checkpoint(eager=True)
    counts = common.groupBy("partition").agg(F.count(F.lit(1)).alias("common_lines"))
    labelled = common.filter(F.col("target").isNotNull())
    auc_a = cl.roc_auc(labelled.withColumnRenamed("champion", "s"), "s", by=["partition"]).select(
        "partition", F.col("auc").alias("champion_auc"))
    auc_b = cl.roc_auc(labelled.withColumnRenamed("challenger", "s"), "s", by=["partition"]).select(
        "partition", F.col("auc").alias("challenger_auc"))
    psi = dr.compare_grouped(
        common.select("partition", "rec_id", F.col("champion").alias("value")),
        common.select("partition", "rec_id", F.col("challenger").alias("value")),
        ["partition"], "value", PSI_BUCKETS,
    ).select("partition", F.col("psi").alias("psi_challenger_vs_champion"))
    return (
        pairs.join(counts, "partition", "left")
        .join(auc_a, "partition", "left")
        .join(auc_b, "partition", "left")
        .join(psi, "partition", "left")
        .select("partition", "champion_version", "challenger_version", F.coalesce("common_lines", F.lit(0)).cast("long").alias("common_lines"),
                "champion_auc", "challenger_auc", "psi_challenger_vs_champion")
    )


def _parsed_lines(spark: SparkSession, base_dir: str, files: DataFrame) -> DataFrame:
    """Distinct lines of the given files as ``period`` (the file's), ``history`` and the parsed ``features``.

    Values are parsed before repeated lines are dropped, so no raw text is shuffled, unless the table is
    so small that a few tasks read all of it.
    """
    named = files.select("file_id", F.col("partition").alias("period"), (F.col("mode") == "training").alias("history"))
    if named.isEmpty():
        raise NoFilesError("no training or period file in the manifest")
    lines = spread_small(read_table(spark, base_dir, "campaign_base"), "rec_id").drop("period", "history").join(named, "file_id")
    return lines.select("rec_id", "period", "history", F.array(*map(parsed_feature, FEATURES)).alias("features")).distinct()


def feature_psi(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD) -> DataFrame:
    """PSI of every parsed input feature of the period against the history lines."""
    training = F.col("mode") == "training"
    asked = (F.col("mode") == "inference") & (F.col("partition") == F.lit(str(period)))
    lines = _parsed_lines(spark, base_dir, manifest(spark, base_dir).filter(training | asked))
    out = compare_columns(lines.withColumn("period", F.when(~F.col("history"), F.col("period"))), FEATURES, "period", "history", "features", PSI_BUCKETS)
    return out.select(F.col("column").alias("feature"), "psi", dr.psi_flag(F.col("psi")).alias("psi_flag"))


def feature_psi_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature drift trend: PSI of every input feature in every delivered month against the history lines.

    The history's own months are compared with it too, as the reference level of the trend.
    """
    out = compare_columns(_parsed_lines(spark, base_dir, manifest(spark, base_dir)), FEATURES, "period", "history", "features", PSI_BUCKETS)
    return out.select(
        F.col("sample").alias("partition"), F.col("column").alias("feature"), F.col("rows").alias("lines"), "psi", dr.psi_flag(F.col("psi")).alias("psi_flag")
    )


def retrain_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run request: drift of its period's champion scores, the retrain decision and file name."""
    requests = read_table(spark, base_dir, "run_requests")
    files = manifest(spark, base_dir, mode="inference").select(F.col("partition").alias("_p"), "file_id")
    requested = requests.select(F.col("partition").alias("_p")).distinct()
    period_files = files.join(requested, "_p")
    base = read_table(spark, base_dir, "campaign_base")
    lines = base.join(period_files, "file_id").select("rec_id", "_p").dropDuplicates(["rec_id", "_p"])
    scores = read_table(spark, base_dir, "period_scores")
    champions = scores.join(requested, scores.partition == requested._p).groupBy("_p").agg(
        F.min("version_id").alias("version_id"))
    # One champion row per requested period.
    actual = (
        lines.join(F.broadcast(champions), "_p")
        .join(scores.select("rec_id", "version_id", F.col("predictions").cast("double").alias("predictions")),
              ["rec_id", "version_id"])
        .withColumnRenamed("_p", "partition")
    )
    psi = dr.compare_many(baseline_scores(spark, base_dir), actual, ["partition"], "predictions", PSI_BUCKETS).select(
        "partition", "psi"
    )
    has_files = period_files.select(F.col("_p").alias("partition")).distinct().withColumn("_ok", F.lit(True))
    name = F.concat(
        F.lit("scr_"), F.regexp_replace(F.lower(F.col("table_name")), " ", "_"), F.lit("_"), F.col("partition"), F.lit(".txt")
    )
    out = requests.join(has_files, "partition", "left").join(psi, "partition", "left")
    ok = F.coalesce(F.col("_ok"), F.lit(False))
    psi_col = F.when(ok, F.col("psi"))
    requires = psi_col >= F.col("psi_threshold")
    return out.select(
        "run_id",
        "partition",
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_period_files")).alias("status"),
        psi_col.alias("psi_score"),
        requires.alias("requires_retraining"),
        F.coalesce(requires & F.col("auto_retrain"), F.lit(False)).alias("retrain"),
        name.alias("delivery_file"),
    )


__all__ = [
    "approx_auc", "approx_psi", "approx_quantile_edges", "attach_labels", "auc_by_period", "champion_challenger",
    "decile_counts", "delivery_file_name", "drift_status", "equal_width_edges", "feature_psi", "feature_psi_by_period", "monitor_period",
    "psi_bin_shares", "psi_by_period", "psi_score", "quantile_edges", "recall_at_threshold", "recall_by_decile",
    "retrain_decisions", "roc_auc", "scan_period_labels", "score_deciles", "score_summary",
]
