"""Prioritisation jobs: from a period's handed-over scores to the ranked contact list.

The period's lines come from its inference files, each line once; the score of each line is
the chosen model version's score (by default the period's champion, the lowest version id
that scored it). Lines then get a TLV score, an execution group from their exact global TLV
rank, and the best line per customer is numbered in contact order for delivery.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.config import DEFAULT_SCORED_PERIOD, DELIVERY_TABLE
from leadspark.functions.text import null_if_token
from leadspark.operators import priority as pr
from leadspark.plans.delivery import deliver, delivered_rows, staged_rows
from leadspark.session import fresh_output_dir
from leadspark.sources.lines import period_lines
from leadspark.sources.scores import resolve_version, version_scores
from leadspark.sources.tables import read_table

BUSINESS_TEXT = ("partition", "key_value", "codunicocli", "grp_campecs06m", "prob_value_contact", "monto")


def scored_lines(
    spark: SparkSession, base_dir: str, period: str, version: int | None, scores: DataFrame | None = None
) -> DataFrame:
    """The period's lines with the version's score as ``prob``; business text with null tokens as null.

    ``scores`` (``rec_id, predictions``) replaces the handed-over scores, for example with a
    fresh scoring run. Evaluating ``prob`` fails the job when a line has no score or several.
    """
    if scores is None:
        v = resolve_version(spark, base_dir, period, version)
        scores = version_scores(spark, base_dir, v)
    else:
        v = "given"
    lines = period_lines(spark, base_dir, period).select(
        "rec_id", *[null_if_token(c).alias(c) for c in BUSINESS_TEXT]
    )
    per_line = scores.groupBy("rec_id").agg(
        F.count(F.lit(1)).alias("_scores"), F.max("predictions").alias("_prob")
    )
    n = F.coalesce(F.col("_scores"), F.lit(0))
    prob = F.when(
        n != 1,
        F.raise_error(
            F.concat(
                F.lit("line "), F.col("rec_id").cast("string"), F.lit(" has "), n.cast("string"),
                F.lit(f" score rows of version {v}; exactly one is required"),
            )
        ),
    ).otherwise(F.col("_prob"))
    return lines.join(per_line, "rec_id", "left").withColumn("prob", prob.cast("double")).drop("_scores", "_prob")


def attach_scores(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """Each line of the period with its score; fails when a line has no score or several."""
    return scored_lines(spark, base_dir, period, version).select("rec_id", "partition", "key_value", "prob")


def prioritised_lines(
    spark: SparkSession,
    base_dir: str,
    period: str,
    version: int | None,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Scored lines with TLV and execution group."""
    return pr.with_groups(pr.with_tlv(scored_lines(spark, base_dir, period, version, scores)))


def tlv_score(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """TLV priority score of each line of the period."""
    return pr.with_tlv(scored_lines(spark, base_dir, period, version)).select(
        "rec_id", "prob", "prob_value_contact", "monto", "prob_frescura", "puntuacion_tlv"
    )


def ordinal_rank_tlv(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """Ascending TLV rank 1..n of the lines with a TLV; null rank for the others."""
    scored = pr.with_tlv(scored_lines(spark, base_dir, period, version)).select("rec_id", "puntuacion_tlv")
    return pr.tlv_ranks(scored).select("rec_id", "puntuacion_tlv", "tlv_rank")


def execution_groups(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """Execution group 1 (highest TLV) to 10 of every line, before any deduplication."""
    scored = pr.with_tlv(scored_lines(spark, base_dir, period, version)).select("rec_id", "puntuacion_tlv")
    return pr.with_groups(scored).select("rec_id", "puntuacion_tlv", "grupo_ejec_tlv")


def best_per_customer(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """Each customer's highest-TLV line (ties to the lower line id); null keys are one customer."""
    scored = pr.with_tlv(scored_lines(spark, base_dir, period, version)).select("rec_id", "key_value", "puntuacion_tlv")
    return pr.best_per_customer(scored).select("key_value", "rec_id", "puntuacion_tlv")


def contact_order(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """Deduplicated customers numbered 1..m by descending TLV, ties by ascending line id."""
    scored = pr.with_tlv(scored_lines(spark, base_dir, period, version)).select("rec_id", "key_value", "puntuacion_tlv")
    best = pr.best_per_customer(scored)
    return pr.with_contact_order(best).select("orden", "key_value", "rec_id", "puntuacion_tlv")


def replica_layout(
    spark: SparkSession,
    base_dir: str,
    period: str = DEFAULT_SCORED_PERIOD,
    version: int | None = None,
    table_name: str = DELIVERY_TABLE,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """Every prioritised line in the delivery column layout (before deduplication)."""
    lines = prioritised_lines(spark, base_dir, period, version)
    return lines.select("rec_id", *pr.replica_columns(table_name, run_date))


def checked_lines(spark: SparkSession, base_dir: str, period: str, version: int | None, scores: DataFrame | None = None) -> DataFrame:
    """The period's prioritised lines; fails when any of its lines has no score or several."""
    # Lines without an amount get no TLV, so grouping alone would never look at their scores.
    scored_lines(spark, base_dir, period, version, scores).agg(F.max("prob")).first()
    return prioritised_lines(spark, base_dir, period, version, scores)


def delivery(
    spark: SparkSession,
    base_dir: str,
    period: str,
    version: int | None,
    table_name: str,
    run_date: dt.date | str | None,
    scores: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(prioritised lines, delivery rows) of a period; fails when any of its lines has no score or several."""
    lines = checked_lines(spark, base_dir, period, version, scores)
    keep = ["rec_id", "partition", "key_value", "codunicocli", "prob", "monto", "puntuacion_tlv", "grupo_ejec_tlv"]
    rows = pr.delivery_rows(lines.select(*keep), table_name, run_date)
    return lines, rows


def write_prioritised_lines(lines: DataFrame, path: str, period: str) -> None:
    """Every prioritised line with prob, freshness, TLV and group, replacing the scored period's slice.

    A few lines carry another month in ``partition``; they stay with the period that scored them.
    """
    (
        lines.select(
            "rec_id", *BUSINESS_TEXT[1:], "prob", "prob_frescura", "puntuacion_tlv", "grupo_ejec_tlv", "partition",
            F.lit(period).alias("scored_period"),
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("scored_period")
        .parquet(path)
    )


def prioritize_period(
    spark: SparkSession,
    base_dir: str,
    period: str = DEFAULT_SCORED_PERIOD,
    version: int | None = None,
    table_name: str = DELIVERY_TABLE,
    run_date: dt.date | str | None = None,
    out_dir: str | None = None,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Scores to TLV, groups and the deduplicated, ranked contact list of the period.

    Writes every prioritised line and the delivery file to its three destinations under
    ``out_dir`` (a fresh folder under the session's output root by default) and returns the
    delivery rows as stored.
    """
    out_dir = out_dir or fresh_output_dir(spark, "prioritize")
    lines, rows = delivery(spark, base_dir, period, version, table_name, run_date, scores)
    write_prioritised_lines(lines, os.path.join(out_dir, "tlv_output"), period)
    file_name = pr.delivery_file_name(table_name, period)
    deliver(spark, rows, out_dir, file_name)
    return staged_rows(spark, out_dir, file_name)


def write_replica(
    spark: SparkSession,
    base_dir: str,
    period: str = DEFAULT_SCORED_PERIOD,
    version: int | None = None,
    table_name: str = DELIVERY_TABLE,
    run_date: dt.date | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Writes the period's delivery file to every destination and reports what each holds."""
    out_dir = out_dir or fresh_output_dir(spark, "replica")
    _, rows = delivery(spark, base_dir, period, version, table_name, run_date)
    return deliver(spark, rows, out_dir, pr.delivery_file_name(table_name, period))


def redeliver_period(
    spark: SparkSession,
    base_dir: str,
    period: str = DEFAULT_SCORED_PERIOD,
    version: int | None = None,
    table_name: str = DELIVERY_TABLE,
    run_date: dt.date | str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Delivers the period with its champion's scores and then again with another version's.

    ``version`` is by default the newest one that scored the period. Returns what the destinations hold
    afterwards: the second delivery only.
    """
    out_dir = out_dir or fresh_output_dir(spark, "redelivery")
    if version is None:
        scored = read_table(spark, base_dir, "period_scores").filter(F.col("partition") == F.lit(str(period)))
        version = scored.agg(F.max("version_id")).first()[0]
    for scores_of in (None, version):
        write_replica(spark, base_dir, period, scores_of, table_name, run_date, out_dir)
    return delivered_rows(spark, out_dir, pr.delivery_file_name(table_name, period))


# Campaign report queries over the prioritised lines of a period.


def _grouped(spark: SparkSession, base_dir: str, period: str, version: int | None) -> DataFrame:
    return prioritised_lines(spark, base_dir, period, version).filter(F.col("grupo_ejec_tlv").isNotNull())


def group_distribution(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """Lines per execution group, in group order."""
    return (
        _grouped(spark, base_dir, period, version)
        .groupBy("grupo_ejec_tlv")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("grupo_ejec_tlv")
    )


def amount_by_group(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """Mean imputed amount per execution group."""
    return (
        _grouped(spark, base_dir, period, version)
        .groupBy("grupo_ejec_tlv")
        .agg(F.avg("monto").alias("monto_mean"))
        .orderBy("grupo_ejec_tlv")
    )


def group_report(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """Per execution group: lines, mean score, mean and minimum TLV, mean amount."""
    return (
        _grouped(spark, base_dir, period, version)
        .groupBy("grupo_ejec_tlv")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("prob").alias("prob_mean"),
            F.avg("puntuacion_tlv").alias("tlv_mean"),
            F.min("puntuacion_tlv").alias("tlv_min"),
            F.avg("monto").alias("monto_mean"),
        )
        .orderBy("grupo_ejec_tlv")
    )


def campaign_kpis(spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None) -> DataFrame:
    """Line count (not customers), mean score and mean TLV of the period's prioritised lines."""
    scored = pr.with_tlv(scored_lines(spark, base_dir, period, version))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("prob").alias("prob_mean"),
        F.avg("puntuacion_tlv").alias("tlv_mean"),
    )


def top_customers(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None, k: int = 20
) -> DataFrame:
    """The ``k`` highest-TLV lines (ties by line id), not deduplicated, for the campaign report."""
    top = (
        _grouped(spark, base_dir, period, version)
        .orderBy(F.col("puntuacion_tlv").desc(), F.col("rec_id").asc())
        .limit(k)
    )
    # At most k rows reach this window.
    position = F.row_number().over(Window.orderBy(F.col("puntuacion_tlv").desc(), F.col("rec_id").asc()))
    return top.select(
        position.cast("int").alias("position"), "key_value", "prob", "puntuacion_tlv", "grupo_ejec_tlv", "monto"
    )


def contact_list(
    spark: SparkSession,
    base_dir: str,
    period: str = DEFAULT_SCORED_PERIOD,
    version: int | None = None,
    table_name: str = DELIVERY_TABLE,
    run_date: dt.date | str | None = None,
) -> DataFrame:
    """The period's delivery rows (one per customer, in contact order) without writing them."""
    return delivery(spark, base_dir, period, version, table_name, run_date)[1]


def approx_execution_groups(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None
) -> DataFrame:
    """Execution groups guided by a TLV quantile sketch, for periods too large for a full global rank."""
    scored = pr.with_tlv(scored_lines(spark, base_dir, period, version)).select("rec_id", "puntuacion_tlv")
    return pr.sketch_groups(scored).select("rec_id", "puntuacion_tlv", "grupo_ejec_tlv")
