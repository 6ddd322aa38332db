"""Looking back at campaigns: who was left out, what changed between lists, and who responded."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.config import DEFAULT_LABELLED_PERIOD, DEFAULT_SCORED_PERIOD, FEATURE_SENTINEL, FEATURES, LABEL
from leadspark.functions.features import parsed_features
from leadspark.functions.text import null_if_token
from leadspark.operators import classification as cl
from leadspark.operators import priority as pr
from leadspark.operators.ranking import ordinal_rank
from leadspark.plans import prioritize as pz
from leadspark.session import ensure_checkpoint_dir, fresh_output_dir, path_exists
from leadspark.sources.lines import history_lines, lines_of_files, manifest
from leadspark.sources.tables import read_table


def delivery_audit(
    spark: SparkSession, base_dir: str, period: str = DEFAULT_SCORED_PERIOD, version: int | None = None
) -> DataFrame:
    """Every line of the period: delivered in the contact list, or left out and why.

    A line is left out because its amount allows no TLV (``no_tlv``), because it has no customer
    key and another such line stands for all of them (``missing_key``), or because another line
    of the same customer ranks higher (``outranked``).
    """
    scored = pr.with_tlv(pz.scored_lines(spark, base_dir, period, version)).select(
        "rec_id", "key_value", "monto", "puntuacion_tlv"
    )
    listed = pr.with_contact_order(pr.best_per_customer(scored)).select(
        F.col("key_value").alias("_key"), F.col("rec_id").alias("_listed"), F.col("orden").alias("customer_orden")
    )
    # The lines without a key may be a large share of all lines, and they all meet one row of the list.
    # So they take that row's two values from a one-row table, and only keyed lines are joined by key.
    keyed = scored.filter(F.col("key_value").isNotNull()).join(listed, F.col("key_value") == F.col("_key"), "left")
    keyless = scored.filter(F.col("key_value").isNull()).join(
        F.broadcast(listed.filter(F.col("_key").isNull())), F.col("key_value").eqNullSafe(F.col("_key")), "left"
    )
    outcome = (
        F.when(F.col("rec_id") == F.col("_listed"), "delivered")
        .when(F.col("puntuacion_tlv").isNull(), "no_tlv")
        .when(F.col("key_value").isNull(), "missing_key")
        .otherwise("outranked")
    )
    return keyed.unionByName(keyless).select("rec_id", "key_value", "monto", outcome.alias("outcome"), "customer_orden")


def contact_list_changes(
    spark: SparkSession,
    base_dir: str,
    period: str = DEFAULT_SCORED_PERIOD,
    earlier_period: str = DEFAULT_LABELLED_PERIOD,
) -> DataFrame:
    """Customers new, kept or dropped between two periods' contact lists, with group and place in each."""

    def listed(of: str, suffix: str) -> DataFrame:
        return pz.contact_list(spark, base_dir, of).select(
            F.col("coddoc").alias(f"_{suffix}"),
            F.col("grupo_ejec").alias(f"group_{suffix}"),
            F.col("orden").alias(f"orden_{suffix}"),
        )

    # Each list holds a customer once, and the customer without a key matches itself.
    both = listed(earlier_period, "before").join(
        listed(period, "after"), F.col("_before").eqNullSafe(F.col("_after")), "full"
    )
    status = (
        F.when(F.col("orden_before").isNull(), "new").when(F.col("orden_after").isNull(), "dropped").otherwise("kept")
    )
    return both.select(
        F.coalesce("_after", "_before").alias("coddoc"), status.alias("status"),
        "group_before", "group_after", "orden_before", "orden_after",
    )


def campaign_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response of each execution group in every labelled period, and the share of responders caught so far.

    Each period is scored by the lowest version that scored any of its lines. All periods are
    ranked in one pass.
    """
    columns = ["rec_id", F.col("file_partition").alias("period"), F.col(LABEL).cast("int").alias(LABEL)]
    text = [null_if_token(c).alias(c) for c in ("grp_campecs06m", "prob_value_contact", "monto")]
    lines = lines_of_files(spark, base_dir, manifest(spark, base_dir), "delivered").select(*columns, *text)
    labelled = lines.groupBy("period").agg(F.count(LABEL).alias("_n")).filter(F.col("_n") > 0).select("period")
    scores = read_table(spark, base_dir, "period_scores").select(
        "rec_id", "version_id", F.col("predictions").cast("double").alias("prob")
    )
    scored = lines.join(labelled, "period").join(scores, "rec_id")
    champions = scored.groupBy("period").agg(F.min("version_id").alias("version_id"))
    valued = (
        pr.with_tlv(scored.join(champions, ["period", "version_id"]))
        .filter(F.col("puntuacion_tlv").isNotNull())
        .select("period", "rec_id", "puntuacion_tlv", "prob", LABEL)
    )
    ranked = ordinal_rank(valued, [F.col("period").asc(), F.col("puntuacion_tlv").asc(), F.col("rec_id").asc()], "_r")
    sizes = ranked.groupBy("period").agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_n"))
    grouped = ranked.join(sizes, "period").withColumn(
        "grupo_ejec_tlv", pr.group_of_rank(F.col("_r") - F.col("_first") + 1, F.col("_n"))
    )
    has_label = F.col(LABEL).isNotNull()
    per_group = grouped.groupBy("period", "grupo_ejec_tlv").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(has_label).alias("labelled"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.avg(F.when(has_label, F.col("prob"))).alias("prob_mean"),
    )
    # Ten groups at most in each period.
    of_period = Window.partitionBy("period")
    so_far = F.sum("positives").over(of_period.orderBy("grupo_ejec_tlv"))
    every = F.sum("positives").over(of_period)
    return per_group.select(
        "period", "grupo_ejec_tlv", "lines", "labelled", "positives", "prob_mean",
        F.when(F.col("labelled") > 0, F.col("positives") / F.col("labelled")).alias("response_rate"),
        F.when(every > 0, so_far / every).otherwise(0.0).alias("captured"),
    )


def feature_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each feature alone separates responders, and how lines without it respond.

    The lines are read once and counted by feature and value; all figures come from these counts.
    """
    ensure_checkpoint_dir(spark)
    lines = history_lines(spark, base_dir).filter(F.col(LABEL).isNotNull())
    parsed = lines.select(F.col(LABEL).cast("int").alias(LABEL), F.posexplode(parsed_features()).alias("_at", "value"))
    counted = parsed.groupBy("_at", F.col("value").cast("double").alias("value")).agg(
        F.count_if(F.col(LABEL) == 1).alias("_p"), F.count_if(F.col(LABEL) == 0).alias("_q"), F.count(F.lit(1)).alias("_n")
    ).checkpoint(eager=True)
    usable = F.col("value") != F.lit(FEATURE_SENTINEL).cast("double")
    auc = cl.roc_auc_of_counts(counted.filter(usable), "value", by=["_at"]).select("_at", "auc")
    counts = counted.groupBy("_at").agg(
        F.coalesce(F.sum(F.when(usable, F.col("_n"))), F.lit(0)).alias("usable"),
        F.coalesce(F.sum(F.when(usable, F.col("_p"))), F.lit(0)).alias("positives"),
        (F.sum(F.when(~usable, F.col("_p"))) / F.sum(F.when(~usable, F.col("_n")))).alias("missing_response_rate"),
    )
    feature = F.get(F.array(*[F.lit(f) for f in FEATURES]), F.col("_at")).alias("feature")
    return counts.join(auc, "_at", "left").select(feature, "usable", "positives", "auc", "missing_response_rate")


STORED_COLUMNS = (
    "rec_id", "partition", "key_value", "codunicocli", "grp_campecs06m", "prob_value_contact", "monto", "prob",
    "prob_frescura", "puntuacion_tlv", "grupo_ejec_tlv",
)


def open_priority_output(spark: SparkSession, path: str, period: str | None = None) -> DataFrame:
    """The stored prioritised lines of one scored period, by default the latest; fails when there are none."""
    if not path_exists(spark, path):
        raise LookupError(f"no prioritised period is stored in {path}")
    stored = spark.read.parquet(path).withColumn("period", F.col("scored_period").cast("string"))
    if period is None:
        period = stored.agg(F.max(F.col("scored_period").cast("long"))).first()[0]
    return stored.filter(F.col("scored_period") == F.lit(period)).select("period", *STORED_COLUMNS)


def latest_priority_output(
    spark: SparkSession, base_dir: str, period: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Stores the prioritised lines of every scored period in one table and opens one period for reporting."""
    path = os.path.join(out_dir or fresh_output_dir(spark, "priorities"), "tlv_output")
    # One row per scored period.
    periods = manifest(spark, base_dir, mode="inference").select("partition").distinct().collect()
    for scored_period in sorted(row["partition"] for row in periods):
        lines = pz.prioritised_lines(spark, base_dir, scored_period, None)
        pz.write_prioritised_lines(lines, path, scored_period)
    return open_priority_output(spark, path, period)
