"""Customers behind the lines: their history, their missing keys, and the segments they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.config import ENTITY_COLUMN, ENTITY_KEPT, ENTITY_OTHER, FRESHNESS_WEIGHTS, LABEL, UNIDENTIFIED_KEY
from leadspark.functions.text import null_if_token, zero_pad_code
from leadspark.operators import classification as cl
from leadspark.sources.lines import all_lines, lines_of_files, manifest
from leadspark.sources.tables import read_table


def recover_customer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document key of each unidentified line, where all identified lines of its customer code share one.

    ``status`` says how it went: ``no_code``, ``unknown`` (no identified line has the code), ``found`` or
    ``ambiguous`` (they have several keys).
    """
    key, code = null_if_token("key_value"), zero_pad_code(null_if_token("codunicocli"))
    lines = all_lines(spark, base_dir).select("rec_id", "partition", key.alias("key"), code.alias("code"))
    is_identified = F.coalesce(F.col("key") != UNIDENTIFIED_KEY, F.lit(False))
    pairs = lines.where(is_identified & F.col("code").isNotNull()).select("code", "key").distinct()
    known = pairs.groupBy("code").agg(F.count("*").alias("keys_known"), F.min("key").alias("_key"))
    open_lines = lines.where(~is_identified).select("rec_id", "partition", "code")
    n = F.coalesce("keys_known", F.lit(0)).cast("long")
    # Many of these lines have no code; they need no join, which would send them all to one task.
    coded = open_lines.where("code is not null").join(known, "code", "left").select(
        "rec_id", "partition", "code", n.alias("keys_known"), F.when(n == 1, F.col("_key")).alias("recovered_key"),
        F.when(n == 0, "unknown").when(n == 1, "found").otherwise("ambiguous").alias("status"),
    )
    return coded.unionByName(
        open_lines.where("code is null").withColumns(
            {"keys_known": F.lit(0).cast("long"), "recovered_key": F.lit(None).cast("string"), "status": F.lit("no_code")}
        )
    )


def _months(period: Column) -> Column:
    """Months since year 0 of a period like ``202612``."""
    number = period.cast("int")
    return F.floor(number / 100).cast("int") * 12 + number % 100


def customer_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of each line's customer before the line's period: earlier lines, labels and responses.

    The period is the file's. Lines without a customer key have no history, not even an empty one.
    """
    lines = lines_of_files(spark, base_dir, manifest(spark, base_dir), "delivered").select(
        "rec_id", F.col("file_partition").alias("period"), null_if_token("key_value").alias("key"), F.col(LABEL).alias("label")
    )
    # One row for each customer and period, so a key that many lines share stays small.
    months = lines.where("key is not null").groupBy("key", "period").agg(
        F.count("*").alias("lines"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("responses")
    )
    earlier = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(earlier), F.lit(0)).cast("long")

    def months_since(last: Column) -> Column:
        return (_months(F.col("period")) - _months(F.max(last).over(earlier))).cast("int")

    history = months.select(
        "key",
        "period",
        total("lines").alias("prior_lines"),
        F.count("*").over(earlier).alias("prior_periods"),
        total("labelled").alias("prior_labelled"),
        total("responses").alias("prior_responses"),
        months_since(F.col("period")).alias("months_since_last"),
        months_since(F.when(F.col("responses") > 0, F.col("period"))).alias("months_since_response"),
    )
    columns = [c for c in history.columns if c not in ("key", "period")]
    keyed = lines.where("key is not null").join(history, ["key", "period"]).select("rec_id", "period", *columns)
    keyless = lines.where("key is null").select("rec_id", "period")
    return keyed.unionByName(keyless, allowMissingColumns=True)


def segment_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response, mean score and AUC of each freshness group and lending entity in every labelled period.

    Scores are those of the lowest version that scored any line of the period. ``all`` stands for every
    freshness group or entity.
    """
    freshness = F.when(F.col("grp_campecs06m").isin(*FRESHNESS_WEIGHTS), F.col("grp_campecs06m")).otherwise("other")
    entity = F.when(F.col(ENTITY_COLUMN).isin(*ENTITY_KEPT), F.col(ENTITY_COLUMN)).otherwise(ENTITY_OTHER)
    lines = lines_of_files(spark, base_dir, manifest(spark, base_dir), "delivered").select(
        "rec_id", F.col("file_partition").alias("period"), freshness.alias("freshness"), entity.alias("entity"), LABEL
    )
    scored = lines.join(read_table(spark, base_dir, "period_scores").select("rec_id", "version_id", F.col("predictions").cast("double")), "rec_id")
    champions = scored.groupBy("period").agg(F.min("version_id").alias("version_id"))
    labelled = scored.where(F.col(LABEL).isNotNull()).join(champions, ["period", "version_id"])
    keys = ["period", "freshness", "entity"]
    segments = labelled.withColumn("freshness", F.explode(F.array("freshness", F.lit("all")))).withColumn("entity", F.explode(F.array("entity", F.lit("all"))))
    means = segments.groupBy(*keys).agg(F.count("*").alias("labelled"), F.avg("predictions").alias("prob_mean"))
    return means.join(cl.roc_auc(segments, by=keys), keys).select(
        *keys, "labelled", "positives", (F.col("positives") / F.col("labelled")).alias("response_rate"), "prob_mean", "auc"
    )
