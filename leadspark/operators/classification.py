"""Accuracy of scores against labels: ROC AUC, recall at a cut-off, deciles and decile recall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.config import DECILES
from leadspark.operators.ranking import ordinal_rank, running_totals


def roc_auc(
    labelled: DataFrame, score: str = "predictions", label: str = "target", by: Sequence[str] = ()
) -> DataFrame:
    """Exact ROC AUC per ``by`` group, ties counted half.

    For each distinct score s with p positives, q negatives and b negatives below it, the AUC
    is ``sum(p * (b + q / 2)) / (P * N)``; null when P or N is 0. The scores are first
    aggregated per distinct value (map-side), then the running negative count comes from an
    exact range-bucketed prefix sum. Returns ``by..., auc, positives, negatives``.
    """
    per_score = labelled.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_q")
    )
    return roc_auc_of_counts(per_score, score, by)


def roc_auc_of_counts(per_score: DataFrame, score: str = "predictions", by: Sequence[str] = ()) -> DataFrame:
    """:func:`roc_auc` from one row for each distinct score, with its positives ``_p`` and negatives ``_q``."""
    by = list(by)
    order = [F.col(c).asc() for c in by] + [F.col(score).asc()]
    cum = running_totals(per_score, order, {"_c": F.col("_q")})
    below = F.col("_c") - F.col("_q")
    if by:
        start = cum.groupBy(*by).agg(F.min(below).alias("_off"))
        cum = cum.join(start, by)
        below = below - F.col("_off")
    terms = F.col("_p").cast("double") * (below.cast("double") + F.col("_q").cast("double") / F.lit(2.0))
    out = cum.groupBy(*by).agg(
        F.sum(terms).alias("_s"),
        F.sum("_p").cast("long").alias("positives"),
        F.sum("_q").cast("long").alias("negatives"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_s") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return out.select(*by, auc.alias("auc"), "positives", "negatives")


def roc_auc_one(labelled: DataFrame, score: str = "predictions", label: str = "target") -> DataFrame:
    """One-row AUC even when there are no labelled lines (auc null, counts 0)."""
    spark = labelled.sparkSession
    got = roc_auc(labelled, score, label)
    empty = spark.createDataFrame([(None, 0, 0)], "auc double, positives bigint, negatives bigint")
    return got.unionByName(empty).orderBy(F.col("positives").desc(), F.col("negatives").desc()).limit(1)


def approx_roc_auc(
    labelled: DataFrame, score: str = "predictions", label: str = "target", bins: int = 100_000
) -> DataFrame:
    """ROC AUC from an equal-width histogram of the scores over their range.

    Pairs that share a histogram bin count half, so the error is at most half the share of
    positive-negative pairs within one bin. The histogram has at most ``bins + 1`` rows, so
    its prefix sum runs on a small table. Returns ``auc, positives, negatives``.
    """
    spark = labelled.sparkSession
    rng = labelled.agg(F.min(score).alias("lo"), F.max(score).alias("hi")).first()
    if rng is None or rng["lo"] is None:
        return spark.createDataFrame([(None, 0, 0)], "auc double, positives bigint, negatives bigint")
    lo, hi = float(rng["lo"]), float(rng["hi"])
    width = (hi - lo) / bins if hi > lo else 1.0
    cell = F.floor((F.col(score) - F.lit(lo)) / F.lit(width)).cast("long")
    hist = labelled.select(F.least(cell, F.lit(bins)).alias("_bin"), label).groupBy("_bin").agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_q")
    )
    # At most bins + 1 rows: a window without partitioning is bounded here.
    below = F.coalesce(F.sum("_q").over(Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    terms = F.col("_p").cast("double") * (below.cast("double") + F.col("_q").cast("double") / 2.0)
    out = hist.select(terms.alias("_t"), "_p", "_q").agg(
        F.sum("_t").alias("_s"), F.sum("_p").cast("long").alias("positives"), F.sum("_q").cast("long").alias("negatives")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_s") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return out.select(auc.alias("auc"), "positives", "negatives")


def recall_at(
    labelled: DataFrame, threshold: float = 0.5, score: str = "predictions", label: str = "target", by: Sequence[str] = ()
) -> DataFrame:
    """Share of positives scoring at least ``threshold``; 0 without positives.

    Returns ``by..., recall_at_50, positives, labelled``. With ``by`` empty and no labelled
    lines, ``recall_at_50`` is null.
    """
    pos = F.col(label) == 1
    agg = labelled.groupBy(*by).agg(
        F.count_if(pos & (F.col(score) >= F.lit(threshold))).alias("_hit"),
        F.count_if(pos).alias("positives"),
        F.count(F.lit(1)).alias("labelled"),
    )
    recall = F.when(F.col("labelled") == 0, F.lit(None).cast("double")).when(
        F.col("positives") == 0, F.lit(0.0)
    ).otherwise(F.col("_hit") / F.col("positives"))
    return agg.select(*by, recall.alias("recall_at_50"), "positives", "labelled")


def decile_of(rank: Column, n: Column, k: int = DECILES) -> Column:
    """``max(1, ceil(k (r - 1) / (n - 1)))`` in exact integers; 1 when n is 1."""
    num = F.lit(k) * (rank - 1)
    den = n - 1
    ceil = F.when(den > 0, F.floor((num + den - 1) / den)).otherwise(F.lit(1))
    return F.greatest(F.lit(1), ceil.cast("long")).cast("int")


def with_deciles(
    labelled: DataFrame, score: str = "predictions", key: str = "rec_id", k: int = DECILES
) -> DataFrame:
    """Adds ``decil``: position by descending score (ties by ascending key) cut into k buckets."""
    ranked = ordinal_rank(labelled, [F.col(score).desc(), F.col(key).asc()], "_pos", "_n")
    return ranked.withColumn("decil", decile_of(F.col("_pos"), F.col("_n"), k)).drop("_pos", "_n")


def decile_counts(deciled: DataFrame, label: str = "target", k: int = DECILES) -> DataFrame:
    """Lines and positives per decile 1..k, empty deciles kept; no rows without lines."""
    spark = deciled.sparkSession
    counts = deciled.groupBy("decil").agg(
        F.count(F.lit(1)).alias("clientes"), F.count_if(F.col(label) == 1).alias("positivos_decil")
    )
    all_deciles = spark.range(1, k + 1).select(F.col("id").cast("int").alias("decil"))
    # k rows: a window without partitioning is bounded here.
    whole = Window.partitionBy(F.lit(0))
    return (
        all_deciles.join(counts, "decil", "left")
        .fillna(0, ["clientes", "positivos_decil"])
        .withColumn("_total", F.sum("clientes").over(whole))
        .filter(F.col("_total") > 0)
        .select("decil", F.col("clientes").cast("long"), F.col("positivos_decil").cast("long"))
    )


def recall_by_decile(counts: DataFrame) -> DataFrame:
    """Adds cumulative recall to decile counts; 0 when there are no positives."""
    # At most k rows.
    upto = Window.orderBy("decil").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(0))
    total = F.sum("positivos_decil").over(whole)
    recall = F.when(total > 0, F.sum("positivos_decil").over(upto) / total).otherwise(F.lit(0.0))
    return counts.withColumn("recall_acumulado", recall.cast("double")).orderBy("decil")
