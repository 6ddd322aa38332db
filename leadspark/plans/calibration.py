"""Response probabilities from scores: what share of lines with such a score responded before."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.config import DEFAULT_LABELLED_PERIOD, DEFAULT_SCORED_PERIOD, LABEL
from leadspark.plans.monitor import actual_scores, labelled_lines
from leadspark.sources.scores import resolve_version


class NoLabelsError(RuntimeError):
    """Raised when the learning period has no labelled scores."""


def calibrate_scores(
    spark: SparkSession,
    base_dir: str,
    period: str = DEFAULT_SCORED_PERIOD,
    learning_period: str = DEFAULT_LABELLED_PERIOD,
    version: int | None = None,
) -> DataFrame:
    """The period's scores as response probabilities, learned from the same version's labelled scores.

    The probability never falls as the score rises, fits the learning period's responses best in squares,
    runs linearly between the scores seen there, and stays level beyond them.
    """
    version = resolve_version(spark, base_dir, period, version)
    # Equal scores are one point, weighted by its lines.
    points = labelled_lines(spark, base_dir, learning_period, version).groupBy("predictions").agg(
        F.avg(LABEL).alias("response"), F.count("*").cast("double").alias("lines")
    )
    if points.isEmpty():
        raise NoLabelsError(f"period {learning_period} has no labelled scores of version {version}")
    model = IsotonicRegression(featuresCol="predictions", labelCol="response", weightCol="lines", predictionCol="prob_calibrated").fit(points)
    scores = actual_scores(spark, base_dir, period, version)
    return model.transform(scores).select("rec_id", F.col("predictions").alias("prob"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prob_calibrated")).alias("prob_calibrated"))
