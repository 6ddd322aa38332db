"""Exact global ranks and running sums without a single-partition window.

Spark runs a window with an ``orderBy`` and no ``partitionBy`` in one task, which does not
survive large tables. Instead the rows are range-partitioned on the full sort key (so a block
of tied values is split by the tie-breaking columns too), the bucket id of every row is
materialised once with a reliable checkpoint (range boundaries come from a sample and would
differ on recomputation), per-bucket totals are turned into offsets on a table with one row
per bucket, and each bucket is numbered on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.session import ensure_checkpoint_dir

_BUCKET = "_rank_bucket"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    weights: Mapping[str, Column],
    totals: Mapping[str, str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Adds, for each row, the inclusive running sum of every weight in the global ``order``.

    ``order`` must be a total order (end it with a unique column) for the sums to be
    well defined. ``totals`` maps a weight name to an output column that receives the weight's
    grand total on every row. The number of range buckets defaults to the shuffle partitions.
    """
    totals = dict(totals or {})
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.withColumns({f"_w_{k}": v for k, v in weights.items()})
    ranged = (
        staged.repartitionByRange(_bucket_count(df, buckets), *order)
        .withColumn(_BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_bucket = ranged.groupBy(_BUCKET).agg(*[F.sum(f"_w_{k}").alias(f"_s_{k}") for k in weights])
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    offsets = per_bucket.select(
        _BUCKET,
        *[F.coalesce(F.sum(f"_s_{k}").over(earlier), F.lit(0)).alias(f"_o_{k}") for k in weights],
        *[F.sum(f"_s_{k}").over(whole).alias(out) for k, out in totals.items()],
    )
    inside = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The offsets table has one row per bucket, so its size is bounded by the bucket count.
    out = ranged.join(F.broadcast(offsets), _BUCKET).withColumns(
        {k: F.col(f"_o_{k}") + F.sum(f"_w_{k}").over(inside) for k in weights}
    )
    helper = [_BUCKET] + [f"_{p}_{k}" for k in weights for p in ("w", "o")]
    return out.drop(*helper)


def ordinal_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    count_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Distinct ranks 1..n in the global ``order``, optionally with n on every row."""
    totals = {rank_col: count_col} if count_col else None
    return running_totals(df, order, {rank_col: F.lit(1).cast("long")}, totals, buckets)
