"""Population stability index (PSI) between a baseline and an actual sample.

Bins come from the baseline's quantiles at 0, 1/k, ..., 1 (exact, linearly interpolated,
equal edges kept once). When those give two or fewer distinct edges, k equal-width bins over
both samples' range are used instead. Bin b is ``[e_b, e_b+1)`` and the last bin also holds
its upper edge; values outside the edges are in no bin and leave both counts and totals. A
bin's share is ``max(count / max(total, 1), floor)`` and the PSI is the sum over bins of
``(a - e) * ln(a / e)``.

Exact quantiles are read off an exact prefix sum of distinct-value counts (see
:mod:`leadspark.operators.ranking`), so no group of values is ever gathered in one task. Only edges, bin counts and per-group summaries
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.config import PSI_ALERT, PSI_BUCKETS, PSI_SHARE_FLOOR, PSI_WARN
from leadspark.operators.ranking import running_totals
from leadspark.session import ensure_checkpoint_dir


def psi_flag(psi: Column) -> Column:
    """``OK`` below 0.10, ``WARN`` below 0.25, else ``ALERT``; null for a null PSI."""
    return (
        F.when(psi.isNull(), F.lit(None).cast("string"))
        .when(psi < F.lit(PSI_WARN), F.lit("OK"))
        .when(psi < F.lit(PSI_ALERT), F.lit("WARN"))
        .otherwise(F.lit("ALERT"))
    )


def quantile_edges(
    values: DataFrame,
    value: str,
    k: int = PSI_BUCKETS,
    by: Sequence[str] = (),
    buckets: int | None = None,
    count: str | None = None,
) -> DataFrame:
    """The k+1 exact quantile edges of ``value`` per ``by`` group, before duplicates are removed.

    The edge for q = j/k is the value at position 1 + q(n-1) of the sorted sample, linear
    between neighbours as ``lo + (hi - lo) * fraction``; positions and fractions are exact
    integer arithmetic. The sample is first reduced to distinct values with their counts (tied
    values collapse map-side), an exact prefix sum of the counts gives each distinct value the
    range of positions it covers, and only the values covering a wanted position are kept.
    ``count`` names a column that says how often a row's value occurs, for samples that are
    already counted. Returns ``by..., edge_no (0..k), q, edge``.
    """
    by = list(by)
    occurrences = F.count(F.lit(1)) if count is None else F.sum(count)
    distinct = values.groupBy(*by, value).agg(occurrences.alias("_c"))
    order = [F.col(c).asc() for c in by] + [F.col(value).asc()]
    cum = running_totals(distinct, order, {"_upto": F.col("_c")}, buckets=buckets)
    stats = cum.groupBy(*by).agg(F.min(F.col("_upto") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n"))
    steps = F.col("edge_no").cast("long") * (F.col("_n") - 1)
    wanted = (
        stats.select(*by, "_start", "_n", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("edge_no"))
        .withColumn("_lo", F.col("_start") + F.floor(steps / F.lit(k)).cast("long") + 1)
        .withColumn("_rem", F.pmod(steps, F.lit(k)))
        .withColumn("_hi", F.col("_lo") + F.when(F.col("_rem") > 0, 1).otherwise(0))
        .withColumn("_frac", F.col("_rem").cast("double") / F.lit(float(k)))
    )
    # (k+1) wanted positions per group, at most two values each: bounded by the group count.
    points = F.broadcast(
        wanted.select(*[F.col(c).alias(f"_g_{c}") for c in by], F.explode(F.array("_lo", "_hi")).alias("_p")).distinct()
    )
    covers = (F.col("_p") > F.col("_upto") - F.col("_c")) & (F.col("_p") <= F.col("_upto"))
    for c in by:
        covers = covers & (F.col(c) == F.col(f"_g_{c}"))
    picked = cum.join(points, covers).select(*by, "_p", F.col(value).alias("_v"))
    lo = picked.select(*by, F.col("_p").alias("_lo"), F.col("_v").alias("_lo_v"))
    hi = picked.select(*by, F.col("_p").alias("_hi"), F.col("_v").alias("_hi_v"))
    # Equal neighbours may both be infinite, and their difference is then not a number.
    between = F.col("_lo_v") + (F.col("_hi_v") - F.col("_lo_v")) * F.col("_frac")
    edge = F.when(F.col("_lo_v") == F.col("_hi_v"), F.col("_lo_v")).otherwise(between)
    return (
        wanted.join(lo, by + ["_lo"])
        .join(hi, by + ["_hi"])
        .select(
            *by,
            F.col("edge_no").cast("int").alias("edge_no"),
            (F.col("edge_no").cast("double") / F.lit(float(k))).alias("q"),
            edge.cast("double").alias("edge"),
        )
    )


def equal_width(lo: Column, hi: Column, k: int = PSI_BUCKETS) -> Column:
    """Array of k+1 equal-width edges ``lo + (hi - lo) * j / k``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(k)), lambda j: lo + (hi - lo) * j.cast("double") / F.lit(float(k))
    )


def bin_of(v: Column, edges: Column) -> Column:
    """Bin number 1..m-1 of a value for sorted edges e1..em, null outside ``[e1, em]``."""
    inside = (v >= F.element_at(edges, 1)) & (v <= F.element_at(edges, -1))
    interior = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    number = F.lit(1) + F.size(F.filter(interior, lambda e: v >= e))
    return F.when(inside, number.cast("int"))


def _literal_edges(edges: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(e)).cast("double") for e in edges])


def _bins_table(spark: SparkSession, edges: Sequence[float]) -> DataFrame:
    rows = [(b + 1, float(edges[b]), float(edges[b + 1])) for b in range(len(edges) - 1)]
    return spark.createDataFrame(rows, "bin_no int, lower double, upper double")


def _counts(sample: DataFrame, value: str, edges: Column, keys: Sequence[str], name: str) -> DataFrame:
    return (
        sample.select(*keys, bin_of(F.col(value), edges).alias("bin_no"))
        .groupBy(*keys, "bin_no")
        .agg(F.count(F.lit(1)).alias(name))
    )


def shares(bins: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds floored shares to per-bin ``expected_count`` and ``actual_count``."""
    # The bins table has (groups x bins) rows, so a window over it is cheap.
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    floor = F.lit(PSI_SHARE_FLOOR)
    e_total = F.greatest(F.sum("expected_count").over(w), F.lit(1))
    a_total = F.greatest(F.sum("actual_count").over(w), F.lit(1))
    return bins.withColumns(
        {
            "expected_share": F.greatest(F.col("expected_count") / e_total, floor),
            "actual_share": F.greatest(F.col("actual_count") / a_total, floor),
        }
    )


def psi_terms(binned: DataFrame) -> Column:
    a, e = F.col("actual_share"), F.col("expected_share")
    return (a - e) * F.log(a / e)


@dataclass
class Comparison:
    """One baseline-versus-actual comparison: its edges, bins and PSI summary."""

    edges: list[float]
    bins: DataFrame
    summary: DataFrame


def _collect_edges(
    baseline: DataFrame,
    actual: DataFrame,
    value: str,
    k: int,
    quantiles: Sequence[float] | None = None,
) -> tuple[list[float], list[float]]:
    """(all k+1 quantile edges, edges used for binning)."""
    if quantiles is None:
        raw = [r["edge"] for r in quantile_edges(baseline, value, k).orderBy("edge_no").collect()]
    else:
        raw = [float(q) for q in quantiles]
    distinct = sorted(set(raw))
    if len(distinct) > 2:
        return raw, distinct
    lo_hi = baseline.select(F.col(value).alias("v")).unionByName(actual.select(F.col(value).alias("v")))
    row = lo_hi.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return raw, []
    return raw, [lo + (hi - lo) * j / k for j in range(k + 1)]


def compare(
    baseline: DataFrame,
    actual: DataFrame,
    value: str = "predictions",
    k: int = PSI_BUCKETS,
    quantiles: Sequence[float] | None = None,
) -> Comparison:
    """PSI of ``actual`` against ``baseline`` on column ``value``.

    ``quantiles`` replaces the exact baseline quantile edges (for example approximate ones).
    Only the edges and the per-bin counts (at most k+1 rows per sample) reach the driver.
    """
    spark = baseline.sparkSession
    # Each sample is read twice (edges, then bin counts); both results end up on the driver,
    # so the cached samples are released before returning.
    baseline = baseline.select(value).persist(StorageLevel.MEMORY_AND_DISK)
    actual = actual.select(value).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, edges = _collect_edges(baseline, actual, value, k, quantiles)
        if not edges:
            edges = [0.0, 0.0]
        lit_edges = _literal_edges(edges)
        expected = {r["bin_no"]: r["n"] for r in _counts(baseline, value, lit_edges, (), "n").collect()}
        observed = {r["bin_no"]: r["n"] for r in _counts(actual, value, lit_edges, (), "n").collect()}
    finally:
        baseline.unpersist()
        actual.unpersist()
    m = len(edges)
    e_counts = [int(expected.get(b, 0)) for b in range(1, m)]
    a_counts = [int(observed.get(b, 0)) for b in range(1, m)]
    e_total, a_total = max(sum(e_counts), 1), max(sum(a_counts), 1)
    rows, psi = [], 0.0
    for b in range(1, m):
        e_share = max(e_counts[b - 1] / e_total, PSI_SHARE_FLOOR)
        a_share = max(a_counts[b - 1] / a_total, PSI_SHARE_FLOOR)
        psi += (a_share - e_share) * math.log(a_share / e_share)
        rows.append((b, float(edges[b - 1]), float(edges[b]), e_counts[b - 1], a_counts[b - 1], e_share, a_share))
    bins = spark.createDataFrame(
        rows,
        "bin_no int, lower double, upper double, expected_count bigint, actual_count bigint, "
        "expected_share double, actual_share double",
    )
    summary = spark.createDataFrame(
        [(psi, sum(e_counts), sum(a_counts), int(observed.get(None, 0)))],
        "psi double, expected_in_range bigint, actual_in_range bigint, actual_out_of_range bigint",
    )
    return Comparison(list(edges), bins, summary)


def count_values(sample: DataFrame, by: Sequence[str], value: str, is_baseline: bool) -> DataFrame:
    """A sample as ``by..., value, n, is_baseline``: each distinct value with its number of rows."""
    counted = sample.groupBy(*by, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("is_baseline", F.lit(is_baseline))


def compare_counts(counts: DataFrame, keys: Sequence[str], shared: Sequence[str], k: int = PSI_BUCKETS) -> DataFrame:
    """PSI of every ``keys`` group against the baseline of its ``shared`` keys, all groups in one pass.

    ``counts`` is a materialised table as :func:`count_values` makes it; edges, ranges and bin
    counts are all taken from it. Groups whose baseline quantiles collapse get equal-width edges
    of their own, as a column like all others. Returns ``keys..., rows, psi``.
    """
    keys, shared = list(keys), list(shared)
    base, seen = counts.filter("is_baseline"), counts.filter("not is_baseline")
    quantiles = (
        quantile_edges(base, "value", k, shared, count="n")
        .groupBy(*shared)
        .agg(F.array_sort(F.array_distinct(F.collect_list("edge"))).alias("_q"))
    )
    of_base = base.groupBy(*shared).agg(F.min("value").alias("_blo"), F.max("value").alias("_bhi")).join(quantiles, shared)
    of_seen = seen.groupBy(*keys).agg(F.min("value").alias("_alo"), F.max("value").alias("_ahi"), F.sum("n").alias("rows"))
    wide = equal_width(F.least("_blo", "_alo"), F.greatest("_bhi", "_ahi"), k)
    edges = F.when(F.size("_q") > 2, F.col("_q")).otherwise(wide)
    together = of_seen.join(of_base, shared, "full" if set(keys) == set(shared) else "left")
    # One row for each group, and the edges most groups share only once: bounded by the number of groups.
    groups = together.select(*keys, F.coalesce("rows", F.lit(0)).alias("rows"), edges.alias("_edges")).checkpoint(eager=True)
    edge_sets = F.broadcast(groups.select(*shared, "_edges").distinct())
    number = bin_of(F.col("value"), F.col("_edges")).alias("bin_no")
    expected = base.join(edge_sets, shared).groupBy(*shared, "_edges", number).agg(F.sum("n").alias("expected_count"))
    actual = (
        seen.join(F.broadcast(groups.select(*keys, "_edges")), keys).groupBy(*keys, number).agg(F.sum("n").alias("actual_count"))
    )
    bins = groups.select(*keys, "_edges", F.posexplode(F.slice("_edges", F.lit(2), F.size("_edges"))).alias("_pos", "_upper"))
    counted = (
        bins.withColumn("bin_no", F.col("_pos") + 1)
        .join(expected, [*shared, "_edges", "bin_no"], "left")
        .join(actual, [*keys, "bin_no"], "left")
        .fillna(0, ["expected_count", "actual_count"])
    )
    with_shares = shares(counted, keys)
    psi = with_shares.groupBy(*keys).agg(F.sum(psi_terms(with_shares)).alias("psi"))
    return groups.select(*keys, "rows").join(psi, keys, "left")


def compare_grouped(
    baseline: DataFrame,
    actual: DataFrame,
    by: Sequence[str],
    value: str = "value",
    k: int = PSI_BUCKETS,
) -> DataFrame:
    """PSI per ``by`` group, each group's actual against the same group's baseline.

    Returns ``by..., rows, psi`` for every group present in the baseline or the actual sample.
    """
    ensure_checkpoint_dir(baseline.sparkSession)
    counts = count_values(baseline, by, value, True).unionByName(count_values(actual, by, value, False))
    return compare_counts(counts.checkpoint(eager=True), by, by, k)


def compare_many(
    baseline: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    value: str = "predictions",
    k: int = PSI_BUCKETS,
) -> DataFrame:
    """PSI of every ``keys`` group of ``actual`` against one common baseline: ``keys..., rows, psi``."""
    ensure_checkpoint_dir(baseline.sparkSession)
    counts = count_values(actual, keys, value, False).unionByName(
        count_values(baseline, (), value, True), allowMissingColumns=True
    )
    # The baseline is common to all groups: one set, named by a stored column.
    counts = counts.withColumn("_set", F.lit(0)).checkpoint(eager=True)
    return compare_counts(counts, [*keys, "_set"], ["_set"], k).drop("_set")
