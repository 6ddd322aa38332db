"""Prioritisation: TLV scores, execution groups, best line per customer and contact order."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.config import DELIVERY_COLUMNS, DELIVERY_TABLE, GROUP_COUNT, GROUP_CUTS_PER_MILLE
from leadspark.functions import features as fx
from leadspark.functions.text import null_if_token, zero_pad_code
from leadspark.operators.ranking import ordinal_rank
from leadspark.operators.selection import row_at


def with_tlv(lines: DataFrame, prob: str = "prob") -> DataFrame:
    """Adds imputed contact probability and amount, freshness weight and the TLV score."""
    return lines.withColumns(
        {
            "prob_value_contact": fx.contact_probability("prob_value_contact"),
            "monto": fx.amount("monto"),
            "prob_frescura": fx.freshness_weight("grp_campecs06m"),
        }
    ).withColumn(
        "puntuacion_tlv",
        fx.tlv(F.col(prob), F.col("prob_value_contact"), F.col("monto"), F.col("prob_frescura")),
    )


def group_of_rank(rank: Column, n: Column, cuts: tuple[int, ...] = GROUP_CUTS_PER_MILLE) -> Column:
    """Execution group of ascending rank r of n: 10 minus the cuts c with 1000(r-1) > c(n-1)."""
    passed = [F.when(F.lit(1000) * (rank - 1) > F.lit(c) * (n - 1), 1).otherwise(0) for c in cuts]
    total = passed[0]
    for p in passed[1:]:
        total = total + p
    return (F.lit(len(cuts) + 1) - total).cast("int")


def tlv_ranks(scored: DataFrame, key: str = "rec_id", buckets: int | None = None) -> DataFrame:
    """Ascending TLV rank 1..n (ties by ascending ``key``) and n, for lines with a TLV.

    Lines without a TLV are returned too, with null rank and null n.
    """
    has = scored.filter(F.col("puntuacion_tlv").isNotNull())
    ranked = ordinal_rank(
        has, [F.col("puntuacion_tlv").asc(), F.col(key).asc()], "tlv_rank", "tlv_lines", buckets
    )
    missing = scored.filter(F.col("puntuacion_tlv").isNull()).withColumns(
        {"tlv_lines": F.lit(None).cast("long"), "tlv_rank": F.lit(None).cast("long")}
    )
    return ranked.unionByName(missing)


def with_groups(scored: DataFrame, key: str = "rec_id") -> DataFrame:
    """Adds ``grupo_ejec_tlv``: group 1 holds the highest TLV, 10 the lowest; ties go by ``key``.

    Only the line that opens each group is sought; every line is then compared with these few, so none
    is sorted or sent anywhere. ``scored`` is evaluated once more to find them. ``key`` is a whole number
    below 2^53.
    """
    tlv = F.col("puntuacion_tlv")
    slim = scored.select("puntuacion_tlv", key).where(tlv.isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)

    def opening_ranks(n: int) -> list[int]:
        """The first rank r with 1000(r-1) > c(n-1), for each cut c that a rank passes."""
        return [r for c in GROUP_CUTS_PER_MILLE if (r := c * (n - 1) // 1000 + 2) <= n]

    try:
        n, opening = row_at(slim, tlv, F.col(key), opening_ranks)
    finally:
        slim.unpersist()
    passed = F.lit(0)
    for value, first_key in (opening[r] for r in opening_ranks(n)):
        is_past = tlv >= F.lit(value) if first_key is None else (tlv > F.lit(value)) | ((tlv == F.lit(value)) & (F.col(key) >= F.lit(int(first_key))))
        passed = passed + is_past.cast("int")
    return scored.withColumn("grupo_ejec_tlv", F.when(tlv.isNotNull(), F.lit(GROUP_COUNT) - passed).cast("int"))


def best_per_customer(scored: DataFrame, customer: str = "key_value", key: str = "rec_id") -> DataFrame:
    """Each customer's highest-TLV line, ties to the lower ``key``; null customers form one.

    A max aggregate rather than a window: partial aggregation collapses every customer per map
    task, so a customer holding a large share of the lines never lands whole in one task.
    """
    payload = [c for c in scored.columns if c not in (customer,)]
    best = F.max(
        F.struct(
            F.col("puntuacion_tlv").alias("_tlv"),
            (-F.col(key)).alias("_neg_key"),
            *[F.col(c).alias(c) for c in payload],
        )
    ).alias("_best")
    return (
        scored.filter(F.col("puntuacion_tlv").isNotNull())
        .groupBy(customer)
        .agg(best)
        .select(customer, *[F.col(f"_best.{c}").alias(c) for c in payload])
    )


def with_contact_order(customers: DataFrame, key: str = "rec_id", buckets: int | None = None) -> DataFrame:
    """``orden`` 1..m by descending TLV, ties by ascending ``key``."""
    return ordinal_rank(customers, [F.col("puntuacion_tlv").desc(), F.col(key).asc()], "orden", None, buckets)


def replica_columns(
    table_name: str = DELIVERY_TABLE, run_date: dt.date | str | None = None
) -> list[Column]:
    """Delivery layout of prioritised lines, except ``orden``.

    Expects ``partition``, ``key_value``, ``codunicocli``, ``puntuacion_tlv``,
    ``grupo_ejec_tlv``, ``prob`` and the imputed ``monto``.
    """
    run_date = run_date or dt.date.today()
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return [
        F.col("partition").alias("codmes"),
        F.lit("1").alias("tipdoc"),
        null_if_token("key_value").alias("coddoc"),
        F.col("puntuacion_tlv").alias("puntuacion"),
        F.lit(table_name).alias("modelo"),
        F.lit(run_date.strftime("%Y%m%d")).alias("fec_replica"),
        F.col("grupo_ejec_tlv").cast("int").alias("grupo_ejec"),
        F.col("prob").alias("score"),
        zero_pad_code(null_if_token("codunicocli")).alias("variable1"),
        F.col("monto").alias("variable2"),
        F.lit("").alias("variable3"),
    ]


def delivery_rows(
    prioritised: DataFrame,
    table_name: str = DELIVERY_TABLE,
    run_date: dt.date | str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """One delivery row per customer: best line, contact order and the delivery layout."""
    best = best_per_customer(prioritised)
    ordered = with_contact_order(best, buckets=buckets)
    laid_out = ordered.select("orden", *replica_columns(table_name, run_date))
    return laid_out.select(*DELIVERY_COLUMNS)


def delivery_file_name(table_name: str, period: str) -> str:
    """``scr_{table lower-cased, blanks as _}_{period}.txt``."""
    return f"scr_{table_name.lower().replace(' ', '_')}_{period}.txt"




def sketch_groups(
    scored: DataFrame, key: str = "rec_id", resolution: int = 2000, accuracy: int = 10_000
) -> DataFrame:
    """Execution groups from a quantile sketch of the TLV, without a full global rank.

    The sketch cuts the TLV range into about ``resolution`` value buckets; a bucket's exact size
    comes from one aggregation, and the prefix sums of these sizes give every bucket's first
    rank. A bucket whose ranks all fall in one group gives that group to its lines directly;
    only the lines of the few buckets that straddle a cut are ranked exactly (and a tied block
    is still split by ``key``). Lines without a TLV get a null group. Returns the input columns
    plus ``grupo_ejec_tlv``.
    """
    spark = scored.sparkSession
    has = scored.filter(F.col("puntuacion_tlv").isNotNull())
    qs = [i / resolution for i in range(1, resolution)]
    sketch = has.agg(F.percentile_approx("puntuacion_tlv", qs, accuracy).alias("q")).first()["q"] or []
    cuts = sorted({float(v) for v in sketch if v == v and abs(v) != float("inf")})
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="puntuacion_tlv", outputCol="_bucket", handleInvalid="keep").transform(has)
    sizes = sorted((int(r["_bucket"]), int(r["n"])) for r in bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _, c in sizes)

    def group(r: int) -> int:
        return GROUP_COUNT - sum(1 for c in GROUP_CUTS_PER_MILLE if 1000 * (r - 1) > c * (n - 1))

    plan, straddling, start, before = [], [], 0, 0
    for b, c in sizes:
        first, last = group(start + 1), group(start + c)
        if first == last:
            plan.append((float(b), first, None))
        else:
            plan.append((float(b), None, start - before))
            straddling.append(b)
            before += c
        start += c
    # One row per bucket: bounded by the sketch resolution.
    table = F.broadcast(spark.createDataFrame(plan, "_b double, _group int, _offset long"))
    joined = bucketed.join(table, bucketed["_bucket"] == table["_b"]).drop("_b")
    direct = joined.filter(F.col("_group").isNotNull()).withColumn("grupo_ejec_tlv", F.col("_group"))
    edge_rows = joined.filter(F.col("_group").isNull())
    ranked = ordinal_rank(edge_rows, [F.col("puntuacion_tlv").asc(), F.col(key).asc()], "_r")
    exact = ranked.withColumn("grupo_ejec_tlv", group_of_rank(F.col("_offset") + F.col("_r"), F.lit(n))).drop("_r")
    missing = scored.filter(F.col("puntuacion_tlv").isNull()).withColumn("grupo_ejec_tlv", F.lit(None).cast("int"))
    cols = scored.columns + ["grupo_ejec_tlv"]
    return direct.select(*cols).unionByName(exact.select(*cols)).unionByName(missing.select(*cols))


__all__ = [
    "GROUP_COUNT",
    "best_per_customer",
    "delivery_file_name",
    "delivery_rows",
    "group_of_rank",
    "replica_columns",
    "sketch_groups",
    "tlv_ranks",
    "with_contact_order",
    "with_groups",
    "with_tlv",
]
