"""Shuffle a table into shards in two passes, with Spark's own functions only.

The first pass scatters rows over buckets that fit in memory, by a seeded hash; the second shuffles
each bucket (Fisher-Yates) and lays the buckets end to end. Shards are equal stretches of that order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text that one task shuffles in memory.
BUCKET_BYTES = 8 << 20


def text_bytes(text_column: str = "text"):
    return F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows of ``docs`` in random order, dealt to ``shards`` shards whose row counts differ by one at most.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0), which replace
    columns of these names. The order depends on ``seed`` and the rows alone. Null ids and texts
    are rows like others. Rows that are equal in id and text go to one bucket; otherwise copies scatter.
    """
    new = ("shard", "slot")
    columns = [c for c in docs.columns if c not in new]
    row = F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in columns))
    total = docs.agg(F.sum(text_bytes(text_column))).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_BYTES))
    place = F.xxhash64(F.lit(seed), F.col(id_column), F.when(F.col(id_column).isNull(), F.col(text_column)))
    placed = docs.select(F.pmod(place, F.lit(buckets)).cast("int").alias("bucket"), place.alias("place"), row.alias("row"))

    # Where each bucket starts in the whole order: one row per bucket.
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("n"))
    rows = F.sum("n").over(Window.partitionBy())
    starts = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"), rows.alias("rows"))

    # Sorting the buckets of a task and the rows of a bucket first makes a repeated task deal alike.
    shuffled = (
        placed.groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("place", "row"))).alias("items"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.shuffle("items", seed).alias("items"))
        .select("bucket", F.posexplode("items").alias("at", "item"))
    )
    at = F.col("start") + F.col("at")
    # The first (rows mod shards) shards take one row more.
    small, extra = F.floor(F.col("rows") / shards), F.col("rows") % shards
    wide = extra * (small + 1)
    shard = F.when(at < wide, F.floor(at / (small + 1))).otherwise(extra + F.floor((at - wide) / F.greatest(small, F.lit(1))))
    first = F.col("shard") * small + F.least(F.col("shard"), extra)
    return (
        shuffled.join(starts, "bucket")
        .withColumn("shard", shard.cast("int"))
        .select(*(F.col("item.row").getField(c).alias(c) for c in columns), "shard", (at - first).cast("long").alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder of its own below a new ``path``, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").mode("errorifexists").parquet(path)
