"""Connected components of a link table, as repeated joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import ensure_checkpoint_dir


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked node: columns ``node``, ``component``.

    ``links`` holds two columns of ids, in either order and with repeats; loops and nulls are
    ignored. A node that is the smallest of its component has no row, nor has one without links.
    Every round hooks each node's neighbours to its smallest neighbour (large star, then small
    star), so chains shrink geometrically. Links stay in one distributed table that is
    checkpointed each round; only its count and checksum reach the driver.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    stars = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), F.col(a).alias("a"), F.col(b).alias("b"))
        .where("a != b")
        .select("hi", "lo")
        .distinct()
        .checkpoint()
    )
    before = _state(stars)
    while before[0]:
        both = stars.selectExpr("hi u", "lo v").unionAll(stars.selectExpr("lo u", "hi v"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, "u").selectExpr("v hi", "m lo").distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").where("lo > m").selectExpr("lo hi", "m lo")
        stars = small.unionAll(lowest.selectExpr("hi", "m lo")).distinct().checkpoint()
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars.selectExpr("hi node", "lo component")
