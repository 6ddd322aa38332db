"""Exact selection: the values at given places of sorted columns, without sorting them.

One pass counts each column's values by their leading bits, which tells the exact range of values that
holds each wanted place. A second pass keeps the values of these few ranges only. Both passes count
whole batches of a column inside the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a double below the leading ones: sign, exponent and eight bits of the fraction lead.
REST_BITS = 44


def matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as the columns of a matrix."""
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).T)


def _leading_bits(values: np.ndarray) -> np.ndarray:
    """Leading bits of doubles as whole numbers in the order of the values."""
    bits = (values + 0.0).view(np.int64)
    return (bits ^ ((bits >> 63) & np.int64(2**63 - 1))) >> REST_BITS


def _count_equal(values: DataFrame, select: Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``at, lead, value, n``: how often each value that ``select`` returns for a column occurs, with its leading bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in enumerate(matrix(batch.column(0)) if batch.num_rows else ()):
                found, n = np.unique(select(at, column), return_counts=True)
                lead = found if found.dtype == np.int64 else _leading_bits(found)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), at, np.int32)), pa.array(lead), pa.array(found.astype(np.float64)), pa.array(n)], names=["at", "lead", "value", "n"])

    return values.select("inputs").mapInArrow(count, "at int, lead long, value double, n long").groupBy("at", "lead", "value").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Found:
    """A value and the first and last place, from 1, that it takes in its sorted column."""

    value: float
    first: int
    last: int


def values_at(values: DataFrame, size: int, places: Callable[[int], Sequence[int]]) -> tuple[int, list[dict[int, Found]]]:
    """The number of rows and, for each column, what stands at the ``places`` (from 1) wanted for that number.

    ``values`` holds one array ``inputs`` of ``size`` doubles a row, none of them null; it is read twice.
    NaN is the largest value. The driver gets a count for each leading bits that occur.
    """
    counted = _count_equal(values, lambda at, column: _leading_bits(column)).select("at", "lead", "n").toArrow().sort_by([("at", "ascending"), ("lead", "ascending")])
    columns, leads, n = (counted.column(x).to_numpy() for x in ("at", "lead", "n"))
    rows = int(n[columns == 0].sum())
    wanted = np.unique(np.array(places(rows), np.int64)) if rows else np.array([], np.int64)
    if not len(wanted):
        return rows, [{} for _ in range(size)]
    ranges, kept = [], []
    for at in range(size):
        own = slice(*np.searchsorted(columns, [at, at + 1]))
        upto = np.cumsum(n[own])
        holding = np.searchsorted(upto, wanted)
        kept.append(leads[own][np.unique(holding)])
        ranges += [(at, int(leads[own][x]), int(upto[x] - n[own][x]), wanted[holding == x].tolist()) for x in np.unique(holding)]
    # A few ranges for each column.
    held = F.broadcast(values.sparkSession.createDataFrame(ranges, "at int, lead long, below long, wanted array<long>"))
    inside = _count_equal(values, lambda at, column: column[np.isin(_leading_bits(column), kept[at])])
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("at", "lead").orderBy("value"))
    placed = inside.join(held, ["at", "lead"]).withColumn("upto", upto)
    covered = F.filter("wanted", lambda p: (p <= F.col("upto")) & (p > F.col("upto") - F.col("n")))
    found: list[dict[int, Found]] = [{} for _ in range(size)]
    for row in placed.select("at", "value", "n", "upto", covered.alias("covered")).where(F.size("covered") > 0).collect():
        found[row["at"]].update(dict.fromkeys(row["covered"], Found(row["value"], row["upto"] - row["n"] + 1, row["upto"])))
    return rows, found


def row_at(rows: DataFrame, value: Column, key: Column, places: Callable[[int], Sequence[int]]) -> tuple[int, dict[int, tuple[float, float | None]]]:
    """The number of rows and the ``(value, key)`` of those at ``places`` when sorted by value, then key.

    Both are numbers that doubles hold exactly. ``key`` is None where the row is the first of its
    value, so that the value alone tells. ``rows`` is read twice, and twice more for each value that
    several rows share and whose rows a place divides.
    """
    count, (found,) = values_at(rows.select(F.array(value.cast("double")).alias("inputs")), 1, places)
    divided: dict[float, list[int]] = {}
    for place, one in found.items():
        if place > one.first:
            divided.setdefault(one.value, []).append(place - one.first + 1)
    keys = {}
    for shared, inner in divided.items():
        same = rows.where(value.cast("double") == F.lit(shared)).select(F.array(key.cast("double")).alias("inputs"))
        keys[shared] = values_at(same, 1, lambda _, inner=inner: inner)[1][0]
    return count, {p: (x.value, keys[x.value][p - x.first + 1].value if p > x.first else None) for p, x in found.items()}
