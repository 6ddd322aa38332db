"""Drift of many columns at once, without sorting them and without a row for each value.

The baseline's quantiles are found by selection (see :mod:`leadspark.operators.selection`). A last pass
then counts the values in each bin, whole batches of a column at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.config import PSI_BUCKETS, PSI_SHARE_FLOOR
from leadspark.operators.selection import Found, matrix, values_at


def edges_of_columns(values: DataFrame, size: int, k: int = PSI_BUCKETS) -> list[list[float]]:
    """The k+1 exact quantile edges of each column, as :func:`~leadspark.operators.drift.quantile_edges` gives them.

    ``values`` holds one array ``inputs`` of ``size`` doubles a row, none of them null or NaN; it is read
    twice. Without rows there are no edges.
    """

    def steps(rows: int) -> list[tuple[int, int]]:
        """Place j(n-1)/k of the sorted column, from 0, as a whole number and k-ths."""
        return [divmod(j * (rows - 1), k) for j in range(k + 1)]

    rows, found = values_at(values, size, lambda rows: [1 + whole + more for whole, part in steps(rows) for more in (0, int(part > 0))])

    def edge(column: dict[int, Found], whole: int, part: int) -> float:
        low, high = column[1 + whole].value, column[1 + whole + int(part > 0)].value
        return low if low == high else low + (high - low) * (part / k)

    return [[edge(column, *step) for step in steps(rows)] if column else [] for column in found]


def _equal_width(ranges: list[tuple[float | None, float | None]], k: int) -> list[float]:
    known = [x for pair in ranges for x in pair if x is not None]
    return [min(known) + (max(known) - min(known)) * j / k for j in range(k + 1)] if known else []


def _count_bins(values: DataFrame, columns: Sequence[str], common: Mapping[str, np.ndarray], own: Mapping[str, Mapping[str, np.ndarray]], k: int) -> DataFrame:
    """Values in each bin: ``at, sample, edges_of, n_0, n_1, ...``; a null ``sample`` is the baseline.

    Columns have ``common`` edges, or edges for each sample of their ``own`` (``edges_of``).
    """

    def bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Bin from 0, or k for values outside the edges."""
        inside = (values >= edges[0]) & (values <= edges[-1])
        return np.where(inside, np.searchsorted(edges[1:-1], values, "right"), k)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, str | None, str | None], np.ndarray] = {}

        def add(at: int, sample: str | None, edges_of: str | None, n: np.ndarray) -> None:
            key = (at, sample, edges_of)
            total[key] = total[key] + n if key in total else n

        for batch in batches:
            if not batch.num_rows:
                continue
            samples = batch.column(0).dictionary_encode()
            names, codes = samples.dictionary.to_pylist(), samples.indices.fill_null(len(samples.dictionary)).to_numpy()
            baseline = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for at, (column, value) in enumerate(zip(columns, matrix(batch.column(2)))):
                if column in common:
                    bin_no = bins(value, common[column])
                    counts = np.bincount(codes * (k + 1) + bin_no, minlength=(len(names) + 1) * (k + 1)).reshape(-1, k + 1)
                    for name, n in zip(names, counts):
                        add(at, name, None, n)
                    add(at, None, None, np.bincount(bin_no[baseline], minlength=k + 1))
                    continue
                for name, edges in own[column].items():
                    add(at, None, name, np.bincount(bins(value[baseline], edges), minlength=k + 1))
                    if name in names:
                        add(at, name, name, np.bincount(bins(value[codes == names.index(name)], edges), minlength=k + 1))
        if total:
            keys = list(zip(*total))
            counted = np.stack(list(total.values()), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[0], pa.int32()), pa.array(keys[1], pa.string()), pa.array(keys[2], pa.string()), *map(pa.array, counted[:k])],
                names=["at", "sample", "edges_of", *(f"n_{b}" for b in range(k))],
            )

    schema = "at int, sample string, edges_of string, " + ", ".join(f"n_{b} long" for b in range(k))
    return values.mapInArrow(count, schema).groupBy("at", "sample", "edges_of").agg(*[F.sum(f"n_{b}").alias(f"n_{b}") for b in range(k)])


def _psi(expected: Sequence[int], actual: Sequence[int]) -> float:
    def shares(counts: Sequence[int]) -> list[float]:
        total = max(sum(counts), 1)
        return [max(n / total, PSI_SHARE_FLOOR) for n in counts]

    return sum((a - e) * math.log(a / e) for a, e in zip(shares(actual), shares(expected)))


def compare_columns(rows: DataFrame, columns: Sequence[str], sample: str, is_baseline: str, values: str, k: int = PSI_BUCKETS) -> DataFrame:
    """PSI of every column in every sample against the column's baseline rows: ``sample, column, rows, psi``.

    The array ``values`` holds a number for each of ``columns``, none of them null or NaN. ``sample`` names the sample a row belongs to, if any; a row may count for the baseline as well. Where a
    column's baseline quantiles collapse, equal-width edges span the baseline and each sample. Only
    edges and bin counts reach the driver: some for each pair of sample and column.
    """
    columns = list(columns)
    wide = rows.select(
        F.col(sample).cast("string").alias("sample"), F.coalesce(is_baseline, F.lit(False)).alias("is_baseline"), F.col(values).cast("array<double>").alias("inputs")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        baseline = wide.where("is_baseline")
        edges = {c: np.array(sorted(set(e))) for c, e in zip(columns, edges_of_columns(baseline, len(columns), k))}
        common = {c: e for c, e in edges.items() if len(e) > 2}
        collapsed = {c: F.get("inputs", F.lit(at)) for at, c in enumerate(columns) if c not in common}
        ends = [f(value).alias(f"{name}_{c}") for c, value in collapsed.items() for name, f in (("low", F.min), ("high", F.max))]
        whole = baseline.agg(F.count("*").alias("rows"), *ends).first()
        sizes = {r["sample"]: r for r in wide.where("sample is not null").groupBy("sample").agg(F.count("*").alias("rows"), *ends).collect()}
        own = {
            c: {s: np.array(e) for s, r in sizes.items() if (e := _equal_width([(x[f"low_{c}"], x[f"high_{c}"]) for x in (whole, r)], k))}
            for c in collapsed
        }
        counts = {(r["at"], r["sample"], r["edges_of"]): r[3:] for r in _count_bins(wide, columns, common, own, k).collect()}
    finally:
        wide.unpersist()
    found = []
    for at, column in enumerate(columns):
        for name, size in sizes.items():
            edges_of = None if column in common else name
            bins = len(common[column]) - 1 if column in common else k
            expected, actual = (counts.get((at, x, edges_of), (0,) * k)[:bins] for x in (None, name))
            found.append((name, column, size["rows"], _psi(expected, actual)))
    return rows.sparkSession.createDataFrame(found, "sample string, column string, rows long, psi double")
