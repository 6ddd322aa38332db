"""Whitening of embeddings: uncorrelated directions of unit variance, numbered by the variance they explain.

Components are rounded down to whole steps. Sums and products of whole numbers are exact, so the
covariance does not depend on how the rows are dealt, and a repeated task changes nothing. Tasks add up
what they read; only totals, as many as a vector has pairs of dimensions, reach the driver. There the
eigenvectors are found in single precision and refined (see ``eigen``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.llm.eigen import WIDE, refined_eigenvectors
from leadspark.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learns. Vectors are meant in steps; ``steps`` of them make 1."""

    steps: int
    #: Distinct vectors fitted, and their sums by dimension.
    count: int
    sums: tuple[int, ...]
    #: A unit row for each direction, its variance, and its share of the variance of all dimensions.
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    #: Largest entry by which the whitened vectors' covariance, as measured, differs from the identity.
    identity_error: float = 0.0

    @property
    def dimensions(self) -> int:
        return len(self.sums)


def counted_steps(vector: Column, steps: int) -> Column:
    """A vector's components in whole steps, rounded down; null if it is empty or has null or non-finite ones."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = a + b
    if total.dtype == np.int64 and (((a ^ total) & (b ^ total)) < 0).any():
        raise OverflowError("vectors are too large to be summed exactly; use fewer steps")
    return total


def _totals(table: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure``, a matrix, over the vectors of ``table``.

    Each task adds up what it reads and sends one row for each row of the matrix; these are added by place.
    """
    names = ["at", "sums"]

    def sent(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()))], names=names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (measure(_rows(batch.column(0))) for batch in batches if batch.num_rows)
        yield from sent(dict(enumerate(reduce(_add, parts, next(parts, np.empty((0, 0)))))))

    def add_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, sums in zip(batch.column(0).to_pylist(), _rows(batch.column(1)) if batch.num_rows else ()):
                totals[at] = _add(totals[at], sums) if at in totals else sums
        yield from sent(totals)

    schema = f"at int, sums array<{kind}>"
    return _rows(table.mapInArrow(add_up, schema).repartition("at").mapInArrow(add_places, schema).toArrow().sort_by("at").column("sums").combine_chunks())


def _products(vectors: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of dimensions."""
    most = len(vectors) * int(np.abs(vectors).max()) ** 2
    if most >= 1 << 63:
        raise OverflowError("vectors are too large to be summed exactly; use fewer steps")
    return vectors.T @ vectors if most >= 1 << 53 else (vectors.T.astype(np.float64) @ vectors.astype(np.float64)).astype(np.int64)


def _whitener(fitted: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    """Maps rows of steps to whitened rows; directions without variance give NaN."""
    middle = np.array([round(s / fitted.count) for s in fitted.sums])
    rest = np.array([(s - int(m) * fitted.count) / fitted.count for s, m in zip(fitted.sums, middle)])
    spread = np.sqrt(np.where(fitted.variances > 0, fitted.variances, np.nan))
    return lambda vectors: ((vectors - middle) - rest) @ fitted.directions.T / spread


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", components: int | None = None, steps: int = 256) -> Whitening | None:
    """Learn the ``components`` directions (all, if None) of most variance from each distinct vector once.

    Vectors that are null, empty or hold null or non-finite components count for nothing, and so do
    those of another length than most (the shorter length, where two are as frequent). Directions
    without variance keep variance 0. Without any vector there is nothing to learn: None.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    counted = vectors.select(counted_steps(F.col(vector_column), steps).alias("vector")).where("vector is not null")
    single = counted.distinct().checkpoint()
    lengths = single.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return None
    length, count = lengths
    single = single.where(F.size("vector") == length)
    sums = [int(x) for x in _totals(single, lambda x: x.sum(axis=0, keepdims=True), "long")[0]]

    # Centred on whole steps before multiplying; what is left of the mean is under half a step.
    middle = np.array([round(s / count) for s in sums])
    rest = np.array([s - int(m) * count for s, m in zip(sums, middle)]).astype(WIDE) / count
    products = _totals(single, lambda x: _products(x - middle), "long")
    covariance = products.astype(WIDE) / count - np.outer(rest, rest)
    variances, directions = refined_eigenvectors(covariance)
    variances = np.where(variances > length * np.finfo(np.float64).eps * variances[0], variances, 0)
    explained = variances / (np.trace(covariance) or 1)
    kept = slice(components)
    fitted = Whitening(steps, count, tuple(sums), *(x[kept].astype(np.float64) for x in (directions.T, variances, explained)))

    whiten = _whitener(fitted)
    covered = _totals(single, lambda x: (lambda z: z.T @ z)(np.nan_to_num(whiten(x))), "double") / count
    error = np.abs(covered - np.diag(fitted.variances > 0)).max(initial=0)
    return Whitening(**{**fitted.__dict__, "identity_error": float(error)})


def whiten_vectors(vectors: DataFrame, fitted: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector's id, its components in whole ``steps``, and ``whitened``: one value for each direction.

    Values are null in directions without variance. Vectors that are null, empty, of another length than
    those fitted, or hold null or non-finite components are left out. Other columns are ignored.
    """
    whiten = _whitener(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = whiten(_rows(batch.column(1)))
                ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
                found = pa.ListArray.from_arrays(ends, pa.array(values.ravel(), from_pandas=True))
                yield pa.RecordBatch.from_arrays([*batch.columns, found], names=["id", "steps", "whitened"])

    counted = vectors.select(F.col(id_column).alias("id"), counted_steps(F.col(vector_column), fitted.steps).alias("steps"))
    usable = counted.where(F.size("steps") == fitted.dimensions)
    kind = usable.schema["id"].dataType.simpleString()
    return usable.mapInArrow(project, f"id {kind}, steps array<long>, whitened array<double>").withColumnRenamed("id", id_column)
