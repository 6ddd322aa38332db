"""Near-duplicate embeddings: an exact range join by angle within each label.

A few vectors serve as pivots. Every vector belongs to the cell of its nearest pivot, and visits each
other cell that the triangle inequality does not rule out. Cells join independently, in blocks: a
block of a cell's own vectors is held while the cell's visitors stream past. Equal vectors are
joined once for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.llm.components import connected_components
from leadspark.session import ensure_checkpoint_dir

#: Vectors in a block, and about the most pivots there are (they are broadcast).
BLOCK_VECTORS, MOST_PIVOTS = 2048, 256
#: Radians by which rounding may blur an angle between vectors.
BLUR = 1e-6


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    rows = np.array(vectors.to_pylist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def _assign(shared):
    """Angle from each vector to every pivot of its group (label and length), and the nearest."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = shared.value
        for batch in batches:
            groups, sizes = batch.column(1).to_pylist(), batch.column(2).value_lengths().to_pylist()
            angles: list[list[float]] = [[] for _ in groups]
            for group in set(zip(groups, sizes)) & set(pivots):
                rows = [k for k, x in enumerate(zip(groups, sizes)) if x == group]
                for k, found in zip(rows, _angles(_unit(batch.column(2).take(pa.array(rows))), pivots[group]).tolist()):
                    angles[k] = found
            nearest = [int(np.argmin(x)) if x else 0 for x in angles]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest, pa.int32()), pa.array(angles, pa.list_(pa.float64()))],
                names=["id", "grp", "vector", "copies", "cell", "angles"],
            )

    return assign


class _Held:
    """A block of unit vectors with the components known among them and their partners."""

    def __init__(self, rows: list[tuple[int, int, pa.Scalar]]) -> None:
        self.ids = np.array([x[0] for x in rows])
        self.vectors = np.concatenate([x[1] for x in rows])
        self.links = np.zeros(len(rows), np.int64)
        self.group = np.arange(len(rows))

    def meet(self, ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """Count the visitors' links; yield links that join what was apart, one for each part."""
        near = (vectors @ self.vectors.T >= least) & (ids[:, None] != self.ids)
        self.links += copies @ near
        for k in np.flatnonzero(near.any(axis=1)):
            partners = np.flatnonzero(near[k])
            groups, first = np.unique(self.group[partners], return_index=True)
            for one in partners[first]:
                yield int(ids[k]), int(self.ids[one])
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]


def _join_blocks(least: float):
    """Stream visitors past the held vectors of each block; rows come sorted by block, held ones first."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows, held = None, [], None

        def counts() -> list[tuple[int, int | None, int | None]]:
            return [(int(i), None, int(n)) for i, n in zip(held.ids, held.links)] if held else []

        def out(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(3)], names=["id", "partner", "links"])

        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                keys = list(zip(*(part.column(k).to_pylist() for k in range(4))))
                edges = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
                found: list = []
                for i, j in zip(edges[:-1], edges[1:]):
                    if at != keys[i][:3]:
                        found += counts()
                        at, rows, held = keys[i][:3], [], None
                    some = part.slice(i, j - i)
                    ids, vectors = some.column(4).to_numpy(), _unit(some.column(5))
                    if keys[i][3] == 0:
                        rows += zip(ids, vectors[:, None])
                        continue
                    if held is None:
                        held, rows = _Held(rows), []
                    found += [(a, b, None) for a, b in held.meet(ids, vectors, some.column(6).to_numpy(), least)]
                yield out(found)
        yield out(counts())

    return join


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", least_cosine: float = 0.93
) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least_cosine`` or more, and group them by links.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable, itself included) and ``kept`` (the id is that smallest one). Cosines are
    computed in double precision. Vectors that are null, empty, zero or hold null or non-finite
    components, rows with a null label or id, and vectors of different lengths link with nothing.
    Rows that repeat an id count as copies of their vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col(vector_column)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = F.coalesce(sound & F.col(label_column).isNotNull() & F.col(id_column).isNotNull(), F.lit(False))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("grp"), F.when(usable, vector).alias("vector"))
    usable_rows = rows.where("vector is not null")
    single = usable_rows.groupBy("grp", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "grp", "vector", "copies").checkpoint()

    # Pivots: one vector in so many, by a hash of its id; together about MOST_PIVOTS at any input size.
    spacing = max(BLOCK_VECTORS, -(-single.count() // MOST_PIVOTS))
    pivots: dict = {}
    for row in single.where(F.pmod(F.xxhash64("id"), F.lit(spacing)) == 0).orderBy("id").select("grp", "vector").collect():
        pivots.setdefault((row.grp, len(row.vector)), []).append(row.vector)
    shared = spark.sparkContext.broadcast({k: _unit(pa.array(x)) for k, x in pivots.items()})

    kind = single.schema["vector"].dataType.simpleString()
    label = single.schema["grp"].dataType.simpleString()
    placed = single.mapInArrow(_assign(shared), f"id long, grp {label}, vector {kind}, copies long, cell int, angles array<double>").withColumn(
        "grp", F.struct("grp", F.size("vector").alias("length"))
    )
    own_angle = F.when(F.size("angles") > 0, F.get("angles", F.col("cell"))).otherwise(0.0)
    cells = placed.groupBy("grp", "cell").agg(F.max(own_angle).alias("radius"), F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    held = placed.join(cells, ["grp", "cell"]).select(
        "grp", "cell", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), F.lit(0).alias("visits"), "id", "vector", "copies"
    )
    # A partner in a cell lies within its radius of the pivot and, being at home there, no nearer to
    # another pivot: both bound the angles of vectors that can have partners in the cell.
    limit = float(np.arccos(least_cosine)) + BLUR
    angle = F.get("angles", F.col("cell"))
    reachable = (F.size("angles") == 0) | ((angle <= F.col("radius") + limit) & (angle - F.array_min("angles") <= 2 * limit))
    visits = (
        placed.withColumnRenamed("cell", "home")
        .join(cells, "grp")
        .where(reachable)
        .select("grp", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("visits"), "id", "vector", "copies")
    )
    found = (
        held.unionAll(visits)
        .withColumn("grp", F.xxhash64("grp"))
        .repartition("grp", "cell", "block")
        .sortWithinPartitions("grp", "cell", "block", "visits", "id")
        .mapInArrow(_join_blocks(least_cosine), "id long, partner long, links long")
        .checkpoint()
    )
    groups = connected_components(found.where("partner is not null").select("id", "partner"))
    linked = (
        single.join(found.where("links is not null").select("id", "links"), "id")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("grp", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    together = usable_rows.join(linked, ["grp", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return together.unionAll(alone).select(F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
