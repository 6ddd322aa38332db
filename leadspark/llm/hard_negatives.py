"""Hard negatives: for an anchor and a positive, the other labels' vectors that score nearly as high.

Scores are exact inner products of whole numbers, found by table look-up (the method of Four Russians).
Eight dimensions of an anchor have 256 subset sums. The bits of one weight in eight dimensions of a
candidate make a byte, which names one of them; adding up the sums by weight gives the full score.

Anchors meet candidates in a grid of blocks, each of bounded size, whatever the labels' sizes are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.llm.whitening import counted_steps
from leadspark.session import ensure_checkpoint_dir

#: Most rows on a side of a block. Smaller tables get smaller blocks, so that all cores have work.
BLOCK_ROWS, LEAST_ROWS = 65536, 1024
#: Candidates and anchors scored at once.
CANDIDATES_AT_ONCE, ANCHORS_AT_ONCE = 4096, 128


class Candidates:
    """A block's vectors as bytes of bits, one byte for each weight and eight dimensions."""

    def __init__(self, vectors: np.ndarray) -> None:
        low, high = min(int(vectors.min()), 0), max(int(vectors.max()), 0)
        #: Bits of a component in two's complement; the last one counts negative.
        self.weights = max((-low - 1).bit_length() if low else 0, high.bit_length()) + 1
        self.top = max(-low, high)
        bits = [np.packbits((vectors >> k) & 1, axis=1, bitorder="little") for k in range(self.weights)]
        self.bytes = np.ascontiguousarray(np.stack(bits).transpose(0, 2, 1))

    def scores(self, anchors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Inner products with all ``anchors``: the first candidate's place, and one row for each candidate."""
        most = anchors.shape[1] * self.top * max(int(np.abs(anchors).max(initial=0)), 1)
        if most >= 1 << 62:
            raise OverflowError("vectors are too large to be scored exactly; use fewer steps")
        kind = np.int32 if most < 1 << 30 else np.int64
        sums = _subset_sums(anchors.astype(kind))
        count = self.bytes.shape[2]
        for begin in range(0, count, CANDIDATES_AT_ONCE):
            some = self.bytes[:, :, begin : begin + CANDIDATES_AT_ONCE]
            total = np.zeros((some.shape[2], len(anchors)), kind)
            looked_up = np.empty_like(total)
            for weight in reversed(range(self.weights)):
                total += total
                for group, names in enumerate(some[weight]):
                    np.take(sums[group], names, axis=0, out=looked_up, mode="clip")
                    total += looked_up
                if weight == self.weights - 1:
                    np.negative(total, out=total)
            yield begin, total


def _subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums over all subsets of each eight dimensions: group, subset as the bits of a byte, anchor."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    padded[: anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + padded[bit::8, None]
    return sums


def _best(columns: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` finds of each column: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, columns))
    sorted_columns = columns[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_columns, sorted_columns)
    return order[place < most]


def _positives(most: int) -> Callable:
    """Finds an anchor's best candidates of its own label; blocks hold one label."""

    def find(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: dict) -> Iterator[tuple[np.ndarray, ...]]:
        others = ids[:, None] != anchors["id"]
        if len(ids) > most:
            limit = np.where(others, scores, np.iinfo(scores.dtype).min)
            others &= scores >= np.partition(limit, len(ids) - most, axis=0)[len(ids) - most]
        rows, columns = np.nonzero(others)
        found = scores[rows, columns].astype(np.int64)
        kept = _best(columns, found, ids[rows], most)
        yield columns[kept], np.zeros(len(kept), np.int64), ids[rows[kept]], found[kept]

    return find


def _negatives(most: int, least_percent: int) -> Callable:
    """Finds, for each positive of an anchor, the best candidates of other labels in its range of scores."""

    def find(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: dict) -> Iterator[tuple[np.ndarray, ...]]:
        positives = anchors["scores"]
        lowest, highest = np.nanmin(positives, axis=1), np.nanmax(positives, axis=1)
        near = (scores >= np.floor(lowest * least_percent / 100)) & (scores <= highest) & (labels[:, None] != anchors["label"])
        rows, columns = np.nonzero(near)
        found = scores[rows, columns].astype(np.int64)
        for k in range(positives.shape[1]):
            limit = positives[columns, k]
            known = ~np.isnan(limit)
            limit = np.where(known, limit, 0).astype(np.int64)
            at = np.flatnonzero(known & (found <= limit) & (100 * found >= least_percent * limit))
            kept = at[_best(columns[at], found[at], ids[rows[at]], most)]
            yield columns[kept], np.full(len(kept), k), ids[rows[kept]], found[kept]

    return find


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _padded(lists: list[list[int]]) -> np.ndarray:
    """Lists of different lengths as rows, filled up with NaN."""
    rows = np.full((len(lists), max(map(len, lists))), np.nan)
    for row, given in zip(rows, lists):
        row[: len(given)] = given
    return rows


def _meet(find: Callable, most: int) -> Callable:
    """Scores each block: its candidates come first and are held, then its anchors stream past."""

    def score(ids: np.ndarray, labels: np.ndarray, held: Candidates, few: pa.RecordBatch) -> pa.RecordBatch:
        anchors = {"id": few.column("id").to_numpy(), "label": few.column("label").to_numpy(), "scores": _padded(few.column("known").to_pylist())}
        found = []
        for first, scores in held.scores(_rows(few.column("vector"))):
            own = slice(first, first + len(scores))
            found += find(scores, ids[own], labels[own], anchors)
        columns, positive, partners, scores = (np.concatenate(x) for x in zip(*found))
        kept = _best(columns * (positive.max(initial=0) + 1) + positive, scores, partners, most)
        out = (anchors["id"][columns], few.column("variant").to_numpy()[columns], positive, partners, scores)
        return pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in out], names=["anchor", "variant", "positive", "id", "score"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, held = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(x).to_numpy() for x in ("room", "cell", "variant")], axis=1)
            keys[:, 2] = keys[:, 2] > 0
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for i, j in zip(edges[:-1], edges[1:]):
                if i == j:
                    continue
                some, block = batch.slice(i, j - i), tuple(keys[i, :2])
                if block != at:
                    at, parts, held = block, [], None
                if not keys[i, 2]:
                    parts.append((some.column("id").to_numpy(), some.column("label").to_numpy(), _rows(some.column("vector"))))
                elif parts or held:
                    if held is None:
                        ids, labels, vectors = (np.concatenate(x) for x in zip(*parts))
                        held, parts = Candidates(vectors), []
                    for begin in range(0, len(some), ANCHORS_AT_ONCE):
                        yield score(ids, labels, held, some.slice(begin, ANCHORS_AT_ONCE))

    return meet


def _search(candidates: DataFrame, anchors: DataFrame, room: Column, find: Callable, most: int, block_rows: int) -> DataFrame:
    """All ``anchors`` against the ``candidates`` of their room, in a grid of blocks; the first ``most`` finds by anchor and positive.

    Each candidate goes to every column of anchors and each anchor to every row of candidates. A side
    has one block for each ``block_rows`` (candidates) or ``BLOCK_ROWS`` (anchors) of its rows, so what is
    sent grows with the rows of one side times the blocks of the other.
    """

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy(room.alias("room")).agg(F.ceil(F.count("*") / size).alias(name))

    grid = blocks(candidates, block_rows, "high").join(blocks(anchors, BLOCK_ROWS, "wide"), "room")
    columns = ["room", "cell", "variant", "id", "label", "vector", "known"]
    high, wide = (F.pmod(F.xxhash64("id", "vector"), F.col(x)) for x in ("high", "wide"))

    def dealt(rows: DataFrame, cells: Column) -> DataFrame:
        return rows.withColumn("room", room).join(grid, "room").withColumn("cell", F.explode(cells)).select(columns)

    held = dealt(candidates, F.transform(F.sequence(F.lit(0), F.col("wide") - 1), lambda k: high * F.col("wide") + k))
    visits = dealt(anchors, F.transform(F.sequence(F.lit(0), F.col("high") - 1), lambda k: k * F.col("wide") + wide))
    found = (
        held.unionAll(visits)
        .repartition("room", "cell")
        .sortWithinPartitions("room", "cell", "variant")
        .mapInArrow(_meet(find, most), "anchor long, variant int, positive long, id long, score long")
    )
    order = Window.partitionBy("anchor", "variant", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    steps: int = 256,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score nearly as high.

    A score is the inner product with the anchor, of components rounded down to whole ``steps`` of 1. An
    anchor's positives are the first other rows of its label, its negatives the first rows of other labels
    that reach ``least_percent`` of the positive's score and don't exceed it. Higher scores come first, then
    smaller ids. All rows are compared, in blocks.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id or label, or a vector that is null, empty or holds null or
    non-finite components, take no part; vectors of different lengths never meet. Ids are whole numbers. A row
    never meets rows of its own id; other rows that repeat an id fill a place each. Anchors that repeat an
    id are searched for apart, if they differ. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.when(F.col(label_column).isNotNull(), F.xxhash64(label_column)).alias("label"),
        counted_steps(F.col(vector_column), steps).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null")
    known = F.lit(None).cast("array<long>")
    candidates = rows.select("id", "label", "vector", F.lit(0).alias("variant"), known.alias("known"))
    variant = F.row_number().over(Window.partitionBy("id").orderBy("label", "vector"))
    anchors = rows.where("is_anchor").select("id", "label", "vector").distinct().withColumn("variant", variant)

    block_rows = max(LEAST_ROWS, min(BLOCK_ROWS, math.ceil(rows.count() / (2 * spark.sparkContext.defaultParallelism))))
    best = _search(
        candidates, anchors.withColumn("known", F.array().cast("array<long>")), F.xxhash64("label", F.size("vector")), _positives(positives), positives, block_rows
    ).checkpoint()
    scores = best.groupBy(F.col("anchor").alias("id"), "variant").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("known"))
    found = _search(
        candidates, anchors.join(scores, ["id", "variant"]), F.size("vector").cast("long"), _negatives(negatives, least_percent), negatives, block_rows
    )
    pairs = best.select("anchor", "variant", (F.col("rank") - 1).cast("long").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor", "variant", "positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
