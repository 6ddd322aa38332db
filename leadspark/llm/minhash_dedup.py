"""Near-duplicate documents: banded b-bit MinHash candidates, confirmed on full shingle sets.

Each distinct shingle set gets ``BANDS`` x ``BAND_ROWS`` minima. Sets that agree on a whole band
are candidates; the packed low bits of all minima then estimate their similarity, and the sets of
the promising ones are compared in full. Sets at similarity 0.8 share a band with a probability of
1 - 1e-7. Candidates are not paired with each other: each band's bucket first links its members to
its smallest one, and only members that are left in different components are compared further,
in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.llm.components import connected_components
from leadspark.llm.shingles import mix, overlap, shingle_sets
from leadspark.session import ensure_checkpoint_dir

HASHES = 320
BAND_ROWS = 6
BANDS = HASHES // BAND_ROWS
KEPT_BITS = 2
#: Standard deviations by which a similarity estimate may fall short before the full comparison.
ESTIMATE_SLACK = 5.5
#: Sets held in memory while the other members of their bucket stream past.
BLOCK_SETS = 256

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The ``HASHES`` minima of each non-empty set, one column per set."""
    found = np.empty((HASHES, len(sets)), np.uint32)
    for at in range(0, len(sets), 100):
        some = sets[at : at + 100]
        values = (np.concatenate(some) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, some[:-1])])
        hashed = np.empty_like(values)
        for k in range(HASHES):
            np.multiply(values, _FACTORS[k], out=hashed)
            hashed += _SHIFTS[k]
            found[k, at : at + 100] = np.minimum.reduceat(hashed, starts)
    return found


def _bands(lowest: np.ndarray) -> np.ndarray:
    keys = np.empty((lowest.shape[1], BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(lowest.shape[1], np.uint64(band + 1))
        for row in lowest[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
            key = mix(key * np.uint64(31) + row)
        keys[:, band] = key
    return keys.view(np.int64)


def _low_bits(lowest: np.ndarray) -> np.ndarray:
    """The low bits of the scrambled minima, a plane of ``HASHES`` bits for each kept bit."""
    scrambled = mix(lowest.astype(np.uint64))
    planes = [np.packbits((scrambled >> np.uint64(bit) & np.uint64(1)).astype(np.uint8).T, axis=1) for bit in range(KEPT_BITS)]
    return np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.int64)


def _list_column(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(part.column(1).to_pylist(), size)
                some = np.array([len(x) > 0 for x in sets], bool)
                lowest = minima([x for x in sets if len(x)]) if some.any() else np.empty((HASHES, 0), np.uint32)
                bands, bits = np.zeros((len(sets), BANDS), np.int64), np.zeros((len(sets), HASHES * KEPT_BITS // 64), np.int64)
                bands[some], bits[some] = _bands(lowest), _low_bits(lowest)
                sums = [np.array([np.add.reduce(mix(x ^ np.uint64(salt))) if len(x) else 0 for x in sets], np.uint64).view(np.int64) for salt in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) for x in sets], pa.int64()), *map(pa.array, sums), _list_column(bands), _list_column(bits)],
                    names=["id", "n_shingles", "sum_a", "sum_b", "bands", "bits"],
                )

    return sign


def _confirm(size: int, percent: int):
    """Keep the pairs whose full sets are similar; rows of one left text tend to follow each other."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, left = None, None
        for batch in batches:
            keep = []
            ids = batch.column(0).to_pylist()
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                firsts, others = part.column(2), shingle_sets(part.column(3).to_pylist(), size)
                for k, other in enumerate(others):
                    if ids[at + k] != held:
                        held, left = ids[at + k], shingle_sets([firsts[k].as_py()], size)[0]
                    shared = overlap(left, other)
                    keep.append(100 * shared >= percent * (len(left) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirm


class _Block:
    """Shingle sets held in memory, to which other sets are compared in full."""

    def __init__(self, ids: list[int], groups: list[int], sets: list[np.ndarray], percent: int) -> None:
        self.ids, self.percent = ids, percent
        self.groups = np.array(groups, np.int64)
        self.sizes = np.array([len(x) for x in sets])
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]

    def links(self, item: int, group: int, own: np.ndarray) -> Iterator[tuple[int, int]]:
        """One confirmed link from the item to each other component, which then becomes its own."""
        known = self.groups == self.root(group)
        if known.all():
            return
        low, high = np.searchsorted(self.values, own, "left"), np.searchsorted(self.values, own, "right")
        counts = high - low
        hits = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[hits], minlength=len(self.ids))
        alike = (100 * shared >= self.percent * (self.sizes + len(own) - shared)) & ~known
        for k in np.flatnonzero(alike):
            old, new = self.groups[k], self.root(group)
            if old != new:
                yield item, self.ids[k]
                self.groups[self.groups == old] = new
                self.merged[int(old)] = int(new)

    merged: dict[int, int]

    def root(self, group: int) -> int:
        while group in self.merged:
            group = self.merged[group]
        return group


def _compare_blocks(size: int, percent: int):
    """Stream each bucket's members past a block of its outsiders; rows come sorted by block, held ones first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows, block = None, [], None
        for batch in batches:
            found: list[tuple[int, int]] = []
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                bucket, number, held, ids, groups, texts = (x.to_pylist() for x in part.columns)
                sets = shingle_sets(texts, size)
                for k in range(len(ids)):
                    if at != (bucket[k], number[k]):
                        at, rows, block = (bucket[k], number[k]), [], None
                    if held[k] == 0:
                        rows.append((ids[k], groups[k], sets[k]))
                        continue
                    if block is None:
                        block = _Block(*map(list, zip(*rows)), percent)
                        block.merged, rows = {}, []
                    found.extend(block.links(ids[k], groups[k], sets[k]))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return compare


def estimated_similarity(a, b):
    """Similarity estimated from packed low bits: the share of equal values, less chance agreement."""
    words = HASHES // 64
    differing = [
        F.bit_count(
            F.expr(
                " | ".join(f"(element_at({a}, {plane * words + k + 1}) ^ element_at({b}, {plane * words + k + 1}))" for plane in range(KEPT_BITS))
            )
        )
        for k in range(words)
    ]
    equal = F.lit(1.0) - sum(differing[1:], differing[0]) / F.lit(float(HASHES))
    chance = 0.5**KEPT_BITS
    return (equal - F.lit(chance)) / F.lit(1 - chance)


def _least_estimate(similarity: float) -> float:
    chance = 0.5**KEPT_BITS
    agree = chance + (1 - chance) * similarity
    return similarity - ESTIMATE_SLACK * (agree * (1 - agree) / HASHES) ** 0.5 / (1 - chance)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (smallest id reachable
    over links, itself included) and ``kept`` (the id is its component's smallest). Texts are used
    whole. Null, empty and blank texts have no shingles and link with nothing; a text shorter than
    a shingle counts as one shingle. Ids are integers; rows that repeat an id keep their own
    ``n_shingles``, and rows without an id form no link and have null ``component_id``. Other
    columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = texts.mapInArrow(
        _signatures(shingle_words), "id long, n_shingles long, sum_a long, sum_b long, bands array<long>, bits array<long>"
    ).checkpoint()
    identity = ["n_shingles", "sum_a", "sum_b"]

    # One representative for each distinct set.
    filled = signed.where("n_shingles > 0 and id is not null")
    sets = filled.groupBy(*identity).agg(F.min(F.struct("id", "bands", "bits")).alias("s")).select(*identity, "s.*").checkpoint()

    # Buckets of sets that agree on a band, each led by its smallest id.
    keyed = sets.select("id", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    members = keyed.join(shared, "bucket").where("id != leader").checkpoint()

    bits = sets.select("id", "bits")
    hopeful = (
        members.select("leader", "id")
        .distinct()
        .join(bits.withColumnRenamed("bits", "own"), "id")
        .join(bits.selectExpr("id leader", "bits led"), "leader")
        .where(estimated_similarity("own", "led") >= _least_estimate(percent / 100))
        .select("leader", "id")
    )
    # The texts that share a bucket, set aside once: most documents share none.
    compared = members.select("id").unionAll(members.select("leader")).distinct()
    unique_texts = texts.join(compared, "id", "left_semi")
    if _repeats_ids(signed):
        unique_texts = unique_texts.groupBy("id").agg(F.max("text").alias("text"))
    unique_texts = unique_texts.checkpoint()
    links = (
        hopeful.join(unique_texts, "id")
        .join(unique_texts.selectExpr("id leader", "text led"), "leader")
        .select("leader", "id", "led", "text")
        .mapInArrow(_confirm(shingle_words, percent), "leader long, id long")
        .checkpoint()
    )
    groups = connected_components(links)

    # Members of a bucket that are still apart: hold the outsiders in blocks, stream all members past.
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").selectExpr(
        "bucket", "id", "coalesce(component, id) component"
    )
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"))
    apart = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).component.alias("main"), F.count("*").alias("groups"), F.sum("n").alias("n"), F.max("n").alias("top"), F.bit_xor("ids").alias("ids"))
        .where("groups > 1")
        .groupBy("ids", "n")  # bands often repeat a bucket with the same members
        .agg(F.min(F.struct("bucket", "main", "top")).alias("b"))
        .selectExpr("b.bucket", "b.main", f"int(ceil((n - b.top) / {BLOCK_SETS})) blocks")
    )
    open_rows = placed.join(apart, "bucket")
    held = open_rows.where("component != main").selectExpr("bucket", "int(pmod(xxhash64(id), blocks)) block", "0 streamed", "id", "component")
    streamed = open_rows.selectExpr("bucket", "explode(sequence(0, blocks - 1)) block", "1 streamed", "id", "component")
    more = (
        held.unionAll(streamed)
        .join(unique_texts, "id")
        .select("bucket", "block", "streamed", "id", "component", "text")
        .repartition("bucket", "block")
        .sortWithinPartitions("bucket", "block", "streamed", "id")
        .mapInArrow(_compare_blocks(shingle_words, percent), "a long, b long")
        .checkpoint()
    )
    if not more.isEmpty():
        groups = connected_components(links.unionAll(more))

    # Rows with equal sets follow their representative; its component may have a smaller id.
    placed_sets = sets.join(groups.withColumnRenamed("node", "id"), "id", "left").select(*identity, F.coalesce("component", "id").alias("component_id"))
    alone = signed.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return (
        filled.select("id", *identity)
        .join(placed_sets, identity)
        .select("id", "n_shingles", "component_id")
        .unionAll(alone)
        .select(F.col("id").alias(id_column), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )


def _repeats_ids(signed: DataFrame) -> bool:
    return not signed.where("id is not null").groupBy("id").count().where("count > 1").isEmpty()
