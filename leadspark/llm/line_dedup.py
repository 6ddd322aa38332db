"""Repeated lines across documents, found with two Bloom filters and confirmed exactly.

A first pass over the texts fills a filter of lines seen once and one of lines seen again; the
partitions' filters are merged piece by piece. A second pass sends only lines of the second filter
through a shuffle, where their documents are counted exactly. Lines that occur once, most of a
corpus, never leave their task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import ensure_checkpoint_dir

WHITE = b" \t\n\v\f\r"
#: Filter bits for each line, and the bounds of a filter's size (at most 64 MB, which is broadcast).
BITS_PER_LINE = 16
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29
PROBES = 3
PIECE = 4096


def line_keys(text: str | None) -> list[bytes]:
    """Each line's comparison key: ASCII white space stripped at both ends, A-Z lower-cased."""
    return [x.strip(WHITE) for x in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")]


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _distinct(texts: list[str | None], least_chars: int, least_words: int) -> Iterator[list[bytes]]:
    """Digests of the distinct keys of each text that are long enough to count."""
    for text in texts:
        keys = set(line_keys(text))
        if least_words:
            keys = {x for x in keys if len(x.split()) >= least_words}
        yield [_digest(x) for x in keys if len(x) >= least_chars and (least_chars < 2 or len(x.decode("utf-8", "surrogatepass")) >= least_chars)]


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """The filter positions of each digest, one row per probe."""
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return np.stack([(halves[:, 0] + np.uint64(k) * (halves[:, 1] | np.uint64(1))) % np.uint64(bits) for k in range(PROBES)])


def _contains(filter_bytes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (filter_bytes[positions >> np.uint64(3)] >> (positions & np.uint64(7)).astype(np.uint8) & 1).all(axis=0)


def _add(filter_bytes: np.ndarray, positions: np.ndarray) -> None:
    flat = np.sort(positions.ravel())
    if len(flat):
        at = flat >> np.uint64(3)
        starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        filter_bytes[at[starts]] |= np.bitwise_or.reduceat(np.uint8(1) << (flat & np.uint64(7)).astype(np.uint8), starts)


def _fill(bits: int, least_chars: int, least_words: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                digests = [x for found in _distinct(batch.column(0).slice(at, 500).to_pylist(), least_chars, least_words) for x in found]
                if not digests:
                    continue
                positions = _positions(digests, bits)
                first = np.zeros(len(digests), bool)
                first[np.unique(np.frombuffer(b"".join(digests), np.dtype("V16")).view("S16"), return_index=True)[1]] = True
                _add(again, positions[:, _contains(once, positions) | ~first])
                _add(once, positions)
        pieces = np.flatnonzero(once.reshape(-1, PIECE).any(axis=1))
        for at in range(0, len(pieces), 1000):
            some = pieces[at : at + 1000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), *(pa.array([x[k * PIECE : (k + 1) * PIECE].tobytes() for k in some], pa.binary()) for x in (once, again))],
                names=["piece", "once", "again"],
            )

    return fill


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine each piece's filters, which follow each other: what two partitions saw was seen again."""
    at, once, again = None, None, None
    for batch in batches:
        done = []
        for piece, *both in zip(*(x.to_pylist() for x in batch.columns)):
            seen, more = (np.frombuffer(x, np.uint8) for x in both)
            if piece != at:
                if at is not None:
                    done.append((at, again.tobytes()))
                at, once, again = piece, seen.copy(), more.copy()
            else:
                again |= more | (once & seen)
                once |= seen
        yield pa.RecordBatch.from_pylist([{"piece": p, "again": x} for p, x in done], schema=_PIECES)
    if at is not None:
        yield pa.RecordBatch.from_pylist([{"piece": at, "again": again.tobytes()}], schema=_PIECES)


_PIECES = pa.schema([("piece", pa.int32()), ("again", pa.binary())])


def _suspects(shared, bits: int, least_chars: int, least_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                digests = list(_distinct(part.column(1).to_pylist(), least_chars, least_words))
                flat = [x for found in digests for x in found]
                if flat:
                    keep = pa.array(_contains(again, _positions(flat, bits)))
                    owners = pa.array(np.repeat(np.arange(len(digests)), [len(x) for x in digests]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(owners).filter(keep), pa.array(flat, pa.binary()).filter(keep)], names=["id", "line"]
                    )

    return find


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the listed lines out of each text; the first ``kept`` of them leave one occurrence."""
    for batch in batches:
        texts, drops, firsts = (batch.column(k).to_pylist() for k in (0, 1, 2))
        lines, dropped = [], []
        for k, (text, drop) in enumerate(zip(texts, drops)):
            text = text or ""
            own = text.split("\n")
            lines.append(len(own))
            if not drop:
                texts[k] = text
                dropped.append(0)
                continue
            drop, keep = set(drop), set(firsts[k] or ())
            left = []
            for line, key in zip(own, line_keys(text)):
                digest = _digest(key)
                if digest not in drop or digest in keep:
                    left.append(line)
                    keep.discard(digest)
            dropped.append(len(own) - len(left))
            texts[k] = "\n".join(left)
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), batch.column(3)],
            names=["text", "n_lines", "n_dropped", "row"],
        )


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_documents: int = 10,
    least_chars: int = 1,
    keep_first: bool = False,
    least_words: int = 0,
    left_out: DataFrame | None = None,
) -> DataFrame:
    r"""Drop the lines found in ``least_documents`` documents or more, in every document.

    Lines end at ``\n`` and are compared without ASCII white space around them and with A-Z
    lower-cased; keys under ``least_chars`` code points or ``least_words`` words always stay. With ``keep_first`` the first
    such line of the document with the smallest id stays. Returns all columns of ``docs``, the text
    without those lines (null becomes empty), and ``n_lines`` (before) and ``n_dropped``; these
    replace columns of the same names. Each row counts as a document, also when rows are equal or
    share an id. Rows without an id are documents too, but never keep a first occurrence while a row
    with an id has the line. Documents whose id is in ``left_out`` do not count and are not returned.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    total = texts.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 1
    bits = 1 << int(min(max(int(total) * BITS_PER_LINE, LEAST_BITS), MOST_BITS) - 1).bit_length()

    pieces = (
        texts.select("text")
        .mapInArrow(_fill(bits, least_chars, least_words), "piece int, once binary, again binary")
        .repartition("piece")
        .sortWithinPartitions("piece")
        .mapInArrow(_merge, "piece int, again binary")
    )
    again = bytearray(bits // 8)
    for row in pieces.collect():
        again[row.piece * PIECE : (row.piece + 1) * PIECE] = row.again
    shared = spark.sparkContext.broadcast(bytes(again))

    suspects = texts.mapInArrow(_suspects(shared, bits, least_chars, least_words), f"id {texts.schema['id'].dataType.simpleString()}, line binary")
    if left_out is not None:
        gone = left_out.select(F.col(id_column).alias("id"))
        suspects = suspects.join(gone, "id", "left_anti")
    suspects = suspects.checkpoint()
    repeated = suspects.groupBy("line").agg(F.count("*").alias("n"), F.min("id").alias("first")).where(F.col("n") >= least_documents)
    first = F.col("id") == F.col("first") if keep_first else F.lit(False)
    drops = (
        suspects.join(repeated, "line")
        .groupBy("id")
        .agg(F.collect_set("line").alias("drop"), F.collect_set(F.when(first, F.col("line"))).alias("keep"))
    )
    if left_out is not None:  # in the same table, so that the texts are joined once
        drops = drops.withColumn("gone", F.lit(False)).unionByName(gone.withColumn("gone", F.lit(True)), allowMissingColumns=True)
    row = F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c != text_column))
    marked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), row.alias("row")).alias("d")
    joined = marked.join(drops.alias("x"), F.col("d.id").eqNullSafe(F.col("x.id")), "left")
    if left_out is not None:
        joined = joined.where("gone is null or not gone")
    joined = joined.select("text", "drop", "keep", "row")
    stripped = joined.mapInArrow(_strip, f"text string, n_lines long, n_dropped long, row {joined.schema['row'].dataType.simpleString()}")
    counts = ("n_lines", "n_dropped")
    own = [F.col("text").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in docs.columns if c not in counts]
    return stripped.select(*own, *counts)
