"""Find benchmark items in documents, also with small edits.

An item that occurs with at most k edits leaves at least one of k + 1 pieces untouched. Each item is
cut into that many pieces, an automaton finds all pieces in a document at once, and the text around
each hit is compared with the whole item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of items that one automaton holds; further items take further passes.
BLOCK_CHARS = 2_000_000


def normalise(text: str | None) -> str:
    """Lower case, with a blank for each run of white space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> Iterator[tuple[int, str]]:
    """``edits`` + 1 pieces of near-equal length that cover the item, each with its offset."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield start, item[start:end]


def least_distance(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Fewest edits between a pattern and any stretch of ``text``, and where the first such one ends."""
    every, top = (1 << length) - 1, 1 << (length - 1)
    up, down, distance = every, 0, length
    best, end = length, 0
    for at, letter in enumerate(text, 1):
        same = masks.get(letter, 0)
        match = same | down
        across = (((same & up) + up) ^ up) | same
        more, less = down | (every & ~(across | up)), up & across
        if more & top:
            distance += 1
        elif less & top:
            distance -= 1
            if distance < best:
                best, end = distance, at
        more, less = more << 1 & every, less << 1 & every
        up, down = less | (every & ~(match | more)), more & match
    return best, end


class ItemFinder:
    """All items of a block, ready to be looked for."""

    def __init__(self, items: list[tuple[int, str]], edit_percent: int) -> None:
        self.items = [(k, x, len(x) * edit_percent // 100) for k, x in items]
        self.masks: dict[int, dict[str, int]] = {}
        where = defaultdict(list)
        for n, (_, item, edits) in enumerate(self.items):
            for offset, piece in pieces(item, edits):
                where[piece].append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        if where:
            self.automaton.make_automaton()

    def _distance(self, n: int, text: str) -> tuple[int, int]:
        item = self.items[n][1]
        if n not in self.masks:
            masks: dict[str, int] = defaultdict(int)
            for k, letter in enumerate(item):
                masks[letter] |= 1 << k
            self.masks[n] = dict(masks)
        return least_distance(self.masks[n], len(item), text)

    def find(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """Item id, fewest edits and end (in the normalised text) of each item that occurs."""
        text = normalise(text)
        starts = defaultdict(set)
        for last, (length, places) in self.automaton.iter(text) if self.items else ():
            for n, offset in places:
                starts[n].add(last + 1 - length - offset)
        for n, some in starts.items():
            key, item, edits = self.items[n]
            best = None
            windows: list[list[int]] = []
            for start in sorted(some):  # stretches that overlap are compared in one go
                low, high = max(0, start - edits), start + len(item) + edits
                if windows and low <= windows[-1][1]:
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            for low, high in windows:
                distance, end = self._distance(n, text[low:high])
                if distance <= edits and (best is None or distance < best[0]):
                    best = distance, low + end
            if best:
                yield key, *best


#: The block of items this worker process looked for last.
_finders: dict[object, ItemFinder] = {}


def _finder(shared) -> ItemFinder:
    items, edit_percent = shared.value
    key = (tuple(items), edit_percent)
    if key not in _finders:
        _finders.clear()
        _finders[key] = ItemFinder(items, edit_percent)
    return _finders[key]


def _look(shared):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _finder(shared).find
        for batch in batches:
            found = [(k, *x) for at in range(0, batch.num_rows, 500) for k, text in enumerate(batch.column(1).slice(at, 500).to_pylist(), at) for x in find(text)]
            owners = batch.column(0).take(pa.array([x[0] for x in found], pa.int64()))
            rest = [pa.array([x[k] for x in found], kind) for k, kind in ((1, pa.int64()), (2, pa.int32()), (3, pa.int64()))]
            yield pa.RecordBatch.from_arrays([owners, *rest], names=["id", "item_id", "edits", "ends_at"])

    return look


def _screen(shared):
    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _finder(shared).find
        for batch in batches:
            clean = [next(find(text), None) is None for at in range(0, batch.num_rows, 500) for text in batch.column(0).slice(at, 500).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return screen


def _item_blocks(items: DataFrame, item_column: str, item_text: str, edit_percent: int):
    """The items in broadcast blocks of bounded size; there is one block at least."""
    items = items.select(F.col(item_column).cast("long").alias("k"), F.col(item_text).alias("t")).where("t is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("t"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("k", "t"), F.lit(blocks)) == block).collect()
        held = sorted(((x.k, normalise(x.t)) for x in some if normalise(x.t)), key=lambda x: (x[0] is None, x[0] or 0, x[1]))
        yield items.sparkSession.sparkContext.broadcast((held, edit_percent))


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text", edit_percent: int = 5
) -> DataFrame:
    """Each document that holds a benchmark item, with at most ``edit_percent`` edits per 100 characters.

    Letter case and white space don't count. Returns the document's id, ``item_id``, ``edits`` (of the
    closest occurrence) and ``ends_at`` (its end in the normalised text), one row for each row of
    ``docs`` and each item. Items without text match nothing, nor do null or empty documents; rows
    with null ids are looked at like others. Items are taken in blocks of bounded size.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id long, edits int, ends_at long"
    found = [texts.mapInArrow(_look(x), schema) for x in _item_blocks(items, item_column, item_text, edit_percent)]
    return reduce(DataFrame.unionAll, found).withColumnRenamed("id", id_column)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text: str = "text", edit_percent: int = 5
) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, as :func:`find_benchmark_items` finds them."""
    row = F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in docs.columns))
    packed = docs.select(F.col(text_column).alias("text"), row.alias("row"))
    for shared in _item_blocks(items, item_column, item_text, edit_percent):
        packed = packed.mapInArrow(_screen(shared), packed.schema)
    return packed.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
