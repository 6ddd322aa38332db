"""Language identification with character models, one for each language found in the labels.

The models are interpolated Kneser-Ney models over four letters, counted on all learning texts.
Their probabilities lie in sorted arrays of packed letter codes. A text gets the language whose
model needs the fewest bits per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A letter takes six bits: a to z, or one of 37 hashed classes. So there are at most 2^24 sequences.
ORDER, BITS, CLASSES = 4, 6, 64
DISCOUNT = 0.75
#: Characters looked up at once.
CHUNK = 1 << 18
#: A text counts as no more than so many independent characters when languages are compared.
EVIDENCE = 20
#: Standard deviations by which a text may need more bits than its language's own texts.
TOLERANCE = 6.0

_classes: list[np.ndarray] = []


def _letter_classes() -> np.ndarray:
    if not _classes:
        table = np.zeros(0x110000, np.uint32)
        for point in range(0x110000):
            if (letter := chr(point)).isalpha():
                low = ord(letter.lower()[0])
                table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 % 37
        _classes.append(table)
    return _classes[0]


def letter_codes(text: str) -> np.ndarray:
    """Classes of a text's letters; each run of other characters is one 0, also around the text."""
    codes = _letter_classes()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    return codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]


def sequences(codes: np.ndarray) -> np.ndarray:
    """The packed run of ``ORDER`` codes that ends at each code, after the first; zeros go before the text."""
    padded = np.concatenate((np.zeros(ORDER - 2, np.uint32), codes))
    packed = np.zeros(len(padded) - ORDER + 1, np.uint32)
    for k in range(ORDER):
        packed = packed << np.uint32(BITS) | padded[k : len(padded) - ORDER + 1 + k]
    return packed


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequence counts of each language over a whole partition."""
    totals: dict = {}

    def add(lang, parts: list[np.ndarray]) -> None:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        if lang in totals:
            keys, at = np.unique(np.concatenate((totals[lang][0], keys)), return_inverse=True)
            counts = np.bincount(at, np.concatenate((totals[lang][1], counts))).astype(np.int64)
        totals[lang] = keys, counts

    for batch in batches:
        held: dict = {}
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                parts, size = held.setdefault(lang, ([], [0]))
                codes = letter_codes(text)
                if len(codes) > 1:
                    parts.append(sequences(codes))
                    size[0] += len(codes)
                if size[0] > 4 * CHUNK:
                    add(lang, held.pop(lang)[0])
        for lang, (parts, _) in held.items():
            if parts:
                add(lang, parts)
    for lang, (keys, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int32)), pa.array(counts.astype(np.int64))], names=["lang", "sequence", "n"]
        )


class LanguageModels:
    """Log-probabilities of letter sequences under each language's model, for all languages at once."""

    def __init__(self, languages: list[str], keys: np.ndarray, counts: np.ndarray) -> None:
        """``keys``: sorted distinct sequences; ``counts``: their counts, a column for each language."""
        self.languages = languages
        levels, own = [(keys, counts.astype(np.float64))], counts
        for order in range(ORDER - 1, 0, -1):
            # A shorter sequence counts by how many different letters precede it.
            shorter, at = np.unique(levels[-1][0] & np.uint32((1 << BITS * order) - 1), return_inverse=True)
            kinds = np.stack([np.bincount(at, levels[-1][1][:, k] > 0, len(shorter)) for k in range(len(languages))], axis=1)
            levels.append((shorter, kinds))
        letters, kinds = levels.pop()
        chances = (kinds + 0.5) / (kinds.sum(axis=0) + 0.5 * CLASSES)
        self.rare = np.log(0.5 / (kinds.sum(axis=0) + 0.5 * CLASSES)).astype(np.float32)
        self.tables = [(letters, np.log(chances).astype(np.float32), None, None)]
        for order, (found, n) in enumerate(reversed(levels), 2):
            contexts, at = np.unique(found >> np.uint32(BITS), return_inverse=True)
            total = np.stack([np.bincount(at, n[:, k], len(contexts)) for k in range(len(languages))], axis=1)
            types = np.stack([np.bincount(at, n[:, k] > 0, len(contexts)) for k in range(len(languages))], axis=1)
            back = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1.0)
            lower = np.searchsorted(letters, found & np.uint32((1 << BITS * (order - 1)) - 1))
            chances = np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[at] + back[at] * chances[lower]
            letters = found
            self.tables.append((found, np.log(chances).astype(np.float32), contexts, np.log(back).astype(np.float32)))
        # Bits that the languages' own texts need, and how much these vary from letter to letter.
        logs, weights = -self.tables[-1][1].astype(np.float64), own / np.maximum(own.sum(axis=0), 1)
        self.usual = (logs * weights).sum(axis=0)
        self.spread = np.sqrt(np.maximum((logs**2 * weights).sum(axis=0) - self.usual**2, 1e-9))

    def log_chances(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        keys, logs, contexts, back = self.tables[order - 1]
        at = np.minimum(np.searchsorted(keys, packed), len(keys) - 1)
        found = logs[at]
        new = np.flatnonzero(keys[at] != packed)
        if len(new):
            if order == 1:
                found[new] = self.rare
                return found
            some = packed[new]
            lower = self.log_chances(some & np.uint32((1 << BITS * (order - 1)) - 1), order - 1)
            before = np.minimum(np.searchsorted(contexts, some >> np.uint32(BITS)), len(contexts) - 1)
            known = contexts[before] == some >> np.uint32(BITS)
            lower[known] += back[before[known]]
            found[new] = lower
        return found

    def identify(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, posterior score, and whether the text looks like that language's own texts."""
        codes = [letter_codes(x or "") for x in texts]
        sizes = np.array([len(x) - 1 if x.any() else 0 for x in codes])
        sums = np.zeros((len(texts), len(self.languages)))
        packed = [sequences(x) for x, n in zip(codes, sizes) if n]
        if packed and self.languages:
            owners, flat = np.repeat(np.arange(len(texts)), sizes), np.concatenate(packed)
            for at in range(0, len(flat), CHUNK):
                logs, who = self.log_chances(flat[at : at + CHUNK]), owners[at : at + CHUNK]
                first = np.flatnonzero(np.concatenate(([True], who[1:] != who[:-1])))
                sums[who[first]] += np.add.reduceat(logs, first, axis=0, dtype=np.float64)
        found = []
        for total, n in zip(sums, sizes):
            if not n or not self.languages:
                found.append(("und", 0.0, False))
                continue
            needed = -total / n
            best = int(np.argmin(needed))
            score = 1 / np.exp((needed[best] - needed) * min(n, EVIDENCE)).sum()
            found.append((self.languages[best], float(score), bool(needed[best] <= self.usual[best] + TOLERANCE * self.spread[best] / np.sqrt(n))))
        return found


def train_models(texts: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModels:
    """Count all texts with a language; the counts' size is bounded by the letter classes."""
    known = texts.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    counted = known.mapInArrow(_count, "lang string, sequence int, n long").groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    keys, at = np.unique(counted["sequence"].to_numpy().astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)), np.int64)
    counts[at, np.searchsorted(languages, counted["lang"].to_numpy().astype(str))] = counted["n"]
    return LanguageModels(languages, keys, counts) if languages else NO_MODELS


class _NoModels(LanguageModels):
    def __init__(self) -> None:
        self.languages = []


NO_MODELS = _NoModels()


def _identify(shared):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            found = [x for at in range(0, batch.num_rows, 200) for x in models.identify(batch.column(1).slice(at, 200).to_pylist())]
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["row", "lang_pred", "score", "typical"])

    return identify


def identify_languages(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Predict each whole text's language from models learned on the rows where ``learn`` holds.

    Returns the id, ``held_out`` (not learned from), ``lang_pred``, ``score`` (0 to 1) and ``typical``,
    which is false when the text needs far more bits than its language's own texts: reject it then.
    Null texts and texts without letters are ``und`` with score 0, as are all texts if no row
    has both a language and a text. Only ``text_column`` goes into a prediction.
    """
    models = train_models(docs.where(learn), text_column, language_column)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    rows = docs.select(F.struct(F.col(id_column).alias("id"), (~F.coalesce(learn, F.lit(False))).alias("held_out")).alias("row"), F.col(text_column).alias("text"))
    told = rows.mapInArrow(_identify(shared), f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, typical boolean")
    return told.select(F.col("row.id").alias(id_column), "row.held_out", "lang_pred", "score", "typical")
