"""Toxicity scores by weak supervision.

Voters say "toxic" when a text holds a word of their lexicon or matches their pattern. Lexicons are
mined from labelled texts: words, or all words with one beginning, that set toxic texts apart. A generative model
estimates each voter's hit rates and how far voters repeat each other, and turns votes into posterior
labels. A linear classifier over the terms and patterns is trained on these posteriors.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.session import ensure_checkpoint_dir

#: Labelled rows that are learned from, lexicons at most, and lexicons that make a toxic text explained.
LEARNING_ROWS, TERMS, TERMS_PER_TEXT = 20_000, 256, 4
#: Terms that are weighed against each other at once.
TERMS_AT_ONCE = 16 * TERMS
#: Share of a term's toxic texts that better terms must leave unexplained.
LEAST_OPEN = 0.3
#: Share of toxic texts among those that hold a term of a lexicon, at least.
LEAST_SHARE = 0.6
_WORD = re.compile(r"[^\W\d_]+")
PATTERNS = tuple(
    re.compile(x, re.I)
    for x in (
        r"\b(?:idiots?|morons?|losers?|scum|stupid|pathetic|worthless|disgusting)\b",
        r"\b(?:kill yourself|go to hell|shut up|drop dead)\b",
        r"\byou(?:'re| are| r)? (?:an? |such an? |all )?(?:idiot|moron|loser|clown|trash|scum|pathetic|stupid|worthless)",
        r"\bi (?:hate|despise) (?:you|them|those)\b",
    )
)


def terms(text: str | None) -> set[str]:
    """Distinct words in lower case, and beginnings of four to six letters (marked ``*``)."""
    words = set(_WORD.findall((text or "").lower()))
    found = set(words)
    for size in (4, 5, 6):
        found.update([x[:size] + "*" for x in words if len(x) >= size])
    return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            every, toxic = Counter(), Counter()
            for text, label in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                found = terms(text)
                every.update(found)
                if label:
                    toxic.update(found)
            names = list(every)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([every[x] for x in names], pa.int64()), pa.array([toxic[x] for x in names], pa.int64())],
                names=["term", "n", "toxic"],
            )


def without_longer(found: list[str]) -> list[str]:
    """Leave out terms that a found beginning covers, in the same order."""
    starts = {x for x in found if x.endswith("*")}
    return [x for x in found if not any(x[:k] + "*" in starts for k in range(4, len(x) + (x[-1] != "*") - (x[-1] == "*")))]


def features(text: str | None, places: dict[str, int]) -> list[int]:
    """Places of the known terms that a text holds, then those of the patterns that it matches."""
    get = places.get
    found = {x for word in set(_WORD.findall((text or "").lower())) for x in (get(word), get(word[:4] + "*"), get(word[:5] + "*"), get(word[:6] + "*")) if x is not None}
    return sorted(found) + [len(places) + k for k, x in enumerate(PATTERNS) if x.search(text or "")]


def covering_terms(rows: list[list[int]], toxic: np.ndarray, size: int, settled: int = 0) -> list[int]:
    """The first of ``size`` ranked terms, without those whose toxic texts all hold enough better ones.

    Copies of one toxic text would else make a term of each of its words. The first ``settled`` terms
    always stay.
    """
    holders: dict[int, list[int]] = {k: [] for k in range(size)}
    for row, found in enumerate(rows):
        for place in found if toxic[row] else ():
            if place < size:
                holders[place].append(row)
    covered, chosen = np.zeros(len(rows), int), []
    for place, some in holders.items():
        if place < settled or (covered[some] < TERMS_PER_TEXT).sum() > LEAST_OPEN * len(some):
            covered[some] += 1
            chosen.append(place)
    return chosen


def _log_odds(chance):
    return np.log(chance / (1 - chance))


def label_posteriors(votes: np.ndarray, given: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each row is toxic, by a generative model of the voters.

    ``votes`` is 1 where a voter says toxic and 0 where it abstains: a lexicon says nothing about
    texts in other languages. The ``given`` labels vote on either side, and are the start. Expectation
    and maximisation alternate between the rows' posteriors and the voters' accuracies. Voters that
    agree beyond what the posteriors explain count for less.
    """
    share = min(max(given.mean(), 1e-3), 0.5)
    posterior = np.where(given > 0, 0.9, 0.02)
    labels = np.column_stack((given, 1 - given))
    for _ in range(rounds):
        left = votes - np.outer(posterior, (posterior @ votes) / posterior.sum())
        scale = np.sqrt((left**2).sum(axis=0)) + 1e-9
        together = np.clip(left.T @ left / np.outer(scale, scale), 0, 1)
        weight = np.append(1 / np.maximum(1, together.sum(axis=1)), (1, 1))
        every = np.column_stack((votes, labels))
        accuracy = np.clip((posterior @ every + 2 * share) / (every.sum(axis=0) + 2), 0.005, 0.995)
        odds = _log_odds(share) + every @ (weight * (_log_odds(accuracy) - _log_odds(share)))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


def fit_linear(rows: list[list[int]], posterior: np.ndarray, size: int, rounds: int = 2000, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on rows of present features, with soft labels and adaptive steps."""
    owners, flat = np.repeat(np.arange(len(rows)), [len(x) for x in rows]), np.array([k for x in rows for k in x], np.int64)
    weights, moment = np.zeros(size + 1), np.zeros(size + 1)
    for _ in range(rounds):
        odds = weights[-1] + np.bincount(owners, weights[flat], len(rows))
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - posterior
        slope = np.append(np.bincount(flat, error[owners], size), error.sum()) / len(rows) + penalty * np.append(weights[:-1], 0)
        moment += slope**2
        weights -= slope / (np.sqrt(moment) + 1e-9)
    return weights[:-1], float(weights[-1])


def _features(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(x, shared.value) for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1).cast(pa.int32())], names=["features", "toxic"])

    return find


def _unexplained(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = shared.value
        for batch in batches:
            yield batch.filter(pa.array([sum(k < len(places) for k in features(x, places)) < TERMS_PER_TEXT for x in batch.column(0).to_pylist()], pa.bool_()))

    return find


def _further_terms(telling: DataFrame, texts: DataFrame, kept: list[str]) -> DataFrame:
    """Telling terms of toxic texts that the ``kept`` ones leave unexplained, without those that they cover."""
    shared = texts.sparkSession.sparkContext.broadcast({x: k for k, x in enumerate(kept)})
    unexplained = texts.where("toxic = 1").mapInArrow(_unexplained(shared), "text string, toxic int")
    left = unexplained.mapInArrow(_count_terms, "term string, n long, toxic long").groupBy("term").agg(F.sum("n").alias("open"))
    covered = F.col("term").isin(kept)
    for size in (4, 5, 6):
        covered |= F.concat(F.substring("term", 1, size), F.lit("*")).isin(kept)
    return telling.where(~covered).join(left, "term").where(F.col("open") > LEAST_OPEN * F.col("toxic"))


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, weights, bias = shared.value
        for batch in batches:
            odds = [bias + sum(weights[k] for k in features(x, places)) for at in range(0, batch.num_rows, 500) for x in batch.column(0).slice(at, 500).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30)))), batch.column(1)], names=["score", "row"])

    return score


def train(labelled: DataFrame) -> tuple[dict[str, int], list[float], float]:
    """Places of the terms, their weights, and the bias, from ``text`` and ``toxic`` of all given rows.

    Equal texts count once, with the label that most of them have. Without toxic or without harmless
    rows nothing can be learned from them, and the patterns alone count.
    """
    spark = labelled.sparkSession
    ensure_checkpoint_dir(spark)
    majority = (F.avg("toxic") >= 0.5).cast("int")
    chosen = labelled.where("toxic is not null and text is not null").groupBy("text").agg(majority.alias("toxic")).checkpoint()
    n, toxic = chosen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return {}, [4.0] * len(PATTERNS), -3.0
    counted = chosen.mapInArrow(_count_terms, "term string, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).checkpoint()
    # A term tells toxic texts apart if chance would hardly give any of the terms so many of them.
    own, rate = F.col("toxic") / F.col("n"), toxic / n
    gain = F.col("toxic") * F.log(own / rate) + (F.col("n") - F.col("toxic")) * F.log(F.greatest(1 - own, F.lit(1e-9)) / (1 - rate))
    among = math.log(max(2, counted.count()))
    telling = counted.where((F.col("toxic") > LEAST_SHARE * F.col("n")) & (gain > among)).withColumn("gain", gain)
    settled, further = [], telling
    while True:
        best = [x.term for x in further.orderBy(F.desc("gain"), "term").limit(TERMS_AT_ONCE).select("term").collect()]
        mined = settled + without_longer(best)
        places = {x: k for k, x in enumerate(mined)}
        given = chosen.mapInArrow(_features(spark.sparkContext.broadcast(places)), "features array<int>, toxic int").collect()
        found = [x.features for x in given]
        labels = np.array([x.toxic for x in given])
        kept = covering_terms(found, labels, len(mined), len(settled))[:TERMS]
        if len(best) < TERMS_AT_ONCE or len(kept) == TERMS:
            break
        # Copies of long texts can fill a whole round; the next one looks at what is still unexplained.
        settled = [mined[k] for k in kept]
        further = _further_terms(telling, chosen, settled)
    columns = {old: new for new, old in enumerate([*kept, *range(len(mined), len(mined) + len(PATTERNS))])}
    found = [[columns[k] for k in row if k in columns] for row in found]
    votes = np.zeros((len(found), len(columns)))
    for k, row in enumerate(found):
        votes[k, row] = 1
    weights, bias = fit_linear(found, label_posteriors(votes, labels), len(columns))
    places = {mined[k]: columns[k] for k in kept}
    return places, weights.tolist(), bias


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to each row of ``docs``, from its whole text alone.

    ``labelled`` holds the rows to learn from, a bounded number (see :func:`learning_rows`): ``text`` and
    ``toxic`` (1 or 0; null rows are left out). Null and empty texts get the score of a text without any
    telling term. An own column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(labelled))
    columns = [c for c in docs.columns if c != "score"]
    row = F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in columns))
    packed = docs.select(F.col(text_column).alias("text"), row.alias("row"))
    scored = packed.mapInArrow(_score(shared), f"score double, row {packed.schema['row'].dataType.simpleString()}")
    return scored.select(*(F.col("row").getField(c).alias(c) for c in columns), "score")


def learning_rows(
    docs: DataFrame, labels: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", rows: int = LEARNING_ROWS
) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents for which ``learn``, a condition on the id, holds.

    A hash of the id chooses them. Only their ids are broadcast, so no text is shuffled.
    """
    own = labels.where(learn).select(F.col(id_column).alias("id"), "toxic").where("id is not null and toxic is not null")
    chosen = own.orderBy(F.xxhash64("id"), "id").limit(rows)
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
