"""Find credentials in texts: known formats by pattern, further ones by inferred grammars.

The strings that the patterns find are labelled examples. For each kind, a prefix tree of some of
them is folded into a probabilistic automaton by merging states whose continuations do not differ
statistically. All other token-like strings, and the parts that they are glued from, are then scored
by how likely such an automaton is to write their format. Strings without digits must also differ from
the texts' own words, by their letter pairs.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import ensure_checkpoint_dir

KINDS = ("assign", "access", "hex", "inferred")
_ASSIGN = regex.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", regex.I | regex.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Characters of an inferred secret, at least.
LEAST_CHARS = 12
_TOKEN = re.compile(rf"[A-Za-z0-9+/_.=-]{{{LEAST_CHARS},}}")
#: What glues strings together, outermost first; signs at a string's end may be its own.
_GLUE = tuple(re.compile(rf"[^{x}]+(?:{x}+$)?") for x in ("=", "/", r"\."))
#: Labelled examples of each kind that the automata are fitted on.
EXAMPLES = 1000
#: Chance of calling two equal states different, and the least probability of any step.
MERGE_ALPHA, UNSEEN = 0.05, 1e-4

_SHAPES = {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "f"), **dict.fromkeys("ABCDEF", "F")}
_SHAPES |= {c: "z" for c in "ghijklmnopqrstuvwxyz"} | {c: "Z" for c in "GHIJKLMNOPQRSTUVWXYZ"}


def shape(value: str) -> str:
    """The value's format: each letter or digit stands for its class."""
    return "".join(_SHAPES.get(c, c) for c in value)


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end (exclusive) and value of each string of a known format."""
    found = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(kind, m.start(), m.end(), m[0]) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def token_candidates(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Token-like strings that hold a letter: digits alone are a number like any other."""
    for m in _TOKEN.finditer(text):
        if any(c.isalpha() for c in m[0]):
            yield "candidate", m.start(), m.end(), m[0]


def accepted_parts(value: str, start: int, taken: list[tuple[int, int]], accepts: Callable[[str], bool], depth: int = 0) -> Iterator[tuple[int, int, str]]:
    """The largest accepted parts of a token-like string that overlap no ``taken`` place."""
    bare = value.strip("+/_.=-")
    for part, at in ((value, start), (bare, start + value.find(bare))):
        end = at + len(part)
        if len(part) >= LEAST_CHARS and not any(a < end and at < b for a, b in taken) and accepts(part):
            yield at, end, part
            return
    if depth < len(_GLUE):
        for m in _GLUE[depth].finditer(value):
            if len(m[0]) >= LEAST_CHARS:
                yield from accepted_parts(m[0], start + m.start(), taken, accepts, depth + 1)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(26 * 26, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            text = "\n".join(x or "" for x in batch.column(0).slice(at, 500).to_pylist())
            letters = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8) - np.uint8(ord("a"))
            pairs = (letters[:-1] < 26) & (letters[1:] < 26)
            counts += np.bincount(letters[:-1][pairs].astype(np.int64) * 26 + letters[1:][pairs], minlength=26 * 26)
    yield pa.RecordBatch.from_arrays([pa.array(range(26 * 26), pa.int32()), pa.array(counts)], names=["pair", "n"])


def reads_like_text(value: str, pairs: np.ndarray) -> bool:
    """Whether the texts' letter pairs (log chance of each next letter) explain the value better than chance does."""
    codes = [ord(c) - ord("a") for c in value.lower()]
    own = [pairs[a, b] for a, b in zip(codes, codes[1:]) if 0 <= a < 26 and 0 <= b < 26]
    return bool(own) and sum(own) / len(own) > -math.log(26)


class FormatGrammar:
    """A probabilistic automaton over character classes, folded from a prefix tree of examples."""

    def __init__(self, examples: list[str]) -> None:
        self.count, self.final, self.next = [0], [0], [{}]
        self.steps: list[dict[str, int]] = [{}]
        for example in sorted(examples):
            at = 0
            self.count[0] += 1
            for symbol in shape(example):
                if symbol not in self.next[at]:
                    self.next[at][symbol] = len(self.count)
                    self.count.append(0)
                    self.final.append(0)
                    self.next.append({})
                    self.steps.append({})
                self.steps[at][symbol] = self.steps[at].get(symbol, 0) + 1
                at = self.next[at][symbol]
                self.count[at] += 1
            self.final[at] += 1
        self._fold()
        scores = sorted(map(self.score, examples))
        #: Nearly all examples score this or more.
        self.least = scores[len(scores) // 50] if scores else math.inf

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / MERGE_ALPHA)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = self.count[a], self.count[b]
            if self._differ(self.final[a], n, self.final[b], m):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(symbol), self.next[b].get(symbol)
                if self._differ(self.steps[a].get(symbol, 0), n, self.steps[b].get(symbol, 0), m):
                    return False
                if x is not None and y is not None and x != y:
                    pending.append((x, y))
            if len(pending) > 10_000:
                return False
        return True

    def _fold(self) -> None:
        """Merge tree states into settled ones where they are alike; settle them where they are not."""
        settled, edge = [0], [(0, s) for s in sorted(self.next[0])]
        while edge:
            parent, symbol = edge.pop(0)
            state = self.next[parent][symbol]
            if state in settled:
                continue
            like = next((x for x in settled if self._compatible(x, state)), None)
            if like is None:
                settled.append(state)
                edge += [(state, s) for s in sorted(self.next[state])]
                continue
            self.next[parent][symbol] = like
            pending = [(like, state)]
            while pending:
                into, other = pending.pop()
                if into == other:
                    continue
                self.count[into] += self.count[other]
                self.final[into] += self.final[other]
                for s, child in self.next[other].items():
                    self.steps[into][s] = self.steps[into].get(s, 0) + self.steps[other][s]
                    if s in self.next[into]:
                        pending.append((self.next[into][s], child))
                    else:
                        self.next[into][s] = child
                        if into in settled:
                            edge.append((into, s))

    def score(self, value: str) -> float:
        """Mean log-likelihood of the value's format, for each character and its end."""
        at, total, known = 0, 0.0, True
        for symbol in shape(value):
            step = self.next[at].get(symbol) if known else None
            known = step is not None
            total += math.log(max(UNSEEN, self.steps[at][symbol] / self.count[at]) if known else UNSEEN)
            at = step if known else at
        end = self.final[at] / self.count[at] if known and self.count[at] else 0
        return (total + math.log(max(end, UNSEEN))) / (len(value) + 1)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for at in range(0, batch.num_rows, 500):
            for text in batch.column(1).slice(at, 500).to_pylist():
                known = known_secrets(text or "")
                found.append([dict(zip(("kind", "start", "end", "value"), x)) for x in [*known, *token_candidates(text or "")]])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _SPANS)], names=["id", "spans"])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
_SPANS_SQL = "array<struct<kind string, start long, end long, value string>>"


def _judge(shared):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammars, pairs = shared.value

        @functools.lru_cache(100_000)
        def written(form: str) -> bool:
            return any(x.score(form) >= x.least for x in grammars)

        def accepts(value: str) -> bool:
            return written(shape(value)) and (any(c.isdigit() for c in value) or not reads_like_text(value, pairs))

        for batch in batches:
            kept = []
            for spans in batch.column(1).to_pylist():
                found = [x for x in spans if x["kind"] != "candidate"]
                taken = [(x["start"], x["end"]) for x in found]
                for span in spans:
                    if span["kind"] == "candidate":
                        near = [x for x in taken if x[0] < span["end"] and span["start"] < x[1]]
                        parts = accepted_parts(span["value"], span["start"], near, accepts)
                        found += [dict(zip(("kind", "start", "end", "value"), ("inferred", *x))) for x in parts]
                kept.append(sorted(found, key=lambda x: (x["start"], KINDS.index(x["kind"]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, _SPANS)], names=["id", "secrets"])

    return judge


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", examples: int = EXAMPLES) -> DataFrame:
    """The secrets of each whole text: its id and ``secrets``, by start and then kind.

    Each secret has ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``value``. Kinds:
    ``assign`` (a value of 12 characters or more assigned to a telling name; the span covers the whole
    assignment), ``access`` (access key ids), ``hex`` (16 hexadecimal digits or more), ``inferred``
    (strings of 12 characters or more whose format a grammar of one of these kinds would write, also
    where ``=``, ``/`` or ``.`` glues them to other text). Grammars are fitted on
    ``examples`` distinct values of each kind. Null and empty texts have no secrets; rows may repeat or
    lack an id.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    spans = texts.mapInArrow(_extract, f"id {kind}, spans {_SPANS_SQL}").checkpoint()
    values = spans.select(F.inline("spans")).where("kind != 'candidate'").select("kind", "value").distinct()
    labelled = [values.where(F.col("kind") == k).orderBy(F.xxhash64("value"), "value").limit(examples) for k in KINDS[:3]]
    by_kind: dict[str, list[str]] = {}
    for row in labelled[0].unionAll(labelled[1]).unionAll(labelled[2]).collect():
        by_kind.setdefault(row.kind, []).append(row.value)
    pairs = np.ones((26, 26))
    for row in texts.select("text").mapInArrow(_count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[divmod(row.pair, 26)] += row.n
    pairs = np.log(pairs / pairs.sum(axis=1, keepdims=True))
    shared = spark.sparkContext.broadcast(([FormatGrammar(x) for _, x in sorted(by_kind.items())], pairs))
    return spans.mapInArrow(_judge(shared), f"id {kind}, secrets {_SPANS_SQL}").withColumnRenamed("id", id_column)
