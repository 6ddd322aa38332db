"""Byte-pair encoding and decoding of whole texts with a fixed vocabulary file.

Encoding is a streaming transducer. The merge list decides how many characters behind a token can
still change it; that lookahead is computed once from the list. A word of any length passes through
a buffer of that size plus one step, and each token leaves as soon as nothing behind it can change
it. Decoding feeds token bytes through an incremental byte-to-text decoder.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that ``str.split`` takes as white space and the vocabulary's patterns don't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Distinct words whose tokens a worker remembers, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_CHARS = 400_000, 64
#: Characters a long word's buffer takes besides the lookahead; ids decoded at once.
STEP, DECODED_IDS = 256, 50_000
#: Stands for the rank of a pair that doesn't merge.
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Tokenizer:
    """Encoder and decoder for one vocabulary file of byte-level pairs with optional word ends."""

    def __init__(self, description: str) -> None:
        spec = json.loads(description)
        model = spec["model"]
        if model["type"] != "BPE" or spec.get("post_processor") or spec.get("decoder"):
            raise ValueError("the vocabulary file must describe plain byte-pair encoding without a post-processor or decoder")
        kinds = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if kinds != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in steps] != ["Split", "ByteLevel"] or not steps[0]["invert"]:
            raise ValueError("the vocabulary file's normalisation or word pattern is not supported")
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.special_pattern = regex.compile(f"({'|'.join(names)})") if names else None
        self.letters = byte_letters()
        self.starts = [self.vocabulary[x] for x in self.letters]
        self.ends = [self.vocabulary[x + self.end] for x in self.letters]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        self.lookahead, self.longest = self._read_merges([tuple(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]])
        self.room = self.lookahead + self.longest + STEP
        self.forms = [b""] * (1 + max(*self.vocabulary.values(), *self.special.values(), 0))
        for form, k in chain(self.vocabulary.items(), self.special.items()):
            self.forms[k] = form.encode()
        self.known = _Remembered(self)

    def _read_merges(self, merges: list[tuple[str, str]]) -> tuple[int, int]:
        """Index the merge list; return its sufficient lookahead and longest token, in letters.

        Whether a token forms depends on what its parts could have merged with instead, which in
        turn depends on letters further right. ``inner`` holds, for each token, how far behind its
        end the letters reach that decide whether it forms; ``outer`` how far those reach that
        decide whether it merges on to the right, by the rules read so far. Rules come in order of
        precedence, so each rule only needs what earlier ones have settled.
        """
        width = {x: len(x.removesuffix(self.end)) if self.end else len(x) for x in self.vocabulary}
        inner, outer = dict.fromkeys(self.vocabulary, 1), dict.fromkeys(self.vocabulary, 0)
        for rank, (a, b) in enumerate(merges):
            whole = a + b
            self.ranks.setdefault((self.vocabulary[a], self.vocabulary[b]), rank)
            self.merged.append(self.vocabulary[whole])
            left, right = max(inner[a], outer[a]), max(inner[b], outer[b])
            inner[whole] = max(inner[whole], right, left - width[b])
            outer[a] = max(outer[a], width[b] + right)
        return max(map(max, zip(inner.values(), outer.values()))), max(width.values())

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the merge of highest precedence, leftmost first, until none applies."""
        rank = self.ranks.get
        ranks = [rank(x, NEVER) for x in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) != NEVER:
            at = ranks.index(best)
            tokens[at] = self.merged[best]
            del tokens[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank((tokens[at - 1], tokens[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank((tokens[at], tokens[at + 1]), NEVER)
        return tokens

    def encode_word(self, word: str) -> list[int] | Iterator[int]:
        data = word.encode("utf-8", "surrogatepass")
        if len(data) > self.room:
            return self.stream_word(data)
        tokens = [self.starts[b] for b in data]
        tokens[-1] = self.ends[data[-1]]
        return self._merge(tokens)

    def stream_word(self, data: bytes) -> Iterator[int]:
        """Tokens of a word of any length, each as soon as no later letter can change it."""
        at = 0
        while len(data) - at > self.room:
            stable = at + self.room - self.lookahead
            for token in self._merge([self.starts[b] for b in data[at : at + self.room]]):
                end = at + self.width(token)
                if end > stable:
                    break
                yield token
                at = end
        tokens = [self.starts[b] for b in data[at:]]
        tokens[-1] = self.ends[data[-1]]
        yield from self._merge(tokens)

    def width(self, token: int) -> int:
        return len(self.forms[token].decode().removesuffix(self.end) if self.end else self.forms[token].decode())

    def encode_part(self, text: str) -> Iterator[int]:
        """Tokens of a text without special tokens, normalised already."""
        return chain.from_iterable(map(self.encode_word, self.words.findall(text)))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; names of special tokens in it become those tokens."""
        ids: list[int] = []
        for part in self.special_pattern.split(text or "") if self.special_pattern else [text or ""]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # Tokens never span white space, so equal words between blanks have equal tokens.
                ids.extend(self.encode_part(part) if _SEPARATORS.search(part) else chain.from_iterable(map(self.known.__getitem__, part.split())))
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' printed forms with a blank between them, as files without a decoder ask for."""
        return "".join(self._text(ids, self.forms, b" "))

    def plain_text(self, ids: list[int]) -> str:
        """The text that the tokens spell: bytes for letters and a blank for each word's end."""
        codes = {x: b for b, x in enumerate(self.letters)}
        special = set(self.special.values())
        forms = {}
        for k in set(ids):
            form = self.forms[k].decode()
            body = form.removesuffix(self.end) if self.end else form
            forms[k] = self.forms[k] if k in special else bytes(codes[x] for x in body) + b" " * (body != form)
        return "".join(self._text(ids, forms, b""))

    @staticmethod
    def _text(ids: list[int], forms, between: bytes) -> Iterator[str]:
        """Bytes in, text out: a character cut between two steps waits in the decoder's state."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), DECODED_IDS):
            some = between.join([forms[k] for k in ids[at : at + DECODED_IDS]])
            yield state.decode(between * (at > 0) + some)
        yield state.decode(b"", final=True)


class _Remembered(dict):
    """Tokens of the words met so far."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> tuple[int, ...] | Iterator[int]:
        if len(word) > REMEMBERED_CHARS:
            return self.tokenizer.encode_part(word)
        if word.isalpha():
            tokens = tuple(self.tokenizer.encode_word(word))
        else:
            parts = self.tokenizer.words.findall(word)
            tokens = tuple(self.tokenizer.encode_word(word)) if parts == [word] else tuple(chain.from_iterable(map(self.__getitem__, parts)))
        self[word] = tokens
        return tokens


#: The vocabulary this worker process used last.
_loaded: dict[str, Tokenizer] = {}


def _round_trip(shared):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        description = shared.value
        if description not in _loaded:
            _loaded.clear()
            _loaded[description] = Tokenizer(description)
        tokenizer = _loaded[description]
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = [tokenizer.encode(x) for x in part.column(0).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.array(flat)), pa.array(map(tokenizer.decode, ids), pa.string()), part.column(1)],
                    names=["token_ids", "decoded_text", "row"],
                )

    return encode


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None, text_column: str = "text") -> DataFrame:
    """Add each whole text's ``token_ids`` and the ``decoded_text`` that these ids stand for.

    The result equals the tokenizers library's encoding without added special tokens, truncation or
    padding, and its decoding with special tokens kept. Null and empty texts have no ids and decode
    to an empty text. All columns of ``docs`` stay, except that the two new ones replace columns of
    the same names. ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names; only the calling process reads it.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        description = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(description)
    new = ("token_ids", "decoded_text")
    row = F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in docs.columns if c not in new))
    packed = docs.select(F.col(text_column).alias("text"), row.alias("row"))
    coded = packed.mapInArrow(_round_trip(shared), f"token_ids array<int>, decoded_text string, row {packed.schema['row'].dataType.simpleString()}")
    return coded.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c not in new), *new)
