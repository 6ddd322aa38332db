"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; a longer text is cut at white space, so working memory stays bounded.
PIECE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_row(base: int, n: int) -> np.ndarray:
    row = _powers.get(base)
    if row is None or len(row) < n:
        size = max(n, PIECE_BYTES + 1)
        row = np.full(size, np.uint64(base))
        row[0] = 1
        row = np.multiply.accumulate(row)
        if size == PIECE_BYTES + 1:
            _powers[base] = row
    return row[:n]


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of each word; equal words get equal hashes wherever they stand."""
    codes = np.frombuffer(data, np.uint8)
    edges = np.diff(np.concatenate(([True], _WHITE[codes], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[codes] * _power_row(_BASE, len(codes)), out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _power_row(_BASE_INVERSE, len(codes) + 1)[starts])


def _shingle(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, or of the whole sequence when it is shorter."""
    size_used = min(size, len(words))
    if not size_used:
        return words
    total = np.full(len(words) - size_used + 1, np.uint64(size_used))
    for k in range(size_used):
        total = mix(total + words[k : len(words) - size_used + 1 + k])
    return total


def _pieces(data: bytes):
    at = 0
    while len(data) - at > PIECE_BYTES:
        cut = max(data.rfind(white, at, at + PIECE_BYTES) for white in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
        cut = cut if cut > at else at + PIECE_BYTES
        while cut < len(data) and not _WHITE[data[cut]]:
            cut += 1
        yield data[at:cut]
        at = cut
    yield data[at:]


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are runs without ASCII white space after lower-casing A-Z. A text with fewer than
    ``size`` words has one shingle, its whole sequence; one without words has none.
    """
    found: list[np.ndarray] = []
    batch: list[bytes] = []
    held = 0

    def flush() -> None:
        nonlocal held
        if batch:
            starts, words = _word_hashes(b" ".join(batch))
            bounds = np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in batch)]))
            found.extend(np.unique(_shingle(words[i:j], size)) for i, j in zip(bounds[:-1], bounds[1:]))
            batch.clear()
            held = 0

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if len(data) > PIECE_BYTES:
            flush()
            found.append(np.unique(_shingle(np.concatenate([_word_hashes(x)[1] for x in _pieces(data)]), size)))
            continue
        if held + len(data) > PIECE_BYTES:
            flush()
        batch.append(data)
        held += len(data) + 1
    flush()
    return found


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))
