"""Word and shingle hashes of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"
SEGMENT = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_LETTER = np.arange(1, 257, dtype=np.uint64)
_LETTER[65:91] += np.uint64(32)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``n`` positions."""
    size = SEGMENT * 2 if n <= SEGMENT * 2 else n
    if size not in _powers:
        out = []
        for b in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        if size > SEGMENT * 2:
            return out[0], out[1]  # for one very long word run; not worth keeping
        _powers[size] = (out[0], out[1])
    return _powers[size]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word of UTF-8 bytes; A-Z count as a-z."""
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + SEGMENT)
        while end < len(data) and not _IS_SPACE[data[end]]:
            end = min(len(data), end + 64) if not _IS_SPACE[data[end : end + 64]].any() else end + int(
                _IS_SPACE[data[end : end + 64]].argmax()
            )
        part = data[at:end]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = ~_IS_SPACE[part]
        edges = np.diff(inside)
        begin, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        power, inverse = _tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LETTER[part] * power[: len(part)], out=sums[1:])
        hashes.append(mix((sums[stop] - sums[begin]) * inverse[begin]))
        starts.append(begin + at)
        at = end
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def words_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, and where each text's words begin (one more than texts)."""
    encoded = [b"" if t is None else t.encode("utf-8", "replace") for t in texts.to_pylist()]
    ends = np.cumsum([len(t) + 1 for t in encoded]) if encoded else np.empty(0, np.int64)
    starts, hashes = word_hashes(np.frombuffer(b"\n".join(encoded), np.uint8))
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends)]).astype(np.int64)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    n = min(size, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):  # the word hashes are random already, so one scramble at the end is enough
        out = out * np.uint64(_BASE) + words[k : len(words) - n + 1 + k]
    return np.unique(mix(out))
