"""Find evaluation passages inside documents, allowing a share of edited characters.

The q-gram lemma: a passage of m characters that appears with at most k edits shares at
least m + 1 - q(k + 1) of its q-grams with the text, on diagonals at most k apart.  Each
document's q-grams are looked up among those of the passages, hits are counted in
overlapping diagonal bands, and bands that reach the bound are verified by a banded
alignment.  Letters and digits alone count, without case, so spacing and punctuation
neither hide a passage nor use up edits.  Short passages are looked up by shorter
q-grams, of which enough stay whole between the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table

#: Lengths of q-grams; a passage takes the first that leaves it a bound of a quarter of its letters.
Q = (12, 8, 4, 2)
FOUND = "doc_id long, item_id long, start long, end long, edits long"
_KEPT = np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)
_POWERS = [np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in (1, 2, 4)]
_SLOTS = 20


def letters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the letters and digits in lower case, and which characters of the text they are."""
    text = text or ""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow in lower case; leave those as they are
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "replace"), np.uint32)
    kept = _KEPT[codes]
    return codes[kept].astype(np.uint64), kept


def utf8_bytes(codes: np.ndarray) -> int:
    """The length in UTF-8, by which a letter of Chinese or Japanese tells three times as much as one of English."""
    return int(len(codes) + sum((codes > most).sum() for most in (0x7F, 0x7FF, 0xFFFF)))


def grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position."""
    if len(codes) < q:
        return np.empty(0, np.uint64)
    hashed = two = codes[:-1] * _POWERS[0] + codes[1:]
    if q >= 4:
        hashed = four = two[:-2] * _POWERS[1] + two[2:]
    if q >= 8:
        hashed = four[:-4] * _POWERS[2] + four[4:]
    if q == 12:
        hashed = hashed[:-4] * _POWERS[2] + four[8:]
    return (hashed ^ (hashed >> np.uint64(29))) * _POWERS[0]


def gram_length(size: int, edit_share: float) -> int:
    """The longest q-grams by which a passage of ``size`` letters is found with all its edits."""
    edits = int(size * edit_share)
    return next((q for q in Q if size + 1 - q * (edits + 1) >= size / 4), Q[-1])


def by_gram_length(items: list[tuple[int, str]], edit_share: float) -> list[Passages]:
    """The passages, those with q-grams of one length together."""
    groups: dict[int, list[tuple[int, str]]] = {}
    for item in items:
        groups.setdefault(gram_length(len(letters(item[1])[0]), edit_share), []).append(item)
    return [Passages(group, edit_share, q) for q, group in groups.items()]


class Passages:
    """The q-grams of a block of passages, ready to be looked up."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, q: int):
        self.q = q
        self.ids = [i for i, _ in items]
        self.codes = [letters(t)[0] for _, t in items]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        # No more edits than leave the lemma a bound; only shares near a half come to that.
        self.edits = np.minimum(sizes * edit_share, sizes / q - 1).astype(np.int64)
        self.bound = np.maximum(1, sizes + 1 - q * (self.edits + 1))
        hashes = [grams(c, q) for c in self.codes]
        item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        offset = np.concatenate([np.arange(len(h)) for h in hashes] or [np.empty(0, np.int64)])
        every = np.concatenate(hashes or [np.empty(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.hashes, self.item, self.offset = every[order], item[order], offset[order]
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[every >> np.uint64(64 - _SLOTS)] = True

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of each passage in the text: its best place, positions in the text."""
        codes, kept = letters(text)
        hits = []
        for lo in range(0, max(len(codes) - self.q + 1, 0), 1 << 18):
            found = grams(codes[lo : lo + (1 << 18) + self.q - 1], self.q)
            place = np.flatnonzero(self.slots[found >> np.uint64(64 - _SLOTS)])
            first, last = (np.searchsorted(self.hashes, found[place], side) for side in ("left", "right"))
            times = last - first
            entry = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            hits.append(np.stack([self.item[entry], np.repeat(place + lo, times) - self.offset[entry]]))
        if not hits:
            return []
        item, diagonal = np.concatenate(hits, axis=1)
        likely = np.flatnonzero(np.bincount(item, minlength=len(self.ids)) >= self.bound)
        if not len(likely):
            return []
        at = np.flatnonzero(kept)
        best: dict[int, tuple[int, int, int]] = {}
        for i in likely:
            for begin in self._bands(i, diagonal[item == i]):
                k = int(self.edits[i])
                lo, hi = max(0, begin - k), begin + len(self.codes[i]) + 3 * k + 1
                edits, start, end = align(self.codes[i], codes[lo:hi], k)
                if edits <= k and (i not in best or edits < best[i][0]):
                    best[i] = (edits, int(at[lo + start]), int(at[lo + end - 1]) + 1)
                if i in best and not best[i][0]:
                    break
        return [(self.ids[i], start, end, edits) for i, (edits, start, end) in sorted(best.items())]

    def _bands(self, i: int, diagonals: np.ndarray) -> list[int]:
        """First diagonals of the bands of 2(k + 1), each overlapping the next by half, that reach the bound."""
        width = int(self.edits[i]) + 1
        half, count = np.unique(diagonals // width, return_counts=True)
        counts = dict(zip(half.tolist(), count.tolist(), strict=True))
        starts = sorted({h + d for h in counts for d in (-1, 0)})
        return [h * width for h in starts if counts.get(h, 0) + counts.get(h + 1, 0) >= self.bound[i]]


def align(passage: np.ndarray, text: np.ndarray, k: int) -> tuple[int, int, int]:
    """Fewest edits (k + 1 if more than k) that turn a part of the text into the passage, and the part's ends."""
    m, n = len(passage), len(text)
    for start in range(0, max(0, n - m) + 1):  # an exact copy needs no alignment
        if n - start >= m and text[start] == passage[0] and (text[start : start + m] == passage).all():
            return 0, start, start + m
    far = m + n
    edits, begins = np.zeros(n + 1, np.int64), np.arange(n + 1)
    column = np.arange(n + 1)
    for row in range(m):
        down = edits + 1
        across = np.append(far, edits[:-1] + (text != passage[row]))
        new = np.minimum(down, across)
        source = np.where(across <= down, np.append(0, begins[:-1]), begins)
        # Skipped text characters: the cheapest cell to the left plus its distance.
        run = np.minimum.accumulate(new - column)
        left = np.maximum.accumulate(np.where(new - column == run, column, 0))
        edits, begins = run + column, source[left]
        outside = (column < row + 1 - k) | (column > row + 1 + n - m + k)
        edits[outside] = far
    end = int(edits.argmin())
    return (int(edits[end]), int(begins[end]), end) if edits[end] <= k and end > begins[end] else (k + 1, 0, 0)


def find_passages(
    docs: DataFrame, items: DataFrame, edit_share: float = 0.05, block_chars: int = 4_000_000, least_bytes: int = 24,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and passage found in it: the best place in code points and its edits.

    A passage matches with at most ``edit_share`` of its letters and digits edited.
    Those whose letters and digits take fewer than ``least_bytes`` in UTF-8 occur by chance
    and match nothing; nor do null and empty passages and documents.  Repeated documents repeat
    their findings; repeated passages are each reported.  Other columns are ignored; no
    documents or no passages give no rows.  The passages are a stated
    query set: they reach the tasks in blocks of at most ``block_chars`` characters
    (or one longer passage), and each block meets all documents where these are read.
    """
    kept = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("body")).where("body is not null")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found, block, size = [], [], 0
    for row in kept.toLocalIterator():
        if utf8_bytes(letters(row.body)[0]) < max(1, least_bytes):
            continue
        if block and size + len(row.body) > block_chars:
            found.append(_search(source, block, edit_share))
            block, size = [], 0
        block.append((row.item_id, row.body))
        size += len(row.body)
    return reduce(DataFrame.unionByName, [*found, _search(source, block, edit_share)])


def _search(docs: DataFrame, block: list[tuple[int, str]], edit_share: float) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = by_gram_length(sent.value, edit_share)
        for batch in batches:
            rows = [
                (doc.as_py(), *found) for doc, text in zip(batch.column(0), batch.column(1), strict=True)
                for passages in blocks for found in passages.find(text.as_py())
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "start", "end", "edits"]
            )

    return docs.mapInArrow(search, FOUND)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the whole text of all documents."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
