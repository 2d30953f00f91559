"""Pack tokenized documents into fixed-size training sequences with little padding.

Documents are cut into pieces; full windows stand alone, and the shorter rest is
spread over windows by multiway Karmarkar-Karp differencing, which keeps merging
the two partial partitions with the largest imbalance, heaviest window against
lightest, until one partition with near-equal windows is left.  When a window
would exceed the capacity, the window count rises and the rest is dealt again.

Tokenizing and packing run where the documents are read: no shuffle, and a task
holds one group of pieces at a time, whatever the length of its input.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


class WordTokenizer:
    """Token ids of texts under a tokenizer that never joins across white space.

    Such a tokenizer gives a text the ids of its words in a row, so every word is
    encoded once and remembered.  The memory is emptied at ``most_words`` words.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self.known: dict[str, bytes] = {"": b""}
        ids = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("on", "it.", "on  it.\n")]
        if ids[0] + ids[1] != ids[2]:
            raise ValueError(f"{path}: the tokenizer must drop white space between words")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; null counts as empty."""
        split = [self._words(t) for t in texts]
        if len(self.known) > self.most_words:
            self.known = {"": b""}
        new = list({w for words in split for w in words if w not in self.known})
        for i in range(0, len(new), 256):
            self._learn(new[i : i + 256])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    @staticmethod
    def _words(text: str | None) -> list[str]:
        if not text:
            return []
        if "<|" not in text and "Σ" not in text:
            text = text.lower()  # fewer different words; the exceptions depend on case or neighbours
        return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def _learn(self, words: list[str]) -> None:
        got = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(got.ids, "<u4")
        begins = np.cumsum([0] + [len(w) + 1 for w in words])
        cuts = np.searchsorted([a for a, _ in got.offsets], begins)
        for i, w in enumerate(words):
            self.known[w] = ids[cuts[i] : cuts[i + 1]].tobytes()


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, whose tasks share the words that it has learned."""
    return WordTokenizer(path)


def balance(sizes: list[int], windows: int) -> tuple[np.ndarray, int]:
    """The window of each size and the fullest window's sum, by multiway differencing."""
    if windows == 1:
        return np.zeros(len(sizes), int), sum(sizes)
    heap, merges = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    node = len(sizes)
    while len(heap) > 1:
        (_, a, heavy), (_, b, light) = heapq.heappop(heap), heapq.heappop(heap)
        sums = heavy + light[::-1]  # both fall, so the fullest meets the emptiest
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (int(sums[-1] - sums[0]), node, sums))
        node += 1
    places: dict[int, np.ndarray] = {node - 1: np.arange(windows)}
    for parent, (a, b, order) in zip(range(node - 1, len(sizes) - 1, -1), reversed(merges), strict=True):
        at = np.empty(windows, int)
        at[order] = places.pop(parent)
        places[a], places[b] = at, at[::-1]
    return np.array([places[i][0] for i in range(len(sizes))]), int(heap[0][2][0])


def pack_group(sizes: list[int], capacity: int) -> np.ndarray:
    """Windows for the sizes, none fuller than the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        at, fullest = balance(sizes, windows)
        if fullest <= capacity:
            return at
        windows += 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 1,
    piece_tokens: int = 256, group_windows: int = 128, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: where it starts in it and where it lies in a sequence.

    A document is its token ids and ``eos_id``.  Every whole ``capacity`` of it is a
    sequence of its own; the rest is cut at ``piece_tokens`` and packed with others.
    A null or empty text is the end token alone.  Repeated rows and null ids are
    packed as they are; other columns are ignored; no rows give no pieces.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit integers.
    """
    spare = capacity * group_windows // 500  # room that lets the first dealing succeed

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_path)
        end = np.array([eos_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        held = 0

        def dealt() -> list[tuple]:
            nonlocal sequence
            at = pack_group([p[2] for p in waiting], capacity)
            filled = np.zeros(at.max() + 1, int)
            rows = []
            for piece, window in zip(waiting, at.tolist(), strict=True):
                rows.append((*piece, sequence + window, int(filled[window])))
                filled[window] += piece[2]
            sequence += len(filled)
            return rows

        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                ids, texts = (batch.column(i).slice(lo, 256).to_pylist() for i in range(2))
                rows = []
                for doc, data in zip(ids, words.encode(texts), strict=True):
                    data += end
                    total = len(data) // 4
                    whole = total // capacity * capacity
                    for start in range(0, whole, capacity):
                        crc = zlib.crc32(data[4 * start : 4 * (start + capacity)])
                        rows.append((doc, start, capacity, crc, total, sequence, 0))
                        sequence += 1
                    for start in range(whole, total, piece_tokens):
                        part = data[4 * start : 4 * (start + piece_tokens)]
                        size = len(part) // 4
                        if held + size > capacity * group_windows - spare:
                            rows += dealt()
                            waiting, held = [], 0
                        waiting.append((doc, start, size, zlib.crc32(part), total))
                        held += size
                yield _table(rows)
        if waiting:
            yield _table(dealt())

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(pack, PIECES)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in PIECES.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens of the 49k word tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
