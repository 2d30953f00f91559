"""Vector codes against codebooks trained and searched in plain Python."""

from __future__ import annotations

import math

import numpy as np

from cabflow.llm.vector_codes import NearestEntry, codebooks_digest, encode_vectors, train_codebooks


def plain_codes(vectors, parts, entries, rounds, scale):
    cut = [[math.floor(scale * x) for x in v] for v in vectors]
    width = len(cut[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in cut]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = [[] for _ in book]
            for v in cut:
                mine[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(of) for c in zip(*of, strict=True)] if of else e for e, of in zip(book, mine, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return books, [("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for f in found]


def test_codes_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(150, 12)) * 0.2 + rng.integers(0, 3, (150, 1)), 3).tolist()
    vectors += [vectors[7]] * 40 + [[0.0] * 12, [50_000.0] * 12]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [math.nan] * 12, [1.0] * 11 + [None], [math.inf] * 12, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(900 + i, v, 1, "x") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, label int, code string")
    vectors[-1] = [(1 << 27) / 4096] * 12  # components are held within bounds
    books, expected = plain_codes(vectors, 4, 8, 3, 4096)
    for split in (1, 7):
        trained = train_codebooks(frame.repartition(split), parts=4, entries=8, rounds=3)
        assert trained.tolist() == books
    got = {r.vec_id: (r.code, r.error) for r in encode_vectors(frame, trained).collect()}
    assert got == dict(enumerate(expected))


def test_cells_keep_every_entry_that_can_be_nearest():
    rng = np.random.default_rng(1)
    book = rng.integers(-900, 900, (16, 3))
    book[9] = book[2]
    parts = np.vstack([rng.integers(-1000, 1000, (3000, 3)), book])
    finder = NearestEntry(book, cell=64)
    best, distance = finder.find(parts)
    every = ((parts[:, None] - book) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert finder.candidates(parts).mean() < 0.5


def test_short_tables_and_lengths_that_parts_do_not_divide(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0, 3.0], None), (4, [1.0, 2.0, 3.0], "a"), (4, [0.5, 2.0, 3.0], "a")], "id string, v array<float>, label string")
    books = train_codebooks(frame, "id", "v", parts=2)
    assert books.tolist() == [[[2048, 8192], [4096, 8192], [4096, 8192]], [[12288, 0]] * 3]
    got = encode_vectors(frame, books, "id", "v").orderBy("code", "vec_id").collect()
    assert [tuple(r) for r in got] == [("4", "a", "0000", 0), (None, None, "0100", 0), ("4", "a", "0100", 0)]
    none = train_codebooks(frame.where("false"), "id", "v")
    assert encode_vectors(frame, none, "id", "v").count() == 0
    assert len(codebooks_digest(books)) == 64
