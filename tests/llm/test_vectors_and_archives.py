"""Vector links against brute force, link groups, and WARC archives as a round trip."""

from __future__ import annotations

import base64
import hashlib
import math

import numpy as np

from cabflow.llm import similar_vectors, warc
from cabflow.llm.graphs import connected_components


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TILE_ROWS", 60)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    rows = [(base[i % 12] + rng.normal(size=16) * 0.25 * (i % 5)).tolist() for i in range(150)]
    rows += [rows[3]] * 5 + [None, [], [0.0] * 16, [math.nan] * 16, [1.0, None] * 8, [2 * x for x in rows[4]], [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    good = [i for i, v in enumerate(rows) if v and None not in v and len(v) == 16 and any(v) and not math.isnan(v[0])]
    unit = np.array([rows[i] for i in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = np.arange(len(good))
    for _ in range(len(good)):
        root = np.array([root[near[i]].min() for i in range(len(good))])
    expected = {i: (0, i, True) for i in range(len(rows))}
    expected |= {g: (int(near[k].sum()) - 1, good[root[k]], good[root[k]] == g) for k, g in enumerate(good)}
    got = similar_vectors.link_similar_vectors(frame).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected
    assert similar_vectors.link_similar_vectors(frame.where("false")).count() == 0


def test_single_precision_links_like_double(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "TILE_ROWS", 40)
    monkeypatch.setattr(similar_vectors, "HELD_PAIRS", 50)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(5, 8))
    rows = [(i, (base[i % 5] + rng.normal(size=8) * 0.2).astype(np.float32).tolist()) for i in range(200)]
    single, double = (spark.createDataFrame(rows, f"vec_id long, embedding array<{t}>") for t in ("float", "double"))
    links = [sorted(map(tuple, similar_vectors.link_similar_vectors(f).collect())) for f in (single, double)]
    assert links[0] == links[1] and max(r[1] for r in links[0]) > 5


def test_large_slices_are_sent_in_few_copies(spark):
    size_and_block = 16 * similar_vectors.BLOCKS
    placed = spark.range(120_000).selectExpr("id AS class_id", f"shiftleft({size_and_block}L, 32) + 7 AS slice")
    assert similar_vectors._meeting_parts(placed).count() == 3 * 120_000


def test_groups_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (200, 201)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_archives_return_what_was_written(spark, scratch):
    pages = [(1, "http://a/", "<p>same</p>"), (2, "http://b/\r\nx", "<p>same</p>"), (3, None, None), (4, "http://d/", ""), (5, "é", "ü" * 50_000), (None, "n", "alone")]
    folder = f"file://{scratch.removeprefix('file:')}"
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    index = warc.write_archives(frame, folder)
    rows = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None),
    }
    for i, _, html in pages:
        data = (html or "").encode()
        assert rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[i].payload in (None, data)
    assert [r.page_id for r in warc.read_records(index.where("url = 'http://d/'"), folder).collect()] == [4]
    empty = warc.write_archives(frame.where("false"), f"{folder}/none")
    assert warc.read_records(empty, f"{folder}/none").count() == 0


def test_neighbouring_ranges_are_read_together():
    ranges = [("a", 0, 10), ("a", 10, 5), ("a", 40, 5), ("b", 45, 5), ("b", 52, 100)]
    got = [(f, lo, hi, len(parts)) for f, lo, hi, parts in warc.coalesced(ranges, gap=5, most=60)]
    assert got == [("a", 0, 15, 2), ("a", 40, 45, 1), ("b", 45, 50, 1), ("b", 52, 152, 1)]
