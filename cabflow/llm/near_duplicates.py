"""Group documents whose word shingles overlap, by MinHash bands and odd sketches.

1. Every document gets its shingle set's digest, MinHash bands and an odd sketch: a
   bitmap in which each MinHash sample flips one bit.  Equal sets become one class.
2. Classes that share a band are candidates.  Two bitmaps differ in few bits when the
   sets are alike, so counting the bits of their XOR estimates the similarity; pairs
   clearly below the threshold go, the rest form rough groups.
3. Within each rough group the full sets are compared and true links kept.

Groups are split into tiles before they reach a task, tasks return a spanning forest
of the links instead of all pairs, and only classes with candidates reread their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.graphs import connected_components, local_roots, whole_groups, with_tiles
from cabflow.llm.shingles import mix, shingle_set, words_by_text
from cabflow.sources.tables import read_table

#: A pair at similarity 0.8 misses all bands once in 300,000 times.
BANDS, BAND_ROWS = 24, 4
SKETCH_WORDS = 4
#: Allowance for the sketch's error: it drops one in 2.4 million pairs at similarity 0.8, fewer than the bands miss.
SKETCH_SLACK = 0.3
TILE_ROWS, TILE_BYTES = 1024, 16 << 20

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
SIGNATURE = "doc_id long, n_shingles long, set_key binary, sketch array<long>, bands array<long>"
LINK = "a long, b long"


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The odd sketch and the band keys of a shingle set."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for lo in range(0, len(shingles), 4096):
        np.minimum(lowest, (shingles[lo : lo + 4096, None] * _FACTORS).min(0), out=lowest)
    samples = mix(lowest + _FACTORS)
    flips = np.bincount((samples % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) % 2
    sketch = np.packbits(flips.astype(np.uint8)).view(np.uint64)
    bands = np.zeros(BANDS, np.uint64)
    for column in samples.reshape(BANDS, BAND_ROWS).T:
        bands = mix(bands * np.uint64(31) + column)
    return sketch, bands


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of bits in which two odd sketches differ."""
    bits = 64 * SKETCH_WORDS
    share = np.minimum(2 * differing_bits / bits, 1 - 1e-9)
    return 1 + bits / (4 * BANDS * BAND_ROWS) * np.log1p(-share)


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 512):
                batch = whole.slice(lo, 512)
                words, at = words_by_text(batch.column(1))
                rows = []
                for a, b in zip(at[:-1], at[1:], strict=True):
                    shingles = shingle_set(words[a:b], size)
                    if len(shingles):
                        sketch, bands = signature(shingles)
                        key = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                        rows.append((len(shingles), key, sketch.view(np.int64), bands.view(np.int64)))
                    else:
                        rows.append((0, None, None, None))
                types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "set_key", "sketch", "bands"])

    return sign


def _rough_links(threshold: float):
    """Links of classes that share a band and have similar sketches."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ("band", "lo", "hi")):
            nodes = table.column("class_id").to_numpy()
            flat = table.column("sketch").combine_chunks()
            sketches = np.asarray(flat.flatten()).reshape(-1, SKETCH_WORDS).view(np.uint64)
            a, b = _pairs_within(starts)
            near = []
            for lo in range(0, len(a), 1 << 20):
                x, y = a[lo : lo + (1 << 20)], b[lo : lo + (1 << 20)]
                bits = np.bitwise_count(sketches[x] ^ sketches[y]).sum(1, dtype=np.int64)
                near.append(estimated_similarity(bits) >= threshold)
            keep = np.concatenate(near) if near else np.zeros(0, bool)
            yield _forest(nodes, a[keep], b[keep])

    return link


def _pairs_within(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of the same group, groups beginning at ``starts``."""
    ends = np.repeat(starts[1:], np.diff(starts))
    row = np.arange(starts[-1])
    later = ends - row - 1
    a = np.repeat(row, later)
    return a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(later) - later, later)


def _forest(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """One link from each linked node to the root of its local group."""
    names, at = np.unique(nodes, return_inverse=True)
    roots = names[local_roots(len(names), at[a], at[b])]
    linked = roots != names
    return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(roots[linked])], names=["a", "b"])


def _true_links(size: int, percent: int):
    """Links of a rough group's texts by their full shingle sets."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ("root", "lo", "hi"), rows=256):
            nodes = table.column("node").to_numpy()
            words, at = words_by_text(table.column("text").combine_chunks())
            sets = [shingle_set(words[x:y], size) for x, y in zip(at[:-1], at[1:], strict=True)]
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                x, y = similar_sets(sets[lo:hi], percent)
                a.append(x + lo)
                b.append(y + lo)
            yield _forest(nodes, np.concatenate(a), np.concatenate(b))

    return link


def similar_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with 100 * intersection >= percent * union, both not empty."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(shared.sum()), 4096):
        i, j = np.searchsorted(column, [lo, lo + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[i:j], column[i:j] - lo] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None] - common
    return np.nonzero(np.triu((100 * common >= percent * union) & (common > 0), 1))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its shingle count, its group's smallest id and whether it is that document.

    Words are runs without ASCII white space, A-Z counting as a-z.  A text of fewer
    words than ``shingle_words`` is one shingle; a null or blank one has none and
    links with nothing.  Documents link when their sets share ``percent`` of their
    union, and a group is all that links reach.  Repeated rows are copies of each
    other.  Rows that share an id count as one document, so all or none of them are
    kept; a row without an id takes the group of an equal text, and is kept when
    none has an id.  Other columns are ignored; no rows give no rows.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = source.mapInArrow(_signatures(shingle_words), SIGNATURE).checkpoint()
    classes = (
        signed.where("set_key is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("class_id"), F.any_value("sketch").alias("sketch"), F.any_value("bands").alias("bands"))
        .where("class_id is not null").checkpoint()
    )

    members = classes.select("class_id", "sketch", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE_ROWS)
    candidates = with_tiles(members.join(shared, "band"), "band", "class_id", tiles).drop("n")
    rough = connected_components(candidates.mapInArrow(_rough_links(percent / 100 - SKETCH_SLACK), LINK))

    texts = source.join(rough, source["doc_id"] == rough["node"]).select("node", "root", "text")
    sizes = (
        rough.join(signed, rough["node"] == signed["doc_id"]).groupBy("root")
        .agg(F.count("*").alias("n"), (F.sum("n_shingles") * 8).alias("bytes"))
        .select("root", F.ceil(F.greatest(F.col("n") / TILE_ROWS, F.col("bytes") / TILE_BYTES)).alias("tiles"))
    )
    together = with_tiles(texts.join(sizes, "root"), "root", "node", F.col("tiles")).drop("tiles")
    groups = connected_components(together.mapInArrow(_true_links(shingle_words, percent), LINK))

    of_class = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        "set_key", F.coalesce("root", "class_id").alias("group_id")
    )
    component = F.coalesce("group_id", "doc_id")
    return signed.join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents with 80 percent of their 4-word shingles in common."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)
