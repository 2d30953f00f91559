"""Audit how the sources of a corpus differ in the words they use, language by language.

One translate table turns the bytes of a text into small letters and spaces, ``split``
gives its words, and a counter per document their frequencies.  Tasks add these up by
language, source and word before the shuffle, so that only sparse counts travel.

Two sources are compared by the chi-squared distance of their word shares, in billionths
and whole numbers throughout, so that no result depends on the order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_folder
from cabflow.sources.tables import read_table

#: Letters A-Z become small, all other ASCII characters but a-z become spaces; other bytes stay.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
HELD_COUNTS = 500_000
HELD_CELLS = 4_000_000

COUNTS = "lang string, source string, term string, n long, docs long"
FOUND = "lang string, source string, item string, value long"


def document_terms(text: str) -> Counter[bytes]:
    """How often each word occurs in a text: runs of ASCII letters and non-ASCII characters."""
    return Counter(text.encode("utf-8", "replace").translate(WORDS).split())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts and document counts by language and source, given out whenever many are held."""
    held: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in held.items():
            n = len(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(times), pa.binary()).cast(pa.string()),
                 pa.array(list(times.values()), pa.int64()), pa.array([docs[t] for t in times], pa.int64())],
                names=["lang", "source", "term", "n", "docs"],
            )
        held.clear()

    new = 0
    for batch in batches:
        for row in range(batch.num_rows):
            lang, source, text = (batch.column(i)[row].as_py() for i in range(3))
            terms = document_terms(text)
            times, docs = held[lang, source]
            new -= len(times)
            times.update(terms)
            docs.update(terms.keys())
            new += len(times)
            if new > HELD_COUNTS:
                yield from rows()
                new = 0
    yield from rows()


def _share(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + counts / totals in billionths, rounded down; in three steps, as the product may not fit 64 bits."""
    out, rest = np.zeros_like(counts), counts
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        out = out * 1000 + more
    return out + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Sources:
    """The sources of each language with the sizes that turn their counts into shares."""

    def __init__(self, sizes: list[tuple[str, str, int, int]]):
        """``sizes``: language, source, counted words, and different words of the language."""
        self.names: dict[str, list[str]] = defaultdict(list)
        totals: dict[str, list[int]] = defaultdict(list)
        self.of_lang: dict[str, int] = {}
        for lang, source, n, terms in sorted(sizes):
            self.names[lang].append(source)
            totals[lang].append(n + terms)
            self.of_lang[lang] = self.of_lang.get(lang, terms) + n
        self.totals = {lang: np.array(t, np.int64) for lang, t in totals.items()}

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
        """Language, words, and their counts in all its sources, as many words at a time as memory allows."""
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows, names = np.flatnonzero(langs.indices.to_numpy() == code), pa.array(self.names[lang], pa.string())
                step = max(1, HELD_CELLS // len(names))
                for at in range(0, len(rows), step):
                    part = batch.take(pa.array(rows[at : at + step]))
                    found = part.column(2).flatten()
                    row = np.repeat(np.arange(part.num_rows), pc.list_value_length(part.column(2)))
                    counts = np.zeros((part.num_rows, len(names)), np.int64)
                    counts[row, pc.index_in(found.field("source"), value_set=names)] = found.field("n")
                    yield lang, part.column(1), counts


def _pair_sums(sources: Sources, first: int, last: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distances of the sources number ``first`` to ``last`` of each language to all others, over a task's words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(names[first:last]), len(names)), np.int64) for lang, names in sources.names.items()}
        for lang, _, counts in sources.counts(batches):
            counts, times = np.unique(counts, axis=0, return_counts=True)  # rare words have few different counts
            shares = _share(counts + 1, sources.totals[lang])
            for row, mine in enumerate(shares.T[first:last]):
                sums[lang][row] += times @ _distance(mine[:, None], shares)
        for lang, values in sums.items():
            names, (row, column) = np.array(sources.names[lang], object), np.nonzero(values)
            yield _found(lang, names[first:last][row], names[column], values[row, column])

    return add


def _over_used(sources: Sources) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each source's words that are more frequent there than in the language, with their distances."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, terms, counts in sources.counts(batches):
            mine = _share(counts + 1, sources.totals[lang])
            whole = _share(counts.sum(1, keepdims=True) + 1, np.int64(sources.of_lang[lang]))
            row, column = np.nonzero((counts > 0) & (mine > whole))
            names = np.array(sources.names[lang], object)
            yield _found(lang, names[column], terms.take(pa.array(row)), _distance(mine, whole)[row, column])

    return compare


def _found(lang: str, source: np.ndarray, item: np.ndarray | pa.Array, value: np.ndarray) -> pa.RecordBatch:
    texts = [pa.array(x, pa.string()) for x in ([lang] * len(value), source, item)]
    return pa.RecordBatch.from_arrays([*texts, pa.array(value, pa.int64())], names=["lang", "source", "item", "value"])


def audit_sources(
    docs: DataFrame, least_docs: int = 3, most_terms: int = 200, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Ranked differences of each source: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language keeps the words that occur in ``least_docs`` of its documents.  A word's share
    in a source is its count there plus one over the sum of these, in billionths, rounded
    down, plus one; f = (p - q)**2 / q, rounded down, compares two shares.  Part ``pair``
    sums f over all kept words for every other source of the language (``item``, with share
    q).  Part ``term`` lists up to ``most_terms`` words that the source uses more than its
    language (with share q) does.  Ranks go by falling value, then by item.

    Null texts, languages and sources count as empty ones; repeated rows count each time.  A
    language without kept words has pairs of value 0.  Other columns are ignored; no
    rows give no rows.  The driver holds one size for each source of a language; the result
    has a row for each pair of these, so they are few against the data.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "source-audit")
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    groups = rows.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n"))

    # Dealt by language and word once, the counts need no other shuffle for either sum.
    by_source = rows.mapInArrow(_count, COUNTS).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("found"), F.sum("docs").alias("docs"))
    terms.where(F.col("docs") >= least_docs).select("lang", "term", "found").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")

    counted = terms.select("lang", F.explode("found").alias("f")).groupBy("lang", "f.source").agg(F.sum("f.n").alias("n"))
    sizes = groups.unionByName(counted).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kept = {lang: n for lang, n in terms.groupBy("lang").count().collect()}
    sources = Sources([(lang, source, n, kept.get(lang, 0)) for lang, source, n in sizes.collect()])

    names = [(lang, source) for lang, of in sources.names.items() for source in of]
    known = spark.createDataFrame(names, "lang string, source string")
    pairs = known.join(known.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0).cast("long"))
    step = max(1, HELD_CELLS // max(1, len(names)))
    for first in range(0, max(map(len, sources.names.values()), default=0), step):
        pairs = pairs.unionByName(terms.mapInArrow(_pair_sums(sources, first, first + step), FOUND))
    pairs = pairs.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    over_used = terms.mapInArrow(_over_used(sources), FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair"))
    return ranked.unionByName(over_used.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")


def audited_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences of all sources of the documents."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
