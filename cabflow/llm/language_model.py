"""Score documents with an n-gram language model: stupid backoff over words.

A word after its predecessor scores the share of the predecessor's occurrences that it
follows.  A pair that the corpus lacks backs off to the word's own share, at a discount.
Counts are tables of 64-bit hashes of words and pairs; documents explode into theirs,
meet the counts by hash, and their logarithms are summed per document.

``score_against`` scores documents under the counts of any corpus.  ``score_documents``
scores a corpus under its own counts, where every pair has been seen and the score is a
sum of logarithms of counts: those of the pairs, less those of the words that precede, plus
that of the first word, less that of the corpus.  There one exchange by n-gram gives both
the counts and the scores, and n-grams that occur once add nothing.

Frequent n-grams would fill single tasks, and make up many rows.  Those that are a millionth of
the corpus or more, no more than a million words and as many pairs, are found and counted
first, and scored where the documents are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.shingles import mix, words_by_text
from cabflow.sources.tables import read_table

#: Stands for all words together; its count is the size of the corpus.
ALL = 0
BACKOFF = 0.4
#: In place of ``times``: rows that bring a part of a document's score, or its number of words.
SCORED, WORDS = 0, -1
COUNTS = "gram long, n long"
GRAMS = "doc_id long, gram long, times int, factor double"
STEPS = "doc_id long, pair long, previous long, word long, times long"
Batches = Iterator[pa.RecordBatch]


def _texts(batches: Batches, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some documents at a time, the hashes of their words in a row, and where each document's words begin."""
    for whole in batches:
        for lo in range(0, whole.num_rows, 256):
            batch = whole.slice(lo, 256)
            words, at = words_by_text(batch.column(column))
            yield batch, np.maximum(words, np.uint64(1)), at


def _pairs(words: np.ndarray) -> np.ndarray:
    return np.maximum(mix(words[:-1] * np.uint64(3) + words[1:]), np.uint64(1))


def _grams(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """All words, and the pairs within a document."""
    inside = np.ones(max(0, len(words) - 1), bool)
    ends = at[1:-1]
    inside[ends[(ends > 0) & (ends < len(words))] - 1] = False
    return np.concatenate([words, _pairs(words)[inside]])


def _counted(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts.astype(np.int64))], names=["gram", "n"])


def _count(batches: Batches) -> Batches:
    """Words and pairs of a few documents at a time with their counts, and ``ALL``."""
    for _, words, at in _texts(batches, 0):
        grams, counts = np.unique(_grams(words, at), return_counts=True)
        yield _counted(np.append(np.uint64(ALL), grams), np.append(len(words), counts))


def count_ngrams(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``gram`` and ``n`` of every word and pair of neighbouring words of a corpus, to keep and to score against."""
    return docs.select(text_col).mapInArrow(_count, COUNTS).groupBy("gram").agg(F.sum("n").alias("n"))


def _often(share: float, window: int = 5_000_000) -> Callable[[Batches], Batches]:
    """A task's n-grams of at least ``share``, with counts that lack no more than half of that share.

    After each window the counts fall by half the share of its words, and those used up are
    forgotten; so a task remembers few n-grams, however many it reads.
    """

    def find(batches: Batches) -> Batches:
        known, counts, total = np.empty(0, np.uint64), np.empty(0), 0
        held, seen = [], 0

        def settle() -> tuple[np.ndarray, np.ndarray]:
            kept = []
            for part in range(16):  # by the first bits of the hash, as sorting all at once takes much memory
                mine = known >> np.uint64(60) == part
                new, times = np.unique(np.concatenate([h[h >> np.uint64(60) == part] for h in held]), return_counts=True)
                grams, place = np.unique(np.concatenate([known[mine], new]), return_inverse=True)
                left = np.bincount(place, np.concatenate([counts[mine], times]), len(grams)) - seen * share / 2
                kept.append((grams[left > 0], left[left > 0]))
            return np.concatenate([g for g, _ in kept]), np.concatenate([n for _, n in kept])

        for _, words, at in _texts(batches, 0):
            held.append(_grams(words, at))
            seen += len(words)
            total += len(words)
            if seen > window:
                known, counts = settle()
                held, seen = [], 0
        if held:
            known, counts = settle()
        yield _counted(np.append(np.uint64(ALL), known), np.ceil(np.append(total, counts)))

    return find


def _count_these(wanted: np.ndarray) -> Callable[[Batches], Batches]:
    """How often each of the n-grams occurs in a task; they are sorted and begin with ``ALL``."""

    def count(batches: Batches) -> Batches:
        counts = np.zeros(len(wanted), np.int64)
        for _, words, at in _texts(batches, 0):
            grams = _grams(words, at)
            place = np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)
            counts += np.bincount(place[wanted[place] == grams], minlength=len(wanted))
            counts[0] += len(words)
        yield _counted(wanted[counts > 0], counts[counts > 0])

    return count


def frequent_ngrams(texts: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that make up ``share`` of all words or more, sorted, with their exact counts; the first is ``ALL``."""
    likely = texts.mapInArrow(_often(share), COUNTS).groupBy("gram").agg(F.sum("n").alias("n"))
    total = likely.where(F.col("gram") == ALL).agg(F.sum("n")).first()[0] or 0
    found = likely.where(F.col("n") >= total * share / 2).select("gram").toArrow().column("gram").to_numpy()
    wanted = np.unique(np.append(found.astype(np.int64), ALL).view(np.uint64))
    exact = texts.mapInArrow(_count_these(wanted), COUNTS).groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    grams, counts = exact.column("gram").to_numpy().view(np.uint64), exact.column("n").to_numpy()
    order = np.argsort(grams)
    kept = order[counts[order] >= total * share]
    return grams[kept], counts[kept]


def _explode(frequent: np.ndarray, logs: np.ndarray) -> Callable[[Batches], Batches]:
    """The distinct words and pairs of each document with their factors; frequent ones are scored at once."""

    def explode(batches: Batches) -> Batches:
        for number, (batch, words, at) in enumerate(_texts(batches, 1)):
            grams, times, factors, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, np.int64)]
            for doc, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
                own = words[a:b]
                if not len(own):
                    continue
                word, n = np.unique(own, return_counts=True)
                pair, m = np.unique(_pairs(own), return_counts=True)
                precedes = -n
                precedes[np.searchsorted(word, own[-1])] += 1
                precedes[np.searchsorted(word, own[0])] += 1  # the first word also scores its share of the corpus
                grams += [np.array([ALL], np.uint64), word, pair]
                times += [[len(own)], n, m]
                factors += [[-1], precedes, m]
                owners.append(np.full(1 + len(word) + len(pair), doc))
            gram, time, factor, owner = (np.concatenate(x) for x in (grams, times, factors, owners))
            place = np.minimum(np.searchsorted(frequent, gram), len(frequent) - 1)
            often = frequent[place] == gram
            size = np.diff(at)
            some = np.flatnonzero(size)
            score = np.bincount(owner[often], factor[often] * logs[place[often]], len(size))[some]
            rest = ~often
            # Rows on whole documents need no n-gram; any number spreads them over the tasks.
            anywhere = mix(np.arange(2 * len(some), dtype=np.uint64) + np.uint64(number << 10))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate([owner[rest], some, some]))), pa.array(np.concatenate([gram[rest], anywhere]).view(np.int64)),
                 pa.array(np.concatenate([time[rest], np.full(len(some), SCORED), np.full(len(some), WORDS)]).astype(np.int32)),
                 pa.array(np.concatenate([factor[rest], score, size[some]]).astype(float))],
                names=["doc_id", "gram", "times", "factor"],
            )

    return explode


def _with_perplexity(scored: DataFrame) -> DataFrame:
    return scored.withColumn("perplexity", F.exp(-F.col("log_score") / F.col("n_words")))


def score_documents(docs: DataFrame, frequent: float = 1e-6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document id with words: their number, the sum of their log scores, and the perplexity.

    The counts are those of the documents themselves.  Words are runs without ASCII white
    space, A-Z counting as a-z.  The first word of a text has no predecessor and scores its
    share of the corpus.  Every document counts, copies and repeated rows as often as they occur;
    rows with one id, or with none, are scored together.  Null and blank texts have no
    words and no row; other columns are ignored; no rows give no rows.  ``frequent`` is
    the share of all words from which an n-gram is scored where it is read; no score depends on it.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    grams, counts = frequent_ngrams(source.select("text"), frequent)
    if not len(grams):
        return _with_perplexity(source.sparkSession.createDataFrame([], "doc_id long, n_words long, log_score double"))
    n = F.sum(F.greatest("times", F.lit(0))).over(Window.partitionBy("gram"))
    rows = source.mapInArrow(_explode(grams, np.log(counts)), GRAMS).withColumn("n", n).where("times <= 0 or n > 1")
    score = F.when(F.col("times") > 0, F.col("factor") * F.log("n")).when(F.col("times") == SCORED, F.col("factor"))
    scored = rows.groupBy("doc_id").agg(
        F.sum(F.when(F.col("times") == WORDS, F.col("factor"))).cast("long").alias("n_words"), F.sum(score).alias("log_score")
    )
    return _with_perplexity(scored)


def _steps(batches: Batches) -> Batches:
    """Each document's distinct steps from a word to the next, and its first word as a step from ``ALL``."""
    for batch, words, at in _texts(batches, 1):
        some = np.flatnonzero(np.diff(at))
        first = at[:-1][some]
        owner = np.repeat(np.arange(batch.num_rows), np.diff(at))
        pair = np.append(words[:1], _pairs(words))
        previous = np.append(np.uint64(ALL), words[:-1])
        pair[first], previous[first] = words[first], np.uint64(ALL)
        steps = np.stack([owner.astype(np.uint64), pair, previous, words], axis=1)[: len(words)]
        steps, times = np.unique(steps, axis=0, return_counts=True)
        columns = [pa.array(np.ascontiguousarray(steps[:, i]).view(np.int64)) for i in range(4)]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:], pa.array(times.astype(np.int64))], names=["doc_id", "pair", "previous", "word", "times"])


def score_against(docs: DataFrame, counts: DataFrame, backoff: float = BACKOFF, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of documents as ``score_documents`` gives them, under the counts of another corpus (``count_ngrams``).

    A pair that the corpus lacks scores ``backoff`` times the share of its second word; a
    word that it lacks counts as if it had occurred once.  No counts at all make every word such a one.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    total = max(1, counts.where(F.col("gram") == ALL).agg(F.sum("n")).first()[0] or 0)
    of_pair, of_word = (counts.select(F.col("gram").alias(f"{name}_gram"), F.col("n").alias(name)) for name in ("n_pair", "n_word"))
    steps = source.mapInArrow(_steps, STEPS).join(of_pair, F.col("pair") == F.col("n_pair_gram"), "left")
    steps = steps.withColumn("needed", F.when(F.col("n_pair").isNotNull(), F.col("previous")).otherwise(F.col("word")))
    steps = steps.join(of_word, F.col("needed") == F.col("n_word_gram"), "left")
    share = F.when(F.col("n_pair").isNotNull(), F.col("n_pair") / F.col("n_word")).otherwise(backoff * F.coalesce("n_word", F.lit(1)) / total)
    return _with_perplexity(steps.groupBy("doc_id").agg(F.sum("times").alias("n_words"), F.sum(F.col("times") * F.log(share)).alias("log_score")))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents under the counts of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))
