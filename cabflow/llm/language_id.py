"""Identify the language of texts: sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed runs of one to three characters.  The model is
trained with follow-the-regularised-leader and elastic-net penalties, which leave most
weights at zero, and its probabilities are calibrated by a temperature fitted on
documents kept out of training.  Scoring reads each text once, in whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table

SLOTS = 1 << 16
UNKNOWN = "und"
_LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_slots(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every n-gram of all texts in a row, and where each text's begin (one more than texts).

    Case, digits and punctuation do not count; a run of them is one space.  A text
    without letters has no n-grams.
    """
    codes, sizes = [], []
    for text in texts:
        own = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        letter = _LETTER[own]
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        own = np.where(letter, own, 32)[kept]
        own = own if letter.any() else own[:0]
        codes.append(own)
        sizes.append(3 * len(own))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    one = np.concatenate([*codes, np.zeros(2, np.uint32)]).astype(np.uint64)
    slots = np.empty((len(one) - 2, 3), np.int64)
    hashed = np.zeros(len(one) - 2, np.uint64)
    for n in range(3):
        hashed = (hashed + one[n : len(one) - 2 + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        slots[:, n] = hashed >> np.uint64(48)
    ends = starts[1:][np.diff(starts) > 0] // 3
    slots[ends - 1, 1:] = SLOTS  # n-grams that would reach into the next text
    slots[np.maximum(ends - 2, 0), 2] = SLOTS
    return slots.ravel(), starts


@dataclass(frozen=True)
class LanguageModel:
    """Labels, their weight for each slot (one more, always zero), biases and the temperature."""

    labels: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The most likely label of each text and its probability; ``und`` and 0 without letters."""
        slots, starts = gram_slots(texts)
        some = np.flatnonzero(np.diff(starts))
        best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if self.labels and len(some):
            sums = np.add.reduceat(self.weights[slots], starts[some], axis=0, dtype=float)
            p = _softmax((sums / np.diff(starts)[some][:, None] + self.bias) / self.temperature)
            score[some] = p.max(1)
            for i, label in zip(some.tolist(), p.argmax(1).tolist(), strict=True):
                best[i] = self.labels[label]
        return best, score


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            part = batch.slice(lo, 256)
            slots, starts = gram_slots(part.column(1).to_pylist())
            found = [np.unique(slots[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            shares = [n / max(1, n.sum()) for _, n in found]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([s.astype(np.int32) for s, _ in found], pa.list_(pa.int32())),
                 pa.array([s.astype(np.float32) for s in shares], pa.list_(pa.float32())), part.column(2), part.column(3)],
                names=["label", "slots", "shares", "draw", "tie"],
            )


def train(
    labelled: DataFrame, most_docs: int = 4000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
    epochs: int = 3, rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-4, scale: float = 10.0,
) -> LanguageModel:
    """Fits a model on at most ``most_docs`` labelled documents, an equal share per label.

    The sample is drawn by a hash of the id; whole texts count.  Every fifth document of
    it sets the temperature, the others the weights.  Rows without a label or text are left out; no rows
    give a model that answers ``und``.
    """
    known = labelled.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where(
        "label is not null and text is not null"
    ).withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((SLOTS + 1, 0), np.float32), np.zeros(0), 1.0)
    quota = most_docs / len(sizes)
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, quota / n))])
    drawn = known.where(F.col("draw") < share[F.col("label")]).select("label", "text", "draw", F.xxhash64("text").alias("tie"))
    # In an order of their own, so that the model does not depend on how the table is split.
    rows = drawn.mapInArrow(
        _features, "label string, slots array<int>, shares array<float>, draw double, tie long"
    ).orderBy("draw", "tie", "label").limit(most_docs).toArrow()
    labels = sorted(sizes)
    target = np.searchsorted(labels, rows.column("label").to_pylist())
    docs = [
        (np.asarray(s.values), np.asarray(x.values, float))
        for s, x in zip(rows.column("slots"), rows.column("shares"), strict=True)
    ]
    order = [i for i in np.random.default_rng(0).permutation(len(docs)).tolist() if len(docs[i][0])]
    seen = np.bincount(np.concatenate([docs[i][0] for i in order] or [np.empty(0, int)]), minlength=SLOTS + 1)
    idf = np.log((1 + len(order)) / (1 + seen)) + 1
    idf[SLOTS] = 0
    fit, held = [i for k, i in enumerate(order) if k % 5], order[::5]
    weights, bias = _follow_leader([(*docs[i], target[i]) for i in fit] * epochs, idf * scale, len(labels), rate, l1, l2)
    weights *= (idf * scale)[:, None]
    logits = np.array([docs[i][1] @ weights[docs[i][0]] + bias for i in held]).reshape(-1, len(labels))
    # As if one more document had been taken for another language: a few hundred right answers do not make certainty.
    wrong = 1 / (len(held) + 2)
    likely = np.full(logits.shape, wrong / max(1, len(labels) - 1))
    likely[np.arange(len(held)), target[held]] = 1 - wrong
    loss = lambda t: -(likely * np.log(_softmax(logits / t) + 1e-12)).sum(1).mean()
    temperature = min(np.geomspace(0.05, 20, 100), key=loss) if held else 1.0
    return LanguageModel(labels, weights.astype(np.float32), bias, float(temperature))


def _follow_leader(docs, scale, labels, rate, l1, l2) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after one pass over the documents, one update for each."""
    z, n = np.zeros((2, SLOTS + 2, labels))  # the last row is the bias
    leader = lambda z, n: -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)
    for slots, shares, target in docs:
        at = np.append(slots, SLOTS + 1)
        x = np.append(shares * scale[slots], 1.0)
        w = leader(z[at], n[at])
        error = _softmax(x @ w)
        error[target] -= 1
        slope = x[:, None] * error
        z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * w
        n[at] += slope**2
    w = leader(z, n)
    return w[:-1], w[-1]


def identify(model: LanguageModel, spark: SparkSession, text: Column) -> Column:
    """``struct<lang, score>`` of a text column; null and letterless texts get ``und`` and 0."""
    sent = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, scores = [], []
            for lo in range(0, len(texts), 128):
                lang, score = sent.value.predict(texts.slice(lo, 128).to_pylist())
                found += lang
                scores.append(score)
            score = np.concatenate(scores) if scores else np.empty(0)
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], names=["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def identified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = train(docs.where(~F.coalesce("held_out", F.lit(False))))
    found = docs.select("doc_id", "held_out", identify(model, spark, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
