"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

A text is the mean of the embeddings of its two- to four-byte subwords, which
are hashed into a fixed number of buckets; a linear layer and a softmax give
the languages' probabilities. Both layers are trained by stochastic gradient
descent on a bounded sample of labelled documents. A temperature fitted on
further documents makes the probabilities honest, and ``confident`` tells
which predictions reach the probability from which the calibration documents
were right at the wanted rate.

A null text, or one without a letter, is ``und`` with score 0. Without any
labelled text, all are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.learning import held_out, sample
from ledgerlake.llm.steps import map_texts, stored
from ledgerlake.llm.words import Words, byte_grams, distinct_words, mix, sums

SIZES = (2, 3, 4)
BUCKETS = 8192
DIMENSIONS = 16
#: Labelled documents of each language, and for calibration, at most.
SAMPLE_ROWS = 600
EPOCHS = 30
#: Share of right answers wanted among confident predictions.
WANTED = 0.99


def _subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of each word, one row per size, and the words' edges."""
    found = [byte_grams(data, offsets, size) for size in SIZES]
    buckets = [(mix(code + np.uint64(size << 56)) % np.uint64(BUCKETS)).astype(np.int64)
               for size, (code, _) in zip(SIZES, found)]
    return np.array(buckets), found[0][1]


def _features(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each document's subword counts as a list of buckets and a list of counts."""
    rows = []
    for i in range(batch.num_rows):
        words = Words(batch.column("text").slice(i, 1))
        total = np.zeros(BUCKETS)
        if len(words):
            number, data, offsets = distinct_words(words, lower=True)
            buckets, edges = _subwords(data, offsets)
            times = np.repeat(np.bincount(number, minlength=len(offsets) - 1), np.diff(edges))
            for row in buckets:
                total += np.bincount(row, times, BUCKETS)
        at = np.flatnonzero(total)
        rows.append((at.tolist(), total[at].tolist()))
    return pa.RecordBatch.from_arrays(
        [batch.column("label"), batch.column("tune"), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
         pa.array([r[1] for r in rows], pa.list_(pa.float32()))], ["label", "tune", "bucket", "n"])


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # a subword's share of each language's logit: embedding times linear layer
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, column: pa.Array) -> np.ndarray:
        words = Words(column)
        logits = np.zeros((len(column), len(self.languages)))
        if len(words):
            number, data, offsets = distinct_words(words, lower=True)
            buckets, edges = _subwords(data, offsets)
            each = sums(self.table[buckets].sum(axis=0), edges)
            size = np.diff(edges)
            total = sums(size[number].astype(float), words.first) * len(SIZES)
            logits = sums(each[number], words.first) / np.maximum(total, 1)[:, None]
        return softmax((logits + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _descend(x: np.ndarray, y: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and linear layer by stochastic gradient descent; returns their product and the bias."""
    rng = np.random.default_rng(7)
    embed = rng.normal(0, 1 / DIMENSIONS, (x.shape[1], DIMENSIONS))
    linear, bias = rng.normal(0, 1, (DIMENSIONS, kinds)), np.zeros(kinds)
    for epoch in range(EPOCHS):
        rate = 20.0 * (1 - epoch / EPOCHS)
        order = rng.permutation(len(x))
        for at in range(0, len(x), 32):
            rows = order[at: at + 32]
            hidden = x[rows] @ embed
            wrong = softmax(hidden @ linear + bias)
            wrong[np.arange(len(rows)), y[rows]] -= 1
            wrong /= len(rows)
            back = x[rows].T @ (wrong @ linear.T)
            linear -= rate / 20 * hidden.T @ wrong
            bias -= rate / 200 * wrong.sum(axis=0)
            embed -= rate * back
    return embed @ linear, bias


def _dense(rows: list, kinds: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(rows), BUCKETS), np.float32)
    for i, row in enumerate(rows):
        x[i, row.bucket] = row.n
    return x / np.maximum(x.sum(axis=1, keepdims=True), 1), np.array([kinds[r.label] for r in rows], int)


def train(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on documents with a ``lang`` outside the held-out fifth; None if there are none.

    The driver gets at most BUCKETS counts of each sampled document.
    """
    labels = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    found = map_texts(stored(sample(docs, labels, rows), "labelled"), ["label", "tune", "text"],
                      "label string, tune boolean, bucket array<int>, n array<float>", _features).collect()
    kinds = {name: i for i, name in enumerate(sorted({r.label for r in found if not r.tune}))}
    if not kinds:
        return None
    table, bias = _descend(*_dense([r for r in found if not r.tune], kinds), len(kinds))
    model = LanguageModel(list(kinds), table, bias)
    if tune := [r for r in found if r.tune and r.label in kinds]:
        x, y = _dense(tune, kinds)
        logits = x @ table + bias
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean()
                for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(loss, key=loss.get))
        best = softmax(logits / model.temperature)
        order = np.argsort(-best.max(axis=1))
        right = np.cumsum(best.argmax(axis=1)[order] == y[order]) / np.arange(1, len(y) + 1)
        enough = np.flatnonzero(right >= WANTED)
        model.threshold = float(best.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, ``lang_pred``, its probability ``score``, and whether that is ``confident``."""
    letters = F.col("text").isNotNull() & F.col("text").rlike(r"\p{L}")
    if model is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("confident"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        known = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
        p = model.probabilities(batch.column("text"))
        best, top = p.argmax(axis=1), np.where(known, p.max(axis=1), 0.0)
        names = np.where(known, np.array(model.languages, object)[best], "und")
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(top),
             pa.array(known & (top >= model.threshold))], ["doc_id", "lang_pred", "score", "confident"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text", letters.alias("letters")),
                     ["doc_id", "text", "letters"],
                     "doc_id long, lang_pred string, score double, confident boolean", work)


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    found = predict(docs, train(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "confident")
