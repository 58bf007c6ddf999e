"""Toxicity by two Kneser-Ney models of spelling, one of toxic and one of ordinary text.

The models are interpolated Kneser-Ney over the last five bytes within a word.
What a class has not seen is smoothed through continuation counts that both
classes share, so an expression that is rare in both says little, while a
spelling that only toxic texts use says much, in word forms never seen before
as well. A word's evidence is the difference of its log-likelihoods; a text is
judged by its evidence per word and by its strongest words, through a logistic
curve. The counts come from every labelled document outside the held-out fifth.
The curve is fitted on a bounded sample of them, with counts of the others only.

Null and empty texts have no evidence and get the curve's score for that.
Without labels of both kinds every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.learning import held_out
from ledgerlake.llm.steps import map_texts, stored
from ledgerlake.llm.words import Words, byte_grams, distinct_words, slices, sums

ORDER = 5
DISCOUNT = 0.95
#: Labelled documents that the curve is fitted on at most.
SAMPLE_ROWS = 3000
#: Evidence of one word from which it counts as a strong one.
STRONG = 2.0


@dataclass
class SpellingModel:
    """Evidence for toxic over ordinary of seen grams, and of contexts before an unseen byte."""

    grams: np.ndarray
    gram_evidence: np.ndarray
    contexts: np.ndarray
    context_evidence: np.ndarray
    weights: np.ndarray | None = None

    def words(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Evidence of each word: the difference of its log-likelihoods under the two models."""
        code, edges = byte_grams(data, offsets, ORDER)
        value = np.zeros(len(code))
        for table, evidence, keys in ((self.contexts, self.context_evidence, code >> np.uint64(8)),
                                      (self.grams, self.gram_evidence, code)):
            at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
            value = np.where(table[at] == keys, evidence[at], value)
        return sums(value, edges)

    def texts(self, column: pa.Array) -> np.ndarray:
        """Per text: evidence per word, the strongest word's evidence, and that of all strong words."""
        words = Words(column)
        found = np.zeros((len(column), 3))
        if len(words):
            number, data, offsets = distinct_words(words, lower=True)
            value = self.words(data, offsets)[number]
            full = np.flatnonzero(words.counts)
            found[:, 0] = sums(value, words.first) / np.maximum(words.counts, 1)
            found[full, 1] = np.maximum.reduceat(value, words.first[full])
            found[:, 2] = np.log1p(sums(np.maximum(value - STRONG, 0), words.first))
        return found

    def scores(self, column: pa.Array) -> np.ndarray:
        found = self.texts(column)
        return 1 / (1 + np.exp(-np.clip(found @ self.weights[1:] + self.weights[0], -30, 30)))


def _shared_backoff(grams: np.ndarray) -> np.ndarray:
    """P(last byte | the bytes before it, but for the first) of each gram, from how many
    different bytes precede each shorter gram in either class."""
    levels = []
    for size in range(ORDER - 1, 0, -1):
        grams = grams & np.uint64(2 ** (8 * size) - 1)
        shorter, number, count = np.unique(grams, return_inverse=True, return_counts=True)
        levels.append((shorter, number, count))
        grams = shorter
    below = np.full(len(levels[-1][0]), 1 / 256)
    for shorter, number, count in reversed(levels):
        _, context = np.unique(shorter >> np.uint64(8), return_inverse=True)
        total = np.bincount(context, count)[context]
        kinds = np.bincount(context)[context]
        below = ((count - DISCOUNT + DISCOUNT * kinds * below) / total)[number]
    return below


def _model(grams: np.ndarray, counts: np.ndarray) -> SpellingModel:
    """``counts``: occurrences of each gram (sorted, distinct) in ordinary and in toxic texts."""
    backoff = _shared_backoff(grams)
    contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
    logs, left = [], []
    for count in counts:
        total = np.bincount(context, count)
        rest = np.where(total > 0, DISCOUNT * np.bincount(context, count > 0) / np.maximum(total, 1), 1.0)
        logs.append(np.log(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[context]
                           + rest[context] * backoff))
        left.append(np.log(rest))
    return SpellingModel(grams, logs[1] - logs[0], contexts, left[1] - left[0])


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and weights of a lightly penalised logistic regression, by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[0.05] * (len(w) - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w)),
                               x.T @ (y - p) - penalty @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _count_grams(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    parts = []
    part = batch.column("part").to_numpy()
    for label in range(4):
        words = Words(batch.column("text").filter(pa.array(part == label)))
        if len(words):
            number, data, offsets = distinct_words(words, lower=True)
            code, edges = byte_grams(data, offsets, ORDER)
            times = np.repeat(np.bincount(number, minlength=len(offsets) - 1), np.diff(edges))
            gram, at = np.unique(code, return_inverse=True)
            parts.append((np.full(len(gram), label), gram.astype(np.int64), np.bincount(at, times)))
    if not parts:
        return None
    label, gram, count = (np.concatenate(x) for x in zip(*parts))
    return pa.RecordBatch.from_arrays([pa.array(label, pa.int32()), pa.array(gram), pa.array(count, pa.float64())],
                                      ["part", "gram", "n"])


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SpellingModel | None:
    """Fit on ``labels`` (doc_id, toxic 0 or 1) outside the held-out fifth; None if a class is missing.

    ``rows`` bounds the sample for the curve. Only counts of the different
    five-byte spellings and three numbers per document of that sample reach
    the driver.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")))
    order = F.xxhash64("doc_id")
    tune = stored(known.where(F.pmod(order, F.lit(4)) == 0).orderBy(order).limit(rows), "calibration")
    # Part 0 and 1: ordinary and toxic documents; 2 and 3: those of them that the curve is fitted on.
    parts = (known.join(F.broadcast(tune.select("doc_id", F.lit(2).alias("tune"))), "doc_id", "left")
             .select("doc_id", (F.col("label") + F.coalesce("tune", F.lit(0))).alias("part")))
    texts = docs.select("doc_id", "text")
    # Labels grow with the documents, so no worker is to hold them all.
    labelled = texts.join(parts.hint("merge"), "doc_id")
    counted = (map_texts(labelled, ["part", "text"], "part int, gram long, n double", _count_grams)
               .groupBy("gram").agg(*[F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)).alias(f"part {part}")
                                      for part in range(4)])
               .toArrow().sort_by("gram"))
    grams = counted["gram"].to_numpy().astype(np.uint64)
    others, tuned = (np.stack([counted[f"part {part}"].to_numpy() for part in pair]) for pair in ((0, 1), (2, 3)))
    if not (others + tuned).sum(axis=1).all():
        return None
    full = _model(grams, others + tuned)
    full.weights = np.array([-2 * STRONG, 0.0, 1.0, 0.0])
    if not others.sum(axis=1).all() or not tuned.sum(axis=1).all():
        return full
    seen = others.any(axis=0)
    model = _model(grams[seen], others[:, seen])

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = model.texts(batch.column("text"))
        return pa.RecordBatch.from_arrays([batch.column("label"), *[pa.array(x) for x in found.T]], ["label", "a", "b", "c"])

    found = map_texts(texts.join(F.broadcast(tune), "doc_id"), ["label", "text"],
                      "label int, a double, b double, c double", features).toPandas()
    full.weights = _logistic(found[["a", "b", "c"]].to_numpy(), found["label"].to_numpy())
    return full


def score(docs: DataFrame, model: SpellingModel | None, column: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity, from 0 to 1, in ``column``; the other columns stay as they are."""
    if model is None:
        return docs.withColumn(column, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], ["text"])
        parts = [shared.value.scores(part.column("text")) for part in slices(iter([batch]))]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return docs.withColumn(column, toxicity("text"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document of the ``documents`` table, learnt from ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return (score(docs, train(docs, labels))
            .select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))
