"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

Every text gets plain measures (symbols, word length, repeated passages and
lines). Rules are added one by one in a fixed order, each measure from its
loosest cutoff to its strictest. After each, all rules so far are tested
together in every stratum (a language, say): the exact binomial probability that
so few labelled good documents are rejected, were the true rate above the limit,
has to stay under the error budget. The first test that fails ends the stratum's
rules, so the order needs no further correction; the budget is divided by the
number of strata (Bonferroni). In all strata at once, at most ``max_loss`` of
the good documents are then lost with confidence ``1 - error``. Of the proven
rules a stratum uses the first ones, as far as they pay: up to where labelled bad
documents outnumber the good ones among the rejected by most. Where the labels
prove nothing, nothing is rejected.

Null and empty texts have no words and fail the base rules. A null stratum is
a stratum of its own. Rows with the same doc_id are measured one by one, and
other columns don't matter. Empty tables give empty results.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import map_texts, stored
from ledgerlake.llm.words import WHITE, Words, counts_in, hash_spans, mix, window_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Rules in the order in which they are tested; a document above a cutoff is rejected.
CUTOFFS = {
    "symbol_share": [0.5, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02, 0.01],
    "mean_word_length": [30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0],
    "repeat_word_share": [0.45, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02],
    "dup_line_share": [0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05],
}
RULES = [(name, cut) for name, cuts in CUTOFFS.items() for cut in cuts]
MAX_LOSS = 0.02
ERROR = 0.05

STATS_SCHEMA = ("doc_id long, stratum string, n_words long, word_chars long, n_symbols long, "
                "n_lines long, n_dup_lines long, n_repeat_words long")


def _distinct_per_text(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    _, first = np.unique(mix(keys ^ mix(owner.astype(np.uint64))), return_index=True)
    return np.bincount(owner[first], minlength=texts)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Number of lines that hold a word, and of those equal to an earlier line, per text."""
    breaks = np.flatnonzero(words.data == 10)
    start = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    stop = np.sort(np.concatenate([breaks, words.offsets[1:]]))
    texts = len(words.offsets) - 1
    owner = np.repeat(np.arange(texts), counts_in(words.data == 10, words.offsets) + 1)
    solid = np.concatenate([[0], np.cumsum(~WHITE[words.data])])
    full = solid[stop] > solid[start]
    if not full.any():
        return np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    owner = owner[full]
    lines = np.bincount(owner, minlength=texts)
    return lines, lines - _distinct_per_text(hash_spans(words.data, start[full], stop[full]), owner, texts)


def _repeated_words(words: Words) -> np.ndarray:
    """Number of words inside three-word windows that a text holds at least twice."""
    owner = words.owner()
    window = window_hashes(words.hashes(), 3)
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero(owner[: len(window)] == owner[2:]) if len(window) else np.zeros(0, np.int64)
    if len(at):
        key = mix(window[at] ^ mix(owner[at].astype(np.uint64)))
        _, number, times = np.unique(key, return_inverse=True, return_counts=True)
        again = at[times[number] > 1]
        for k in range(3):
            covered[again + k] = True
    return counts_in(covered, words.first)


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch.column("text"))
    data = words.data
    lines, repeated = _lines(words)
    columns = [words.counts, counts_in(~WHITE[data] & ((data & 0xC0) != 0x80), words.offsets),
               counts_in(SYMBOLS[data], words.offsets), lines, repeated, _repeated_words(words)]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("stratum"), *[pa.array(c, pa.int64()) for c in columns]],
        ["doc_id", "stratum", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"])


def text_measures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row of counts per document, from its whole text."""
    plain = docs.select(F.col("doc_id").cast("long"), F.col(stratum).cast("string").alias("stratum"), "text")
    measures = map_texts(plain, ["doc_id", "stratum", "text"], STATS_SCHEMA, _measure)
    return measures.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p): the incomplete beta function I(1 - p; n - k, k + 1)."""
    if k >= n:
        return 1.0
    a, b, x = float(n - k), k + 1.0, 1.0 - p
    flip = x > (a + 1) / (a + b + 2)
    if flip:
        a, b, x = b, a, 1.0 - x
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x)) / a
    # Continued fraction of the incomplete beta function, evaluated forwards.
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    total, m = d, 0
    while True:
        m += 1
        for top in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + top * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + top / c
            c = c if abs(c) > tiny else tiny
            total *= c * d
        if abs(c * d - 1.0) < 1e-13:
            break
    return 1.0 - front * total if flip else front * total


def first_rule() -> F.Column:
    """Number of the first rule, from 0, that rejects a document; as many as there are rules if none does."""
    found = F.lit(len(RULES))
    for number, (name, cut) in reversed(list(enumerate(RULES))):
        found = F.when(F.col(name) > cut, number).otherwise(found)
    return found


def proven_rules(measures: DataFrame, labels: DataFrame, max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """One row per stratum: its labelled good documents, how many rules these prove, and how many pay.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); nulls and other values don't count.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    good = F.col("quality") == 1
    rejected = [F.col("first_rule") <= number for number in range(len(RULES))]
    counts = stored(measures.where(~F.col("base_failed")).join(known, "doc_id").groupBy("stratum").agg(
        F.count_if(good).alias("n_good"), F.array(*[F.count_if(good & r) for r in rejected]).alias("lost"),
        F.array(*[F.count_if(~good & r) for r in rejected]).alias("caught")), "losses")
    per_stratum = error / max(1, counts.count())

    @F.pandas_udf("int")
    def proven(n_good: pd.Series, lost: pd.Series) -> pd.Series:
        def rules(n: int, losses: np.ndarray) -> int:
            unproven = (number for number, k in enumerate(losses)
                        if binomial_at_most(int(k), int(n), max_loss) > per_stratum)
            return next(unproven, len(RULES))

        return pd.Series([rules(n, losses) for n, losses in zip(n_good, lost)])

    gains = F.slice(F.concat(F.array(F.lit(0).cast("long")), F.zip_with("caught", "lost", lambda c, g: c - g)),
                    1, F.col("n_proven") + 1)
    return (counts.withColumn("n_proven", proven("n_good", "lost"))
            .select("stratum", "n_good", "n_proven",
                    (F.array_position(gains, F.array_max(gains)) - 1).cast("int").alias("n_rules")))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_loss: float = MAX_LOSS,
          error: float = ERROR) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``."""
    share = {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "mean_word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    }
    measures = stored(text_measures(docs, stratum), "measures").withColumns(share).withColumn("first_rule", first_rule())
    proven = proven_rules(measures, labels, max_loss, error).withColumnRenamed("stratum", "of")
    return (measures.join(proven, F.col("stratum").eqNullSafe(F.col("of")), "left")
            .withColumn("kept", ~F.col("base_failed") & (F.col("first_rule") >= F.coalesce("n_rules", F.lit(0)))).drop("of"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table, by its ``labels``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return judge(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "stratum", *CUTOFFS)
