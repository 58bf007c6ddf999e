"""Documents that hold a benchmark item, word for word, edited or paraphrased.

Three words of an item in order seed the search, next to each other or with a
word or two between them: where a document has them, the words around are
aligned with the item by Smith-Waterman (match 1, mismatch or gap -0.5), and the
score is divided by the item's length. Every such triple counts, however often
documents have it, because an edited copy may have kept no other.

The items are searched in blocks of bounded size, each against all documents.
Letter case (A-Z) and punctuation at word borders don't count. Items of fewer
than three words match nothing, since ordinary text has them too, and neither do
null and empty texts. An item without an id is searched like any other, and its
copies have a null item_id. Repeated items and documents each give rows of
their own; other columns of both tables don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import map_texts, stored
from ledgerlake.llm.words import LOWER, Words, hash_spans, mix

SEED_WORDS = 3
#: Places of a seed's words. A copy that reaches MIN_SCORE has three words in a row with so few
#: words replaced, left out or added between them that one of the first matches one of the second.
ITEM_SEEDS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
TEXT_SEEDS = (*ITEM_SEEDS, (0, 2, 4), (0, 1, 4), (0, 3, 4))
PENALTY = 0.5
#: Share of the best possible score from which a passage counts as a copy of the item.
MIN_SCORE = 0.5
#: Characters of items searched for at once; a block is held by every worker.
BLOCK_CHARACTERS = 4_000_000

_LETTER = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case without marks around them, and where each text's begin."""
    words = Words(column)
    if not len(words):
        return np.zeros(0, np.uint64), words.first
    letters = np.flatnonzero(_LETTER[words.data])
    lead = np.searchsorted(letters, words.start)
    tail = np.searchsorted(letters, words.stop) - 1
    solid = tail >= lead
    out = hash_spans(LOWER[words.data], letters[lead[solid]], letters[tail[solid]] + 1) if solid.any() \
        else np.zeros(0, np.uint64)
    return out, np.concatenate([[0], np.cumsum(solid)])[words.first]


def seeds(words: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``places`` counted from word i, for each i that has so many after it."""
    n = max(0, len(words) - places[-1])
    out = np.zeros(n, np.uint64)
    for k in places:
        out = mix(out + words[k: k + n])
    return out


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and where in the passage it ends."""
    steps = PENALTY * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, 1.0, -PENALTY), row[1:] - PENALTY)
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + steps) - steps, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


@dataclass
class Items:
    """A block of items: their words, as numbers in the sorted vocabulary of word hashes, and,
    sorted by hash, the seeds with item and position."""

    ids: pa.Array
    vocabulary: np.ndarray
    words: list[np.ndarray]
    seed: np.ndarray
    item: np.ndarray
    position: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, column: pa.Array) -> Items:
        words, first = plain_words(column)
        own = [words[a:b] for a, b in zip(first, first[1:])]
        parts = [(i, seeds(w, places)) for i, w in enumerate(own) if len(w) >= SEED_WORDS for places in ITEM_SEEDS]
        seed = np.concatenate([*[s for _, s in parts], np.zeros(0, np.uint64)])
        item = np.repeat(np.array([i for i, _ in parts], int), [len(s) for _, s in parts])
        position = np.concatenate([*[np.arange(len(s)) for _, s in parts], np.zeros(0, np.int64)]).astype(int)
        order = np.argsort(seed, kind="stable")
        vocabulary, number = np.unique(words, return_inverse=True)
        return cls(ids, vocabulary, [number[a:b] for a, b in zip(first, first[1:])],
                   seed[order], item[order], position[order])

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` where a seed stands, and the seed's number in the sorted list."""
        found = []
        few = np.zeros(1 << 20, bool)
        few[(self.seed & np.uint64(len(few) - 1)).astype(np.int64)] = True
        for places in TEXT_SEEDS:
            window = seeds(words, places)
            at = np.flatnonzero(few[(window & np.uint64(len(few) - 1)).astype(np.int64)])
            number = np.minimum(np.searchsorted(self.seed, window[at]), len(self.seed) - 1)
            same = self.seed[number] == window[at]
            found.append((at[same], number[same]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """Text number, item number, score and last word of the best copy of each item in each text."""
        at, number = self.hits(words)
        if not len(at):
            return
        last = np.searchsorted(self.seed, self.seed[number], "right")
        times = last - number
        at = np.repeat(at, times)
        number = np.repeat(number, times) + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        text = np.searchsorted(first, at, "right") - 1
        item, shift = self.item[number], at - self.position[number]
        order = np.lexsort((shift, item, text))
        text, item, shift = text[order], item[order], shift[order]
        size = np.array([len(w) for w in self.words])[item]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (shift[1:] - shift[:-1] > size[1:] // 2)
        begin = np.flatnonzero(new)
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        words = np.where(self.vocabulary[place] == words, place, len(self.vocabulary))
        present = np.zeros(len(self.vocabulary) + 1, bool)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for a, b in zip(begin, np.append(begin[1:], len(text)) - 1):
            # More words than the item has can't be added to a copy that reaches the score.
            own, margin = self.words[item[a]], int(size[a])
            low = max(first[text[a]], shift[a] - margin)
            high = min(first[text[a] + 1], shift[b] + size[a] + margin)
            passage = words[low:high]
            # No alignment can score more than the item's words that the passage has at all.
            present[passage] = True
            shared = np.count_nonzero(present[own])
            present[passage] = False
            if shared < MIN_SCORE * len(own):
                continue
            score, end = align(own, passage)
            key = (int(text[a]), int(item[a]))
            if score >= MIN_SCORE * len(own) and score / len(own) > best.get(key, (0.0, 0))[0]:
                best[key] = (score / len(own), int(low + end - first[text[a]]))
        for (t, i), (score, end) in best.items():
            yield t, i, score, end


def benchmark_copies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item it holds: doc_id, item_id, score (up to 1), end_word."""
    spark = docs.sparkSession
    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARACTERS) + 1
    found = None
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        block = Items.of(*[rows[name].combine_chunks() for name in ("item_id", "text")])
        if not len(block.seed):
            continue
        every = spark.sparkContext.broadcast(block)

        def search(batch: pa.RecordBatch, every=every) -> pa.RecordBatch:
            rows = list(every.value.matches(*plain_words(batch.column("text"))))
            text, item, score, end = zip(*rows) if rows else ((), (), (), ())
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text, pa.int64())), every.value.ids.take(pa.array(item, pa.int64())),
                 pa.array(score, pa.float64()), pa.array(end, pa.int32())], ["doc_id", "item_id", "score", "end_word"])

        part = map_texts(texts, ["doc_id", "text"], "doc_id long, item_id long, score double, end_word int", search)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, end_word int")
    return found


def without_benchmarks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item; rows without a doc_id stay."""
    held = stored(benchmark_copies(docs, items).select(F.col("doc_id").alias("of document")).distinct(), "copies")
    return docs.join(held, docs["doc_id"] == held["of document"], "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents of the ``documents`` table hold which items of the ``benchmark`` table."""
    return benchmark_copies(spark.read.parquet(f"{tables}/documents.parquet"),
                            spark.read.parquet(f"{tables}/benchmark.parquet"))
