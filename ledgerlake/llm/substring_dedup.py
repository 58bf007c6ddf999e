"""Removal of word sequences that an earlier document holds already.

A repeat is a sequence of at least 13 words (split at ASCII white space, else
unchanged) that also stands in a document with a smaller doc_id. The search
seeds and extends: winnowing picks, in every window of 13 words, the
seven-word sequence with the smallest hash as its anchor, so equal windows have
equal anchors. Documents are joined on anchors that several of them share;
only around those are windows compared, which extends a match to both sides
until the words differ. The windows of one match overlap and form the maximal
repeat, which is removed.

Rows with the same doc_id are taken as copies of one document. A null text has
no words. Texts of fewer than 13 words lose nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import map_texts, stored
from ledgerlake.llm.words import Words, counts_in, mix, ranges, window_hashes

MIN_WORDS = 13
ANCHOR_WORDS = 7


def _anchored(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, anchor hash and text number of every window of MIN_WORDS words within a text."""
    hashes = words.hashes()
    inner = MIN_WORDS - ANCHOR_WORDS + 1
    grams = window_hashes(hashes, ANCHOR_WORDS)
    if len(hashes) < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # The smallest of seven neighbours, by halves that overlap.
    pair = np.minimum(grams[:-1], grams[1:])
    four = np.minimum(pair[:-2], pair[2:])
    smallest = np.minimum(four[: len(four) - inner + 4], four[inner - 4:])
    owner = words.owner()
    whole = owner[: len(smallest)] == owner[MIN_WORDS - 1:]
    return np.flatnonzero(whole), smallest[whole], owner[: len(smallest)][whole]


def _anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each document's distinct anchors."""
    _, anchor, owner = _anchored(Words(batch.column("text")))
    changed = np.ones(len(anchor), bool)
    changed[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    anchor, owner = anchor[changed], owner[changed]
    _, first = np.unique(mix(anchor ^ mix(owner.astype(np.uint64))), return_index=True)
    first.sort()
    return pa.RecordBatch.from_arrays([pa.array(anchor[first].astype(np.int64)),
                                       batch.column("doc_id").take(pa.array(owner[first]))], ["anchor", "doc_id"])


def _windows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The windows whose anchor is among the document's shared ones."""
    words = Words(batch.column("text"))
    start, anchor, owner = _anchored(words)
    shared = batch.column("anchors")
    counts = np.diff(shared.offsets.to_numpy())
    wanted = mix(shared.flatten().to_numpy().astype(np.uint64)
                 ^ mix(np.repeat(np.arange(len(counts)), counts).astype(np.uint64)))
    keep = np.isin(mix(anchor ^ mix(owner.astype(np.uint64))), wanted)
    start, anchor, owner = start[keep], anchor[keep], owner[keep]
    window = window_hashes(words.hashes(), MIN_WORDS, seed=1)[start]
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.astype(np.int64)), pa.array(window.astype(np.int64)),
         batch.column("doc_id").take(pa.array(owner)), pa.array((start - words.first[owner]).astype(np.int32))],
        ["anchor", "window", "doc_id", "word"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id and first word of each window that a document with a smaller doc_id holds too."""
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), "text")
    anchors = map_texts(texts, ["doc_id", "text"], "anchor long, doc_id long", _anchors)
    shared = stored(anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                    .where("a < b").select("anchor"), "shared_anchors")
    seeds = stored(anchors.join(shared, "anchor").groupBy(F.col("doc_id").alias("of"))
                   .agg(F.collect_set("anchor").alias("anchors")), "seeds")
    windows = stored(map_texts(texts.join(seeds, F.col("doc_id") == F.col("of")), ["doc_id", "text", "anchors"],
                               "anchor long, window long, doc_id long, word int", _windows), "windows")
    # Anchor and window are independent hashes of the same words: 128 bits together.
    first = stored(windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").drop("last"), "first_windows")
    return windows.join(first, ["anchor", "window"]).where("doc_id > first").select("doc_id", "word")


def _removed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Number of words, of removed ones, the maximal repeats, and the kept words joined by a blank."""
    words = Words(batch.column("text"))
    repeats = batch.column("windows")
    counts = np.diff(repeats.offsets.to_numpy())
    at = repeats.flatten().to_numpy() + np.repeat(words.first[:-1], counts)
    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + MIN_WORDS, minlength=len(words) + 1) \
        if len(at) else np.zeros(len(words) + 1, int)
    gone = np.cumsum(change)[: len(words)] > 0
    # Removed words of one text that follow each other are one repeat.
    owner = words.owner()
    edge = np.ones(len(words) + 1, bool)
    if len(words):
        edge[1:-1] = (gone[1:] != gone[:-1]) | (owner[1:] != owner[:-1])
    runs = np.flatnonzero(edge)
    spans = runs[:-1][gone[runs[:-1]]] if len(words) else np.zeros(0, int)
    stops = runs[1:][gone[runs[:-1]]] if len(words) else spans
    base = words.first[owner[spans]] if len(spans) else spans
    pairs = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (spans, stops)], ["start", "stop"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(spans, words.first).astype(np.int32)), pairs)

    kept = np.flatnonzero(~gone)
    length = words.stop[kept] - words.start[kept]
    text = np.full(int((length + 1).sum()), 32, np.uint8)
    begin = np.cumsum(length + 1) - (length + 1)
    text[ranges(begin, length)] = words.data[ranges(words.start[kept], length)]
    edges = np.append(begin, len(text))[np.searchsorted(kept, words.first)]
    raw = text.tobytes()
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(counts_in(gone, words.first)), lists,
         pa.array([raw[a: max(a, b - 1)].decode() for a, b in zip(edges, edges[1:])], pa.string())],
        ["doc_id", "n_words", "n_removed", "repeats", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, ``repeats`` (first word and the one after the last of each
    removed sequence) and ``kept``, the words left, joined by one blank."""
    found = repeated_windows(docs).groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("word").alias("windows"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    joined = texts.join(stored(found, "repeats"), F.col("doc_id") == F.col("of"), "left").withColumn(
        "windows", F.coalesce("windows", F.array().cast("array<int>")))
    return map_texts(joined, ["doc_id", "text", "windows"],
                     "doc_id long, n_words long, n_removed long, repeats array<struct<start:int,stop:int>>, kept string",
                     _removed)


def deduplicated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts and digest of every document of the ``documents`` table without its repeats."""
    found = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
                        F.size("repeats").alias("n_repeats"))
