"""Removal of multi-line passages that occur again, in the same text or in another.

A passage is a run of at least two lines with words, and of at least four words
in all, so that two stray one-word lines don't count. Wherever a passage occurs
again, byte for byte, its lines are removed; the first occurrence (smallest
doc_id, then position) stays, and so do occurrences that overlap it.

Texts are cut into chunks of lines first. A rolling hash over the hashes of two
neighbouring lines chooses the boundaries, so that equal passages are cut alike
wherever they stand. Chunks whose hash occurs again are compared byte by byte,
and repeated ones go as a whole.

What a boundary cuts off, and passages too short to hold a chunk, are found line
by line: from each line the shortest passage that begins there and the shortest
that ends there are compared by 128-bit BLAKE2 digests, unless a removed chunk
holds them. Together they cover every line of any longer passage.

Rows that share a doc_id are taken as one document. A row without doc_id or
text stays as it is. Empty texts and tables stay empty.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.steps import map_texts, stored
from ledgerlake.llm.words import Words, counts_in, hash_spans, window_hashes

MIN_WORDS = 4
#: A chunk ends where the rolling hash has so many zero bits at its end: after one line in four on average.
BOUNDARY_BITS = 2
_REMOVED = "removed lines of the text"


class Lines:
    """The lines with words of a batch of texts: bytes, text, line number and words before each."""

    def __init__(self, column: pa.Array):
        words = Words(column)
        self.data, offsets = words.data, words.offsets
        breaks = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        stop = np.sort(np.concatenate([breaks, offsets[1:]]))
        per_text = counts_in(self.data == 10, offsets) + 1
        owner = np.repeat(np.arange(len(per_text)), per_text)
        line = np.arange(len(start)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        count = np.searchsorted(words.start, stop) - np.searchsorted(words.start, start)
        self.start, self.stop, self.owner, self.line, count = (x[count > 0] for x in (start, stop, owner, line, count))
        self.before = np.concatenate([[0], np.cumsum(count)])

    def chunks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last line (numbers in this batch) and hash of every chunk that is a passage."""
        if not len(self.start):
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64)
        rolling = window_hashes(hash_spans(self.data, self.start, self.stop), 2)
        ends = np.ones(len(self.start), bool)
        ends[:-1] = self.owner[1:] != self.owner[:-1]
        # Two lines that belong to different texts choose nothing.
        ends[1:] |= (rolling & np.uint64((1 << BOUNDARY_BITS) - 1) == 0) & ~ends[:-1]
        last = np.flatnonzero(ends)
        first = np.concatenate([[0], last[:-1] + 1])
        passage = (last > first) & (self.before[last + 1] - self.before[first] >= MIN_WORDS)
        first, last = first[passage], last[passage]
        if not len(first):
            return first, last, np.zeros(0, np.int64)
        return first, last, hash_spans(self.data, self.start[first], self.stop[last]).astype(np.int64)


def _chunk_hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
    lines = Lines(batch.column("text"))
    first, _, found = lines.chunks()
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(lines.owner[first])), pa.array(found)],
                                      ["doc_id", "hash"])


def _listed(column: pa.Array) -> set[tuple[int, int]]:
    """Row number and value of every entry of a list column."""
    rows = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    return set(zip(rows.tolist(), column.flatten().to_pylist()))


def _chunk_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The chunks whose hash is among the row's ``hashes``, with their bytes."""
    lines, wanted = Lines(batch.column("text")), _listed(batch.column("hashes"))
    first, last, found = lines.chunks()
    keep = np.array([pair in wanted for pair in zip(lines.owner[first].tolist(), found.tolist())], bool)
    first, last, raw = first[keep], last[keep], lines.data.tobytes()
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(lines.owner[first])), pa.array(lines.line[first], pa.int32()),
         pa.array(lines.line[last], pa.int32()),
         pa.array([raw[a:b] for a, b in zip(lines.start[first].tolist(), lines.stop[last].tolist())], pa.binary())],
        ["doc_id", "line", "last", "passage"])


def _passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Digest, document, first and last line of the shortest passages from and up to each line,
    but for those within a removed chunk; ``chunks`` has the first lines of these."""
    lines = Lines(batch.column("text"))
    before, owner = lines.before, lines.owner
    at = np.arange(len(lines.start))
    down = np.maximum(at + 1, np.searchsorted(before, before[:-1] + MIN_WORDS) - 1)
    up = np.minimum(at - 1, np.searchsorted(before, before[1:] - MIN_WORDS, "right") - 1)
    pairs = np.concatenate([np.stack([at, down], 1)[down < len(at)], np.stack([up, at], 1)[up >= 0]])
    first, last = np.unique(pairs[owner[pairs[:, 0]] == owner[pairs[:, 1]]], axis=0).T

    removed = _listed(batch.column("chunks"))
    chunk = np.zeros(len(at), int)
    for number, (a, b) in enumerate(zip(*lines.chunks()[:2]), 1):
        if (int(owner[a]), int(lines.line[a])) in removed:
            chunk[a: b + 1] = number
    keep = (chunk[first] == 0) | (chunk[first] != chunk[last])
    first, last, raw = first[keep], last[keep], lines.data.tobytes()
    digest = np.frombuffer(b"".join([blake2b(raw[a:b], digest_size=16).digest()
                                     for a, b in zip(lines.start[first].tolist(), lines.stop[last].tolist())]), np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(digest[::2]), pa.array(digest[1::2]), batch.column("doc_id").take(pa.array(owner[first])),
         pa.array(lines.line[first], pa.int32()), pa.array(lines.line[last], pa.int32())],
        ["high", "low", "doc_id", "line", "last"])


def _again(found: DataFrame, same: list[str]) -> DataFrame:
    """Those of ``found`` (doc_id, line, last) that are equal to an earlier one and don't overlap the first."""
    first = (found.groupBy(*same).agg(F.min(F.struct("doc_id", "line", "last")).alias("first"), F.count("*").alias("times"))
             .where("times > 1"))
    return (found.join(first, same)
            .where((F.col("doc_id") > F.col("first.doc_id")) | (F.col("line") > F.col("first.last")))
            .select("doc_id", "line", "last"))


def _with_lists(texts: DataFrame, rows: DataFrame, column: str, name: str) -> DataFrame:
    """``texts`` with the values of ``column`` that ``rows`` has for their doc_id, as a list."""
    lists = rows.groupBy(F.col("doc_id").alias("of document")).agg(F.collect_set(column).alias("values"))
    # The lists grow with the texts, so no worker is to hold them all.
    return (texts.join(lists.hint("merge"), F.col("doc_id") == F.col("of document"), "left")
            .select("doc_id", "text", F.coalesce("values", F.array().cast(lists.schema["values"].dataType)).alias(name)))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, first and last line of each occurrence of a passage but the first; they may overlap."""
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long"), "text")
    hashes = stored(map_texts(texts, ["doc_id", "text"], "doc_id long, hash long", _chunk_hashes), "chunk_hashes")
    often = hashes.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
    candidates = _with_lists(texts, hashes.join(often, "hash"), "hash", "hashes").where(F.size("hashes") > 0)
    chunks = stored(map_texts(candidates, ["doc_id", "text", "hashes"],
                              "doc_id long, line int, last int, passage binary", _chunk_texts), "chunks")
    removed = stored(_again(chunks, ["passage"]), "removed_chunks")
    passages = stored(map_texts(_with_lists(texts, removed, "line", "chunks"), ["doc_id", "text", "chunks"],
                                "high long, low long, doc_id long, line int, last int", _passages), "passages")
    return removed.unionByName(_again(passages, ["high", "low"]))


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def cut(text, spans):
        if spans is None or text is None:
            return text
        lines = text.split("\n")
        keep = np.ones(len(lines), bool)
        for span in spans:
            keep[span["line"]: span["last"] + 1] = False
        return "\n".join([line for line, kept in zip(lines, keep) if kept])

    return pa.array([cut(text.as_py(), spans.as_py()) for text, spans in zip(texts, removed)], pa.string())


def remove_repeated_lines(docs: DataFrame, column: str = "removed_lines") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and in ``column`` how many lines that were."""
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("of document")).agg(
        F.collect_set(F.struct("line", "last")).alias(_REMOVED))
    joined = docs.join(spans.hint("merge"), docs["doc_id"] == spans["of document"], "left")
    count = F.size(F.array_distinct(F.flatten(F.transform(
        _REMOVED, lambda span: F.sequence(span["line"], span["last"])))))
    return joined.withColumns({
        "text": F.when(F.col(_REMOVED).isNull(), docs["text"]).otherwise(_without(docs["text"], F.col(_REMOVED))),
        column: F.when(F.col(_REMOVED).isNull(), 0).otherwise(count)}).drop(_REMOVED, "of document")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the ``documents`` table without its repeated passages."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
