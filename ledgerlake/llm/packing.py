"""Tokenized documents packed into training sequences of a fixed number of tokens.

A document that is longer than a sequence is cut into pieces, all but the first
of full length; no other document is cut. Pieces are packed by length alone:

1. How often each length occurs is counted. That table has at most as many rows
   as a sequence has tokens, however many documents there are.
2. From it a plan is made. At most two pieces above a third of a sequence fit
   together, so these are matched greedily, the longest with the longest that
   fits beside it. Shorter pieces then go, falling in length, where they leave
   the least room. Sequences filled alike are planned as one run, so the plan's
   size doesn't grow with the documents either.
3. Every piece is numbered among those of its length, first within its task,
   then over all tasks, and finds its sequence by that number.

Null and empty texts are one piece that holds the end id. Rows with the same
doc_id are packed one by one. A table without rows gives no pieces.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.byte_bpe import shared_codec
from ledgerlake.llm.steps import stored
from ledgerlake.llm.words import ranges, slices

SEQUENCE_TOKENS = 1024
END_ID = 2

PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, nth long"


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document's ids, END_ID after them; ``ids`` are little-endian 32-bit integers.

    ``nth`` counts the pieces of the same length in the task before this one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, task = shared_codec(shared), TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in slices(batches):
            found, edges = codec.encode(batch.column("text"))
            tokens = np.diff(edges) + 1
            ids = np.full(len(found) + len(tokens), end_id, "<u4")
            ids[ranges(np.cumsum(tokens) - tokens, tokens - 1)] = found
            pieces = -(-tokens // size)
            owner = np.repeat(np.arange(len(tokens)), pieces)
            number = ranges(np.zeros(len(pieces), np.int64), pieces)
            first = tokens - (pieces - 1) * size
            length = np.where(number == 0, first[owner], size)
            start = np.where(number == 0, 0, first[owner] + (number - 1) * size)
            order = np.argsort(length, kind="stable")
            many = np.bincount(length, minlength=size + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = ranges(seen, many)
            seen += many
            ends = np.concatenate([[0], np.cumsum(4 * length)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(start),
                pa.array(length.astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)]),
                pa.array(np.full(len(length), task, np.int32)), pa.array(nth)],
                ["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


@dataclass
class Run:
    """``many`` sequences from number ``first`` on that are filled alike up to ``used`` tokens."""

    first: int
    many: int
    used: int


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for counts[length] pieces of each length.

    A place (length, nth, first, each, offset) holds the pieces of that length
    from the nth on: ``each`` of them, one after the other from ``offset`` on,
    in sequence ``first``, as many in the next one, and so on.
    """
    left = {length: many for length, many in counts.items() if many}
    taken: dict[int, int] = defaultdict(int)
    places: list[tuple[int, int, int, int, int]] = []
    runs: dict[int, list[Run]] = defaultdict(list)
    rooms: list[int] = []
    sequences = 0

    def put(length: int, run: Run, each: int, pieces: int) -> None:
        places.append((length, taken[length], run.first, each, run.used))
        taken[length] += pieces
        left[length] -= pieces
        run.used += each * length

    def keep(run: Run) -> None:
        room = size - run.used
        if run.many and room:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append(run)

    large = sorted(length for length in left if 3 * length > size)
    while large:
        length = large[-1]
        at = bisect_left(large, size - length + 1) - 1
        if at == len(large) - 1 and left[length] == 1:
            at -= 1
        other = large[at] if at >= 0 else None
        many = left[length] if other is None else left[length] // 2 if other == length else min(left[length], left[other])
        run = Run(sequences, many, 0)
        sequences += many
        put(length, run, 1, many)
        if other is not None:
            put(other, run, 1, many)
        keep(run)
        large = [x for x in large if left[x]]

    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                run = Run(sequences, -(-left[length] // (size // length)), 0)
                sequences += run.many
            else:
                run = runs[rooms[at]].pop()
                if not runs[rooms[at]]:
                    del rooms[at]
            each = (size - run.used) // length
            full = min(run.many, left[length] // each)
            if full:
                whole = Run(run.first, full, run.used)
                put(length, whole, each, full * each)
                keep(whole)
            rest = Run(run.first + full, run.many - full, run.used)
            if rest.many and left[length]:
                last = Run(rest.first, 1, rest.used)
                put(length, last, left[length], left[length])
                keep(last)
                rest = Run(rest.first + 1, rest.many - 1, rest.used)
            keep(rest)
    return places


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; they must be a written table,
    since their numbers hold for one division into tasks."""
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("many"))
    before = counts.select("length", "task", F.coalesce(F.sum("many").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    total = {row["length"]: row["many"] for row in counts.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    places = np.array(sorted(plan(total, size)), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        table = shared.value
        length, nth = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, nth))
        at = np.zeros(len(nth), np.int64)
        for value in np.unique(length):
            own = length == value
            low, high = np.searchsorted(table[:, 0], [value, value + 1])
            at[own] = low + np.searchsorted(table[low:high, 1], nth[own], "right") - 1
        _, begin, first, each, offset = table[at].T
        return pa.StructArray.from_arrays([pa.array(first + (nth - begin) // each),
                                           pa.array(offset + (nth - begin) % each * length)], ["sequence_id", "offset"])

    return (pieces.join(before, ["length", "task"])
            .withColumn("place", place("length", F.col("nth") + F.col("before")))
            .select(*[c for c in pieces.columns if c not in ("task", "nth")], "place.sequence_id", "place.offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence, little-endian 32-bit integers, and how many these are."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens",
                    F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The place of every piece of the ``documents`` table's texts, with a CRC-32 of its ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    pieces = stored(cut_documents(docs, tokenizer), "pieces")
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
