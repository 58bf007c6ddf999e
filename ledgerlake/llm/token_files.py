"""Token ids in compressed files that decode in parallel, by a range asymmetric numeral system.

Documents are tokenized in doc_id order and their ids, an end id after each,
gathered into segments of whole documents. A segment has one frequency table,
which all of its blocks share. Each block interleaves 32 coder states in one
stream of 32-bit words and can be decoded alone: its final states are the
checkpoint where decoding begins, and a CRC-32 of its ids proves the result.
All blocks of a segment are coded side by side as numpy vectors.

The files are Parquet, one row per segment, so Spark's commit protocol makes
the writing safe when executors are lost. Null and empty texts hold only the
end id. Tables without documents give files without segments.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerlake.llm.byte_bpe import shared_codec
from ledgerlake.llm.steps import stored
from ledgerlake.llm.words import ranges, slices

SEGMENT_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 16
LANES = 32
SCALE = 18
END_ID = 0
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64(0xFFFFFFFF)

SEGMENT_SCHEMA = ("part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<int>, "
                  "symbols binary, frequencies binary, "
                  "blocks array<struct<n_tokens:int,ids_crc32:long,states:binary,words:binary>>")
_BLOCK_TYPE = pa.list_(pa.struct([("n_tokens", pa.int32()), ("ids_crc32", pa.int64()),
                                  ("states", pa.binary()), ("words", pa.binary())]))


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, which sum to 2 ** SCALE and are at least 1."""
    count = np.bincount(ids)
    symbols = np.flatnonzero(count)
    if len(symbols) > 1 << (SCALE - 1):
        raise ValueError(f"a segment can hold {1 << (SCALE - 1)} distinct ids, not {len(symbols)}")
    count = count[symbols]
    frequency = 1 + count * ((1 << SCALE) - len(symbols)) // count.sum()
    frequency[np.argmax(count)] += (1 << SCALE) - frequency.sum()
    return symbols.astype(np.uint32), frequency.astype(np.uint32)


def _shape(tokens: int) -> tuple[int, int]:
    """Number of blocks of a segment and of steps of each."""
    steps = min(BLOCK_TOKENS, -(-tokens // LANES) * LANES) // LANES
    return -(-tokens // (steps * LANES)), steps


def encode_blocks(ids: np.ndarray, symbols: np.ndarray, frequency: np.ndarray) -> list[dict]:
    """Code a segment's ids (at least one) under its table; the last block is filled up with the first symbol."""
    blocks, steps = _shape(len(ids))
    number = np.zeros(int(symbols[-1]) + 1, np.int32)
    number[symbols] = np.arange(len(symbols))
    rows = np.zeros(blocks * steps * LANES, np.int32)
    rows[: len(ids)] = number[ids]
    rows = rows.reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, blocks * LANES)
    width = frequency.astype(np.uint64)
    start = np.cumsum(width) - width
    shift, room = np.uint64(SCALE), np.uint64(63 - SCALE)
    state = np.full(blocks * LANES, _LOW)
    full = np.zeros(rows.shape, bool)
    words = np.zeros(rows.shape, np.uint32)
    for t in range(steps - 1, -1, -1):
        f = width[rows[t]]
        over = state >= (f << room)
        full[t], words[t] = over, state & _MASK
        state = np.where(over, state >> _WORD, state)
        times = state // f
        state = (times << shift) + (state - times * f) + start[rows[t]]
    full, words = full.reshape(steps, blocks, LANES), words.reshape(steps, blocks, LANES)
    state = state.reshape(blocks, LANES)
    out = []
    for b in range(blocks):
        own = ids[b * steps * LANES: (b + 1) * steps * LANES].astype("<u4")
        out.append({"n_tokens": len(own), "ids_crc32": zlib.crc32(own), "states": state[b].tobytes(),
                    "words": words[:, b][full[:, b]].tobytes()})
    return out


def decode_blocks(blocks: list[dict], symbols: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Ids of any consecutive blocks of one segment; raises if a checksum differs."""
    steps = -(-max(block["n_tokens"] for block in blocks) // LANES)
    width = frequency.astype(np.uint64)
    start = np.cumsum(width) - width
    find = np.repeat(np.arange(len(symbols), dtype=np.int32), frequency)
    shift, slots = np.uint64(SCALE), np.uint64((1 << SCALE) - 1)
    stream = np.frombuffer(b"".join([*[block["words"] for block in blocks], b"\0" * 4]), np.uint32)
    size = np.array([len(block["words"]) // 4 for block in blocks])
    at = (np.cumsum(size) - size)[:, None] - 1
    state = np.frombuffer(b"".join(block["states"] for block in blocks), np.uint64)
    rows = np.zeros((steps, len(state)), np.int32)
    for t in range(steps):
        slot = state & slots
        rows[t] = number = find[slot]
        state = width[number] * (state >> shift) + slot - start[number]
        under = state < _LOW
        taken = at + np.cumsum(under.reshape(len(blocks), LANES), axis=1)
        state = np.where(under, (state << _WORD) | stream[np.minimum(taken, len(stream) - 1)].ravel(), state)
        at = taken[:, -1:]
    ids = symbols[rows.reshape(steps, len(blocks), LANES).transpose(1, 0, 2).reshape(len(blocks), -1)]
    parts = [ids[b, : block["n_tokens"]] for b, block in enumerate(blocks)]
    for part, block in zip(parts, blocks):
        if zlib.crc32(part.astype("<u4")) != block["ids_crc32"]:
            raise ValueError("a block's checksum differs from that of its ids")
    return np.concatenate(parts)


def _segment(part: int, number: int, held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    docs, tokens, ids = (np.concatenate(x) for x in zip(*held))
    symbols, frequency = frequency_table(ids)
    values = {"part": (part, pa.int32()), "segment": (number, pa.int32()), "n_tokens": (len(ids), pa.int64()),
              "doc_ids": (docs, pa.list_(pa.int64())), "doc_tokens": (tokens, pa.list_(pa.int32())),
              "symbols": (symbols.tobytes(), pa.binary()), "frequencies": (frequency.tobytes(), pa.binary()),
              "blocks": (encode_blocks(ids, symbols, frequency), _BLOCK_TYPE)}
    return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in values.values()], list(values))


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Segments of the documents' ids, each document's followed by END_ID, in ascending doc_id order.

    Tasks hold ascending ranges of doc_id; ``part`` numbers them in that order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part = shared_codec(shared), TaskContext.get().partitionId()
        held, waiting, number = [], 0, 0
        for batch in slices(batches):
            found, edges = codec.encode(batch.column("text"))
            tokens = np.diff(edges) + 1
            ids = np.full(len(found) + len(tokens), END_ID, np.uint32)
            ids[ranges(np.cumsum(tokens) - tokens, tokens - 1)] = found
            held.append((batch.column("doc_id").to_numpy(), tokens, ids))
            waiting += len(ids)
            if waiting >= SEGMENT_TOKENS:
                yield _segment(part, number, held)
                held, waiting, number = [], 0, number + 1
        if held:
            yield _segment(part, number, held)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SEGMENT_SCHEMA))


def unpack(files: DataFrame) -> DataFrame:
    """One row per document of the files: its place, its number of ids and their CRC-32.

    ``start`` is the number of ids of all documents before it.
    """
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so that the running total over files stays small.
    parts = (files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(
                 Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_part")))
    places = (files.select("part", "segment", "n_tokens")
              .withColumn("before", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)))
              .join(parts, "part").select("part", "segment", (F.col("before") + F.col("before_part")).alias("before")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = decode_blocks(row["blocks"], np.frombuffer(row["symbols"], np.uint32),
                                    np.frombuffer(row["frequencies"], np.uint32)).astype("<u4")
                tokens = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(tokens)
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(tokens), row["part"], np.int32),
                    "segment": np.full(len(tokens), row["segment"], np.int32),
                    "doc_id": np.array(row["doc_ids"], np.int64), "within": ends - tokens, "n_tokens": tokens,
                    "ids_crc32": [zlib.crc32(ids[end - n: end]) for n, end in zip(tokens, ends)]})

    found = files.mapInArrow(run, "part int, segment int, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(places, ["part", "segment"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and describe each document as read back from them."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return unpack(stored(pack(docs, tokenizer), "token_files"))
