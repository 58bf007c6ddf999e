"""Which tokens of two tokenizers stand for the same text, and how often they do so.

A text is encoded by a byte-level BPE (A) and by a sentencepiece BPE (B), both
with a blank before it. Tokens that overlap are linked, directly or through
others, into groups; a group ends where tokens of both end. To find the groups
of a batch at once, every token points to the farthest-right token that it
overlaps. Pointers then jump to their target's target until nothing changes.
By then they name the last token of the group, which labels it.

An A and a B token of one group form a pair. Its count is the number of
documents that have it. Texts are handled in chunks, and a chunk looks up each
of its different pairs once, so the shuffle grows with the vocabulary of
chunks, not with the tokens.

Null and empty texts have no tokens. Neither have texts that B can't give back
byte for byte, such as those with the character that it writes for blanks. Rows
with the same doc_id count as documents of their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.byte_bpe import REMEMBERED, shared_codec
from ledgerlake.llm.steps import map_texts, stored
from ledgerlake.llm.words import ranges, slices, sums, text_buffer

#: The character that sentencepiece writes for a blank.
BLANK = "▁"


class PieceCodec:
    """Encodes texts that begin with a blank by a sentencepiece BPE model.

    If no token has a blank after another character, texts can be cut before
    such blanks, and each distinct part is encoded once.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        many = self.library.get_piece_size()
        names = [b"" if self.library.is_control(i) or self.library.is_unknown(i)
                 else bytes([int(name[3:5], 16)]) if self.library.is_byte(i)
                 else name.replace(BLANK, " ").encode()
                 for i, name in ((i, self.library.id_to_piece(i)) for i in range(many))]
        self.lengths = np.array([len(name) for name in names])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(names), np.uint8)
        self.divisible = not any(b" " in name.lstrip(b" ") for name in names)
        self.parts: dict[bytes, bytes] = {b" ": np.array([self.library.piece_to_id(BLANK)], np.uint32).tobytes()}

    def _learn(self, parts: list[bytes]) -> None:
        """Remember the ids of new parts; none where the tokens' bytes differ from the part's."""
        # The library puts the first blank there itself.
        found = self.library.encode([part[1:].decode() for part in parts], num_threads=1)
        size = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))
        ends = np.cumsum(size)
        length = self.lengths[ids]
        raw, names = ids.tobytes(), self.bytes[ranges(self.starts[ids], length)].tobytes()
        read = np.concatenate([[0], np.cumsum(length)])
        for part, a, b, first, last in zip(parts, (ends - size).tolist(), ends.tolist(),
                                           read[ends - size].tolist(), read[ends].tolist()):
            self.parts[part] = raw[4 * a: 4 * b] if names[first:last] == part else b""

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the edges of each text's ids."""
        data, offsets = text_buffer(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        begins = np.zeros(len(data), bool)
        if self.divisible:
            begins[1:] = (data[1:] == 32) & (data[:-1] != 32)
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        edges = np.append(np.flatnonzero(begins), len(data))
        coded = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [
            None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.parts) > REMEMBERED:
            self.parts = {b" ": self.parts[b" "]}
        self._learn([part for part in distinct if part not in self.parts])
        known = [self.parts[part] for part in distinct]
        table = np.frombuffer(b"".join(known), np.uint32)
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        number = coded.indices.to_numpy(zero_copy_only=False)
        ids = table[ranges((np.cumsum(size) - size)[number], size[number])]
        ends = np.concatenate([[0], np.cumsum(size[number])])
        return ids, ends[np.searchsorted(edges, offsets)]


@lru_cache(maxsize=1)
def _piece_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def overlap_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Group number of each A and each B token, and how many groups there are.

    ``ends_a`` and ``ends_b`` are the places where tokens end; both cover the same bytes.
    """
    many = len(ends_a)
    over_a = np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    # A B token that ends a group with an A token is the group's last, and points to itself.
    farthest = np.concatenate([many + over_a,
                               np.where(ends_a[over_b] > ends_b, over_b, many + np.arange(len(ends_b)))])
    while True:
        jumped = farthest[farthest]
        if np.array_equal(jumped, farthest):
            break
        farthest = jumped
    last = farthest[many:] == many + np.arange(len(ends_b))
    group = (np.cumsum(last) - 1)[farthest - many]
    return group[:many], group[many:], int(last.sum())


@cache
def _shown(many: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every id below ``many`` in decimal, before a comma, a bar and a semicolon: bytes, starts and lengths."""
    names = [b"%d%c" % (i, mark) for i in range(many) for mark in b",|;"]
    lengths = np.array([len(name) for name in names])
    return np.frombuffer(b"".join(names), np.uint8), np.cumsum(lengths) - lengths, lengths


class Aligned:
    """A batch of texts, encoded by both tokenizers, with the groups that the tokens form."""

    def __init__(self, column: pa.Array, byte_level, pieces: PieceCodec):
        spaced = pc.if_else(pc.greater(pc.binary_length(column), 0),
                            pc.binary_join_element_wise(pa.scalar(" ", column.type), column, pa.scalar("", column.type)),
                            pa.scalar(None, column.type))
        size = np.diff(text_buffer(spaced)[1])
        encoded = [byte_level.encode(spaced), pieces.encode(spaced)]
        lengths = [codec.lengths[ids] for codec, (ids, _) in zip((byte_level, pieces), encoded)]
        whole = np.logical_and.reduce([sums(n, edges) == size for n, (_, edges) in zip(lengths, encoded)])
        self.ids, self.edges, ends = [], [], []
        for n, (ids, edges) in zip(lengths, encoded):
            counts = np.diff(edges)
            kept = np.repeat(whole, counts)
            self.ids.append(ids[kept].astype(np.int64))
            self.edges.append(np.concatenate([[0], np.cumsum(np.where(whole, counts, 0))]))
            ends.append(np.cumsum(n[kept]))
        *self.groups, self.n_groups = overlap_groups(*ends) if len(ends[0]) else (*ends, 0)
        #: Number of the first group of each text.
        self.first = np.append(self.groups[0], self.n_groups)[self.edges[0]]
        self.sizes = [np.bincount(g, minlength=self.n_groups) for g in self.groups]

    def listed(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``, ids in decimal."""
        a, b = self.ids
        before = [np.concatenate([[0], np.cumsum(size)]) for size in self.sizes]
        order = np.empty(len(a) + len(b), np.int64)
        mark = np.zeros(len(order), np.int64)
        order[np.arange(len(a)) + before[1][self.groups[0]]] = a
        order[np.arange(len(b)) + before[0][self.groups[1] + 1]] = b
        mark[before[0][1:] + before[1][:-1] - 1] = 1
        mark[before[0][1:] + before[1][1:] - 1] = 2
        digits, starts, lengths = _shown(1 << int(max(a.max(initial=1), b.max(initial=1))).bit_length())
        number = 3 * order + mark
        size = lengths[number]
        flat = digits[ranges(starts[number], size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[self.edges[0] + self.edges[1]].tolist()
        return [flat[start: max(start, end - 1)] for start, end in zip(ends, ends[1:])]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair (A id times 2**32, plus B id) and number of links, for each pair of each text."""
        found = []
        for ids, group in zip(self.ids, self.groups):
            code, times = np.unique(group << 32 | ids, return_counts=True)
            found.append((code >> 32, code & 0xFFFFFFFF, times))
        (group, a, times_a), (group_b, b, times_b) = found
        many = np.bincount(group_b, minlength=self.n_groups)
        each = many[group]
        at = ranges((np.cumsum(many) - many)[group], each)
        text = np.searchsorted(self.first, np.repeat(group, each), "right") - 1
        return text, np.repeat(a, each) << 32 | b[at], np.repeat(times_a, each) * times_b[at]


def token_groups(docs: DataFrame, byte_bpe: str, piece_bpe: bytes) -> DataFrame:
    """doc_id and ``groups``: the ids of each document's groups as ``a1,a2|b1;a3|b2,b3``.

    ``byte_bpe`` is a tokenizer's JSON text and ``piece_bpe`` a sentencepiece model.
    """
    context = docs.sparkSession.sparkContext
    shared, model = context.broadcast(byte_bpe), context.broadcast(piece_bpe)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        aligned = Aligned(batch.column("text"), shared_codec(shared), _piece_codec(model.value))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(aligned.listed()).cast(pa.string())],
                                          ["doc_id", "groups"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id", "text"],
                     "doc_id long, groups string", work)


CHUNKS = ("chunk long, row int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "pairs array<int>, links array<int>, known array<struct<a:int,b:int,documents:int>>")


def _chunks(docs: DataFrame, byte_bpe: str, piece_bpe: bytes) -> DataFrame:
    """A row per document; ``pairs`` are numbers in ``known``, which stands in a chunk's first row."""
    context = docs.sparkSession.sparkContext
    shared, model = context.broadcast(byte_bpe), context.broadcast(piece_bpe)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            aligned = Aligned(batch.column("text"), shared_codec(shared), _piece_codec(model.value))
            texts, chunk = batch.num_rows, chunk + 1
            text, pair, links = aligned.pairs()
            known, number = np.unique(pair, return_inverse=True)
            place, at = np.unique(text * max(1, len(known)) + number, return_inverse=True)
            links = np.bincount(at, links, len(place)).astype(np.int64)
            text, number = np.divmod(place, max(1, len(known)))
            edges = pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32))
            in_texts = np.bincount(number, minlength=len(known))
            table = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (
                known >> 32, known & 0xFFFFFFFF, in_texts)], ["a", "b", "documents"])
            only_first = pa.array(np.where(np.arange(texts + 1) > 0, len(known), 0).astype(np.int32))
            digests = [sha256(x).hexdigest() if x else "" for x in aligned.listed()]
            per_group = np.concatenate([[0], np.cumsum(aligned.sizes[0] * aligned.sizes[1])])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(texts, chunk)), pa.array(np.arange(texts, dtype=np.int32)), batch.column("doc_id"),
                *[pa.array(np.diff(edge)) for edge in aligned.edges], pa.array(np.diff(aligned.first)),
                pa.array(np.diff(per_group[aligned.first])), pa.array(digests, pa.string()),
                pa.ListArray.from_arrays(edges, pa.array(number.astype(np.int32))),
                pa.ListArray.from_arrays(edges, pa.array(links.astype(np.int32))),
                pa.ListArray.from_arrays(only_first, table)],
                [field.split()[0] for field in CHUNKS.replace("<struct<a:int,b:int,documents:int>>", "").split(", ")])
            del aligned, text, pair, links, known, number, place, at
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, CHUNKS)


def _counted(left: pa.Table, right: pa.Table) -> pa.Table:
    """The documents of one chunk with the counts of their pairs summed up."""
    count, best = np.zeros(right.num_rows, np.int64), np.zeros(right.num_rows, np.int64)
    number = right["number"].to_numpy()
    count[number], best[number] = right["count"].to_numpy(), right["best"].to_numpy()
    pairs, links = (left[name].combine_chunks() for name in ("pairs", "links"))
    edges = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    at, times = pairs.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
    for name, value in (("n_best", best), ("count_sum", count)):
        total = np.concatenate([[0], np.cumsum(value[at] * times)])
        left = left.append_column(name, pa.array(total[edges[1:]] - total[edges[:-1]]))
    return left.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align(docs: DataFrame, byte_bpe: str, piece_bpe: bytes) -> DataFrame:
    """One row per document: its tokens, groups and links, and how usual the links are.

    ``count_sum`` adds up the counts of all links' pairs. ``n_best`` is how many
    links have the highest count of all pairs with the same A token.
    """
    chunks = stored(_chunks(docs, byte_bpe, piece_bpe), "chunks")
    known = chunks.where("row = 0").select(
        F.col("chunk").alias("of_chunk"), F.posexplode("known").alias("number", "pair")).select("of_chunk", "number", "pair.*")
    counts = stored(known.groupBy("a", "b").agg(F.sum("documents").alias("count")), "pair_counts")
    # At most one row per id of the byte-level vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    usual = (known.join(counts.join(highest, "a"), ["a", "b"])
             .select("of_chunk", "number", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    return chunks.drop("known").groupBy("chunk").cogroup(usual.groupBy("of_chunk")).applyInArrow(
        _counted, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                  "groups_sha256 string")


def aligned_documents(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Alignment of every text of the ``documents`` table under an English byte-level vocabulary
    and a multilingual one of pieces."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        piece_bpe = file.read()
    return align(spark.read.parquet(f"{tables}/documents.parquet"), byte_bpe, piece_bpe)
