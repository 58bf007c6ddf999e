"""Byte-level BPE: whole texts to token ids with offsets, and ids back to bytes.

The tokenizers library merges; this module maps bytes to the characters of its
vocabulary. Texts are cut where a match of the split pattern must begin (at a
blank between two visible characters), each distinct piece of a batch is
encoded once, and workers remember pieces between batches. Token lengths in
bytes give each token's offset, and so the character it begins in, also when
a token holds only some bytes of a character.

A null or empty text has no tokens and decodes to no bytes.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerlake.llm.steps import map_texts
from ledgerlake.llm.words import ranges, text_buffer

#: The pattern whose matches are encoded separately.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces of text that a worker remembers before it starts afresh.
REMEMBERED = 200_000

#: The character that stands for each byte in byte-level vocabularies: printable Latin-1
#: characters for themselves, the other bytes from U+0100 on in ascending order.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHARACTERS = np.arange(256, dtype=np.uint32)
CHARACTERS[np.setdiff1d(np.arange(256), _PLAIN)] = 256 + np.arange(256 - len(_PLAIN))
BYTES = {chr(c): b for b, c in enumerate(CHARACTERS)}

_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
#: First bytes of the white-space characters beyond ASCII.
_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))


def _beginnings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes at which a match of the split pattern surely begins, whatever surrounds them.

    These are a blank between two characters that are surely visible, a mark
    after an ASCII letter, a line feed after one of either, and a visible
    ASCII character after such a line feed.
    """
    begins = np.zeros(len(data), bool)
    blank, wide = _BLANK[data], _WIDE[data]
    begins[3:-1] = (data == 32)[3:-1] & ~blank[2:-2] & ~blank[4:] & ~wide[4:] & ~wide[1:-3] & ~wide[:-4]
    letter, mark = _LETTER[data], _MARK[data]
    begins[1:] |= mark[1:] & letter[:-1]
    feed = (data[1:-1] == 10) & (letter | mark)[:-2] & (letter | mark)[2:]
    begins[1:-1] |= feed
    begins[2:] |= feed
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    return begins


def _matches(piece: bytes) -> bytes:
    """The matches of the split pattern in a piece, with 0xFF between them."""
    if piece[1:].isalpha() and (piece[:1] == b" " or piece[:1].isalpha()):
        return piece
    return b"\xff".join([match.encode() for match in SPLIT.findall(piece.decode())])


def characters(data: bytes) -> str:
    return CHARACTERS[np.frombuffer(data, np.uint8)].tobytes().decode("utf-32-le")


def tokenizer_from_ranks(path: str) -> str:
    """A rank file (base64 token, rank) as a tokenizer of the tokenizers library, in JSON.

    Ranks merge any neighbours whose joint bytes are a token, lowest rank
    first, so every division of a token into two tokens becomes a merge.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda item: item[1]):
        halves = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += sorted(halves, key=lambda pair: (ranks[pair[0]], ranks[pair[1]]))
    names = {token: characters(token) for token in ranks}
    model = models.BPE({names[t]: r for t, r in ranks.items()}, [(names[a], names[b]) for a, b in merges],
                       ignore_merges=True)
    return Tokenizer(model).to_str()


class TokenBytes:
    """The bytes of each token of a byte-level vocabulary; all that decoding needs."""

    def __init__(self, library: Tokenizer):
        vocabulary = library.get_vocab(with_added_tokens=False)
        names = [b""] * (max(vocabulary.values()) + 1)
        for name, number in vocabulary.items():
            names[number] = bytes(BYTES[c] for c in name) if all(c in BYTES for c in name) else name.encode()
        self.lengths = np.array([len(name) for name in names])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(names), np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the ids' tokens, one after the other."""
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])]


class Codec(TokenBytes):
    """Encodes and decodes batches of texts with a byte-level BPE given as JSON."""

    def __init__(self, tokenizer: str):
        library = Tokenizer.from_str(tokenizer)
        if library.normalizer is not None:
            raise ValueError("a byte-level tokenizer must not normalize texts")
        super().__init__(library)
        self.library = Tokenizer(library.model)
        self.library.pre_tokenizer = pre_tokenizers.Split(" ", "removed")
        self.pieces: dict[bytes, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of new pieces, each as little-endian 32-bit integers."""
        for at in range(0, len(pieces), 1000):
            some = pieces[at: at + 1000]
            # 0xFF occurs in no UTF-8 text; the blank in its place occurs in no mapped text.
            mapped = characters(b"\xff".join(map(_matches, some))).replace(chr(CHARACTERS[0xFF]), " ")
            ids = np.array(self.library.encode_batch_fast([mapped], add_special_tokens=False)[0].ids, np.uint32)
            ends = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(p) for p in some])) + 1)
            raw, start = ids.tobytes(), 0
            for piece, end in zip(some, ends.tolist()):
                self.pieces[piece] = raw[start:end]
                start = end

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the edges of each text's ids."""
        data, offsets = text_buffer(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        edges = np.append(np.flatnonzero(_beginnings(data, offsets)), len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1,
                                       [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        self._learn([piece for piece in distinct if piece not in self.pieces])
        known = [self.pieces[piece] for piece in distinct]
        table = np.frombuffer(b"".join(known), np.uint32)
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        number = coded.indices.to_numpy(zero_copy_only=False)
        lengths = size[number]
        ids = table[ranges((np.cumsum(size) - size)[number], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.searchsorted(edges, offsets)]

    def offsets(self, column: pa.Array, ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token the character of its text that it begins in, and whether it begins
        inside that character."""
        data, at = text_buffer(column)
        size = self.lengths[ids]
        begin = np.cumsum(size) - size
        leads = (data & 0xC0) != 0x80
        number = np.cumsum(leads) - 1
        base = np.concatenate([[0], np.cumsum(leads)])[at[:-1]]
        return number[begin] - np.repeat(base, np.diff(edges)), ~leads[begin]


@lru_cache(maxsize=1)
def _codec(tokenizer: str) -> Codec:
    return Codec(tokenizer)


def shared_codec(tokenizer: Broadcast) -> Codec:
    """This worker's codec for a broadcast tokenizer; it keeps what it has learnt between tasks."""
    return _codec(tokenizer.value)


def encode_texts(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """doc_id, ``ids``, ``starts`` (the character each token begins in) and ``n_split``, how many
    tokens begin inside a character. ``tokenizer`` is a tokenizer's JSON text.

    With ``decode``, ``decoded`` has the bytes that the ids stand for, read back
    in the same worker, which spares a second set of workers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec, text = shared_codec(shared), batch.column("text")
        ids, edges = codec.encode(text)
        starts, inside = codec.offsets(text, ids, edges)
        total = np.concatenate([[0], np.cumsum(inside)])
        lists = [pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(x.astype(np.int32)))
                 for x in (ids, starts)]
        columns = [batch.column("doc_id"), *lists, pa.array(total[edges[1:]] - total[edges[:-1]])]
        names = ["doc_id", "ids", "starts", "n_split"]
        if decode:
            columns.append(pa.array([codec.decode(ids[a:b]).tobytes() for a, b in zip(edges, edges[1:])], pa.binary()))
            names.append("decoded")
        return pa.RecordBatch.from_arrays(columns, names)

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id", "text"],
                     "doc_id long, ids array<int>, starts array<int>, n_split long" + ", decoded binary" * decode, work)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for in ``decoded``.

    Bytes of a character split by the end of a list stay as they are;
    ``make_valid_utf8`` or joining neighbouring lists makes them text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(TokenBytes(Tokenizer.from_str(tokenizer)))

    @F.pandas_udf("binary")
    def decode(lists):
        import pandas as pd
        return pd.Series([shared.value.decode(ids).tobytes() for ids in lists], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


def ids_text(ids: str = "ids") -> F.Column:
    """The ids in decimal, joined by commas."""
    shown = F.col(ids).cast("string")
    return F.replace(shown.substr(F.lit(2), F.length(shown) - 2), F.lit(", "), F.lit(","))


def document_tokens(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes, with the multilingual
    ranks in ``folder`` (default: the one that TOKENIZER_DIR names)."""
    ranks = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = tokenizer_from_ranks(ranks)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return (encode_texts(docs, tokenizer, decode=True)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(ids_text().cast("binary"), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256"), "n_split"))
