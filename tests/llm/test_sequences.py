"""Packing, tokenizer alignment and whitening against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm import alignment, packing, whitening
from ledgerlake.llm.byte_bpe import BYTES

DOCS = "doc_id long, text string, piece string, chunk string, length string"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def byte_bpe():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["naïve", "the", "Übermut", "parsing", "of", "1234", "straße", "don't", "tokens", "日本語のテキスト",
             "👩‍👩‍👧", "<s>", "<|endoftext|>", "a\tb", "x\n\ny", "  ", "co-operate", "", "étude", " ", "\0"]
    made = [None, "", " ", "   ", "a ", " a", "\n", "one▁two", "<0x41>", "ha" * 4000, "x" * 3000, "\U0001f9ff͸"]
    for i in range(120):
        made.append(" ".join(rng.choices(words, k=rng.choice([1, 3, 30, 300, 900]))))
        if i % 9 == 0:
            made.append(made[-1])
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 2, t, "clash", "clash", "clash") for i, t in enumerate(texts)], DOCS).repartition(4).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


# ------------------------------------------------------------------ packing

def test_packed_pieces_give_back_the_documents(docs, texts, byte_bpe):
    library = Tokenizer.from_str(byte_bpe)
    library.encode_special_tokens = True
    pieces = packing.stored(packing.cut_documents(docs, byte_bpe, 64), "test")
    packed = packing.pack(pieces, 64)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert sorted(by_doc) == [i * 2 for i in range(len(texts))]
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(by_doc[i * 2], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(want) // 64)))
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.length == 64 for r in own[1:])
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want
    for parts in by_sequence.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    whole = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    assert len(whole) == len(by_sequence)
    for number, parts in by_sequence.items():
        assert whole[number].ids == b"".join(r.ids for r in sorted(parts, key=lambda r: r.offset))
        assert whole[number].n_tokens == len(whole[number].ids) // 4


def plain_best_fit(lengths, size):
    """Longest piece first, each where the least room is left."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(size - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(12))
def test_plan_needs_no_more_sequences_than_best_fit(seed):
    rng = random.Random(seed)
    size = rng.choice([1, 7, 30, 100])
    lengths = [max(1, min(size, int(rng.expovariate(3 / size)) if seed % 2 else rng.randint(1, size)))
               for _ in range(rng.choice([0, 1, 5, 400]))]
    counts = Counter(lengths)
    places = packing.plan(counts, size)
    used = defaultdict(list)
    for length, many in counts.items():
        own = sorted(p for p in places if p[0] == length)
        for nth in range(many):
            _, begin, first, each, offset = [p for p in own if p[1] <= nth][-1]
            used[first + (nth - begin) // each].append((offset + (nth - begin) % each * length, length))
    for parts in used.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= size
    assert sum(map(len, used.values())) == len(lengths)
    assert len(used) <= plain_best_fit(lengths, size)


def test_plan_does_not_grow_with_the_documents():
    few, many = ({n: 3 + n % 5 for n in range(1, 1025)}, {n: 10 ** 9 + n for n in range(1, 1025)})
    assert len(packing.plan(many)) < 3 * len(packing.plan(few)) < 30_000


def test_packing_an_empty_table(empty, byte_bpe):
    assert packing.pack(packing.stored(packing.cut_documents(empty, byte_bpe), "test")).count() == 0


# ------------------------------------------------------------------ alignment

def plain_alignment(texts, byte_bpe):
    """Tokens with byte ranges, joined where both tokenizers end a token."""
    a_library, b_library = Tokenizer.from_str(byte_bpe), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a_library.encode_special_tokens = True

    def piece(i):
        name = b_library.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_library.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        groups = []
        if text:
            raw = (" " + text).encode()
            a = [(i, bytes(BYTES[c] for c in a_library.id_to_token(i)))
                 for i in a_library.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, piece(i)) for i in b_library.encode(text)]
            if b"".join(x for _, x in a) == raw == b"".join(x for _, x in b):
                at = [0, 0]
                while at[0] < len(a):
                    group, size = ([], []), [0, 0]
                    while not size[0] or size[0] != size[1]:
                        side = size[1] < size[0]
                        number, name = (a, b)[side][at[side]]
                        group[side].append(number)
                        size[side] += len(name)
                        at[side] += 1
                    groups.append(group)
        found.append(groups)
    return found


def test_alignment(docs, texts, byte_bpe):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        piece_bpe = file.read()
    want = plain_alignment(texts, byte_bpe)
    links = [[(a, b) for left, right in groups for a in left for b in right] for groups in want]
    count = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    shown = [";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups) for groups in want]
    assert sum(map(bool, shown)) > 100
    got = {r.doc_id: r for r in alignment.align(docs, byte_bpe, piece_bpe).collect()}
    assert len(got) == len(texts)
    for i, groups in enumerate(want):
        r = got[2 * i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links[i])), texts[i]
        assert r.groups_sha256 == (hashlib.sha256(shown[i].encode()).hexdigest() if shown[i] else "")
        assert r.count_sum == sum(count[p] for p in links[i])
        assert r.n_best == sum(count[p] == best[p[0]] for p in links[i])
    assert {r.doc_id: r.groups for r in alignment.token_groups(docs, byte_bpe, piece_bpe).collect()} == {
        2 * i: x for i, x in enumerate(shown)}


def test_aligning_an_empty_table(empty, byte_bpe):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        assert alignment.align(empty, byte_bpe, file.read()).count() == 0


def test_pointers_jump_to_the_end_of_long_groups():
    a, b = np.append(np.arange(2, 4000, 2), 4001), np.append(np.arange(1, 4000, 2), 4001)
    assert [x.tolist() if i < 2 else x for i, x in enumerate(alignment.overlap_groups(a, b))] == [[0] * len(a), [0] * len(b), 1]


# ------------------------------------------------------------------ whitening

def vectors(rows, width, seed=1):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((rows, width)) @ rng.standard_normal((width, width)) * 0.2 + 3).astype(np.float32)


def test_whitening(spark):
    data = vectors(500, 12)
    data[100:200] = data[7]
    odd = [None, [], [None] * 12, [1.0] * 11 + [float("nan")], [float("inf")] + [0.0] * 11, [1.0] * 5]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)] + [(1000 + i, v, "clash") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(5)
    got = whitening.whiten(table).collect()
    x = np.floor(1024 * data.astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n
    whitened = np.zeros((n, 8))
    for r in got:
        assert r.n == n and int(r.deviation) == int(((n * x[r.vec_id] - total) ** 2).sum())
        assert r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        whitened[r.vec_id, r.component - 1] = r.whitened
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.abs(whitened) - np.abs(want)).max() < 1e-8


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_huge_deviations_are_exact(spark):
    rows = [(0, [3e9, 1.0]), (1, [-3e9, 0.0]), (2, [5.0, 2.0])]
    x = [[int(1024 * v) + 100_000 for v in r[1]] for r in rows]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), count=1).collect()
    for r in got:
        assert int(r.deviation) == sum((3 * x[r.vec_id][j] - sum(y[j] for y in x)) ** 2 for j in range(2))


def test_equal_and_close_eigenvalues():
    rng = np.random.default_rng(4)
    turn, _ = np.linalg.qr(rng.standard_normal((20, 20)))
    want = np.array([5, 5, 5, 3 + 1e-9, 3, 1, *np.zeros(14)])
    matrix = (turn * want) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert [whitening.eigenvalues_above(matrix, s) for s in (6, 4, 2, 0.5, -1)] == [0, 3, 5, 6, 20]
    values, axes = whitening.leading_eigenpairs(matrix, 8)
    assert np.allclose(values, want[:6], atol=1e-12)
    assert np.allclose(axes @ axes.T, np.eye(6), atol=1e-12) and np.allclose(matrix @ axes.T, axes.T * values, atol=1e-8)
