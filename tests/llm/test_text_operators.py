"""Filters and tokenizers for training text, against plain versions on small texts made up for the tests."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import (byte_bpe, decontamination, language, line_dedup, ngram_join, quality_rules,
                            substring_dedup, token_files, toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, n_words string"


def made_up_texts(n=60, seed=5):
    """Random word sequences with nulls, empty texts, exact and edited copies and shared passages."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(400)]
    texts = [None, "", " \n\t ", "one", "One  two", "one two", "ha " * 40, "x" * 5000]
    passage = " ".join(rng.choices(words, k=30))
    for i in range(n):
        own = rng.choices(words, k=rng.randint(5, 120))
        if i % 4 == 0:
            own[3:3] = passage.split()[i % 7:]
        texts.append(" ".join(own))
        if i % 5 == 0:
            texts.append(" ".join(own))
            own[len(own) // 2] = "edited"
            texts.append("\n".join([" ".join(own), "end"]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, ["en", "de", None][i % 3], "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def words_of(text):
    return (text or "").encode().split()


def test_quality_measures(docs, empty, spark):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    got = by_id(quality_rules.judge(docs, labels))
    for r in docs.collect():
        words, g = words_of(r.text), got[r.doc_id]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if x.encode().split()]
        assert (g.n_words, g.word_chars, g.n_repeat_words, g.n_dup_lines) == (
            len(words), sum(len(w.decode()) for w in words), len(covered), len(lines) - len(set(lines)))
        assert g.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert g.kept == (not g.base_failed)  # so few labels prove no cutoff
    assert quality_rules.judge(empty, labels).count() == 0


@pytest.mark.parametrize("n,k,p", [(50, 0, 0.1), (50, 5, 0.1), (200, 40, 0.1), (7, 7, 0.3), (1000, 3, 0.01)])
def test_binomial_probability(n, k, p):
    want = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
    assert quality_rules.binomial_at_most(k, n, p) == pytest.approx(want, rel=1e-9)


def test_rules_are_proven_for_each_stratum(spark):
    """Made-up measures: the second rule loses 1 of 100, which 1000 labels prove to be below 2 percent but 200 don't."""
    rows = [(i, f"s{n}", False, 1 if i % 100 == 7 else len(quality_rules.RULES)) for n in (1000, 200) for i in range(n)]
    measures = spark.createDataFrame(rows, "doc_id long, stratum string, base_failed boolean, first_rule int")
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    want = {n: next((k for k in range(32) if quality_rules.binomial_at_most(0 if k == 0 else n // 100, n, 0.02) > 0.025), 32)
            for n in (1000, 200)}
    found = quality_rules.proven_rules(measures, labels).collect()
    assert {r.n_good: r.n_proven for r in found} == want == {1000: 32, 200: 1}
    # Without bad documents no rule pays.
    assert {r.n_rules for r in found} == {0}


def test_rules_are_used_as_far_as_they_pay(spark):
    """Made-up measures: rule 3 rejects 50 bad documents, and rule 9 one more but two good ones."""
    rows = [(i, "s", False, 3 if i < 50 else 9 if i < 53 else 32) for i in range(1000)]
    measures = spark.createDataFrame(rows, "doc_id long, stratum string, base_failed boolean, first_rule int")
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") > 50).cast("int").alias("quality"))
    found = quality_rules.proven_rules(measures, labels).first()
    assert (found.n_good, found.n_proven, found.n_rules) == (949, 32, 4)


def test_proven_cutoffs_reject_junk_only(spark):
    clean = " ".join(f"w{i}" for i in range(60))
    junk = " ".join(f"w{i}%%%" for i in range(60))
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                    F.when(F.col("id") % 10 == 0, junk).otherwise(clean).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("quality"))
    kept = quality_rules.judge(docs, labels).groupBy((F.col("doc_id") % 10 == 0).alias("junk"), "kept").count().collect()
    assert {(r.junk, r.kept): r["count"] for r in kept} == {(True, False): 900, (False, True): 8100}


def test_byte_bpe_equals_its_library_and_round_trips(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = byte_bpe.tokenizer_from_ranks(path)
    import base64
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    odd = docs.select("doc_id", F.concat("text", F.lit("  \n\u3000don't 日本🙂 \t x-- ")).alias("text"))
    got = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(odd, tokenizer), tokenizer))
    again = by_id(byte_bpe.encode_texts(odd, tokenizer, decode=True))
    for r in odd.collect():
        g = got[r.doc_id]
        assert bytes(again[r.doc_id].decoded) == bytes(g.decoded)
        assert g.ids == library.encode_ordinary(r.text or "") and bytes(g.decoded).decode() == (r.text or "")
        ends = np.cumsum([0] + [len(library.decode_single_token_bytes(i)) for i in g.ids])[:-1]
        raw = (r.text or "").encode()
        assert g.starts == [sum((b & 0xC0) != 0x80 for b in raw[:end + 1]) - 1 for end in ends]
    assert byte_bpe.encode_texts(empty, tokenizer).count() == 0


@pytest.mark.parametrize("size,kinds", [(1, 1), (33, 2), (70000, 1), (70000, 50000), (140000, 3)])
def test_coded_blocks_round_trip(size, kinds):
    ids = np.random.default_rng(size).integers(0, kinds, size).astype(np.uint32)
    table = token_files.frequency_table(ids)
    blocks = token_files.encode_blocks(ids, *table)
    assert (token_files.decode_blocks(blocks, *table) == ids).all()
    assert (token_files.decode_blocks(blocks[-1:], *table) == ids[-blocks[-1]["n_tokens"]:]).all()
    blocks[0]["ids_crc32"] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_blocks(blocks, *table)


def test_token_files_keep_order_and_ids(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    library, start = Tokenizer.from_file(path), 0
    from ledgerlake.llm.steps import stored
    got = by_id(token_files.unpack(stored(token_files.pack(docs, tokenizer), "files")))
    for r in docs.orderBy("doc_id").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        g = got[r.doc_id]
        assert (g.start, g.n_tokens, g.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    assert token_files.unpack(stored(token_files.pack(empty, tokenizer), "files")).count() == 0


def test_repeated_lines(spark, empty):
    passage = "\n".join(f"shared line {i}" for i in range(40))
    rows = [(1, "a\n" + passage), (2, "b\nc\n" + passage + "\nlast"), (3, None), (4, ""), (5, "alone\nhere"), (None, passage)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, lines string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [got[i].text for i in (1, 3, 4, 5, None)] == [rows[0][1], None, "", "alone\nhere", passage]
    assert (got[2].text, got[2].removed_lines) == ("b\nc\nlast", 40)
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_short_repeated_passages_equal_brute_force(spark):
    """Passages of 2 to 6 lines in different surroundings, blank and one-word lines among them."""
    rng = random.Random(8)
    passages = [[" ".join(rng.choices("abcdefgh", k=rng.choice([0, 1, 1, 2, 9]))) for _ in range(2 + i % 5)] for i in range(20)]
    texts = {}
    for i in range(150):
        lines = [f"own {i} {k}" for k in range(rng.randint(0, 6))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(lines))
            lines[at:at] = rng.choice(passages)
        texts[i] = lines
    seen, want = {}, {}
    for i, lines in texts.items():
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines)):
                run = lines[a:b + 1]
                if run[0].strip() and run[-1].strip() and len(" ".join(run).split()) >= line_dedup.MIN_WORDS:
                    doc, end = seen.setdefault(tuple(run), (i, b))
                    if doc < i or end < a:
                        gone.update(range(a, b + 1))
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in texts.items()], "doc_id long, text string").repartition(3)
    got = by_id(line_dedup.remove_repeated_lines(docs))
    assert {i: (r.text, r.removed_lines) for i, r in got.items()} == want
    assert sum(n for _, n in want.values()) > 300


def test_substring_repeats_equal_brute_force(docs, empty):
    got, seen = by_id(substring_dedup.remove_repeats(docs)), {}
    for r in docs.orderBy("doc_id").collect():
        words = words_of(r.text)
        gone = [False] * len(words)
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i:i + 13]), r.doc_id) < r.doc_id:
                gone[i:i + 13] = [True] * 13
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        g = got[r.doc_id]
        assert (g.n_words, g.n_removed, g.kept) == (len(words), sum(gone), kept)
        assert sum(s.stop - s.start for s in g.repeats) == g.n_removed
    assert sum(r.n_removed for r in got.values()) > 0 and substring_dedup.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_groups_equal_brute_force(docs, empty, size, percent):
    sets = {}
    for r in docs.collect():
        words = [w.lower() for w in words_of(r.text)]
        sets[r.doc_id] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(ngram_join.similar_groups(docs, percent, size))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.one_per_group(docs, percent, size).count() == len(set(group.values()))
    assert ngram_join.similar_groups(empty).count() == 0


def test_benchmark_copies(spark, docs, empty):
    item = " ".join(f"word{i}" for i in range(24))
    edited = item.split()
    edited[5], edited[14] = "other", "changed"
    texts = [(1, "before " + item.upper() + " after"), (2, " ".join(edited)), (3, item[:40]), (4, None), (5, "")]
    found = decontamination.benchmark_copies(
        spark.createDataFrame(texts, "doc_id long, text string").unionByName(docs.selectExpr("doc_id + 100 doc_id", "text")),
        spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.score, 2) for r in found} == {(1, 9): 1.0, (2, 9): round(21 / 24, 2)}
    assert decontamination.benchmark_copies(docs, empty.selectExpr("doc_id item_id", "text")).count() == 0


def test_edited_benchmark_copies_equal_full_alignment(spark):
    """Copies with words replaced, left out or added, each many times, against aligning every text with every item."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [rng.choices(vocabulary, k=rng.randint(8, 50)) for _ in range(12)]
    texts = []
    for i in range(600):
        item, kind, rate = items[i % 12], i // 12 % 5, rng.uniform(0.1, 0.5)
        if kind == 0:
            copy = ["new" if k % 4 == i % 4 else w for k, w in enumerate(item)]
        elif kind == 1:
            copy = ["new" if k % 3 == 2 else w for k, w in enumerate(item)]
        elif kind == 2:
            copy = [x for k, w in enumerate(item) for x in ([w, "new"] if k % (1 + i % 2) == 0 else [w])]
        elif kind == 3:
            middle = rng.randrange(len(item))
            copy = item[:middle] + ["new"] * rng.randrange(len(item)) + item[middle:]
        else:
            copy = [x for w in item for x in rng.choice([[], ["new"], [w, "new"]] if rng.random() < rate else [[w]])]
        texts.append(" ".join(rng.choices(vocabulary, k=20) + copy + rng.choices(vocabulary, k=20)))
    want = {}
    words = [np.array(t.split()) for t in texts]
    for n, item in enumerate(items):
        for i, text in enumerate(words):
            score, _ = decontamination.align(np.array(item), text)
            if score >= decontamination.MIN_SCORE * len(item):
                want[i, n] = round(score / len(item), 6)
    found = decontamination.benchmark_copies(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(x)) for n, x in enumerate(items)], "item_id long, text string")).collect()
    assert len(want) > 400 and {(r.doc_id, r.item_id): round(r.score, 6) for r in found} == want


def test_url_rules_and_terms(spark):
    cases = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://": ("", "", None, "allow"),
             "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
             "http://example.net": ("example.net", "", None, "allow"), "x://b.net/": ("b.net", "/", "net/", "block"),
             "http://porn.fr/": ("porn.fr", "/", None, "block"), "http://sporn.fr/": ("sporn.fr", "/", None, "allow"),
             "http://a.fr/search?q=porn": ("a.fr", "/search", None, "block"),
             "http://a.fr?free#bets": ("a.fr", "", None, "block"), "http://a.fr/?q=sporn": ("a.fr", "/", None, "allow"),
             "http://free.fr/": ("free.fr", "/", None, "allow"), "http://free.fr/free-bets": ("free.fr", "/free-bets", None, "block")}
    rows = url_filter.judge_urls(spark.createDataFrame([(u,) for u in cases], "url string")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases


def test_learned_models_on_held_out_rows(spark, empty):
    """Made-up languages of two alphabets, and made-up insults in some of the texts."""
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        words = ["".join(rng.choices("abcdef" if i % 2 else "fghijk", k=4)) for _ in range(30)]
        if i % 3 == 0:
            words[rng.randrange(30)] = "zwox" + rng.choice("abcdefghijk")
        rows.append((i, " ".join(words), "ab" if i % 2 else "gh", int(i % 3 == 0)))
    rows += [(5000, None, "ab", 0), (5001, "12 !", None, 0), (5002, "", "gh", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    told = by_id(language.predict(docs, language.train(docs)))
    assert sum(told[r[0]].lang_pred == r[2] for r in rows[:1200]) > 1150
    assert [told[i].lang_pred for i in (5000, 5001, 5002)] == ["und"] * 3
    scores = by_id(toxicity.score(docs, toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))))
    assert sum((scores[r[0]].toxicity >= 0.5) == bool(r[3]) for r in rows[:1200]) > 1150
    assert all(0 <= scores[i].toxicity < 0.5 for i in (5000, 5002))
    assert language.train(empty) is None and {r.lang_pred for r in language.predict(docs, None).collect()} == {"und"}
    assert toxicity.train(empty, docs.select("doc_id", "toxic").limit(0)) is None


def test_toxicity_counts_all_labelled_rows(spark):
    """Every toxic text has a made-up insult of its own; the bound on the curve's sample leaves none out."""
    rows = [(i, f"plain words and {'zq' + chr(97 + i // 26) + chr(97 + i % 26) + 'x' if i % 2 else 'more'}", i % 2)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), rows=20)
    learnt = [t.split()[-1] for i, t, toxic in rows if toxic and zlib.crc32(str(i).encode()) % 5]
    seen = {int(gram).to_bytes(8, "little")[:5][::-1].decode() for gram in model.grams}
    assert len(learnt) > 150 and set(learnt) <= seen


def test_digest_of_ids(spark):
    ids = spark.createDataFrame([([1, 22, 333],), ([],)], "ids array<int>")
    assert [r[0] for r in ids.select(byte_bpe.ids_text()).collect()] == ["1,22,333", ""]
    assert hashlib.sha256(b"").hexdigest() == ids.select(F.sha2(byte_bpe.ids_text().cast("binary"), 256)).collect()[1][0]


def test_different_words_never_count_as_one(spark):
    """Two long words made up of the same letters in mirrored patterns, which simple hashes confuse."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{one} {rest}", "en"), (2, f"{other} {rest}", "en"), (3, one, "en"), (4, other, "en"),
                                  (5, f"{one}\n{other}", "en")], "doc_id long, text string, lang string")
    measures = by_id(quality_rules.text_measures(docs))
    assert measures[5].n_dup_lines == 0
    assert {r.n_removed for r in substring_dedup.remove_repeats(docs).collect()} == {0}
    groups = by_id(ngram_join.similar_groups(docs, percent=1, size=13))
    assert all(r.component_id == doc for doc, r in groups.items())


def test_benchmark_items_without_an_id_or_of_few_words(spark):
    """Made-up items: one without an id, and two too short to tell a copy from ordinary text."""
    item = "the quick grey fox jumps over eleven lazy dogs"
    docs = spark.createDataFrame([(1, f"so {item} then"), (2, "the end of it")], "doc_id long, text string")
    items = spark.createDataFrame([(None, item), (2, "the"), (3, "the end"), (4, item)], "item_id long, text string")
    found = decontamination.benchmark_copies(docs, items).collect()
    assert sorted(((r.doc_id, r.item_id, r.score) for r in found), key=str) == [(1, 4, 1.0), (1, None, 1.0)]


def test_equal_lines_are_cut_into_equal_chunks(spark):
    """Made-up texts that share 80 lines but begin and end differently."""
    import pyarrow as pa
    shared = [f"shared line number {i}" for i in range(80)]
    texts = ["\n".join([*[f"own {k} {i}" for i in range(k)], *shared, f"end {k}"]) for k in (0, 3, 8)]
    lines = line_dedup.Lines(pa.array(texts))
    first, last, _ = lines.chunks()
    found = [{tuple(texts[t].split("\n")[a:b + 1]) for t, a, b in
              zip(lines.owner[first].tolist(), lines.line[first].tolist(), lines.line[last].tolist()) if t == text}
             for text in range(3)]
    common = set.intersection(*found)
    assert sum(map(len, common)) > 40 and max(map(len, common)) < 30
    assert line_dedup.Lines(pa.array(["", None, "one"])).chunks()[0].size == 0
