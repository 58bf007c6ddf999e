"""Documents whose sets of word n-grams are nearly equal, and the groups that they form.

Two documents are linked if the Jaccard similarity of their sets of distinct
three-word shingles (A-Z in lower case) reaches the threshold. The join is
exact and never lists all pairs of a group of copies:

1. Documents with equal sets become one class; only its smallest doc_id goes on.
2. Most classes without a near partner are set aside: a linked set has at most
   100 - percent of its shingles to itself. Those in a quarter of the hash range
   suffice to show that a set has more.
3. The other classes sort their shingles from rare to frequent. Linked classes
   share a shingle of their prefixes, early enough for the overlap needed.
   Classes of the same size and prefix form a group, and only its most usual
   member is compared with that of other groups that share a prefix shingle.
4. Members are verified against their group's hub. What remains are pairs in
   different components that share a prefix shingle. Each set has a parity bit
   for each of 1,024 hash values; two sets differ in at least as many shingles
   as in bits, which leaves few of these pairs to verify.

Texts of fewer words than a shingle have their whole word sequence as the one
member of their set. Texts without words, and null texts, are linked with
nothing. Rows with the same doc_id are taken as copies of one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import map_texts, stored
from ledgerlake.llm.words import Words, mix, window_hashes

SHINGLE_WORDS = 3
PERCENT = 90
#: Shingles whose hash begins with so many zero bits are looked up first.
FIRST_BITS = 2
#: 64-bit words of parity bits per set.
PARITY_WORDS = 16


class Shingles:
    """The distinct shingles of each text of a batch, sorted, and where each text's begin."""

    def __init__(self, column: pa.Array, size: int):
        words = Words(column)
        hashes, counts = words.hashes(lower=True), words.counts
        owner = words.owner()
        window = window_hashes(hashes, size)
        whole = owner[: len(window)] == owner[size - 1:] if len(window) else np.zeros(0, bool)
        found, of = [window[whole]], [owner[: len(window)][whole]]
        for n in range(1, size):
            short = np.flatnonzero(counts == n)
            if len(short):
                found.append(window_hashes(hashes, n, seed=n)[words.first[short]])
                of.append(short)
        value, of = np.concatenate(found), np.concatenate(of)
        order = np.lexsort((value, of))
        value, of = value[order], of[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (of[1:] != of[:-1])
        self.value, self.owner = value[new], of[new]
        self.first = np.searchsorted(self.owner, np.arange(len(counts) + 1))


def _summaries(size: int):
    """Work that returns each document's set size, two sums that stand for its set, and its first shingles by hash."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = Shingles(batch.column("text"), size)
        low, high = sets.first[:-1], sets.first[1:]
        total = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets.value + np.uint64(k)))]) for k in (1, 2)]
        early = sets.value >> np.uint64(64 - FIRST_BITS) == 0
        offsets = np.concatenate([[0], np.cumsum(early)])[sets.first]
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(sets.value[early].astype(np.int64)))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array((high - low).astype(np.int64)),
             *[pa.array((t[high] - t[low]).astype(np.int64)) for t in total], lists],
            ["doc_id", "n_shingles", "sum1", "sum2", "early"])

    return work


def _shingle_lists(size: int):
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = Shingles(batch.column("text"), size)
        lists = pa.ListArray.from_arrays(pa.array(sets.first.astype(np.int32)), pa.array(sets.value.astype(np.int64)))
        texts, bits = batch.num_rows, 64 * PARITY_WORDS
        place = sets.owner * bits + (sets.value % np.uint64(bits)).astype(np.int64)
        parity = np.packbits((np.bincount(place, minlength=texts * bits) & 1).astype(np.uint8)).view(np.int64)
        parities = pa.ListArray.from_arrays(pa.array(np.arange(texts + 1, dtype=np.int32) * PARITY_WORDS),
                                            pa.array(parity))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, parities], ["id", "shingles", "parity"])

    return work


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links (a, b) lead to, for each id that has a link.

    Labels pass to neighbours and then jump to their label's label, so the
    number of steps grows with the logarithm of the longest chain.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = stored(both, "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("id").alias("mid"), F.col("component").alias("far"))
        moved = stored(lower.join(jump, "mid", "left").select(
            "id", "old", F.least("mid", "far").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.where("component < old").isEmpty():
            return labels


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def _may_overlap(n: Column, at: Column, other_n: Column, other_at: Column, percent: int) -> Column:
    """Whether two sets whose first common shingle has these places (from 0) can reach the threshold."""
    return ((100 + percent) * F.least(n - at, other_n - other_at) >= percent * (n + other_n)) \
        & (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n))


def similar_groups(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id of its group."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(map_texts(texts, ["doc_id", "text"],
                            "doc_id long, n_shingles long, sum1 long, sum2 long, early array<long>",
                            _summaries(size)), "summaries")
    same = ["n_shingles", "sum1", "sum2"]
    classes = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")
    # Copies have the same sum, so a shingle with one sum only belongs to one class.
    alone = (sets.select("sum1", F.explode("early").alias("shingle"))
             .groupBy("shingle").agg(F.min("sum1").alias("sum1"), F.max("sum1").alias("other"))
             .where("sum1 = other").groupBy("sum1").agg(F.count(F.lit(1)).alias("alone")))
    near = stored(classes.join(alone, "sum1", "left")
                  .where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n_shingles"))
                  .select("id").distinct(), "near")
    lists = stored(map_texts(texts.join(near, F.col("doc_id") == F.col("id"), "left_semi").dropDuplicates(["doc_id"]),
                             ["doc_id", "text"], "id long, shingles array<long>, parity array<long>", _shingle_lists(size)), "sets")

    each = lists.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    frequency = stored(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1"), "frequency")
    # Shingles of one set only come first and match nothing, so their number is all that counts.
    shared = (each.join(frequency, "shingle").groupBy("id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("known"))
              .withColumn("alone", F.col("n") - F.size("known"))
              # The mean frequency is highest for the text that the others of a group were edited from.
              .withColumn("usual", F.aggregate("known", F.lit(0.0), lambda total, x: total + x["times"]) / F.col("n")))
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    prefixes = stored(shared.withColumn("prefix", F.slice("known", 1, F.greatest(F.lit(0), length - F.col("alone")).cast("int")))
                      .where(F.size("prefix") > 0)
                      .select("id", "n", "alone", "usual", F.transform("prefix", lambda x: x["shingle"]).alias("prefix")), "prefixes")

    most_usual = F.min(F.struct(-F.col("usual"), "id"))["id"]
    groups = stored(prefixes.groupBy("n", "prefix").agg(most_usual.alias("hub")), "groups")
    to_hub = prefixes.join(groups, ["n", "prefix"]).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    postings = stored(prefixes.select("id", "n", "alone", "usual", F.posexplode("prefix").alias("at", "shingle"))
                      .withColumn("at", F.col("at") + F.col("alone")), "postings")
    of_groups = postings.join(groups.select(F.col("hub").alias("id")), "id", "left_semi")
    centre = of_groups.groupBy("shingle").agg(most_usual.alias("b"))
    to_centre = of_groups.join(centre, "shingle").select(F.col("id").alias("a"), "b")
    pairs = to_hub.union(to_centre).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = stored(_verified(pairs.distinct(), lists, percent), "hub_links")

    labels = components(links)
    placed = postings.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = stored(placed.join(split.select("shingle"), "shingle", "left_semi")
                   .join(lists.select("id", "parity"), "id"), "open_postings")
    other = open_.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "at", "component", "parity")])
    bits = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_WORDS)),
               F.lit(0))
    rest = (open_.join(other, "shingle")
            .where((F.col("id") < F.col("other_id")) & (F.col("component") != F.col("other_component"))
                   & _may_overlap(F.col("n"), F.col("at"), F.col("other_n"), F.col("other_at"), percent)
                   # Sets that differ in d shingles have (n + other_n - d) / 2 in common.
                   & ((100 + percent) * (F.col("n") + F.col("other_n") - bits)
                      >= 2 * percent * (F.col("n") + F.col("other_n"))))
            .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct())
    late = stored(_verified(rest, lists, percent), "late_links")
    if not late.isEmpty():
        labels = components(links.union(late))
    named = classes.join(labels, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return (sets.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_per_group(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest doc_id; rows without doc_id stay."""
    extra = stored(similar_groups(docs, percent, size).where("component_id < doc_id")
                   .select(F.col("doc_id").alias("of document")).distinct(), "extra")
    return docs.join(extra, docs["doc_id"] == extra["of document"], "left_anti")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Set size and group of every document of the ``documents`` table."""
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"))
