"""From raw documents to token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes (spark, docs, tables), where ``docs`` has the columns of the
``documents`` table and ``tables`` is the folder of the other tables, and
returns what it keeps. ``run`` writes every stage's result to the shared
checkpoint folder and goes on from there, so a run survives lost executors.

Every stage passes on columns of any name as they are. Documents without text
are neither toxic nor copies and go through all stages to the end, where they
have no ids. Tables without rows stay empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import byte_bpe, decontamination, line_dedup, ngram_join, toxicity
from ledgerlake.llm.steps import stored

#: Name of a column that a stage adds for itself.
_ADDED = "added by the stage"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, doesn't take for toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.score(docs, model, _ADDED).where(F.col(_ADDED) < 0.5).drop(_ADDED)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the multi-line passages that occurred before; those of nothing else go."""
    cut = line_dedup.remove_repeated_lines(docs, _ADDED)
    return (cut.where((F.col(_ADDED) == 0) | F.col("text").rlike(r"[^ \t-\r]")).drop(_ADDED)
            .withColumn("n_chars", F.length("text").cast("long")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group with five-word shingles that are 80 percent the same."""
    return ngram_join.one_per_group(docs, percent=80, size=5)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontamination.without_benchmarks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """doc_id, ids, n_tokens and the text that the ids decode to."""
    tokenizer = byte_bpe.tokenizer_from_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.encode_texts(docs, tokenizer, decode=True)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard", drop_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name)
    return STAGES[-1][1](spark, docs, tables)
