"""The corpus pipeline stage by stage, on documents made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, removed_lines string"


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Ordinary documents and, by doc_id: 1000 on toxic ones, 2000 on copies, 3000 on ones with a benchmark item."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(900)]

    def lines(n):
        return [" ".join(rng.choices(words, k=9)) for _ in range(n)]

    texts = {i: lines(8) for i in range(240)}
    for i in range(1000, 1060):
        texts[i] = lines(4)
        texts[i][2] += " zwoxkrul you zwoxkrul"
    notice = lines(6)
    for i in (5, 6, 7):
        texts[i][3:3] = notice
    texts[2000] = list(texts[10])
    long = lines(1)[0].split() * 1 + " ".join(lines(12)).split()
    texts[20] = [" ".join(long)]
    texts[2001] = [" ".join([*long[:60], "edited", *long[61:]])]
    item = " ".join(lines(3))
    texts[3000] = [*lines(3), item, *lines(3)]
    rows = [(i, "\n".join(x), "en", "web", 0, "kept", "kept") for i, x in texts.items()] + [(4000, None, None, None, None, None, None)]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(1000 <= i < 1060)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts, notice


def test_each_stage_drops_what_it_is_for(spark, made_up):
    folder, texts, notice = made_up
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, set(texts) | {4000}
    expected = {"toxicity": set(range(1000, 1060)), "line_dedup": {2000}, "ngram_jaccard": {2001}, "decontamination": {3000}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        rows = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns and len(rows) == docs.count()
        left -= expected[name]
        assert set(rows) == left, name
        assert all(r.toxicity == r.removed_lines == "kept" for i, r in rows.items() if i != 4000)
        if name == "line_dedup":
            assert rows[5].text == "\n".join(texts[5])
            assert [rows[i].text for i in (6, 7)] == ["\n".join(x for x in texts[i] if x not in notice) for i in (6, 7)]
            assert rows[6].n_chars == len(rows[6].text)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in tokens.where("n_tokens = 0").collect()} == {4000}
    both = tokens.join(docs.select("doc_id", F.col("text").alias("before")), "doc_id")
    assert both.where("text != before").count() == 0 and both.count() == len(left)
