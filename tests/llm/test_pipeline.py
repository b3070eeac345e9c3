"""The stages of the training corpus, each on what the one before it kept."""

import corpus_pipeline
from conftest import data_dir
from helpers import edited_versions


def test_stages(spark, scratch):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, base).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        counts.append(docs.count())
        assert docs.columns == columns or i == 4
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0 and counts[4] == counts[5] > 0


def test_empty_corpus(spark, scratch):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
        assert docs.count() == 0


def test_one_document_stays_of_each_chain_of_near_duplicates(spark):
    rows = edited_versions()
    docs = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    bags = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in (text.split() for _, text in rows)]
    # Each version was made from the one before it; a chain ends where the two are not similar.
    chain, chains = [0], []
    for a, b in zip(range(len(rows)), range(1, len(rows)), strict=False):
        if len(bags[a] & bags[b]) < 0.82 * len(bags[a] | bags[b]):
            chains.append(chain)
            chain = []
        chain.append(b)
    assert all(len(kept.intersection(c)) <= 1 for c in [*chains, chain])


def test_mix_keeps_columns_of_any_name(spark):
    # Made up: names that the mix itself could use, a NULL source, and empty texts.
    rows = [(i, "w " * (i % 9), None if i % 3 else "a", i, -i, "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies long, size long, owner string").repartition(4)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    size, taken = {"a": 0, None: 0}, {"a": 0, None: 0}
    for i, text, source, *_ in rows:
        size[source] += i % 9
    for r in mixed:
        assert tuple(r) == rows[r.doc_id]
        taken[r.source] += r.doc_id % 9
    total = sum(size.values())
    assert abs(taken["a"] - min(3 * size["a"], total / 3)) < 20 and abs(sum(taken.values()) - total) < 40
