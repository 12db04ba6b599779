"""The stages in a row over the smallest sample."""

import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet").limit(150).checkpoint()
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.schema.names == docs.schema.names
        docs = kept.checkpoint()
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] == counts[3]
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, path).count() == 0


def test_run(spark, data_root):
    assert "token_ids" in corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).columns


def test_texts_reach_python_in_small_batches(spark, documents):
    """However many documents a task has, a worker holds no more than a thousand of them."""
    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    spark.conf.set(corpus_pipeline.BATCH_ROWS, "10000")
    try:
        docs = corpus_pipeline.encode_texts(spark, documents(["a text"]), "")
        many = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(2500)))).select("copy").coalesce(1)
        sizes = many.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long")
        assert max(r.n for r in sizes.collect()) <= 1000
    finally:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, before)


def test_rows_with_null_and_repeated_ids(spark):
    """Near copies leave one row; rows that are like no other stay, and none is multiplied by others of its id."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(64))
    rows = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("c")), (7, text("d")), (8, text("c")), (None, text("c")),
            (None, None)]
    docs = spark.createDataFrame([(i, t, "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (None, None)])
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    assert sum(mixed.values()) == 11  # 1.5 times the words of seven texts of one block each, rounded to whole blocks
    assert set(mixed) == {row for row in rows if row[1]}
