"""Held-out accuracy, folding and exceptions.  The insults stand in made-up sentences."""

import os
import random

from pyspark.sql import functions as F

from shelfwise.llm.toxicity import Lexicon, evidence, fold, toxicity_report, train


def test_fold():
    assert fold("ІD10T!! Ｔrash_can​s") == " idiot trash cans "
    assert fold("") == "  "


def test_exceptions_do_not_count():
    lexicon = Lexicon(((" trash", 3.0),), ("trash can",))
    assert evidence("a trash can", lexicon)[0] == 0
    assert evidence("tr4sh talk", lexicon)[0] > 0


def test_held_out_accuracy(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "labels"))
    got = toxicity_report(docs, labels).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("double")).alias("accuracy"),
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))).alias("recall"),
        F.avg(F.when(F.col("toxic") == 0, F.col("predicted"))).alias("false_alarms")).first()
    assert got.accuracy > 0.97 and got.recall > 0.85 and got.false_alarms < 0.02


def test_obfuscated_words_and_odd_rows(spark, documents):
    rng = random.Random(1)
    words = ["tree", "house", "river", "stone", "cloud", "garden"]
    texts = [" ".join(rng.choices(words, k=20)) + (" blargh" if i % 3 == 0 else "") for i in range(300)] + [None, ""]
    docs = documents(texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), F.lit(1).alias("text"))
    model = train(docs, labels)
    new = documents(["a bl4rgh in the garden", "a blаrgh here", "a garden", None, ""])
    scores = [r[0] for r in new.orderBy("doc_id").select(model.score("text")).collect()]
    assert scores[0] > 0.5 and scores[1] > 0.5 and max(scores[2:]) < 0.5
    assert toxicity_report(docs.limit(0), labels).count() == 0
    assert toxicity_report(docs, labels.limit(0)).count() == len(texts)
