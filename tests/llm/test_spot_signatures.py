"""Signature sets against a plain Python version."""

import random

from pyspark.sql import functions as F

from shelfwise.llm.spot_signatures import ANCHORS, CHAIN, fingerprint, likeness, spot_signatures


def plain(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    content, chains = [w for w in words if w not in ANCHORS], set()
    seen, anchored = 0, True
    for word in words:
        if word in ANCHORS:
            anchored = True
        else:
            if anchored:
                chains.add(" ".join(content[seen:seen + CHAIN]))
            seen, anchored = seen + 1, False
    return chains


def test_sets_and_likeness_equal_plain_python(spark, documents):
    rng = random.Random(6)
    vocabulary = ["the", "of", "und", "la", "tree", "Éa", "house", "x1", "green", "river", "stone"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(0, 40)))
             for _ in range(200)]
    docs = documents(texts)
    other = docs.select((F.col("doc_id") - 1).alias("doc_id"), spot_signatures("text").alias("other"))
    rows = docs.withColumn("spots", spot_signatures("text")).join(other, "doc_id").select(
        "doc_id", "spots", likeness("spots", "other").alias("near")).collect()
    for r in rows:
        a, b = plain(texts[r.doc_id]), plain(texts[r.doc_id + 1])
        assert len(r.spots) == len(a)
        sizes = sorted((len(a) + 1, len(b) + 1))
        if sizes[1] < 8 * sizes[0]:
            assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-12


def test_null_empty_and_equal_texts(spark, documents):
    got = [r[0] for r in documents([None, "", "...", "The tree, green", "the TREE green!", "x"]).orderBy("doc_id").select(
        fingerprint(spot_signatures("text"))).collect()]
    assert got[:3] == ["", "", ""] and got[3] == got[4] != got[5] != ""
