"""Score texts for toxicity with a weighted lexicon learned from labelled documents.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits that stand for letters become plain letters, invisible characters go and
everything between words becomes one space.  An Aho-Corasick automaton then
finds all terms of the lexicon in one pass.  Terms are whole words or beginnings
of words; each weighs the log of how much more often toxic documents hold it.
Hits inside an exception phrase do not count.  The sum, as it is and relative
to the text's length, is turned into a probability by a logistic regression.

``train`` uses at most ``max_rows`` labelled documents, picked by the hash of
their id; that sample bounds the lexicon too.  Rows without a label or without
a document are left out.  If the sample lacks toxic or clean documents or no
term stands out, every text scores the sample's share of toxic documents.
A null text scores like an empty one.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and signs that pass for the Latin letter in the same place of the second string.
LOOKALIKES = ("аеорсхуіѕјкмтвнԁɡαοεικνρτυχ0134579@$",
              "aeopcxyisjkmtbhdgaoeikvptuxoieastgas")
INVISIBLE = "­​‌‍⁠﻿"
FOLD = str.maketrans(*LOOKALIKES, INVISIBLE) | {0xFF41 + i: 0x61 + i for i in range(26)}
BETWEEN_WORDS = re.compile(r"[\W_]+")
PREFIXES = range(4, 9)


def fold(text: str) -> str:
    """Words in plain letters with one space before and after each."""
    return f" {BETWEEN_WORDS.sub(' ', text.lower().translate(FOLD)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of terms (``" word "`` or ``" beginning"``) and phrases in which they do not count."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()


@functools.lru_cache(maxsize=4)
def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.weights:
        found.add_word(term, (len(term), weight))
    for phrase in lexicon.exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None))
    found.make_automaton()
    return found


def evidence(text: str, lexicon: Lexicon) -> tuple[float, float]:
    """Log of the summed weights and weight for each hundred words."""
    folded = fold(text)
    hits, excepted = [], []
    for end, (length, weight) in automaton(lexicon).iter(folded) if lexicon.weights else ():
        (excepted if weight is None else hits).append((end - length + 1, end, weight))
    total = sum(weight for start, end, weight in hits
                if not any(a <= start and end <= b for a, b, _ in excepted))
    return math.log1p(total), 100 * total / (folded.count(" ") or 1)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    intercept: float
    coefficients: tuple[float, float] = (0.0, 0.0)

    def score(self, text: Column | str) -> Column:
        """Probability that a text is toxic."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            a, b = self.coefficients
            scores = []
            for text in (value.as_py() for value in texts):
                x, y = evidence(text or "", self.lexicon)
                scores.append(1 / (1 + math.exp(-max(-700.0, self.intercept + a * x + b * y))))
            return pa.array(scores, pa.float64())

        return scored(text)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean documents hold each term."""
    counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip((value.as_py() for value in batch["text"]), batch["toxic"].to_pylist(), strict=True):
            words = set(fold(text or "").split())
            counts[toxic].update({f" {word} " for word in words}
                                 | {f" {word[:n]}" for word in words for n in PREFIXES if n <= len(word)})
    for toxic, found in counts.items():
        terms = list(found)
        for i in range(0, len(terms), 100_000):
            part = terms[i:i + 100_000]
            numbers = pa.array([found[t] for t in part], pa.int64())
            none = pa.array([0] * len(part), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), numbers if toxic else none,
                                              none if toxic else numbers], ["term", "toxic", "clean"])


def choose_terms(counted: list[tuple[str, float]]) -> tuple[tuple[str, float], ...]:
    """Drop terms that a shorter one of nearly the same weight finds as well."""
    kept: dict[str, float] = {}
    for term, weight in sorted(counted, key=lambda t: (len(t[0]), t[0])):
        if not any(kept.get(term[:n], -math.inf) >= weight - 0.7 for n in range(2, len(term))):
            kept[term] = weight
    return tuple(kept.items())


def train(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = (), max_rows: int = 20_000,
          max_terms: int = 20_000, min_documents: int = 6, min_weight: float = 2.0) -> ToxicityModel:
    """Learn a model from ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text)."""
    sample = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").persist()
    try:
        number = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
        toxic, clean = number.get(1, 0), number.get(0, 0)
        prior = ToxicityModel(Lexicon(()), math.log((toxic + 0.5) / (clean + 0.5)))
        if not toxic or not clean:
            return prior
        weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
        counted = (texts.mapInArrow(_term_counts, "term string, toxic long, clean long")
                   .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                   .where(F.col("toxic") >= min_documents).select("term", "toxic", weight.alias("weight"))
                   .where(F.col("weight") >= min_weight)
                   .orderBy((F.col("weight") * F.col("toxic")).desc(), "term").limit(max_terms))
        lexicon = Lexicon(choose_terms([(r["term"], r["weight"]) for r in counted.collect()]), exceptions)
        if not lexicon.weights:
            return prior

        @F.arrow_udf("struct<total:double,density:double>")
        def measured(values: pa.Array) -> pa.Array:
            found = [evidence(text.as_py() or "", lexicon) for text in values]
            return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)],
                                              ["total", "density"])

        rows = texts.select("toxic", measured("text").alias("found")).select("toxic", "found.*")
        features = VectorAssembler(inputCols=["total", "density"], outputCol="features").transform(rows)
        fitted = LogisticRegression(labelCol="toxic", regParam=0.001, maxIter=50).fit(features)
        return ToxicityModel(lexicon, fitted.intercept, tuple(float(c) for c in fitted.coefficients))
    finally:
        texts.unpersist()


def toxicity_report(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score all documents with a model that has not seen the labels of one fold in ``folds``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    model = train(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
