"""Counts and probabilities against plain Python; better than single words on held-out texts."""

import math
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from shelfwise.llm.language_model import (
    DISCOUNT, Stretch, Totals, side_by_side, added, language_report, score_texts, sent,
)


def plain(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]


def test_base_scores_equal_plain_counts(spark, documents):
    texts = ["The cat sat", None, "", "the dog sat on the cat", "A bird flew", "the cat sat on the mat", "zebra " * 30]
    learned = [0, 1, 3, 5]
    counts = Counter(w for i in learned for w in plain(texts[i]))
    total, known = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_texts(documents(texts), F.col("doc_id").isin(learned)).collect()}
    for i, text in enumerate(texts):
        words = plain(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in words))


def exchanged(stretches, amounts):
    """Totals of what the stretches send, by the number of the stretch."""
    rows = pa.concat_tables([sent(s.number, amounts(s), 3) for s in stretches])
    groups = {(r["kind"], r["part"]) for r in rows.select(["kind", "part"]).to_pylist()}
    return pa.concat_tables([added(rows.filter((pc.field("kind") == k) & (pc.field("part") == p))) for k, p in groups])


def test_probabilities_after_any_history_add_up_to_one():
    texts = ["a b c a b d a b c", "a b c b", "b a b c", "c c a b"] * 3
    histories = ("", "a", "a b", "c a b", "x b", "d")
    asked = [f"{history} {word}".strip() for history in histories for word in ("a", "b", "c", "d", "", "unknown")]
    stretches = []
    for number, rows in enumerate(([(t, True) for t in texts[:5]], [(t, True) for t in texts[5:]] + [(t, False) for t in asked])):
        batch = pa.RecordBatch.from_pylist([{"doc_id": i, "text": t, "learned": l} for i, (t, l) in enumerate(rows)])
        stretches += [Stretch(row | {"stretch": number}) for found in side_by_side(iter([batch])) for row in found.to_pylist()]
    answers = exchanged(stretches, Stretch.counts)
    of = lambda s: Totals.read(answers.filter(pc.field("stretch") == s.number), 2)
    answers = pa.concat_tables([answers, exchanged(stretches, lambda s: s.remains(of(s)))])
    total, known = sum(len(plain(t)) for t in texts), 5
    last = stretches[1]
    chance = last.probabilities(of(last), total, known)[1]
    ends = (last.begins + last.lengths)[-len(asked):]
    for i, history in enumerate(histories):
        of_words = [chance[end - (1 if word == 4 else 2)] for word, end in enumerate(ends[6 * i:6 * i + 6])]
        assert math.isclose(sum(of_words), 1, rel_tol=1e-6), history


def plain_scores(texts, learned, least=2):
    """Scores by plain counts of the whole corpus."""
    counts = Counter()
    for i in learned:
        words = plain(texts[i])
        counts.update(tuple(words[a:a + n]) for n in (1, 2, 3) for a in range(len(words) - n + 1))
    total, known = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def chance(history, word):
        if not history:
            return (counts[(word,)] + 1) / (total + known + 1)
        arcs = {g: c for g, c in counts.items() if g[:-1] == history and c >= least}
        seen = counts[history] or 1
        return (max(arcs.get((*history, word), 0) - DISCOUNT, 0) / seen
                + (1 - sum(c - DISCOUNT for c in arcs.values()) / seen) * chance(history[1:], word))

    return [sum(math.log10(chance(tuple(words[max(0, i - 2):i]), w)) for i, w in enumerate(words)) for words in map(plain, texts)]


def test_scores_do_not_depend_on_how_the_input_is_split(spark, documents):
    """Every pair and triple occurs once in a partition, but several times in all."""
    texts = ["the cat sat on the mat", "a dog sat on the cat", "the cat sat on a dog", "the mat", "on the mat sat a bird"]
    expected = plain_scores(texts, range(4))
    for partitions in (1, 5):
        docs = documents(texts).repartitionByRange(partitions, "doc_id")
        got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 4).collect()}
        assert all(math.isclose(got[i], score, rel_tol=1e-9) for i, score in enumerate(expected))


def test_recurring_pairs_count_however_large_the_corpus(spark, documents):
    """A pair that occurs twice is learned among four million other words."""
    filler = " ".join(f"w{i}" for i in range(30_000))
    docs = documents(["rare pair", "rare pair", "rare pair", "pair rare"]).unionByName(
        documents([filler], 10).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(150)))).drop("copy"))
    got = {r.doc_id: r for r in score_texts(docs, ~F.col("doc_id").isin(2, 3)).where("doc_id < 10").collect()}
    assert got[2].base_score == got[3].base_score
    assert got[2].score > got[3].score + 3


def test_held_out_texts_score_better_than_by_single_words(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    got = language_report(docs).where("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert got.base < got.score < 0


def test_empty_table_and_no_training(spark, documents):
    assert language_report(documents(["a"]).limit(0)).count() == 0
    assert [r.n_known for r in score_texts(documents(["a b"]), F.lit(False)).collect()] == [0]
