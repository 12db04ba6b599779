"""Targets, quotas and taken words against plain Python versions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.source_mix import BLOCK_WORDS, apportion, mix_sources


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, full, target = 1.5 * sum(sizes.values()), set(), {}
    while True:
        total = sum(weight[s] for s in names if s not in full)
        target |= {s: left * weight[s] / total for s in names if s not in full}
        over = [s for s in names if s not in full and target[s] > 2 * sizes[s]]
        if not over:
            return target
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
            full.add(s)


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    names = ["a", "B", "é", None, "z", ""]
    rows = [(i, "w " * rng.choice([0, 3, 50, 400]), rng.choice(names + ["a"] * 5), 0) for i in range(3000)] + [(3000, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    target = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 2 * BLOCK_WORDS for s in sizes)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_quotas_go_to_the_highest_quotients(spark):
    rng = random.Random(5)
    for _ in range(4):
        votes = [float(rng.choice([0, 1, 7, 7, 50, 1000, rng.randint(1, 10_000)])) for _ in range(12)]
        seats = rng.randint(1, 300)
        plain = [0] * 12
        for _ in range(seats):
            best = max(range(12), key=lambda i: (votes[i] / (2 * plain[i] + 1), -i))
            plain[best] += 1
        frame = spark.createDataFrame(list(enumerate(votes)), "party int, votes double")
        got = apportion(frame, [], [F.col("party")], "votes", F.lit(seats)).orderBy("party").collect()
        assert [r.quota for r in got] == plain


def test_no_words_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "", "a"), (2, None, None)], "doc_id long, text string, source string")
    assert [r.taken for r in mix_sources(docs).collect()] == [0, 0]
    assert mix_sources(docs.limit(0)).count() == 0
