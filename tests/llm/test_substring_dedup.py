"""Removed words against brute force, and backward search against a plain scan."""

import random

import numpy as np
import pytest

from shelfwise.llm import substring_dedup
from shelfwise.llm.fm_index import FMIndex
from shelfwise.llm.substring_dedup import WINDOW, remove_repeated_passages


def plain(texts):
    seen, kept = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        kept.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return kept


def test_backward_search():
    rng = np.random.default_rng(1)
    for symbols in (2, 3, 9, 70):
        sequence = rng.integers(1, symbols, 500)
        patterns = np.stack([sequence[i:i + 4] for i in rng.integers(0, 496, 80)])
        low, high = FMIndex(sequence, symbols, 4).search(patterns)
        every = np.lib.stride_tricks.sliding_window_view(sequence, 4)
        for pattern, size in zip(patterns, high - low, strict=True):
            times = int((every == pattern).all(axis=1).sum())
            assert size == times if times > 1 else size <= 1


@pytest.mark.parametrize(("shard", "common"), [(40_000, 1_000), (30, 1_000), (30, 3), (40_000, 0)])
def test_equals_brute_force(spark, documents, monkeypatch, shard, common):
    """With any number of shards, and with none, some or all anchors taken for very common ones."""
    monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", shard)
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)] + ["É", "\x1c", "a b"]
    passages = [" ".join(rng.choices(vocabulary, k=rng.choice([15, 19, 20, 21, 40, 90]))) for _ in range(12)]
    texts = [None, "", "x", "a " * 60, "a b " * 40]
    for _ in range(150):
        texts.append("\n".join(rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randint(1, 40)))
                               for _ in range(rng.randint(1, 5))))
    texts += texts[20:30]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(documents(texts).repartition(5)).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


@pytest.mark.parametrize("common", [1_000, 0])
def test_texts_that_repeat_only_themselves(spark, documents, monkeypatch, common):
    """Cycles of all lengths, repeated a little or often: even within one stretch, later windows go."""
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    texts = [" ".join(f"c{cycle}n{words}w{i % cycle}" for i in range(words))
             for cycle in range(1, 24) for words in (20, 21, 25, 36, 52, 90)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_empty_table(spark, documents):
    assert remove_repeated_passages(documents(["a"]).limit(0)).count() == 0
