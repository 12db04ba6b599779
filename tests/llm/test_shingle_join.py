"""Words, shingles and components against plain Python and brute force."""

import random
import re

import numpy as np
import pytest

from shelfwise.llm import shingle_join
from shelfwise.llm.shingle_join import common_counts, similar_documents
from shelfwise.llm.words import runs, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def plain_components(texts):
    sets = [plain_set(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(texts))]


def test_word_hashes_follow_words():
    rng = random.Random(2)
    pieces = ["Ab", "c", " ", "\n", "\t\v", "\x1c", " ", "é", "ÀB", "x" * 70_000, "\x00"]
    seen = {}
    for n in range(300):
        text = "".join(rng.choice(pieces[:9] + pieces[10:] if n % 20 else pieces) for _ in range(40)) * (200 if n % 50 == 7 else 1)
        words = WORD.findall(text)
        hashes = word_hashes(text).tolist()
        assert len(hashes) == len(words)
        for word, value in zip(words, hashes, strict=True):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
    assert len(word_hashes(None)) == len(word_hashes("")) == len(runs(word_hashes("a b"), 3)) == 0
    assert word_hashes("AbÀ", lower=True) == word_hashes("abÀ")


@pytest.mark.parametrize("part", [7, 400])
def test_components_equal_brute_force(spark, documents, monkeypatch, part):
    monkeypatch.setattr(shingle_join, "PART_DOCUMENTS", part)
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    bases = [" ".join(rng.choices(vocabulary, k=rng.choice([5, 8, 40, 150]))) for _ in range(12)]
    texts = [None, "", " ", "a", "A", "a b", "a b c d e"]
    for i in range(420):
        words = rng.choice(bases[:2] * 8 + bases).split()
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
        if i % 4 == 0:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.choice([12, 14, 16]))) + " " + passage)
    rng.shuffle(texts)
    got = {r.doc_id: r for r in similar_documents(documents(texts)).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(plain_set(t)) for t in texts]
    assert [got[i].component_id for i in range(len(texts))] == plain_components(texts)


def test_common_counts_of_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 9000, n)).astype(np.uint64) for n in (1, 1, 50, 6000, 6000, 8000)]
    assert common_counts(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_empty_table(spark, documents):
    assert similar_documents(documents(["a"]).limit(0)).count() == 0
