"""Licence phrases against a plain search, and notices with small changes."""

import random
import re

from shelfwise.llm.license_scan import LONG, NOTICES, PHRASES, license_report, license_spans, words_of

WORDS = ["MIT", "license", "License", "apache", "general", "Public", "public-license", "the", "ÉTÉ", "x", "4", "of"]


def plain_report(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    found = [(at, label) for label, phrase in PHRASES for at in range(len(words))
             if words[at:at + len(phrase.split())] == phrase.lower().split()]
    return (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None,
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_a_plain_search(spark, documents):
    rng = random.Random(3)
    texts = [None, "", "mit", "MIT License", "the\nMIT\tlicense,MIT-License", "mit license " * 3000, "x" * 200_000]
    texts += ["".join(rng.choice(WORDS) + rng.choice([" ", "-", "\n", "_", "  "]) for _ in range(rng.randint(1, 60)))
              for _ in range(400)]
    rows = license_report(documents(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain_report(texts[row.doc_id])
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


def test_changed_notices_are_found(spark, documents):
    rng = random.Random(5)
    texts, wanted = [], []
    for label, notice in NOTICES:
        words = [word.decode() for word in words_of(notice)]
        if len(words) < LONG:
            continue
        for change in ("none", "replaced", "left out", "put in"):
            changed, at = list(words), rng.randrange(3, len(words) - 3)
            if change == "put in":
                changed.insert(at, "truly")
            elif change != "none":
                changed[at:at + 1] = ["truly"] if change == "replaced" else []
            texts.append(" ".join(["Some words before it."] * 3 + changed + ["and after"] * 5))
            wanted.append((label, 12, 12 + len(changed)))
    for row in license_spans(documents(texts)).collect():
        assert wanted[row.doc_id] in {(s.label, s.start, s.end) for s in row.spans}


def test_one_word_makes_another_licence(spark, documents):
    texts = ["under the GNU General Public License", "under the GNU Lesser General Public License", "CC BY-NC 4.0", "CC BY 4.0"]
    assert [r.labels for r in license_report(documents(texts)).orderBy("doc_id").collect()] == [
        "gpl", "gpl,lgpl", "cc-by-nc", "cc-by"]


def test_ordinary_prose_has_no_notice(spark, documents):
    texts = ["You may not use this door. Redistribution of the files is permitted with a license of the library.",
             "A free copy of the public text under the terms of the house"]
    assert [row.labels for row in license_report(documents(texts)).collect()] == ["", ""]


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "MIT License"), (None, "MIT License"), (None, None), (1, "MIT License"), (1, "Apache License")]
    found = license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.labels, r.n_base) for r in found) == [
        ("1", "apache", 1), ("1", "mit", 1), ("None", "", 0), ("None", "mit", 1), ("None", "mit", 1)]
    assert license_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
