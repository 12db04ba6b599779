"""Secrets are found by form and by randomness.  All credentials here are made up for the tests."""

import hashlib
import math
import random
import re

from shelfwise.llm.secret_scan import (
    CHARACTER_CLASSES, SecretScanner, random_stretches, redact, secret_report,
)

RANDOM_KEY = "aZ3kP9xQ7mB2vN8cR5tY1wL6"  # made up for the test


def test_pattern_spans_and_counts(spark, documents):
    texts = [
        None, "", "no secrets here",
        "my PassWord = 'hunter2hunter2' ok",  # made-up credential
        "token=short",
        "AKIA" + "A1" * 6 + " and AKIA123",  # made-up key
        "x" + "0a" * 16 + "z",
        "secret=token:abcdefghij",  # the short match takes the second keyword with it
    ]
    rows = {r.doc_id: r for r in secret_report(documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert [(rows[i].n_assign, rows[i].n_access, rows[i].n_hex) for i in range(8)] == [
        (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]
    assert rows[3].spans == "assign:3:29"
    assert rows[3].base_sha256 == hashlib.sha256(b"assign:3:29").hexdigest()
    assert rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_only_ascii_letters_match_in_either_case():
    assert SecretScanner().spans("paſſword=abcdefgh1234") == []


def test_entropy_equals_a_count_over_each_window():
    rng = random.Random(4)
    kind = CHARACTER_CLASSES[1]

    def entropy(window):
        return -sum(window.count(c) / len(window) * math.log2(window.count(c) / len(window)) for c in set(window))

    for _ in range(200):
        string = "".join(rng.choice("aabbccddeeffgghhijklmnopqrstuvABCDEFGH0123456789") for _ in range(60))
        good = set()
        for i in range(len(string) - kind.window + 1):
            window = string[i:i + kind.window]
            if entropy(window) >= kind.min_bits - 1e-12 and all(set(window) & set(g) for g in kind.needs):
                good.update(range(i, i + kind.window))
        found = {i for a, b in random_stretches(string, kind) for i in range(a, b)}
        assert found == good


def test_random_strings_are_found_unless_allowed():
    scanner = SecretScanner()
    assert scanner.spans(f"key {RANDOM_KEY} end") == [("entropy", 4, 28)]
    assert SecretScanner(allowed=[re.escape(RANDOM_KEY)]).spans(f"key {RANDOM_KEY} end") == []
    assert scanner.spans("3f2504e0-4f89-41d3-9a0c-0305e82c3301") == []
    assert scanner.spans("thequickbrownfoxjumpsoverthelazydog" * 3) == []


def test_secrets_joined_to_known_or_allowed_strings_are_found():
    """All keys and addresses are made up for the test."""
    scanner = SecretScanner()
    uuid, access = "3f2504e0-4f89-41d3-9a0c-0305e82c3301", "AKIA" + "Q7" * 8
    for joint in "/-_=":
        for known, kinds in ((uuid, []), (access, ["access"])):
            text = f"see {known}{joint}{RANDOM_KEY} end"
            spans = scanner.spans(text)
            assert [kind for kind, _, _ in spans] == [*kinds, "entropy"]
            assert spans[-1][1] >= 4 + len(known) and RANDOM_KEY in text[spans[-1][1]:spans[-1][2]]
    both = scanner.spans(f"{RANDOM_KEY}/{uuid}/{RANDOM_KEY}")
    assert [kind for kind, _, _ in both] == ["entropy", "entropy"]


def test_redact_keeps_everything_else(spark, documents):
    docs = documents([None, "", f"a {RANDOM_KEY} b token: abcdefgh12 c"])
    assert [r[0] for r in docs.orderBy("doc_id").select(redact("text")).collect()] == [
        None, "", "a [entropy] b [assign] c"]


def test_empty_table(spark, documents):
    assert secret_report(documents(["a"]).limit(0)).count() == 0
