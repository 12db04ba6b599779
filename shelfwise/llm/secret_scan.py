"""Find secrets in texts: credential patterns and strings that look random.

``secret_spans`` returns the spans of a text as an array column, ``redact``
replaces them.  Three patterns find credentials by their form.  A second pass
slides a window over every long token-like string and measures the Shannon
entropy of the characters in it, separately for each character class (a random
hex string reaches at most 4 bits a character, base64 text up to 6).  The entropy
pass leaves out what the three patterns or an allow-list pattern cover, but
still reports what is joined to it.

A null text has no spans and stays null when redacted; an empty text has none.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

#: Order in which kinds that start at the same character are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGNMENT_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet: how long a window is and how random it must be.

    ``needs`` are character groups that each window must contain, which keeps
    ordinary words, numbers and constants out.
    """

    pattern: str
    window: int
    min_bits: float
    needs: tuple[str, ...]


CHARACTER_CLASSES = (
    CharacterClass(r"[0-9a-fA-F]{24,}", 24, 3.0, ("0123456789", "abcdefABCDEF")),
    CharacterClass(r"[A-Za-z0-9+/_=-]{24,}", 24, 3.9,
                   ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
)

#: Random-looking strings that are public by nature: UUIDs, digests named as
#: such, and alphabets written out.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*",
    r"[A-Za-z0-9+/_=-]*(?:ABCDEFGHIJ|abcdefghij|0123456789)[A-Za-z0-9+/_=-]*",
)


def random_stretches(string: str, kind: CharacterClass) -> Iterator[tuple[int, int]]:
    """Maximal stretches of ``string`` whose windows all reach the entropy.

    Counts are updated for the one character that enters and the one that
    leaves, so the cost does not depend on the window's length.
    """
    width = kind.window
    counts: dict[str, int] = {}
    weighted = 0.0  # sum of count * log2(count)
    terms = [0.0] + [n * math.log2(n) for n in range(1, width + 1)]
    found: tuple[int, int] | None = None
    for at, entering in enumerate(string):
        n = counts.get(entering, 0)
        weighted += terms[n + 1] - terms[n] if n < width else 0.0
        counts[entering] = n + 1
        if at >= width - 1:
            bits = math.log2(width) - weighted / width
            if bits >= kind.min_bits and all(any(counts.get(c) for c in group) for group in kind.needs):
                start = at - width + 1
                if found and start <= found[1]:
                    found = (found[0], at + 1)
                else:
                    if found:
                        yield found
                    found = (start, at + 1)
            leaving = string[at - width + 1]
            n = counts[leaving]
            weighted += terms[n - 1] - terms[n]
            counts[leaving] = n - 1
    if found:
        yield found


def uncovered(start: int, end: int, covered: Sequence[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What sorted ranges leave of a stretch."""
    for a, b in covered:
        if a >= end:
            break
        if b > start:
            if a > start:
                yield start, a
            start = b
    if start < end:
        yield start, end


class SecretScanner:
    """Compiled patterns; ``spans`` gives the sorted spans of one text."""

    def __init__(self, classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
                 allowed: Sequence[str] = ALLOWED) -> None:
        self.classes = [(re.compile(kind.pattern), kind) for kind in classes]
        self.allowed = re.compile("|".join(f"(?:{pattern})" for pattern in allowed)) if allowed else None

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        found = []
        lower = text.lower()
        if any(word in lower for word in ASSIGNMENT_WORDS):
            found += [("assign", m.start(), m.end()) for m in ASSIGNMENT.finditer(text)
                      if len(m[2]) >= MIN_ASSIGNED]
        if "AKIA" in text:
            found += [("access", m.start(), m.end()) for m in ACCESS_KEY.finditer(text)]
        found += [("hex", m.start(), m.end()) for m in HEX_STRING.finditer(text)]
        found += [("entropy", *span) for span in self.random_strings(text, found)]
        return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))

    def random_strings(self, text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
        """Random-looking stretches that neither a pattern nor the allow-list covers."""
        new: list[tuple[int, int, CharacterClass]] = []
        for pattern, kind in self.classes:
            for match in pattern.finditer(text):
                if not any(c.isdigit() for c in match[0]):
                    continue
                for start, end in random_stretches(match[0], kind):
                    new.append((match.start() + start, match.start() + end, kind))
        if not new:
            return []
        covered = [(start, end) for _, start, end in known]
        if self.allowed:
            covered += [m.span() for m in self.allowed.finditer(text)]
        covered.sort()
        left: list[tuple[int, int]] = []
        for start, end, kind in new:
            for a, b in uncovered(start, end, covered):
                if (a, b) == (start, end):
                    left.append((a, b))
                elif b - a >= kind.window:
                    left += [(a + first, a + last) for first, last in random_stretches(text[a:b], kind)]
        merged: list[tuple[int, int]] = []
        for start, end in sorted(left):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged


def secret_spans(text: Column | str, scanner: SecretScanner | None = None) -> Column:
    """Array of (kind, start, end) in code points, end exclusive, sorted by start."""
    scanner = scanner or SecretScanner()

    @F.arrow_udf(SPANS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in scanner.spans(t.as_py() or "")]
                         for t in texts], ARROW_SPANS)

    return scan(text)


def redact(text: Column | str, scanner: SecretScanner | None = None) -> Column:
    """The text with every secret replaced by its kind in brackets."""
    scanner = scanner or SecretScanner()

    def cleaned(value: str | None) -> str | None:
        if not value:
            return value
        parts, at = [], 0
        for kind, start, end in scanner.spans(value):
            if start >= at:
                parts += [value[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        return pa.array([cleaned(t.as_py()) for t in texts], pa.string())

    return replace(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each kind, their spans and a digest of the pattern spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    by_pattern = F.filter("found", lambda s: s["kind"] != "entropy")
    return docs.select("doc_id", secret_spans("text").alias("found")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
