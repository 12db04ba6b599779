"""Fingerprint documents by the content words that follow common words.

Navigation, lists and other page furniture hardly use articles and
prepositions, running prose does.  Each common word (and the text's start) is an
anchor; the next few words that are not common form a chain.  The set of hashed
chains is the fingerprint.  Texts that differ only in letter case, punctuation
or spacing have equal fingerprints.

Fingerprints are compared by Jaccard similarity.  Sets fall into partitions by
the doubling of their length; sets of partitions that lie far apart cannot be
alike and are not compared element by element.

A null text or one without words has an empty fingerprint, which is like other
empty ones and unlike all else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common articles, conjunctions, prepositions and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "to",
    "was", "with",
    "das", "dem", "den", "der", "des", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "dans", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "al", "con", "del", "el", "las", "los", "no", "para", "por", "se", "su", "y",
)
CHAIN = 3
#: Partitions this far apart hold sets of which one is over eight times the other.
FAR_APART = 4

_MARK = "\u0001"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def spot_signatures(text: Column | str, anchors: Sequence[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """Sorted set of the text's hashed chains, as an array column."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), _BETWEEN, " ")
    marked = F.concat(F.lit(_MARK), F.regexp_replace(words, f" (?:{'|'.join(anchors)})(?= )", _MARK))
    chains = F.regexp_extract_all(marked, F.lit(f"{_MARK} (?=([^ ]+(?: [^ ]+){{0,{chain - 1}}}))"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, _MARK, "")))))


def fingerprint(signatures: Column | str) -> Column:
    """The set as a string."""
    signatures = F.col(signatures) if isinstance(signatures, str) else signatures
    return F.array_join(signatures.cast("array<string>"), ",")


def length_partition(signatures: Column) -> Column:
    return F.floor(F.log2(F.size(signatures) + F.lit(1)))


def likeness(one: Column | str, other: Column | str) -> Column:
    """Jaccard similarity of two signature sets, 0 where their lengths rule likeness out."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    common = F.size(F.array_intersect(one, other))
    return (F.when(F.abs(length_partition(one) - length_partition(other)) >= FAR_APART, F.lit(0.0))
            .when(F.size(one) + F.size(other) == 0, F.lit(1.0))
            .otherwise(common / (F.size(one) + F.size(other) - common)))
