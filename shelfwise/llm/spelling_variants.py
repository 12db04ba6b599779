"""Group spelling variants: words that differ by one letter put in, left out or replaced.

All words form one trie from their beginnings and another from their ends.  A
word with one letter skipped, or with one put in between two others, is a pair
of nodes: what stands before that place and what stands after it.  Two words
with the same pair differ there and nowhere else:

* both skip a letter: one letter is replaced,
* one skips a letter and the other puts one in: the first has one letter more.

Words that share a pair differ in a single letter, so no pair is held by more
words than the alphabet has letters.  Of a run of equal letters only the first
is skipped to find shorter words, as skipping another gives the same word.

Nodes are numbered while walking through sorted words, in as many tasks as
there are partitions: words with the same first letters share a task, which
holds one word's path at a time.  The few nodes above those letters are
numbered by the letters themselves.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

SHORTEST = 7
LEAST_COUNT = 2
#: How many times as common as a word its usual form must be.
MORE_COMMON = 10
#: Words with this many equal first letters are numbered by one task.
TOP = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column | str, shortest: int = SHORTEST) -> Column:
    """Runs of Latin letters of at least ``shortest`` letters, with only A to Z in lower case; none for a null text."""
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes on the way through each of several sorted words, the root first."""
    made = TaskContext.get().partitionId() << 40
    before, path = "", []
    for batch in batches:
        paths = []
        for spelled in batch["spelled"].to_pylist():
            del path[len(os.path.commonprefix([before, spelled])) + 1:]
            for depth in range(len(path), len(spelled) + 1):
                if depth < TOP:
                    path.append(-1 - sum(ord(letter) << 21 * at for at, letter in enumerate(spelled[:depth])))
                else:
                    made += 1
                    path.append(made)
            before = spelled
            paths.append(path.copy())
        yield pa.RecordBatch.from_arrays([batch["word"], pa.array(paths, pa.list_(pa.int64()))], ["word", "nodes"])


def trie_nodes(words: DataFrame, from_end: bool = False) -> DataFrame:
    """(word, nodes) for distinct words: the trie's nodes after 0, 1, 2 ... letters, from the beginning or the end."""
    spelled = words.select("word", (F.reverse("word") if from_end else F.col("word")).alias("spelled"))
    return spelled.repartition(F.substring("spelled", 1, TOP)).sortWithinPartitions("spelled").mapInArrow(
        _numbered, "word string, nodes array<long>")


def node_pairs(counted: DataFrame) -> DataFrame:
    """(before, after, how, word, n) for each place where a letter is skipped or put in.

    ``how`` is 0 for a letter put in, 2 for a skipped one and 1 if the letter before it is the same.
    """
    both = counted.join(trie_nodes(counted).withColumnRenamed("nodes", "forward"), "word").join(
        trie_nodes(counted, from_end=True).withColumnRenamed("nodes", "backward"), "word")
    letter = lambda at: F.substring(F.col("word"), at, F.lit(1))
    after = lambda at: F.get("backward", F.length("word") - at)
    put_in = F.transform(F.sequence(F.lit(0), F.length("word")), lambda at: F.struct(
        F.get("forward", at).alias("before"), after(at).alias("after"), F.lit(0).alias("how")))
    skipped = F.transform(F.sequence(F.lit(1), F.length("word")), lambda at: F.struct(
        F.get("forward", at - 1).alias("before"), after(at).alias("after"),
        F.when((at > 1) & (letter(at) == letter(at - 1)), 1).otherwise(2).alias("how")))
    return both.select("word", "n", F.inline(F.concat(put_in, skipped)))


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n, near_word, near_n) for all pairs of distinct words that differ by one letter, in both directions."""
    pairs = node_pairs(counted)
    other = pairs.withColumnsRenamed({"word": "near_word", "n": "near_n", "how": "near_how"})
    replaced = (F.col("how") > 0) & (F.col("near_how") > 0) & (F.col("word") != F.col("near_word"))
    longer = F.abs(F.col("how") - F.col("near_how")) == 2
    return pairs.join(other, ["before", "after"]).where(replaced | longer).select("word", "n", "near_word", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: where following forms from word to word ends."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = stored(moved.select("word", F.coalesce("next", "root").alias("root")))


def group_variants(words: DataFrame, least_count: int = LEAST_COUNT, more_common: int = MORE_COMMON) -> DataFrame:
    """Per distinct word: its usual form and where forms lead, with counts.

    ``words`` has one row per occurrence of a ``word``; null and empty ones are
    ignored, and so are words that occur fewer than ``least_count`` times.
    A word's form is its most common near word, the first in code-point order
    of several, if that is at least ``more_common`` times as common.
    """
    counted = stored(words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near_word"))
    near = near_words(counted).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= more_common * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.near_word")).alias("form"),
                              F.when(usual, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(near.where("form is not null"))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
