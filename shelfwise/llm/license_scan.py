"""Find licence phrases and notices in texts, by voting for where a notice would start.

Every two neighbouring words of every text are hashed and joined to the places
where the known notices have the same two words.  A match at word ``p`` of a
text and word ``q`` of a notice votes for the notice starting at ``p - q``.  An
unchanged notice collects all its votes at one start.  One with words put in
or left out spreads them over neighbouring starts, whose votes are added up.
Places with enough votes are then compared with the notice word by word.

Phrases and short notices must stand word for word, as a single word can make
another licence of them.  Long notices may differ in a few words: at least
``SHARE`` of their words must be there in order.

Words are stretches of ASCII letters and digits and of all characters outside
ASCII; only A to Z are lower-cased.  A null or empty text has no words and no
notices.  Rows with equal id and text have equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.words import byte_word_hashes, offsets, runs

#: Names of licences.
PHRASES = [
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
]

#: More names, and sentences from public licence texts.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc-sa", "CC BY-NC-SA 4.0"),
]

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 2
#: How far apart two starts may lie that vote for the same place, in words.
SHIFT = 2
SHARE = 0.85
#: Notices with fewer words than this must stand word for word.
LONG = 10
#: Cells of the table that tells which texts to compare.
CELLS = 1 << 19

_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain(text: str | None) -> bytes:
    """The text in UTF-8 with one space for each character between words."""
    return (text or "").encode().translate(_PLAIN)


def words_of(text: str | None) -> list[bytes]:
    return plain(text).split()


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all runs of words of each text."""
    for batch in batches:
        found = [runs(byte_word_hashes(plain(text.as_py())), GRAM) for text in batch["text"]]
        grams = pa.ListArray.from_arrays(pa.array(offsets(map(len, found)), pa.int32()),
                                         pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["copy"], grams], ["doc_id", "copy", "grams"])


def likely_places(docs: DataFrame, known: list[list[bytes]]) -> DataFrame:
    """Per document with any: (notice, start) pairs with enough votes; short notices need all, at one start."""
    spark = docs.sparkSession
    places = spark.createDataFrame(
        [(int(gram), notice, at) for notice, words in enumerate(known)
         for at, gram in enumerate(runs(byte_word_hashes(b" ".join(words)), GRAM).view(np.int64))],
        "gram long, notice int, at int")
    # A word that is missing or changed costs up to GRAM votes, and one put in costs up to GRAM - 1.
    needed = [len(words) - GRAM + 1 if len(words) < LONG else len(words) // 2 for words in known]
    short = [len(words) < LONG for words in known]
    votes = (docs.select("doc_id", "copy", "text").mapInArrow(_grams, "doc_id long, copy long, grams array<long>")
             .select("doc_id", "copy", F.posexplode("grams").alias("position", "gram"))
             .join(F.broadcast(places), "gram")
             .groupBy("doc_id", "copy", "notice", (F.col("position") - F.col("at")).alias("start"))
             .agg(F.count("*").alias("votes")))
    around = Window.partitionBy("doc_id", "copy", "notice").orderBy("start").rangeBetween(-SHIFT, SHIFT)
    return (votes.withColumn("near", F.sum("votes").over(around))
            .where(F.when(F.get(F.lit(short), F.col("notice")), F.col("votes")).otherwise(F.col("near"))
                   >= F.get(F.lit(needed), F.col("notice")))
            .groupBy("doc_id", "copy").agg(F.collect_list(F.struct("notice", "start")).alias("likely")))


def compare(words: list[bytes], notice: list[bytes], start: int) -> tuple[int, int, float] | None:
    """Where the notice's words stand around ``start``, and what share of them; None if too few do."""
    if len(notice) < LONG:
        found = start >= 0 and words[start:start + len(notice)] == notice
        return (start, start + len(notice), 1.0) if found else None
    first = max(0, start - SHIFT)
    blocks = SequenceMatcher(None, notice, words[first:start + len(notice) + SHIFT], False).get_matching_blocks()[:-1]
    share = sum(block.size for block in blocks) / len(notice)
    return (first + blocks[0].b, first + blocks[-1].b + blocks[-1].size, share) if share >= SHARE else None


def _compared(known: list[list[bytes]], labels: list[str], phrases: int) -> Column:
    """The notices that stand in a text, among the likely places."""

    @F.arrow_udf("array<struct<label string, phrase boolean, start long, end long, share double>>")
    def spans_of(texts: pa.Array, likely: pa.Array) -> pa.Array:
        answers = []
        for text, places in zip(texts, likely, strict=True):
            words = words_of(text.as_py()) if places.is_valid else []
            spans: list[dict] = []
            last = None
            for number, near in sorted((place["notice"], place["start"]) for place in places.as_py() or []):
                found = compare(words, known[number], near)
                if found is None:
                    continue
                span = dict(zip(("start", "end", "share"), found), label=labels[number], phrase=number < phrases)
                if number == last and span["start"] < spans[-1]["end"]:  # neighbouring starts lead to the same words
                    spans[-1] = max(spans[-1], span, key=lambda one: one["share"])
                else:
                    spans.append(span)
                last = number
            answers.append(spans)
        return pa.array(answers, pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()),
                                                     ("end", pa.int64()), ("share", pa.float64())])))

    return spans_of("text", "likely")


def license_spans(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Per document: doc_id, n_words and the spans found.

    A span has a label, whether it is a phrase, the first word and the one
    after the last, counted from 0, and the share of the notice's words found.
    """
    labels = [label for label, _ in phrases + notices]
    known = [words_of(text) for _, text in phrases + notices]
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    likely = stored(likely_places(docs, known))
    # At most CELLS rows; a text that only shares a cell has no likely places.
    cell = F.pmod("copy", F.lit(CELLS)).alias("cell")
    wanted = F.broadcast(likely.select(cell).distinct().withColumn("wanted", F.lit(True)))
    texts = docs.withColumn("cell", cell).join(wanted, "cell", "left").select(
        "doc_id", "copy", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.when(F.col("wanted"), F.col("text")).alias("text"))
    there = likely.withColumnsRenamed({"doc_id": "same_id", "copy": "same_copy"})
    both = texts.join(there, texts["doc_id"].eqNullSafe(there["same_id"]) & (texts["copy"] == there["same_copy"]), "left")
    none = F.array().cast("array<struct<label string, phrase boolean, start long, end long, share double>>")
    return both.select("doc_id", "n_words", F.when(F.col("likely").isNull(), none).otherwise(
        _compared(known, labels, len(phrases))).alias("spans"))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: number and places of licence phrases, labels of phrases and of all notices, and the best share."""
    base = F.filter("spans", lambda span: span["phrase"])
    starts = F.transform(base, lambda span: span["start"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    return license_spans(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span["share"])), F.lit(0.0)).alias("score"))
