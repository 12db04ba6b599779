"""Group documents whose word shingles are alike, without comparing all pairs.

A document is the set of its runs of five lower-case words.  Two documents link
when the sets' Jaccard similarity reaches ``percent``.

* Documents with equal sets form a class; only its first document is compared.
* Shingles have one global order: rare ones first, then by estimated frequency.
  Two similar sets of this order share ``n`` shingles among the first
  ``size - needed + n`` of each, for every ``n`` up to what they must share
  (``needed``).  Documents that share one in the prefix for ``n = 1`` meet.
* The more candidates a document's prefix is estimated to bring, the longer the
  prefix it keeps and the larger ``n``: a pair must share the smaller ``n`` of
  its two documents in prefixes of that length before it is verified.
* Pairs that pass are verified on their whole texts.

Documents that meet in a shingle form a group around the one among them that
holds most common shingles.  Tasks compare a part of a group at a time, always
together with its centre, which joins most near copies.  Members of a group of
several parts that are still in different components are then compared part by
part.  A task returns which components hang together, not pairs, so that what
is passed on never grows with the square of a group.  No link between
components is lost.

A text of fewer than five words is one shingle.  A null text or one without
words has none and links with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.graph import connected_components
from shelfwise.llm.storage import stored
from shelfwise.llm.words import shingles, word_hashes

WORDS = 5
PERCENT = 80
#: Common shingles are counted in stretches of this many, and at most so many are kept for ordering.
COUNTED_AT_ONCE = 2_000_000
MOST_COMMON = 500_000
COMMON_FROM = 4
#: Documents of a group that are compared with as many others in one task, and shingles looked up at once for it.
PART_DOCUMENTS = 400
SHINGLES_AT_ONCE = 4096
#: Steps in which the logarithm of a set's size is measured.
SCALE = 1_000_000_000
MEMBER = ["centre", "one", "two", "doc_id", "component"]
#: Cells of the table that tells which documents' texts to fetch.
CELLS = 1 << 19


def shingle_set(text: str | None) -> np.ndarray:
    return shingles(word_hashes(text, lower=True), WORDS)


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several different documents of a stretch hold, with their number."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                          ["shingle", "documents"])

    sets: dict[bytes, np.ndarray] = {}
    held = 0
    for batch in batches:
        for text in batch["text"]:
            found = shingle_set(text.as_py())
            if len(found) and sets.setdefault(hashlib.blake2b(found, digest_size=16).digest(), found) is found:
                held += len(found)
            if held >= COUNTED_AT_ONCE:
                yield counted(list(sets.values()))
                sets, held = {}, 0
    if sets:
        yield counted(list(sets.values()))


def common_shingles(docs: DataFrame) -> Broadcast:
    """The most common shingles, sorted, and in how many documents they were seen; bounded by ``MOST_COMMON``."""
    seen = docs.select("text").mapInArrow(_common, "shingle long, documents long").groupBy("shingle").agg(
        F.sum("documents").alias("documents")).where(F.col("documents") >= COMMON_FROM)
    found = seen.orderBy(F.desc("documents"), "shingle").limit(MOST_COMMON).toArrow()
    values, counts = (found[c].to_numpy() for c in ("shingle", "documents"))
    order = np.argsort(values.view(np.uint64))
    return docs.sparkSession.sparkContext.broadcast((values.view(np.uint64)[order], counts[order]))


def tolerance(size: int, percent: int) -> int:
    """How many shingles of a set a similar one may lack."""
    return size - -(-size * percent // 100)


def prefix(found: np.ndarray, values: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """First shingles in global order, how many of them a partner must share, and the number of common ones."""
    seen = np.zeros(len(found), np.int64)
    if len(values):
        at = np.minimum(np.searchsorted(values, found), len(values) - 1)
        seen = np.where(values[at] == found, counts[at], 0)
    order = np.lexsort((found, seen))
    first = tolerance(len(found), percent) + 1
    candidates = np.maximum(seen[order[:first]], 1).mean()
    step = len(found) // 20
    share = min(1 + step * (1 + min(2, int(np.log10(candidates)))), len(found) - first + 1)
    return found[order[:first - 1 + share]], share, int(np.count_nonzero(seen))


def document_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Per document: number of shingles, digest of the set and prefix."""
    common = common_shingles(docs)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = shingle_set(text.as_py())
                first, share, usual = prefix(found, *common.value, percent) if len(found) else (found, 0, 0)
                rows.append((doc_id, len(found), hashlib.blake2b(found, digest_size=16).digest(), first.view(np.int64),
                             share, 1000 * usual // (len(found) or 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)] if rows
                else [pa.array([], t) for t in types], names)

    names = ["doc_id", "size", "digest", "prefix", "share", "usual"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.int32()]
    return stored(docs.select("doc_id", "text").mapInArrow(
        described, "doc_id long, size long, digest binary, prefix array<long>, share int, usual int"))


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents with the ids in ``wanted``, and some more: those that share a cell with one of them.

    At most ``CELLS`` rows are broadcast, so that other texts stay where they are.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).alias("cell")
    return docs.select("doc_id", "text", cell).join(
        F.broadcast(wanted.select(cell).distinct()), "cell", "left_semi").drop("cell")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of several sets have in common."""
    values, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(found) for found in sets])
    shared = times[at] > 1
    columns, owner = (np.cumsum(times > 1) - 1)[at[shared]], owner[shared]
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    common = np.diag([float(len(found)) for found in sets])
    for start in range(0, int((times > 1).sum()), SHINGLES_AT_ONCE):
        low, high = np.searchsorted(columns, [start, start + SHINGLES_AT_ONCE])
        holds = np.zeros((len(sets), SHINGLES_AT_ONCE), np.float32)
        holds[owner[low:high], columns[low:high] - start] = 1
        common += np.where(np.eye(len(sets), dtype=bool), 0, holds @ holds.T)
    return common


def _promising(percent: int) -> Callable[[pa.Table], pa.Table]:
    """The members whose prefix shares enough with that of one of another component and of about the same size."""

    def found(members: pa.Table) -> pa.Table:
        sizes, shares, components = (members[c].to_numpy() for c in ("size", "share", "component"))
        common = common_counts([row.values.to_numpy().view(np.uint64) for row in members["prefix"]])
        near = ((common >= np.minimum(shares[:, None], shares)) & (components[:, None] != components)
                & (100 * np.minimum(sizes[:, None], sizes) >= percent * np.maximum(sizes[:, None], sizes)))
        return members.select(MEMBER).filter(pa.array(near.any(axis=1)))

    return found


def _joined_components(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Components (a) of members that hang together with a smaller one (b), by their whole texts."""

    def joined(members: pa.Table) -> pa.Table:
        sets = [shingle_set(text.as_py()) for text in members["text"]]
        components = members["component"].to_numpy()
        common, sizes = common_counts(sets), np.array(list(map(len, sets)))
        near = 100 * common >= percent * (sizes[:, None] + sizes - common)
        root = components
        while True:
            lower = np.where(near, root, np.iinfo(np.int64).max).min(axis=1)
            if (lower == root).all():
                break
            root = lower
        moved = root != components
        return pa.table([pa.array(components[moved]), pa.array(root[moved])], ["a", "b"])

    return joined


def _links(groups: DataFrame, sets: DataFrame, docs: DataFrame, percent: int, across: bool) -> DataFrame:
    """Components (a, b) that hang together by members of a group (centre, doc_id, size, component).

    Each part of a group is compared within itself and with the centre, or ``across``: with all other parts.
    """
    # Sets of which one is too small for the other are not alike, so a member needs another component near its size.
    reach = int(SCALE * log(100 / percent)) + 2
    around = Window.partitionBy("centre").orderBy((SCALE * F.log("size")).cast("long")).rangeBetween(-reach, reach)
    apart = stored(groups.withColumn("low", F.min("component").over(around)).withColumn(
        "high", F.max("component").over(around)).where("low < high").select("centre", "doc_id", "component"))
    parts = apart.groupBy("centre").agg(F.ceil(F.count("*") / PART_DOCUMENTS).cast("int").alias("parts"))
    own, every = F.pmod(F.xxhash64("doc_id"), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    others = every if across else F.when(F.col("doc_id") == F.col("centre"), every).otherwise(F.array("part"))
    one = F.least("part", "other") if across else F.col("other")
    members = apart.join(parts, "centre").withColumn("part", own).withColumn("other", F.explode(others)).select(
        "centre", one.alias("one"), F.greatest("part", "other").alias("two") if across else one.alias("two"),
        "doc_id", "component")
    promising = stored(members.join(sets.select("doc_id", "size", "share", "prefix"), "doc_id").groupBy(
        *MEMBER[:3]).applyInArrow(_promising(percent), "centre long, one int, two int, doc_id long, component long"))
    return stored(promising.join(_texts_of(docs, promising), "doc_id").groupBy(*MEMBER[:3]).applyInArrow(
        _joined_components(percent), "a long, b long"))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id it is linked with over any steps."""
    docs = docs.select("doc_id", "text")
    everything = document_sets(docs, percent)
    classes = everything.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    members = stored(everything.select("doc_id", "size", "digest").join(classes, "digest", "left").select(
        "doc_id", "size", F.coalesce("class_id", "doc_id").alias("class_id")))
    sets = everything.join(members.where("doc_id = class_id and size > 0").select("doc_id"), "doc_id", "left_semi")

    meeting = F.slice("prefix", F.lit(1), (F.size("prefix") - F.col("share") + 1).cast("int"))
    by_shingle = Window.partitionBy("shingle").orderBy(F.desc("usual"), "doc_id")
    met = sets.select("doc_id", "usual", F.explode(meeting).alias("shingle")).withColumn(
        "centre", F.first("doc_id").over(by_shingle)).where("doc_id <> centre").select("centre", "doc_id").distinct()
    groups = stored(met.unionByName(met.select("centre", F.col("centre").alias("doc_id")).distinct()).join(
        members.select("doc_id", "size"), "doc_id"))

    links = _links(groups.withColumn("component", F.col("doc_id")), sets, docs, percent, across=False)
    components = stored(connected_components(links))
    large = groups.groupBy("centre").count().where(F.col("count") > PART_DOCUMENTS).select("centre")
    placed = groups.join(large, "centre").join(components, groups["doc_id"] == components["id"], "left").select(
        "centre", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"))
    last = connected_components(_links(placed, sets, docs, percent, across=True))

    first = components.select(F.col("id").alias("class_id"), "component")
    last = last.select(F.col("id").alias("component"), F.col("component").alias("last"))
    return members.join(first, "class_id", "left").withColumn("component", F.coalesce("component", "class_id")).join(
        last, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("last", "component").alias("component_id"))
