"""Remove passages that an earlier document, or the same one before, already has.

A window is ``WINDOW`` consecutive words.  Every word covered by a window whose
words also start earlier is removed; windows are judged on the texts as they are.

The run of ``BLOCK`` words with the smallest hash in a window is its anchor, so
equal windows have equal anchors.  Neighbouring windows with one anchor form a
stretch, in which no window occurs twice, and only stretches whose anchor occurs
more than once are looked at:

1. Of stretches with the same words only the first stays.  They are told apart by
   digests; their words are not sent.
2. Stretches that differ but share an anchor may still share windows.  They meet
   in the shard of their anchor, where a compressed FM-index is built over them,
   as blocks of ``BLOCK`` words, and their windows are streamed against it by
   backward search.
3. An anchor with more than ``COMMON`` different stretches, such as one at the edge
   of a passage that very many documents hold, would fill a shard.  Its windows
   are told apart by digests, too.

Documents keep their words in order with one space between them.  A null or
short text and a document without an id lose nothing.  Rows repeated with the
same id and text are one document and do not remove each other; if rows with one
id differ in text, what the index finds in one of them is cut from all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.fm_index import FMIndex
from shelfwise.llm.storage import stored
from shelfwise.llm.words import mix, runs, word_hashes

WINDOW = 20
BLOCK = 5
#: Runs in a window, a power of two.
RUNS = WINDOW - BLOCK + 1
COMMON = 1_000
SHARD_STRETCHES = 40_000
#: Bits of a table of anchors.  In a full table more anchors seem marked, which costs time but changes no result.
BITS = 1 << 26
_SCALE = np.uint64(0x9FB21C651E98DF25)


def marked(anchors: DataFrame, above: int) -> np.ndarray:
    """A table of ``BITS`` bits in which those of anchors with more than ``above`` ``times`` in all are set."""
    bit = F.expr("shiftleft(1L, cast(anchor & 63 as int))")
    # At most BITS / 64 rows.
    rows = anchors.groupBy("anchor").agg(F.sum("times").alias("times")).where(F.col("times") > above).groupBy(
        F.shiftright(F.col("anchor").bitwiseAND(BITS - 1), 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def is_marked(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    cell = anchors & np.uint64(BITS - 1)
    return (table[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1


def stretches(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, digests, first words and ends of all stretches of a text."""
    count = len(words) - WINDOW + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    blocks = runs(words, BLOCK)
    least, size = blocks, 1
    while size < RUNS:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    windows = np.zeros(count, np.uint64)
    for at in range(0, WINDOW, BLOCK):
        windows = windows * _SCALE + blocks[at:at + count]
    new = np.concatenate([[True], least[1:] != least[:-1]])
    if (~new[1:] & (blocks[:count - 1] == least[:-1])).any():  # an anchor left behind is met again, perhaps in an equal window
        for back in range(1, min(RUNS, count)):
            new[back:] |= windows[back:] == windows[:-back]
    starts = np.flatnonzero(new)
    pieces = -(-np.diff(starts, append=count) // RUNS)
    if pieces.max() > 1:  # a text that repeats itself
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + RUNS * within
    ends = np.append(starts[1:], count) + WINDOW - 1
    # The first and the last of at most RUNS windows hold all words between them.
    digests = (mix(windows[starts]) + (ends - starts).astype(np.uint64)) * _SCALE + windows[ends - WINDOW]
    return least[starts], mix(digests), starts, ends


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [stretches(word_hashes(text.as_py()))[0] for text in batch["text"]]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["anchor", "times"])


def repeated_windows(ids: np.ndarray, starts: np.ndarray, stretches: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """Of the windows of all stretches, those whose words start earlier: document, first word, end of the last."""
    order = np.lexsort((starts, ids))
    blocks = [runs(stretches[i], BLOCK) for i in order]
    values, numbers = np.unique(np.concatenate(blocks), return_inverse=True)
    numbers = np.split(numbers + 2, np.cumsum([len(b) for b in blocks])[:-1])
    steps = np.arange(0, WINDOW, BLOCK)
    sequence = np.concatenate([part for n in numbers for phase in range(BLOCK) for part in (n[phase::BLOCK], [1])])
    windows = np.concatenate([n[np.arange(len(n) - WINDOW + BLOCK)[:, None] + steps] for n in numbers])
    low, high = FMIndex(sequence, len(values) + 2, len(steps)).search(windows)
    repeated = np.flatnonzero(high - low > 1)
    later = np.ones(len(repeated), bool)
    later[np.unique(low[repeated], return_index=True)[1]] = False
    counts = [len(n) - WINDOW + BLOCK for n in numbers]
    owner = np.repeat(order, counts)
    place = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    gone = repeated[later]
    first = np.flatnonzero((np.diff(gone, prepend=-2) != 1) | (np.diff(owner[gone], prepend=-1) != 0))
    last = np.append(first[1:], len(gone)) - 1
    for a, b in zip(gone[first] if len(gone) else [], gone[last] if len(gone) else [], strict=True):
        yield int(ids[owner[a]]), int(place[a]), int(place[b]) + WINDOW


def _search_shard(shard: pa.Table) -> pa.Table:
    """Search a shard's stretches; those of repeated rows count once."""
    rows = {words: i for i, words in enumerate(shard["words"].to_pylist())}
    ids, starts = (shard[c].to_numpy()[list(rows.values())] for c in ("doc_id", "from"))
    found = list(repeated_windows(ids, starts, [word_hashes(words) for words in rows]))
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "from", "to"])


def _asked_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the stretches that are asked for in each text."""
    for batch in batches:
        rows = []
        for doc_id, text, asked in zip(batch["doc_id"], batch["text"], batch["asked"], strict=True):
            if asked.is_valid:
                words = (text.as_py() or "").encode().split()
                for a in asked.as_py():
                    if a["to"] <= len(words):  # else it is of another text with the same id
                        rows.append((a["anchor"], doc_id.as_py(), a["from"], b" ".join(words[a["from"]:a["to"]]).decode()))
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["anchor", "doc_id", "from", "words"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of stretches, each as a stretch of its own."""
    for batch in batches:
        found = [runs(word_hashes(words.as_py()), WINDOW) for words in batch["words"]]
        counts = np.array([len(f) for f in found], np.int64)
        anchors, ids, starts = (np.repeat(batch[c].to_numpy(), counts) for c in ("anchor", "doc_id", "from"))
        starts = starts + np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        digests = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchors, digests, ids, starts, starts + WINDOW)],
                                         ["anchor", "digest", "doc_id", "from", "to"])


PLACES_TYPE = "anchor long, digest long, doc_id long, from long, to long"


def first_places(places: DataFrame) -> DataFrame:
    """The first of all places with the same words."""
    return places.groupBy("anchor", "digest").agg(F.min(F.struct("doc_id", "from", "to")).alias("place")).select("anchor", "place.*")


def later_places(places: DataFrame, firsts: DataFrame) -> DataFrame:
    """All other places.  The join's key is a place, so a passage of very many documents is no hot key."""
    return places.join(firsts, ["doc_id", "from"], "left_anti").select("doc_id", "from", "to")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Ranges of words (doc_id, from, to) covered by windows that start earlier; ranges may overlap."""
    share = docs.sparkSession.sparkContext.broadcast
    repeated = share(marked(docs.select("text").mapInArrow(_anchor_counts, "anchor long, times long"), 1))

    def repeated_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((5, 0), np.int64)]
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if doc_id.is_valid:
                    anchors, digests, starts, ends = stretches(word_hashes(text.as_py()))
                    here = is_marked(repeated.value, anchors)
                    rows.append(np.stack([anchors.view(np.int64), digests.view(np.int64), np.full(len(here), doc_id.as_py()),
                                          starts, ends])[:, here])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows, axis=1)],
                                             ["anchor", "digest", "doc_id", "from", "to"])

    places = stored(docs.mapInArrow(repeated_stretches, PLACES_TYPE))
    firsts = stored(first_places(places))
    different = firsts.select("anchor", F.lit(1).alias("times"))
    shared, common = share(marked(different, 1)), share(marked(different, COMMON))
    marks = lambda table: F.arrow_udf(lambda anchors: pa.array(is_marked(table.value, anchors.to_numpy().view(np.uint64))), "boolean")

    asked = firsts.where(marks(shared)("anchor")).withColumn("common", marks(common)("anchor"))

    def words(which: str) -> DataFrame:
        """Stretches with their words.  All texts stay in the join, so that this and the final join exchange them once."""
        found = asked.where(which).groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "from", "to")).alias("asked"))
        return docs.join(found, "doc_id", "left").mapInArrow(_asked_words, "anchor long, doc_id long, from long, words string")

    shards = firsts.count() // SHARD_STRETCHES + 1
    searched = words("not common").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        _search_shard, "doc_id long, from long, to long")
    windows = words("common").mapInArrow(_windows, PLACES_TYPE)
    return later_places(places, firsts).unionByName(searched).unionByName(later_places(windows, first_places(windows)))


def without_ranges(text: Column | str, ranges: Column | str) -> Column:
    """The text's words without those in ``ranges``, with the number of words before and of those removed."""

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts.to_pylist(), passages.to_pylist(), strict=True):
            words = (text or "").encode().split()
            left, at = [], 0
            for passage in sorted(gone or [], key=lambda p: p["from"]):
                left += words[at:passage["from"]]
                at = max(at, passage["to"])
            left += words[at:]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
            ["n_words", "n_removed", "kept"])

    return cut(text, ranges)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the text that is kept."""
    docs = docs.select("doc_id", "text")
    gone = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("gone"))
    return docs.join(gone, "doc_id", "left").select("doc_id", without_ranges("text", "gone").alias("cut")).select(
        "doc_id", "cut.*")
