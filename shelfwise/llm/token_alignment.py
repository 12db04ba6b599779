"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both tokenizers cut a text's bytes.  Two tokens are linked when their byte
ranges overlap.  Places where both end a token cut them into groups.

How often a pair of ids is linked is kept as an inverted index.  Texts are
dealt into blocks.  For each pair linked in a block there is a bitmap of the
texts that hold it, and further planes with the bits of how often beyond once.
Bitmaps are compressed: few texts are listed, many are one bit each.  The
blocks' bitmaps are disjoint, so the ones of a pair are merged by adding up
their set bits, which gives the number of texts that hold it.  The index then
goes back to the blocks with those numbers and gives each text its sums.

A text counts as having no tokens if it is null or empty, or if either
tokenizer changes it, so that the tokens' bytes are not the text's.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.storage import stored
from shelfwise.llm.words import offsets

#: How a byte-level tokenizer cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in slices of about this many characters.
SLICE = 500_000
#: A block ends with this many texts, or with this many places in the index.
BLOCK_TEXTS = 1 << 16
BLOCK_PLACES = 2_000_000
#: Bytes of a bitmap with one bit for each text of a block; a shorter one lists the texts in two bytes each.
FULL = BLOCK_TEXTS // 8

TEXT_FIELDS = [("doc_id", pa.int64()), ("slot", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()),
               ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]
INDEX_FIELDS = [("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("texts", pa.int64()), ("bitmap", pa.binary())]
ALIGNED = ("block long, doc_id long, slot int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a int, b int, plane int, texts long, bitmap binary")


@functools.cache
def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level entry stands for.

    Bytes that are visible in Latin-1 stand for themselves, the others are numbered from 256.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level tokenizer (A), given a space before each text, and a SentencePiece model (B), which adds one itself.

    A's ids must follow the order of its merges, as they do in byte-level files that were trained as a whole.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        file = Tokenizer.from_file(byte_file)
        special = set(file.get_added_tokens_decoder())
        self.bytes_a = [bytes(map(_byte_of().__getitem__, file.id_to_token(i))) for i in range(file.get_vocab_size())]
        # The strings of special tokens in a text are ordinary text.
        ranks = {entry: i for i, entry in enumerate(self.bytes_a) if i not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        piece = lambda i: (bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                           else self.b.id_to_piece(i).replace("▁", " ").encode())
        self.bytes_b = [piece(i) for i in range(self.b.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, entries))) for entries in (self.bytes_a, self.bytes_b))
        # Each id in decimal, once as a token inside its side of a group and once as the last one there.
        self.decimals = [b"%d%s" % (i, end) for count, ends in ((len(self.bytes_a), b",|"), (len(self.bytes_b), b",;"))
                         for i in range(count) for end in (ends[:1], ends[1:])]

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids for each text; none if the tokens' bytes are not the text's."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            a, data = self.a.encode_ordinary(f" {text}"), f" {text}".encode()
            same = text and all(b"".join(map(entries.__getitem__, ids)) == data
                                for entries, ids in ((self.bytes_a, a), (self.bytes_b, b)))
            yield np.array(a if same else [], np.int64), np.array(b if same else [], np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, int, str]:
        """The linked tokens as pairs of ids in one number, how many groups there are, and a digest of them.

        The digest is the SHA-256 of the ids in decimal, ``a1,a2|b1;a3|b2,b3``, or empty without tokens.
        """
        if not len(a):
            return np.zeros(0, np.int64), 0, ""
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        # Between two neighbouring ends lies one token of each side, and each link covers one such stretch.
        ends = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)] * len(self.bytes_b) + b[np.searchsorted(ends_b, ends)]
        borders = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = np.concatenate([2 * a + (borders[group_a] == ends_a),
                                  2 * len(self.bytes_a) + 2 * b + (borders[group_b] == ends_b)])[order]
        digest = hashlib.sha256(b"".join(map(self.decimals.__getitem__, written.tolist()))[:-1]).hexdigest()
        return links, len(borders), digest


@functools.cache
def tokenizer_pair(byte_file: str, piece_file: str) -> TokenizerPair:
    return TokenizerPair(byte_file, piece_file)


def bitmaps(pairs: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct pairs, in how many texts each is, and a compressed bitmap of those texts; sorted by pair and slot."""
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    sizes = np.diff(first, append=len(pairs))
    few = 2 * sizes < FULL
    listed = pa.Array.from_buffers(pa.binary(), int(few.sum()), [
        None, pa.py_buffer(offsets(2 * sizes[few]).astype(np.int32)),
        pa.py_buffer(slots[np.repeat(few, sizes)].astype("<u2"))])
    full = []
    for start, size in zip(first[~few], sizes[~few]):
        bits = np.zeros(BLOCK_TEXTS, bool)
        bits[slots[start:start + size]] = True
        full.append(np.packbits(bits).tobytes())
    by_kind = np.concatenate([np.flatnonzero(few), np.flatnonzero(~few)])
    return pairs[first[by_kind]], sizes[by_kind], pa.concat_arrays([listed, pa.array(full, pa.binary())])


def _rows(block: int, columns: dict[str, object], count: int) -> pa.RecordBatch:
    fields = TEXT_FIELDS + INDEX_FIELDS
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(count, block)), *[pa.array(columns[n], t) if n in columns else pa.nulls(count, t)
                                            for n, t in fields]], ["block", *[n for n, _ in fields]])


class Block:
    """The texts of a block and the links in each, until they are written out."""

    def __init__(self, number: int, ids_b: int) -> None:
        self.number, self.ids_b = number, ids_b
        self.texts: list[tuple] = []
        self.links: list[tuple[np.ndarray, np.ndarray]] = []
        self.places = 0

    def add(self, doc_id: int | None, n_a: int, n_b: int, links: np.ndarray, groups: int, digest: str) -> None:
        self.texts.append((doc_id, len(self.texts), n_a, n_b, groups, len(links), digest))
        self.links.append(np.unique(links, return_counts=True))
        self.places += len(self.links[-1][0])

    def full(self) -> bool:
        return len(self.texts) == BLOCK_TEXTS or self.places >= BLOCK_PLACES

    def rows(self) -> Iterator[pa.RecordBatch]:
        """A row for each text, then one for each pair of ids and plane: 0 for the texts, k for bit k - 1 of repeats."""
        if not self.texts:
            return
        yield _rows(self.number, dict(zip([n for n, _ in TEXT_FIELDS], zip(*self.texts))), len(self.texts))
        pairs = np.concatenate([found for found, _ in self.links])
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        slots = np.repeat(np.arange(len(self.links)), [len(found) for found, _ in self.links])[order]
        repeats = np.concatenate([counts for _, counts in self.links])[order] - 1
        for plane in range(1 + int(repeats.max(initial=0)).bit_length()):
            inside = slice(None) if plane == 0 else (repeats >> plane - 1) % 2 == 1
            held, texts, found = bitmaps(pairs[inside], slots[inside])
            yield _rows(self.number, {"a": held // self.ids_b, "b": held % self.ids_b, "plane": np.full(len(held), plane),
                                      "texts": texts, "bitmap": found}, len(held))


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row for each text with its alignment, and the rows of the inverted index of linked ids."""

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= SLICE:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        yield ids, texts

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizer_pair(byte_file, piece_file)
        block = Block(TaskContext.get().partitionId() << 32, len(both.bytes_b))
        for ids, texts in sliced(batches):
            for doc_id, (a, b) in zip(ids, both.encode(texts), strict=True):
                block.add(doc_id, len(a), len(b), *both.align(a, b))
                if block.full():
                    yield from block.rows()
                    block = Block(block.number + 1, len(both.bytes_b))
        yield from block.rows()

    return stored(docs.select("doc_id", "text").mapInArrow(aligned, ALIGNED))


def linked_ids(aligned: DataFrame) -> DataFrame:
    """(a, b, texts, links): for each pair of linked ids how many texts hold it, and how often in all."""
    each = F.expr("shiftleft(1L, greatest(plane - 1, 0))")
    return aligned.where("a is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("texts"))).alias("texts"), F.sum(F.col("texts") * each).alias("links"))


def _sums(block: pa.Table) -> pa.Table:
    """Add up over each text's links how many texts hold the pair, and how many pairs are their A id's most common."""
    texts, index = block.filter(pc.is_valid(block["slot"])), block.filter(pc.is_null(block["slot"]))
    planes = index["plane"].to_numpy()
    each = np.where(planes == 0, 1, 1 << np.maximum(planes - 1, 0).astype(np.int64))
    found = index["bitmap"].to_pylist()
    sizes = np.array(list(map(len, found)), np.int64)
    listed = np.frombuffer(b"".join([bitmap for bitmap in found if len(bitmap) < FULL]), "<u2")
    answers = []
    for values in (index["held"].to_numpy(), index["best"].to_numpy(zero_copy_only=False)):
        weights = each * values
        few = sizes < FULL
        sums = np.zeros(BLOCK_TEXTS, np.int64)
        np.add.at(sums, listed, np.repeat(weights[few], sizes[few] // 2))
        for i in np.flatnonzero(~few):
            sums += weights[i] * np.unpackbits(np.frombuffer(found[i], np.uint8))
        answers.append(pa.array(sums[texts["slot"].to_numpy()]))
    columns = {"count_sum": answers[0], "n_best": answers[1]}
    return pa.table([columns[n] if n in columns else texts[n] for n in REPORT], REPORT)


REPORT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document: tokens, groups and links, links that are their A id's most common, and how common links are in all.

    ``n_best`` counts links whose pair is held by as many texts as any pair of
    the same A id.  ``count_sum`` adds up over all links how many texts hold the
    pair.  Rows that repeat count each time.
    """
    aligned = aligned_texts(docs, byte_file, piece_file)
    held = stored(linked_ids(aligned).select("a", "b", F.col("texts").alias("held")))
    most = F.broadcast(held.groupBy("a").agg(F.max("held").alias("most")))  # at most one row for each id of A
    scored = aligned.where("a is not null").join(held.join(most, "a").select(
        "a", "b", "held", (F.col("held") == F.col("most")).cast("long").alias("best")), ["a", "b"])
    texts = aligned.where("slot is not null")
    both = texts.unionByName(scored, allowMissingColumns=True).select(
        "block", *[n for n, _ in TEXT_FIELDS], "plane", "bitmap", "held", "best")
    return both.groupBy("block").applyInArrow(
        _sums, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string")
