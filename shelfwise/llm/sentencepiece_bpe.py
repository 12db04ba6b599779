"""Encode and decode texts with a SentencePiece BPE model, in time linear in the text.

Byte-pair encoding leaves exactly one token at the end of each prefix of a
word.  The encoder finds it from left to right: an automaton lists the pieces
that end at a character, and the right one is the piece whose start is reached
and whose left neighbour stays apart from it when the two are merged alone.
Walking back from the end through these last tokens gives the ids.

The model's file is read once by each Python worker; its vocabulary is what
bounds the tables.  The words used last are kept for reuse.

A null or empty text has no ids; no ids decode to an empty text.
"""

from __future__ import annotations

import functools
import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHED_WORDS = 200_000
CACHED_PAIRS = 200_000


class MergeTable:
    """Vocabulary, merge order and last-token search of one BPE model."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.rank = {self.pieces[i]: -model.get_score(i) for i in ids if not special(i)}
        self.id = {self.pieces[i]: i for i in ids if not special(i)}
        self.byte_id = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        byte_of = {i: bytes([b]) for b, i in self.byte_id.items()}
        self.bytes = pa.array([byte_of.get(i, b"" if model.is_control(i) else piece.replace(SPACE, " ").encode())
                               for i, piece in enumerate(self.pieces)], pa.large_binary())
        if any(SPACE in piece.lstrip(SPACE) for piece in self.id):
            raise ValueError("the model has pieces that reach over a space")
        if len(self.byte_id) != 256:
            raise ValueError("the model has no byte pieces for unknown characters")
        self.automaton = ahocorasick.Automaton()
        for piece in self.id:
            self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        # Where no piece reaches from letters into other characters, neither does a merge.
        finer = re.compile(f"{SPACE}*[^\\W\\d_¹²³]+|{SPACE}*(?:[\\W\\d_¹²³](?<!{SPACE}))+|{SPACE}+")
        by_word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.words = finer if all(finer.fullmatch(piece) for piece in self.id) else by_word
        self.built: dict[str, tuple[list[float], list[str], list[str]] | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def history(self, piece: str) -> tuple[list[float], list[str], list[str]] | None:
        """How merging builds ``piece`` from its characters, or None if it builds something else.

        The ranks of the merges in the order they happen, then the leftmost and
        the rightmost symbol before each of them and after the last.
        """
        if piece in self.built:
            return self.built[piece]
        symbols = list(piece)
        ranks, left, right = [], [symbols[0]], [symbols[-1]]
        while True:
            best = min(((self.rank[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                        if a + b in self.rank), default=None)
            if best is None:
                break
            rank, i = best
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            ranks.append(rank)
            left.append(symbols[0])
            right.append(symbols[-1])
        self.built[piece] = ([*ranks, math.inf], left, right) if symbols == [piece] else None
        return self.built[piece]

    def stay_apart(self, first: str, second: str) -> bool:
        """Whether two neighbouring pieces form without a merge over their border.

        Replays both histories together, lowest rank first and leftmost at equal
        ranks, and looks for a merge over the border that would come before.
        """
        one, two = self.history(first), self.history(second)
        answer = one is not None and two is not None
        i = j = 0
        while answer:
            next_one, next_two = one[0][i], two[0][j]
            over = self.rank.get(one[2][i] + two[1][j])
            if over is not None and over < next_one and over <= next_two:
                answer = False
            elif next_one == next_two == math.inf:
                break
            elif next_one <= next_two:
                i += 1
            else:
                j += 1
        if len(self.apart) >= CACHED_PAIRS:
            self.apart.clear()
        self.apart[first, second] = answer
        return answer

    def encode_word(self, word: str) -> tuple[int, ...]:
        last: list[str | None] = [None] * len(word)
        apart = self.apart
        for end, (length, piece) in self.automaton.iter(word):
            if last[end] is None:
                start = end - length  # the character before the piece
                if start < 0:
                    last[end] = piece if self.history(piece) else None
                elif (before := last[start]) is not None:
                    known = apart.get((before, piece))
                    if self.stay_apart(before, piece) if known is None else known:
                        last[end] = piece
        ids: list[int] = []
        at = len(word) - 1
        while at >= 0:
            piece = last[at]
            if piece is None:
                return self.encode_around_unknown(word)
            ids.append(self.id[piece])
            at -= len(piece)
        return tuple(reversed(ids))

    def encode_around_unknown(self, word: str) -> tuple[int, ...]:
        """Characters outside the vocabulary become their UTF-8 bytes; the parts between them stand alone."""
        ids: list[int] = []
        start = 0
        for at, character in enumerate(word):
            if character not in self.id:
                ids += self.encode_word(word[start:at]) if at > start else ()
                ids += [self.byte_id[b] for b in character.encode()]
                start = at + 1
        if start == 0:
            raise ValueError(f"no encoding for {word[:50]!r}")
        return (*ids, *(self.encode_word(word[start:]) if start < len(word) else ()))

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers, one after the other."""
        if not text:
            return b""
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        found = list(map(self.recent.get, words))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self.encode_new(words[i])
        return b"".join(found)

    def encode_new(self, word: str) -> bytes:
        """Ids of a word that is not among the recent ones; long ones are not kept."""
        ids = self.recent.get(word) or self.earlier.get(word) or array("i", self.encode_word(word)).tobytes()
        if len(word) <= 64:
            if len(self.recent) >= CACHED_WORDS:
                self.earlier, self.recent = self.recent, {}
            self.recent[word] = ids
        return ids

    def decode(self, ids: pa.Array, ends: np.ndarray) -> Iterator[str]:
        """The texts of several stretches of ids; each ends before the position in ``ends``."""
        pieces = self.bytes.take(ids)
        _, borders, joined = pieces.buffers()
        borders = np.frombuffer(borders, np.int64)[pieces.offset + np.array([0, *ends])]
        for start, end in zip(borders, borders[1:]):
            text = joined[start:end].to_pybytes().decode(errors="replace") if end > start else ""
            yield text[1:] if text.startswith(" ") else text


@functools.cache
def merge_table(model_file: str) -> MergeTable:
    return MergeTable(model_file)


def encode(text: Column | str, model_file: str) -> Column:
    """Token ids of a text, as an array column, without begin or end ids."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        table = merge_table(model_file)
        encoded = [table.encode(text.as_py() or "") for text in texts]
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int64) // 4
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    return ids_of(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """The text that token ids stand for."""

    @F.arrow_udf("string")
    def text_of(arrays: pa.Array) -> pa.Array:
        table = merge_table(model_file)
        arrays = arrays.fill_null([])
        ends = np.cumsum(pc.list_value_length(arrays).to_numpy(), dtype=np.int64)
        return pa.array(table.decode(arrays.flatten(), ends), pa.string())

    return text_of(ids)


def token_report(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: number of tokens, a digest of the ids and one of the decoded text."""
    encoded = docs.select("doc_id", encode("text", model_file).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode("ids", model_file), 256).alias("decoded_sha256"),
    )
