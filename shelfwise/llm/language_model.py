"""Score texts with a smoothed n-gram model of any size.

The model holds all words of the training documents, and the pairs and triples
of consecutive words that occur at least ``least_count`` times in all of them
together.  It grows with the training text and is never held in one place:

1. Texts are laid side by side in stretches of about ``STRETCH`` tokens.
2. Each stretch sends its distinct n-grams, with how often they occur in its
   training documents, to the parts of the range of n-gram numbers.  A part adds
   them up and answers each stretch with the totals of the n-grams it sent.
   This is done for one length after the other, as they would take several times
   the room of the texts together.
3. In the same way stretches learn what each history leaves for words that no
   counted n-gram continues it with.
4. A stretch then knows all it needs to score its own texts.

Probabilities are smoothed by absolute discounting: what the discount takes from
the n-grams that continue a history goes to the shorter history's probability,
down to single words with one added count for each known word and for all
unknown ones together.  Words are lower-cased, the end of a text counts as a
token of its own, and a null or empty text consists of its end only.  Without
training documents every token is unknown.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.words import mix, word_hashes

ORDER = 3
LENGTHS = range(1, ORDER + 1)
DISCOUNT = 0.7
#: The discount is a whole number of tenths, and whole numbers take less room than others.
TENTHS = 10
#: Pairs and triples of words that occur less often in all training documents together have no probability of their own.
LEAST_COUNT = 2
#: Tokens that a stretch holds, and tokens of the corpus for each part of the range of n-gram numbers.
STRETCH = 250_000
PART = 2_000_000
END = np.array([0x5851F42D4C957F2D], np.uint64)

STRETCHES_TYPE = "doc_ids array<long>, learned array<boolean>, lengths array<long>, words binary, codes binary"
SENT_TYPE = "kind int, part int, stretch long, grams binary, amounts binary"
TOTALS_TYPE = "kind int, part int, stretch long, totals binary, n_seen long"
SCORES_TYPE = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words and of its end."""
    return np.concatenate([word_hashes(text, lower=True), END])


def extended(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Number of the n-gram that continues a history; a word alone is its own number."""
    return mix(history * np.uint64(0x9FB21C651E98DF25) + word)


def ngrams(text: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For each length, the n-gram that ends at each token; 0 where the text began too late.

    ``starts`` holds for each token its place in its text.
    """
    found = [text]
    for length in range(1, ORDER):
        longer = np.zeros(len(text), np.uint64)
        longer[1:] = extended(found[-1][:-1], text[1:])
        longer[starts < length] = 0
        found.append(longer)
    return found


def packed(numbers: np.ndarray) -> bytes:
    """Counts and word places take a fraction of their size, as few of them are large.

    All first bytes stand together, then all second ones and so on, as those of equal weight are alike.
    """
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type = np.float64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(np.frombuffer(zlib.decompress(data), np.uint8).reshape(size, -1).T.tobytes(), kind)


def packed_gaps(ascending: np.ndarray) -> bytes:
    """Numbers in ascending order by the distance to the one before, which takes fewer bytes."""
    return packed(np.diff(ascending, prepend=np.uint64(0)))


def unpacked_gaps(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def side_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts side by side: distinct words, and for each token the place of its word in them."""
    rows: list[tuple[int | None, bool, np.ndarray]] = []
    size = 0

    def joined() -> pa.RecordBatch:
        ids, learned, texts = zip(*rows, strict=True)
        words, codes = np.unique(np.concatenate(texts), return_inverse=True)
        return pa.RecordBatch.from_arrays([
            pa.array([ids], pa.list_(pa.int64())), pa.array([learned], pa.list_(pa.bool_())),
            pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([packed_gaps(words)], pa.binary()),
            pa.array([packed(codes.astype(np.uint32))], pa.binary())],
            ["doc_ids", "learned", "lengths", "words", "codes"])

    for batch in batches:
        for doc_id, learned, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "learned", "text")), strict=True):
            rows.append((doc_id, learned, tokens(text)))
            size += len(rows[-1][2])
            if size >= STRETCH:
                yield joined()
                rows, size = [], 0
    if rows:
        yield joined()


class Stretch:
    """The tokens of a stretch and its distinct n-grams.

    ``grams`` and ``at`` hold for each length the sorted n-grams, and for each
    token the place in them of the n-gram that ends there.  Lengths that are not
    asked for are left empty.
    """

    def __init__(self, row: dict, lengths: Sequence[int] = LENGTHS) -> None:
        self.number = row["stretch"]
        self.doc_ids = row["doc_ids"]
        self.lengths = np.array(row["lengths"], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.learned = np.repeat(np.array(row["learned"], bool), self.lengths)
        self.places = np.arange(len(self.learned)) - np.repeat(self.begins, self.lengths)
        words = unpacked_gaps(row["words"])
        codes = unpacked(row["codes"], np.uint32)
        nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        longer = [np.unique(g, return_inverse=True) if length in lengths else nothing
                  for length, g in enumerate(ngrams(words[codes], self.places)[1:], 2)]
        self.grams, self.at = zip((words, codes), *longer, strict=True)

    def ending(self, length: int) -> np.ndarray:
        """Tokens at which an n-gram of that length ends."""
        return np.flatnonzero(self.places >= length - 1)

    def counts(self, lengths: Sequence[int] = LENGTHS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per length: the n-grams and how often the training documents of the stretch hold them."""
        for length in lengths:
            grams, at = self.grams[length - 1], self.at[length - 1]
            here = self.ending(length)
            yield length, grams, np.bincount(at[here], self.learned[here], len(grams))

    def remains(self, model: Totals, lengths: Sequence[int] = LENGTHS[1:]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per length: counted histories and how many tenths their occurrences leave to shorter histories.

        An n-gram of the model leaves the discount once, in the stretch that
        answers for it; any other leaves all of its occurrences in training documents.
        """
        for length in lengths:
            here = self.ending(length)
            gram, before = self.at[length - 1][here], self.at[length - 2][here - 1]
            in_model = model.counts[length - 1] >= model.least
            history = model.counts[length - 2] >= model.least
            history_of = np.zeros(len(in_model), np.int64)
            history_of[gram] = before
            amounts = (TENTHS * np.bincount(before[self.learned[here] & ~in_model[gram]], minlength=len(history))
                       + round(TENTHS * DISCOUNT) * np.bincount(history_of[in_model & model.answers_for[length - 1]], minlength=len(history)))
            yield ORDER + length - 1, self.grams[length - 2][history], amounts[history]

    def probabilities(self, model: Totals, total: int, known: int) -> tuple[np.ndarray, np.ndarray]:
        """For each token, its probability on its own and after the words before it."""
        alone = (model.counts[0][self.at[0]] + 1) / (total + known + 1)
        chance = alone.copy()
        for length in range(2, ORDER + 1):
            here = self.ending(length)
            before = self.at[length - 2][here - 1]
            count = model.counts[length - 1][self.at[length - 1][here]]
            histories = model.counts[length - 2]
            left = np.ones(len(histories))
            left[histories >= model.least] = model.remains[length - 2] / histories[histories >= model.least]
            direct = np.where(count >= model.least, (count - DISCOUNT) / np.maximum(histories[before], 1), 0.0)
            chance[here] = direct + left[before] * chance[here]
        return alone, chance


@dataclass(frozen=True)
class Totals:
    """Sums over the whole corpus, in the order in which a stretch sent its n-grams.

    ``answers_for`` marks the n-grams that this stretch and no other answers for.
    """

    counts: list[np.ndarray]
    answers_for: list[np.ndarray]
    remains: list[np.ndarray]
    least: int

    @classmethod
    def read(cls, answers: pa.Table, least: int) -> Totals:
        parts: dict[int, list[np.ndarray]] = {kind: [] for kind in range(1, 2 * ORDER)}
        for row in answers.select(["kind", "part", "totals"]).sort_by([("kind", "ascending"), ("part", "ascending")]).to_pylist():
            parts[row["kind"]].append(unpacked(row["totals"]))
        found = [np.concatenate([np.zeros(0), *sums]) for sums in parts.values()]
        return cls([np.abs(f) for f in found[:ORDER]], [f > 0 for f in found[:ORDER]], [np.abs(f) / TENTHS for f in found[ORDER:]], least)


def sent(stretch: int, amounts: Iterator[tuple[int, np.ndarray, np.ndarray]], parts: int) -> pa.Table:
    """Sorted n-grams and their amounts, cut at the borders of equal parts of the range of numbers."""
    borders = np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)
    rows = []
    for kind, grams, values in amounts:
        cuts = np.searchsorted(grams, borders)
        for part, (some, theirs) in enumerate(zip(np.split(grams, cuts), np.split(values, cuts), strict=True)):
            if len(some):
                rows.append((kind, part, stretch, packed_gaps(some), packed(theirs.astype(np.float64))))
    types = {"kind": pa.int32(), "part": pa.int32(), "stretch": pa.int64(), "grams": pa.binary(), "amounts": pa.binary()}
    return pa.table([pa.array([row[i] for row in rows], t) for i, t in enumerate(types.values())], list(types))


def added(rows: pa.Table) -> pa.Table:
    """Answer each stretch with the totals of the n-grams it sent; they are negative in all stretches but one."""
    grams = [unpacked_gaps(g) for g in rows["grams"].to_pylist()]
    amounts = np.concatenate([unpacked(a) for a in rows["amounts"].to_pylist()])
    _, first, at = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
    totals = np.bincount(at, amounts)
    signed = -totals[at]
    signed[first] = totals
    answers = np.split(signed, np.cumsum([len(g) for g in grams])[:-1])
    return pa.table([rows["kind"], rows["part"], rows["stretch"], pa.array([packed(a) for a in answers], pa.binary()),
                     pa.array([np.count_nonzero(totals)] * len(grams), pa.int64())],
                    ["kind", "part", "stretch", "totals", "n_seen"])


def score_texts(docs: DataFrame, training: Column, least_count: int = LEAST_COUNT) -> DataFrame:
    """Score all documents (doc_id, text) with a model of those for which ``training`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (words on their
    own) and score, both log10 probabilities of the text.
    """
    texts = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learned"))
    stretches = stored(texts.mapInArrow(side_by_side, STRETCHES_TYPE).withColumn("stretch", F.monotonically_increasing_id()))
    size = lambda lengths: F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)
    of_learned = F.transform(F.arrays_zip("learned", "lengths"), lambda d: F.when(d["learned"], d["lengths"]).otherwise(0))
    everything, total = stretches.select(size("lengths").alias("all"), size(of_learned).alias("learned")).agg(
        F.coalesce(F.sum("all"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0))).first()
    parts = everything // PART + 1

    def counted(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def of_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    stretch = Stretch(batch.slice(i, 1).to_pylist()[0], [length])
                    yield from sent(stretch.number, stretch.counts([length]), parts).to_batches()

        return of_stretches

    def left_over(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def of_stretch(row: pa.Table, answers: pa.Table) -> pa.Table:
            stretch = Stretch(row.to_pylist()[0], [length - 1, length])
            return sent(stretch.number, stretch.remains(Totals.read(answers, least_count), [length]), parts)

        return of_stretch

    def scored(row: pa.Table, answers: pa.Table) -> pa.Table:
        stretch, model = Stretch(row.to_pylist()[0]), Totals.read(answers, least_count)
        alone, chance = stretch.probabilities(model, total, known)
        add = lambda values: pa.array(np.add.reduceat(values, stretch.begins))
        return pa.table([pa.array(stretch.doc_ids, pa.int64()), pa.array(stretch.lengths),
                         add((model.counts[0][stretch.at[0]] > 0).astype(np.int64)), add(np.log10(alone)), add(np.log10(chance))],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    add_up = lambda rows: stored(rows.groupBy("kind", "part").applyInArrow(added, TOTALS_TYPE))
    with_answers = lambda answers: stretches.groupBy("stretch").cogroup(answers.groupBy("stretch"))
    counts = reduce(DataFrame.unionByName, [add_up(stretches.mapInArrow(counted(length), SENT_TYPE)) for length in LENGTHS])
    known = counts.where("kind = 1").groupBy("part").agg(F.first("n_seen").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    remains = [add_up(with_answers(counts.where(F.col("kind").isin(length - 1, length))).applyInArrow(left_over(length), SENT_TYPE))
               for length in LENGTHS[1:]]
    return with_answers(reduce(DataFrame.unionByName, remains, counts)).applyInArrow(scored, SCORES_TYPE).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def language_report(docs: DataFrame, folds: int = 7, held: int = 2) -> DataFrame:
    """Score all documents; those of one fold of ids are not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)
