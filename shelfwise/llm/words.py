"""Words of texts as 64-bit hashes, computed for many words at once.

Words are the stretches between ASCII white space.  Only the letters A to Z
change when lower case is asked for.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 16
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _CHUNK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _CHUNK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _chunk_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in a buffer no longer than the table of powers."""
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def _long_word(word: bytes) -> int:
    """The same hash for a word that does not fit into a chunk."""
    total, scale = 0, 1
    for at in range(0, len(word), _CHUNK):
        part = np.frombuffer(word[at:at + _CHUNK], np.uint8).astype(np.uint64) + np.uint64(1)
        total += int((part * _UP[:len(part)]).sum()) * scale
        scale = scale * pow(_BASE, _CHUNK, 1 << 64) % (1 << 64)
    return int(mix(np.array([(total + len(word)) % (1 << 64)], np.uint64))[0])


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One hash for each word of a text, in order; none for a null text."""
    data = (text or "").encode()
    return byte_word_hashes(data.lower() if lower else data)


def byte_word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of a UTF-8 text, in order."""
    if len(data) <= _CHUNK:
        return _chunk_hashes(np.frombuffer(data, np.uint8))
    found, at = [], 0
    while at < len(data):
        end = at + _CHUNK
        if end < len(data):
            end = 1 + max(data.rfind(space, at, end) for space in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if end == 0:  # no white space in the whole chunk
                word = data[at:].split(None, 1)[0]
                found.append(np.array([_long_word(word)], np.uint64))
                at += len(word)
                continue
        found.append(_chunk_hashes(np.frombuffer(data[at:end], np.uint8)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i, scale in enumerate(_powers(0xD6E8FEB86659FD93, length)):
        total += words[i:i + count] * scale
    return mix(total)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct runs; a shorter text is one run, and one without words has none."""
    if 0 < len(words) < length:
        return runs(words, len(words))
    return np.unique(runs(words, length))


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of several consecutive stretches begins, and where the last ends."""
    return np.cumsum([0, *lengths])
