"""Hashes of every stretch of a sequence, for many sequences at once.

Sequences (words or bytes of documents) lie one after another in a flat array
of 64-bit element hashes. Equal stretches have equal hashes anywhere.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

FACTOR = 0x9E3779B97F4A7C15
CACHED_WORDS = 400_000
PLACE_BITS = 26  # a block holds fewer than 2 ** 26 elements, unless one text does


class WordHashes(dict):
    """64-bit hash per word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def flat(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of all texts, and the word count of each text."""
        words = [(t or "").encode().split() for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        hashes = [np.fromiter(map(self.__getitem__, w), np.uint64, len(w)) for w in words]
        return np.concatenate(hashes or [np.zeros(0, np.uint64)]), sizes


def scrambled(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def stretches(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` elements from each start; shorter by length - 1.

    Doubles the stretch from one bit of ``length`` to the next.
    """
    if len(h) < length:
        return h[:0]
    out, done = h, 1
    for bit in bin(length)[3:]:
        power = np.uint64(pow(FACTOR, done, 1 << 64))
        out, done = out[:len(out) - done] + out[done:] * power, done * 2
        if bit == "1":
            power = np.uint64(pow(FACTOR, done, 1 << 64))
            out, done = out[:len(h) - done] + h[done:] * power, done + 1
    return scrambled(out)


def smallest(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` elements from each start."""
    out, done = x, 1
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[:len(out) - step], out[step:]), done + step
    return out


class Runs(NamedTuple):
    """Runs of successive windows that share an anchor."""
    text: np.ndarray  # index of the text
    start: np.ndarray  # first window, in elements from the text's start
    length: np.ndarray  # windows in the run
    anchor: np.ndarray  # hash of the anchor
    digest: np.ndarray  # hash of all windows of the run


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Marks the hashes that are in the sorted array ``known``."""
    table = np.zeros(1 << 20, bool)
    table[known >> np.uint64(44)] = True
    found = table[values >> np.uint64(44)]
    at = np.flatnonzero(found)
    if len(at):
        place = np.minimum(np.searchsorted(known, values[at]), len(known) - 1)
        found[at] = known[place] == values[at]
    return found


def anchored_runs(h: np.ndarray, sizes: np.ndarray, window: int, k: int, common: np.ndarray | None = None) -> Runs:
    """Groups windows by anchor: the stretch of ``k`` elements in a window with
    the smallest hash, the rightmost of equal ones. Stretches whose hashes are in
    the sorted array ``common`` are anchors only of windows that have no others.

    Equal windows have the same anchor at the same place within them, so each
    window needs comparing only with windows of the same anchor.
    """
    grams, inside = stretches(h, k), window - k + 1
    windows = stretches(h, window)
    if not len(windows):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none)
    bits = np.uint64(max(PLACE_BITS, len(h).bit_length()))
    place = np.uint64(1 << int(bits)) - np.uint64(1) - np.arange(len(grams), dtype=np.uint64)
    ranks = grams
    if common is not None:
        ranks = grams >> np.uint64(1) | among(grams, common).astype(np.uint64) << np.uint64(63)
    best = smallest(ranks >> bits << bits | place, inside)
    at = ((1 << int(bits)) - 1 - (best & np.uint64((1 << int(bits)) - 1)).astype(np.int64))
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(windows)]
    whole = np.arange(len(windows)) + window <= ends[text]
    new = np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])]
    first = np.flatnonzero(new)
    digest = np.add.reduceat(scrambled(windows), first)
    length = np.diff(np.r_[first, len(windows)])
    keep = whole[first]
    first, length, digest = first[keep], length[keep], digest[keep]
    of = text[first]
    return Runs(of, first - (ends - sizes)[of], length, grams[at[first]].view(np.int64), digest.view(np.int64))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges start .. start + length - 1."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(int(lengths.sum()))


def covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Marks the elements that at least one of the ranges covers."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.minimum(starts, size), 1)
    np.add.at(change, np.minimum(starts + lengths, size), -1)
    return np.cumsum(change[:size]) > 0
