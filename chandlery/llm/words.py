"""Words of many texts at once, as arrays."""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

POWER = np.uint64(0x9E3779B97F4A7C15)
INVERSE_POWER = np.uint64(pow(int(POWER), -1, 1 << 64))
# Characters split together, at some forty bytes of memory each.
SPLIT_AT_ONCE = 1 << 20


def word_hashes(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end of every word in texts that follow each other.

    ``codes`` has a 64-bit number for each character, 0 between words; ``bounds``
    has the texts' starts and the last one's end. A hash is a polynomial in the
    word's codes, taken from running sums over all characters at once.
    """
    inside = codes != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # A word ends with its text, whatever follows.
    filled = bounds[:-1] < bounds[1:]
    first[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
    last[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * np.full(len(codes), POWER).cumprod(), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * np.full(len(codes), INVERSE_POWER).cumprod()[starts]
    return hashes, starts, ends


def pieces(bounds: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Ranges of texts with at most ``most`` characters together, or of one longer text."""
    cuts = [0]
    while cuts[-1] < len(bounds) - 1:
        fit = int(np.searchsorted(bounds, bounds[cuts[-1]] + most, side="right")) - 1
        cuts.append(max(cuts[-1] + 1, fit))
    return list(zip(cuts, cuts[1:]))


@functools.cache
def _character_codes() -> np.ndarray:
    """An odd 64-bit number for each letter and digit of Unicode, 0 for all else."""
    points = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    codes = (points + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) | np.uint64(1)
    codes[[unicodedata.category(chr(p))[0] not in "LN" for p in range(len(codes))]] = 0
    return codes


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of all texts, each position's word, and the texts' bounds.

    Words are runs of letters and digits, in lower case.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(lowered).to_numpy(zero_copy_only=False))]).astype(np.int64)
    hashes, words, codes, counts = [np.zeros(0, np.uint64)], [], [], [np.zeros(1, np.int64)]
    for low, high in pieces(bounds, SPLIT_AT_ONCE):
        joined = "".join(lowered.slice(low, high - low).to_pylist())
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        own = bounds[low : high + 1] - bounds[low]
        found, starts, ends = word_hashes(_character_codes()[points], own)
        different, at, code = np.unique(found, return_index=True, return_inverse=True)
        codes.append(code + sum(map(len, hashes)))
        hashes.append(different)
        words += [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        counts.append(np.diff(np.searchsorted(starts, own)))
    # One code for a word of several pieces.
    _, at, merged = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    codes = merged[np.concatenate(codes)] if codes else np.zeros(0, np.int64)
    return [words[i] for i in at.tolist()], codes, np.cumsum(np.concatenate(counts))


def counted_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of each text's different words, ascending, and how often it has them.

    Words are those of ``split_words``.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(lowered).to_numpy(zero_copy_only=False))]).astype(np.int64)
    for low, high in pieces(bounds, SPLIT_AT_ONCE):
        joined = "".join(lowered.slice(low, high - low).to_pylist())
        own = bounds[low : high + 1] - bounds[low]
        hashes, starts, _ = word_hashes(_character_codes()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)], own)
        places = np.searchsorted(starts, own).tolist()
        for first, end in zip(places, places[1:]):
            yield np.unique(hashes[first:end], return_counts=True)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of many ranges, end to end."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
