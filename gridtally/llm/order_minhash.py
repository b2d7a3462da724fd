"""Order MinHash sketches of texts, and the alignment that verifies a candidate pair.

A text is the sequence of its five-word shingles, each labelled with how many
times it occurred before, so that every element occurs once.  A sketch entry
samples the few elements with the smallest random ranks and keeps them in text
order.  Two texts agree on an entry when they share those elements in the same
order, which is likely only if one becomes the other by few edits.
"""

from __future__ import annotations

import functools
import itertools
import string
from bisect import bisect_left

import numpy as np
import xxhash

SHINGLE_WORDS = 5
#: Sampled elements per entry, and entries per text.  A pair of long texts of similarity 0.8
#: agrees on an entry with probability 0.8 ** SAMPLED, and misses all of them once in 14,000
#: times.  The fewer elements, the more often: once in 1,500 times at 15 elements.
SAMPLED = 5
ENTRIES = 24
SIMILARITY = 0.8
#: Up to this many elements in both texts together, similar texts differ in two at most, and
#: :func:`remainders` finds every pair.
FEW_ELEMENTS = 14

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_RANKS = (np.random.default_rng(7).integers(1, 2**63, ENTRIES, np.uint64) << np.uint64(1)) | np.uint64(1)
#: Elements whose ranks are held at once.
_BLOCK = 1 << 20

_word_hash = functools.lru_cache(1 << 17)(xxhash.xxh3_64_intdigest)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def text_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; a text of punctuation alone keeps it."""
    data = (text or "").lower().encode("utf-8", "replace")
    return data.translate(_BLANKS).split() or data.split()


def labelled_shingles(words: list[bytes]) -> np.ndarray:
    """A distinct number for each shingle and occurrence, in text order.

    A text shorter than a shingle is one shingle; one without words has none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(_word_hash, words), np.uint64, len(words))
    size = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(size, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        shingles = _mix(shingles + codes[i:i + size])
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not fresh.all():
        place = np.arange(size)
        occurrence = np.empty(size, np.uint64)
        occurrence[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
        shingles = _mix(shingles + occurrence)
    return shingles


def sketch(elements: np.ndarray) -> np.ndarray:
    """One number per entry: the sampled elements in text order."""
    if not len(elements):
        return np.zeros(ENTRIES, np.uint64)
    take = min(SAMPLED, len(elements))
    step = max(1, _BLOCK // len(elements))
    result = []
    for start in range(0, ENTRIES, step):
        ranks = elements[None, :] * _RANKS[start:start + step, None]
        chosen = np.sort(np.argpartition(ranks, take - 1, axis=1)[:, :take], axis=1)
        entry = np.zeros(len(ranks), np.uint64)
        for column in elements[chosen].T:
            entry = _mix(entry + column)
        result.append(entry)
    return np.concatenate(result)


@functools.cache
def _choices(size: int, left_out: int) -> np.ndarray:
    return np.array(list(itertools.combinations(range(size), size - left_out)))


def remainders(elements: np.ndarray) -> list[list[int]]:
    """For a text of few elements, numbers for what remains in text order without 0, 1 and 2 of them.

    Only remainders that a similar text can share are listed.  Longer texts, and those
    too short to be similar to another one, have none.
    """
    size = len(elements)
    if not 4 <= size <= FEW_ELEMENTS:
        return []
    result = []
    for left_out in range(3):
        entry = np.zeros(0, np.uint64)
        if size >= 5 * left_out:
            chosen = elements[_choices(size, left_out)]
            entry = np.zeros(len(chosen), np.uint64)
            for column in chosen.T:
                entry = _mix(entry + column)
        result.append(entry.view(np.int64).tolist())
    return result


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared elements in one common order, as a share of all elements of both texts.

    Only a band of the alignment is looked at: a pair of at least similarity
    ``least`` never shifts an element further than the insertions and deletions
    that this allows.  Below ``least`` the result may be too low.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    shared_least = least * total / (1 + least)
    if min(len(a), len(b)) < shared_least:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(at_a - at_b) <= total - 2 * shared_least
    at_a, at_b = at_a[inside], at_b[inside]
    path = at_b[np.argsort(at_a)]
    shared = len(path)
    if shared >= shared_least and (path[1:] < path[:-1]).any():
        ends: list[int] = []  # the smallest end of a common run of each length
        for place in path.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        shared = len(ends)
    return shared / (total - shared)
