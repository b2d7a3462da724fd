"""Counts over the words and lines of one text, used inside Spark tasks."""

from __future__ import annotations

import re

import numpy as np

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed
#: and carriage return.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def count_repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line in seen:
            repeated += 1
        elif WORD.search(line):
            seen.add(line)
    return repeated


def count_repeated_window_words(words: list[str], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur at least twice, first ones included.

    Windows are compared exactly: each gets a number built from the numbers of
    its words, re-ranked whenever it would outgrow 63 bits.
    """
    windows = len(words) - width + 1
    if windows < 2:
        return 0
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    key, span = codes[:windows], len(numbers)
    for i in range(1, width):
        if span * len(numbers) >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
            span = int(key.max()) + 1
        key = key * len(numbers) + codes[i:i + windows]
        span *= len(numbers)
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(key, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))
