"""Token counts of greedy longest-match word pieces, in time linear in the text.

The vocabulary is a trie with failure links.  Where a word leaves the trie, the
link leads to the place the greedy match would have reached after it took its
next pieces, and a stored number says how many pieces that was.  So a word's
count comes from one walk over its characters, without building any piece.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.llm.token_files import sentencepiece_model
from gridtally.llm.words import WORD

#: Words whose counts a task remembers.
REMEMBERED_WORDS = 1 << 18

_START, _INNER = 0, 1


class WordPieceCounter:
    """Counts the pieces of a word, given the pieces that start words and those that continue them."""

    def __init__(self, starts: Iterable[str], inner: Iterable[str]) -> None:
        self._child: dict[tuple[int, str], int] = {}
        whole = [False, False]
        levels: list[list[tuple[int, int, str]]] = []  # (node, parent, character) by depth
        for root, pieces in ((_START, starts), (_INNER, inner)):
            for piece in filter(None, pieces):
                node = root
                for depth, char in enumerate(piece):
                    parent, node = node, self._child.get((node, char))
                    if node is None:
                        node = self._child[parent, char] = len(whole)
                        whole.append(False)
                        if depth == len(levels):
                            levels.append([])
                        levels[depth].append((node, parent, char))
                whole[node] = True
        self._fail: list[int | None] = [None] * len(whole)
        self._popped = [0] * len(whole)
        for node, parent, char in (entry for level in levels for entry in level):
            if whole[node]:
                self._fail[node], self._popped[node] = _INNER, 1
            else:
                at, popped = self._leave(self._fail[parent], char, self._popped[parent])
                if at is not None:
                    self._fail[node], self._popped[node] = self._child[at, char], popped
        self.count = functools.lru_cache(REMEMBERED_WORDS)(self._count)

    def _leave(self, node: int | None, char: str, popped: int) -> tuple[int | None, int]:
        """Follow failure links from ``node`` until ``char`` can be read, adding up popped pieces."""
        while node is not None and (node, char) not in self._child:
            popped += self._popped[node]
            node = self._fail[node]
        return node, popped

    def _count(self, word: str) -> int:
        """The number of pieces of ``word``; 0 if the greedy match gets stuck."""
        node, total = _START, 0
        for char in word:
            node, total = self._leave(node, char, total)
            if node is None:
                return 0
            node = self._child[node, char]
        while node != _INNER:
            total += self._popped[node]
            node = self._fail[node]
            if node is None:
                return 0
        return total


@functools.cache
def counter_from_model(model_file: str) -> WordPieceCounter:
    """A counter over a SentencePiece vocabulary: pieces marked with a leading space start words."""
    model = sentencepiece_model(model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return WordPieceCounter((p[1:] for p in pieces if p.startswith("▁")),
                            (p for p in pieces if not p.startswith("▁")))


def count_word_pieces(text: Column, model_file: str) -> Column:
    """A struct ``n_words, n_tokens, n_unknown`` for each whole text.

    Words are runs without ASCII white space.  A word that the vocabulary can't
    spell counts as one token and as unknown.  Null and empty texts have none.
    """
    @F.pandas_udf("n_words bigint, n_tokens bigint, n_unknown bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = counter_from_model(model_file)
        for texts in batches:
            rows = []
            for text in texts:
                counts = [counter.count(w) for w in WORD.findall(text or "")]
                unknown = counts.count(0)
                rows.append((len(counts), sum(counts) + unknown, unknown))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown"])

    return count(text)
