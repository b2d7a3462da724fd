"""Encode texts with a byte-pair SentencePiece model, from a table of prefixes.

Merging has one outcome for every prefix of a text, so each prefix has one last
token.  It is the only token that ends there and stays apart, under the model's
merges, from the last token of the prefix before it.  The table is filled from
left to right and the ids are read off it backwards.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gridtally.llm.row_ids import ids_as_numbers, ids_as_text
from gridtally.llm.token_files import sentencepiece_model

SPACE = "▁"
#: Text units whose ids, and token pairs whose test, a task remembers.
REMEMBERED_UNITS = 1 << 18
REMEMBERED_PAIRS = 1 << 20
#: Rows handed back to Spark at once.
ROWS_OUT = 500


class PieceCodec:
    """Encodes as the model's own library does, without begin or end ids, and decodes."""

    def __init__(self, model_file: str) -> None:
        self._model = model = sentencepiece_model(model_file)
        usable = [i for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self._ids = {model.id_to_piece(i): i for i in usable}
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._matches = ahocorasick.Automaton()
        for piece in self._ids:
            if self._merge(piece) == [piece]:
                self._matches.add_word(piece, piece)
        self._matches.make_automaton()
        self._units = re.compile(self._unit_pattern())
        self._apart = functools.lru_cache(REMEMBERED_PAIRS)(self._stay_apart)
        self._unit_ids = functools.lru_cache(REMEMBERED_UNITS)(self._encode_unit)

    def _unit_pattern(self) -> str:
        """Cuts a text only where no piece can reach across, so that units encode on their own.

        Those places are before a run of space marks, around a character that no
        longer piece holds, and between a letter and a sign that no piece joins.
        """
        if any(SPACE in piece.lstrip(SPACE) for piece in self._ids):
            return r"(?s).+"
        joined, by_letter = set(), set()
        for piece in self._ids:
            for a, b in zip(piece, piece[1:]):
                joined |= {a, b}
                by_letter |= {b} if a.isalpha() else {a} if b.isalpha() else set()
        single = re.escape("".join(c for c in map(chr, range(128)) if c not in joined))
        signs = re.escape("".join(c for c in string.punctuation if c not in by_letter))
        single, signs, letter = (f"[{single}]" if single else "(?!)", f"[{signs}]" if signs else "(?!)",
                                 r"[^\W\d_]")
        edge = rf"{SPACE}|{single}|\Z"
        return (rf"(?s){single}|{SPACE}*{letter}+(?={signs}|{edge})|{SPACE}*{signs}+(?={letter}|{edge})"
                rf"|{SPACE}*(?:(?!{single})[^{SPACE}])+|{SPACE}+")

    def _merge(self, text: str) -> list[str]:
        """The pieces that merging leaves: the best-scored pair first, the leftmost between equals."""
        parts = list(text)
        while True:
            pairs = [(self._scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self._scores]
            if not pairs:
                return parts
            i = -max(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        return self._merge(left + right) == [left, right]

    def _encode_unit(self, unit: str) -> bytes:
        """The ids of one unit, as little-endian 32-bit numbers."""
        last = [""] * (len(unit) + 1)  # the last token of each prefix, by the prefix's length
        for end, piece in self._matches.iter(unit):
            start = end + 1 - len(piece)
            if not last[end + 1] and (not last[start] or self._apart(last[start], piece)):
                last[end + 1] = piece
        ids: list[int] = []
        end = len(unit)
        while end:
            if piece := last[end]:
                ids.append(self._ids[piece])
                end -= len(piece)
            else:  # a character without a piece: its bytes, or the unknown id
                end -= 1
                ids += reversed(self._byte_ids(unit[end]))
        return np.array(ids[::-1], "<i4").tobytes()

    def _byte_ids(self, char: str) -> list[int]:
        ids = [self._model.piece_to_id(f"<0x{b:02X}>") for b in char.encode("utf-8")]
        unknown = self._model.unk_id()
        return [unknown] if unknown in ids else ids

    def encode(self, text: str) -> np.ndarray:
        marked = self._model.normalize(text)
        return np.frombuffer(b"".join(map(self._unit_ids, self._units.findall(marked))), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist())


@functools.cache
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, decoded``: each whole text's token ids and the text they decode to.

    A null text is empty and has no ids.  Characters without a piece become byte
    tokens.  One row comes back per input row; other columns are ignored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(model_file)
        for batch in batches:
            for start in range(0, len(batch), ROWS_OUT):
                rows = batch.iloc[start:start + ROWS_OUT]
                ids = [codec.encode(text or "") for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "ids": ids,
                                    "decoded": [codec.decode(i) for i in ids]})

    return ids_as_numbers(ids_as_text(docs.select("doc_id", "text")).mapInPandas(
        encode, "doc_id string, ids array<int>, decoded string"))
