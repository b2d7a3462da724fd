"""Quality rules: word and line counts, and limits on how well a text compresses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from gridtally.llm.words import WORD, count_repeated_lines, count_repeated_window_words

SYMBOLS = "#*$%&|<>"

#: (bytes, lowest ratio, highest ratio) of compressed to plain size, for text in Latin letters.
#: They enclose stories, news and the drier prose of licences and manuals, which repeats its terms
#: and so compresses further; between two lengths they change with the logarithm of the length.
#: Below the first length no limit holds, because the frame's own bytes outweigh the text.
LIMITS = np.array([
    (200, 0.570, 0.900),
    (300, 0.560, 0.800),
    (500, 0.500, 0.725),
    (1000, 0.450, 0.645),
    (2000, 0.400, 0.570),
    (4000, 0.365, 0.515),
    (8000, 0.345, 0.480),
    (16000, 0.335, 0.450),
    (32000, 0.325, 0.430),
    (128000, 0.300, 0.420),
])
#: The same for scripts whose letters take several bytes.  How far prose compresses differs
#: much between them, so these limits are wide.
WIDE_LIMITS = np.array([
    (200, 0.35, 0.95),
    (500, 0.30, 0.80),
    (1000, 0.25, 0.70),
    (4000, 0.20, 0.65),
    (16000, 0.15, 0.62),
])
#: From this many bytes a character on, a text is in such a script.
WIDE_CHARACTER = 1.3
CHUNK_BYTES = 4096
#: A text fails if this share of its chunks lies outside the limits.
CHUNK_SHARE = 0.5

_RESULT = StructType([
    StructField("n_words", LongType()), StructField("word_chars", LongType()),
    StructField("n_symbols", LongType()), StructField("n_dup_lines", LongType()),
    StructField("n_repeat_words", LongType()), StructField("base_failed", BooleanType()),
    StructField("zstd_ratio", DoubleType()), StructField("odd_chunk_share", DoubleType()),
    StructField("kept", BooleanType())])


def inside_limits(plain: int, packed: int, limits: np.ndarray = LIMITS) -> bool:
    """Whether a text of ``plain`` bytes may compress to ``packed`` bytes."""
    if plain < limits[0, 0]:
        return True
    lengths = np.log(limits[:, 0])
    low, high = (np.interp(np.log(plain), lengths, limits[:, k]) for k in (1, 2))
    return bool(low * plain <= packed <= high * plain)


def judge_text(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """Counts and verdict of one text, in the order of the result's fields."""
    text = text or ""
    words = WORD.findall(text)
    repeated = count_repeated_window_words(words)
    failed = len(words) < 10 or 100 * repeated > 20 * len(words)
    data = text.encode("utf-8", "replace")
    packed = len(compressor.compress(data))
    chunks = [data[i:i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]
    limits = WIDE_LIMITS if len(data) >= WIDE_CHARACTER * len(text) else LIMITS
    odd = sum(not inside_limits(len(c), len(compressor.compress(c)), limits) for c in chunks)
    share = odd / max(1, len(chunks))
    fits = inside_limits(len(data), packed, limits) and share < CHUNK_SHARE
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)),
            count_repeated_lines(text), repeated, failed, packed / max(1, len(data)), share,
            fits and not failed)


@F.pandas_udf(_RESULT)
def _judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in texts:
        yield pd.DataFrame([judge_text(t, compressor) for t in batch], columns=_RESULT.names)


def compression_verdict(text: Column) -> Column:
    """A struct of counts and the verdict ``kept`` for each whole text.

    The base rules fail a text with fewer than ten words or with more than a
    fifth of its words in repeated five-word windows.  The compression limits
    then reject texts whose size under zstandard, as a whole or in half of
    their fixed chunks, is unusually small (repetition) or large (noise) for
    their length.  Null and empty texts have no words and so fail.
    """
    return _judge(text)
