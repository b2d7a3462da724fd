import random
import re
from collections import Counter
from pydoc_data.topics import topics

import pytest
import zstandard
from pyspark.sql import functions as F

from gridtally.llm.compression_rules import compression_verdict, judge_text
from gridtally.llm.words import count_repeated_lines, count_repeated_window_words

COMPRESSOR = zstandard.ZstdCompressor(level=3)


def plain_repeated_words(words, width=5):
    windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    often = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(width)})


@pytest.mark.parametrize("kinds", [2, 3, 9, 5000])
def test_repeated_windows_match_brute_force(kinds):
    rng = random.Random(kinds)
    for length in (0, 4, 5, 6, 40, 300):
        words = [f"w{rng.randrange(kinds)}" for _ in range(length)]
        words += words[:rng.randrange(length + 1)]
        assert count_repeated_window_words(words) == plain_repeated_words(words)


def test_repeated_windows_with_many_kinds_of_words():
    words = [f"w{i}" for i in range(9000)]  # too many kinds for five numbers in 63 bits
    assert count_repeated_window_words(words) == 0
    assert count_repeated_window_words(words + words[100:107]) == 14


def test_repeated_lines_need_a_word_and_equal_text():
    assert count_repeated_lines("a\n\n\na\n a\n \n \na") == 2


def prose(words, seed=1):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_verdicts_by_kind_of_text():
    noise = random.Random(3)
    # Made-up noise: random signs that don't compress, cut into words.
    junk = " ".join("".join(chr(noise.randint(0x4E00, 0x9FFF)) for _ in range(8)) for _ in range(400))
    varied = " ".join(f"word word word word {i % 7} {i % 11} word" for i in range(600))
    verdict = {name: judge_text(text, COMPRESSOR)[-1] for name, text in {
        "prose": prose(600), "short prose": prose(12), "few words": prose(9), "junk": junk,
        "repetitive": varied, "one line again and again": "the same line\n" * 50, "empty": ""}.items()}
    assert verdict == {"prose": True, "short prose": True, "few words": False, "junk": False,
                       "repetitive": False, "one line again and again": False, "empty": False}


@pytest.mark.parametrize("signs,length", [("0123456789abcdef", 4000), ("0123456789abcdef", 40_000),
                                          ("abcdefghijklmnopqrstuvwxyz", 2000), ("abcdefghijklmnopqrstuvwxyz", 20_000),
                                          ("0123456789", 12_000)])
def test_random_signs_are_noise(signs, length):
    rng = random.Random(length)
    # Made-up noise, cut into words.
    noise = " ".join("".join(rng.choices(signs, k=rng.randint(2, 9))) for _ in range(length))[:length]
    assert not judge_text(noise, COMPRESSOR)[-1]


@pytest.mark.parametrize("length", [500, 1000, 2000, 4000, 8000, 16_000])
def test_manuals_are_ordinary_text(length):
    """Running sentences of Python's own language reference, which every installation has."""
    paragraphs = [" ".join(p.split()) for topic in topics.values() for p in re.split(r"\n\s*\n", topic)]
    sentences = [p for p in dict.fromkeys(paragraphs) if len(p) > 120 and p.endswith(".")
                 and len(re.findall(r"(?<!\S)[A-Za-z]+[.,;:]?(?!\S)", p)) > 0.85 * len(p.split())]
    text = "\n\n".join(sentences)
    verdicts = [judge_text(text[i:i + length], COMPRESSOR) for i in range(0, len(text) - length, length)]
    good = [v[-1] for v in verdicts if not v[5]]
    assert good and sum(good) >= 0.95 * len(good)


def test_mild_repetition_fails_without_repeated_windows():
    rng = random.Random(6)
    text = " ".join(rng.choices(prose(150).split(), k=1500))
    verdict = judge_text(text, COMPRESSOR)
    assert not verdict[5] and not verdict[-1]


def test_column_counts_whole_texts(make_docs):
    long = prose(30_000)
    docs = make_docs([(1, None), (2, ""), (3, "a # b*\n\na # b*"), (4, long), (5, long)])
    rows = {r.doc_id: r.v for r in docs.select("doc_id", compression_verdict(F.col("text")).alias("v")).collect()}
    assert (rows[1].n_words, rows[1].base_failed, rows[1].kept) == (0, True, False)
    assert rows[1] == rows[2]
    assert (rows[3].n_words, rows[3].word_chars, rows[3].n_symbols, rows[3].n_dup_lines) == (6, 8, 4, 1)
    assert rows[4].word_chars == sum(map(len, re.findall(r"\S+", long))) and rows[4] == rows[5]
    assert make_docs([]).select(compression_verdict(F.col("text"))).count() == 0
