import os
import random

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from gridtally.llm.sentencepiece_codec import PieceCodec, encode_and_decode
from gridtally.llm.wordpiece import WordPieceCounter, count_word_pieces

FRAGMENTS = [" ", "  ", "\n", "\t", "\r", "▁", "a", "b", "the", "ing", "(", ");", "{", "\x00", "é", "中", "文", "😀",
             "ﬁ", "Ⅳ", "<s>", "</s>", "<unk>", "<0x0A>", "12", " //", "*/", "\xa0", "　", "it's", "don't"]


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_encoding_equals_the_library(model_file):
    library, codec, rng = sentencepiece.SentencePieceProcessor(model_file=model_file), PieceCodec(model_file), random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 15))) for _ in range(3000)]
    texts += ["", "a" * 3000, "the" * 2000, "".join(chr(rng.randint(1, 0xD7FF)) for _ in range(3000))]
    for text in texts:
        assert codec.encode(text).tolist() == library.encode(text), repr(text[:80])


def test_round_trip_of_a_table(make_docs, model_file):
    rows = [(1, None), (2, ""), (3, "two  words\n"), (3, "two  words\n"), (4, "long text " * 20_000)]
    got = encode_and_decode(make_docs(rows), model_file).collect()
    assert sorted((r.doc_id, r.decoded) for r in got) == sorted((i, t or "") for i, t in rows)
    assert encode_and_decode(make_docs([]), model_file).count() == 0


def test_counts_equal_greedy_matching():
    rng = random.Random(8)
    for _ in range(60):
        pieces = lambda: {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        starts, inner = pieces(), pieces()
        counter = WordPieceCounter(starts, inner)
        vocab = {p: i + 1 for i, p in enumerate([*starts, *("##" + p for p in inner)])} | {"[UNK]": 0}
        greedy = tokenizers.models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=1000)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randint(1, 14)))
            found = [token.value for token in greedy.tokenize(word)]
            assert counter.count(word) == (0 if found == ["[UNK]"] else len(found)), (word, starts, inner)


def test_count_column(make_docs, model_file):
    docs = make_docs([(1, None), (2, "the the\tthe"), (3, "\U0001F9FF the"), (4, "the " * 100_000)])
    rows = {r.doc_id: tuple(r.c) for r in docs.select(
        "doc_id", count_word_pieces(F.col("text"), model_file).alias("c")).collect()}
    assert rows == {1: (0, 0, 0), 2: (3, 3, 0), 3: (2, 2, 1), 4: (100_000, 100_000, 0)}
