import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from gridtally.llm.packing import cut, pack_documents, place
from gridtally.llm.token_files import byte_pair_encoding


@pytest.mark.parametrize("tokens,expected", [(1, [(0, 1)]), (8, [(0, 8)]), (9, [(0, 1), (1, 8)]),
                                             (20, [(0, 4), (4, 8), (12, 8)])])
def test_only_the_first_piece_is_short(tokens, expected):
    assert cut(tokens, 8) == expected


def test_each_choice_gives_the_smallest_sum_of_squares():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 33, 400)
    sequence, offset = place(lengths, 32)
    gaps = {}  # open sequences, in a plain replay of the rule
    for i in np.argsort(-lengths, kind="stable"):
        size, chosen = lengths[i], sequence[i]
        fits = {s: g for s, g in gaps.items() if g >= size}

        def squares(s):
            left = [g - size if t == s else g for t, g in gaps.items()]
            return sum(left.count(g) ** 2 for g in set(left) - {0})

        if fits:
            assert chosen in fits and squares(chosen) == min(map(squares, fits))
        else:
            assert chosen not in gaps
        gaps[chosen] = gaps.get(chosen, 32) - size
        assert offset[i] == 32 - gaps[chosen] - size
        if not gaps[chosen]:
            gaps[chosen] = 0
    assert len(set(sequence)) <= 1.02 * lengths.sum() / 32 + 1


def test_pieces_hold_the_tokens_of_whole_documents(spark, make_docs, tokenizer_dir):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "Größe", "don't", "x1", "\n", "  ", "。", "<|endoftext|>"],
                                  k=rng.randint(0, 900))) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(50, None), (51, ""), (52, "word " * 20_000), (53, "a" + " " * 2_000_000 + "b")]
    docs = make_docs(rows)
    pieces = pack_documents(spark, docs, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), group_pieces=30).collect()
    encoder = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert len(by_doc) == len(rows)
    for doc_id, text in rows:
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(by_doc[doc_id], key=lambda p: p.piece)
        assert [(p.start, p.length) for p in own] == cut(len(ids), 1024)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own)
    for own in by_sequence.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 1024


def test_special_token_names_are_one_token(tokenizer_dir):
    encoding = byte_pair_encoding(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    library = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    assert encoding.encode("a <|endoftext|> b", allowed_special="all") == [64, 220, 50256, 275]
    for text in ("<|endoftext|>", "a  <|endoftext|><|endoftext|>\n\n b", "<|endoftext|", "<|ENDOFTEXT|> x"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoding.encode(text, allowed_special="all") == ids


def test_empty_table(spark, make_docs, tokenizer_dir):
    rank_file = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    assert pack_documents(spark, make_docs([]), rank_file).count() == 0
