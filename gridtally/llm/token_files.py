"""Readers for vocabulary files of public tokenizers, used inside Spark tasks."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

#: How a text is split before byte pairs merge: contractions, then letters, digits or signs
#: with a leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Names that stand for one token of their own wherever a text holds them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def byte_pair_encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-pair encoding whose file lists one base64 token and its rank per line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


@functools.cache
def _whole_tokenizer(file: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(file)


def byte_pair_ids(rank_file: str, text: str) -> np.ndarray:
    """Token ids of a whole text; a special token's name inside it is that one token.

    The fast encoder refuses texts with very long runs of white space.  The slower
    one takes them, from the JSON file of the same vocabulary beside ``rank_file``.
    """
    try:
        return byte_pair_encoding(rank_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        whole = _whole_tokenizer(f"{os.path.splitext(rank_file)[0]}.json")
        return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.cache
def sentencepiece_model(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)
