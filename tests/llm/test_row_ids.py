"""Large ids stay exact beside rows that have none."""

import os

import pytest

from gridtally.llm.near_dedup import near_duplicate_classes
from gridtally.llm.packing import pack_documents
from gridtally.llm.sentencepiece_codec import encode_and_decode

LARGE = 2**60 + 1


@pytest.mark.parametrize("operator", [
    lambda spark, docs, files: near_duplicate_classes(spark, docs),
    lambda spark, docs, files: pack_documents(spark, docs, os.path.join(files, "byte_bpe_50k.tiktoken")),
    lambda spark, docs, files: encode_and_decode(docs, os.path.join(files, "piece_bpe_32k.model"))],
    ids=["near copies", "packing", "tokens"])
def test_ids(spark, make_docs, tokenizer_dir, operator):
    docs = make_docs([(None, "one"), (LARGE, "two"), (LARGE + 1, "three"), (None, None)], partitions=1)
    ids = [r.doc_id for r in operator(spark, docs, tokenizer_dir).collect()]
    assert sorted(ids, key=str) == [LARGE, LARGE + 1, None, None]
