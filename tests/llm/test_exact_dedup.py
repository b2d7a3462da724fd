import hashlib
import re

from gridtally.llm.exact_dedup import drop_exact_copies, group_exact_copies

ROWS = [(5, "a  b\tc"), (3, "a b c"), (9, "a b c"), (4, " a b c"), (7, None), (2, ""), (8, "x" * 200_000),
        (6, "x" * 200_000), (1, "A b c"), (10, "a b c"), (11, "a\x0b\r\n b c"), (12, "a b c"), (12, "a b c")]


def expected(rows):
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    result = []
    for i, text in texts:
        group = [j for j, other in texts if other == text]
        result.append((i, min(group), len(group), i == min(group), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(result)


def test_groups_match_plain_comparison(make_docs):
    assert sorted(map(tuple, group_exact_copies(make_docs(ROWS)).collect())) == expected(ROWS)


def test_large_group_over_many_salts(make_docs):
    rows = [(i, "same text" if i % 3 else f"text {i}") for i in range(300)]
    assert sorted(map(tuple, group_exact_copies(make_docs(rows, 20), salts=7).collect())) == expected(rows)


def test_dropping_copies_keeps_rows_whole(make_docs):
    docs = make_docs(ROWS)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, _, _, kept, _ in set(expected(ROWS)) if kept)


def test_empty_table_and_missing_ids(make_docs):
    assert group_exact_copies(make_docs([])).count() == 0
    rows = group_exact_copies(make_docs([(None, "t"), (4, "t"), (None, "only")])).collect()
    assert sorted((r.doc_id is None, r.keep_id, r.kept) for r in rows if r.keep_id) == [
        (False, 4, True), (True, 4, False)]
    assert [r.kept for r in rows if r.keep_id is None] == [True]
