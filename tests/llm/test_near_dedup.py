import random
from difflib import SequenceMatcher

import numpy as np
import pytest

from gridtally.llm import near_dedup
from gridtally.llm import components
from gridtally.llm.components import connected_components
from gridtally.llm.near_dedup import drop_near_copies, near_duplicate_classes
from gridtally.llm.order_minhash import (ENTRIES, aligned_similarity, labelled_shingles, sketch,
                                         text_words)
from gridtally.llm.rare_elements import SLOTS, rare_keys, rarest


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count)]


def edited(text, edits, seed):
    """The text with some words replaced, dropped or added."""
    rng, text = random.Random(seed), list(text)
    for n in range(edits):
        at = rng.randrange(len(text))
        text[at:at + rng.randint(0, 1)] = [f"new{seed}x{n}"] * rng.randint(0, 1)
    return text


def elements(text):
    return labelled_shingles(text_words(" ".join(text)))


@pytest.mark.parametrize("edits", [0, 1, 4, 12])
def test_alignment_matches_a_full_one(edits):
    a = words(300, 1) + words(300, 1)[:50]
    x, y = elements(a), elements(edited(a, edits, edits))
    blocks = SequenceMatcher(None, x.tolist(), y.tolist(), autojunk=False).get_matching_blocks()
    shared = sum(b.size for b in blocks)
    exact = shared / (len(x) + len(y) - shared)
    if exact >= 0.8:
        assert aligned_similarity(x, y) == pytest.approx(exact, abs=0.01)
    else:
        assert aligned_similarity(x, y) < 0.81


def test_order_matters_and_repeats_are_told_apart():
    a, b = words(200, 1), words(200, 2)
    assert aligned_similarity(elements(a + b), elements(b + a)) < 0.8
    assert len(set(elements(["same"] * 500).tolist())) == 496
    assert aligned_similarity(elements([]), elements([])) == 1.0


def test_sketches_agree_as_often_as_texts_are_similar():
    agree, expected = [], []
    for seed in range(60):
        a = words(250, seed)
        x, y = elements(a), elements(edited(a, 5, seed))
        agree.append(np.mean(sketch(x) == sketch(y)))
        expected.append(aligned_similarity(x, y, 0.1) ** 5)
    assert len(sketch(x)) == ENTRIES
    assert np.mean(agree) == pytest.approx(np.mean(expected), abs=0.05)


def test_classes_match_brute_force(spark, make_docs):
    rows, base = [], [words(120, s) for s in range(6)]
    for i in range(90):
        rows.append((i, " ".join(edited(base[i % 6], i % 5, i))))
    rows += [(100 + i, " ".join(words(80, 500 + i) + base[0][:60])) for i in range(20)]  # a shared passage
    rows += [(200, None), (201, ""), (202, "One. TWO three"), (203, "one two, three"), (204, "?!"), (205, "?!"),
             (206, " ".join(words(40_000, 77))), (207, " ".join(edited(words(40_000, 77), 300, 3))), (0, rows[0][1])]
    data = {i: elements(text_words(t) and [w.decode() for w in text_words(t)]) if t and t != "?!" else t or ""
            for i, t in rows}
    label = {i: i for i in data}
    for a in sorted(data):
        for b in sorted(data):
            if a < b and label[a] != label[b]:
                x, y = data[a], data[b]
                same = x == y if isinstance(x, str) or isinstance(y, str) else aligned_similarity(x, y) >= 0.8
                if same is True or same is np.True_:
                    old, new = max(label[a], label[b]), min(label[a], label[b])
                    label = {k: new if v == old else v for k, v in label.items()}
    got = near_duplicate_classes(spark, make_docs(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == label
    assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_every_pair_of_short_near_copies_is_found(spark, make_docs):
    rows, expected = [], {}
    for n in range(300):
        base = words(8 + n % 11, 1000 + n)
        other = [base[:-1], base[1:], base[:-2], base[1:-1], base[:-1] + ["new"], ["new"] + base[1:]][n % 6]
        rows += [(2 * n, " ".join(base)), (2 * n + 1, " ".join(other))]
        same = aligned_similarity(elements(base), elements(other)) >= 0.8
        expected |= {2 * n: 2 * n, 2 * n + 1: 2 * n + (not same)}
    rows += [(1000 + i, f"one two three four five six seven eight x{i}") for i in range(30)]  # 4 of 6 shared
    expected |= {1000 + i: 1000 + i for i in range(30)}
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark, make_docs(rows)).collect()}
    assert got == expected


def test_blocks_of_a_large_bucket(spark, make_docs, monkeypatch):
    monkeypatch.setattr("gridtally.llm.near_dedup.BLOCK_MEMBERS", 4)
    base = words(150, 9)
    docs = make_docs([(i, " ".join(edited(base, 3, i))) for i in range(40)])
    whole = near_duplicate_classes(spark, docs)
    monkeypatch.undo()
    assert sorted(whole.collect()) == sorted(near_duplicate_classes(spark, docs).collect())


def test_pages_of_one_template_are_not_all_compared(spark, make_docs, monkeypatch):
    template, compared, plain = words(200, 1), [], near_dedup.unsettled_buckets

    def counting(*args):
        found = plain(*args)
        members = found.groupBy("bucket").count().select("count").collect()
        compared.append(sum(r[0] * (r[0] - 1) // 2 for r in members))
        return found

    monkeypatch.setattr(near_dedup, "unsettled_buckets", counting)
    monkeypatch.setattr(near_dedup, "SPLIT_MEMBERS", 8)
    for count in (400, 800):
        pages = [template + words(100, 10 + i) for i in range(count)]
        rows = [(i, " ".join(page)) for i, page in enumerate(pages)]
        rows += [(10_000 + i, " ".join(edited(pages[i], 3, i))) for i in range(0, count, 4)]
        got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark, make_docs(rows)).collect()}
        expected = {i: i if i < 10_000 else i - 10_000 for i, _ in rows}
        assert got == expected
    assert compared[1] < 3 * compared[0] + 1000 and compared[1] < 20 * 800


@pytest.mark.parametrize("size", [1, 4, 5, 9, 100, 301])
def test_similar_texts_share_a_rare_element(size):
    rng = np.random.default_rng(size)
    seen = rng.integers(2, 9, SLOTS)
    for _ in range(50):
        a = rng.integers(0, 2**63, size)
        lost = rng.integers(0, size // 9 + 1)  # as many are new: at least 0.8 stay shared
        b = np.concatenate([rng.permutation(a)[lost:], rng.integers(0, 2**63, lost)])
        assert np.intersect1d(rarest(a, seen, 0.8), rarest(b, seen, 0.8)).size


def test_a_class_of_near_copies_adds_no_keys_of_its_own(spark):
    common, own = np.arange(1, 41) << 20, np.arange(101, 261) << 20
    others = [np.append(common, (np.arange(160) + 1000 * n) << 20) for n in range(1, 4)]
    partner = np.append(others[0][:-4], np.arange(5001, 5005) << 20)  # similar to the first, in another class

    def keys(copies):
        texts = [(n, 0, np.append(common, own).tolist()) for n in range(copies)]
        texts += [(1000 + n, 1000 + n, e.tolist()) for n, e in enumerate([*others, partner])]
        found = rare_keys(spark, spark.createDataFrame(texts, "id long, class_id long, elements array<long>"), 0.8)
        return {(r.id, r.key) for r in found.collect()}

    few, many = keys(2), keys(60)
    assert few == many
    assert {key for n, key in many if n == 1000} & {key for n, key in many if n == 1003}


def test_empty_table_and_whole_rows(spark, make_docs):
    assert near_duplicate_classes(spark, make_docs([])).count() == 0
    docs = make_docs([(1, "a b c"), (2, "A, b c!"), (3, "other")])
    left = drop_near_copies(spark, docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_components_of_a_long_chain(spark):
    rng = random.Random(4)
    names = rng.sample(range(1000), 60)
    links = [(a, b) for a, b in zip(names[:40], names[1:40])] + [(b, a) for a, b in zip(names[40:], names[41:])]
    found = {r.id: r.class_id for r in connected_components(spark, spark.createDataFrame(links, "x long, y long")).collect()}
    expected = {n: min(part) for part in (names[:40], names[40:]) for n in part if n != min(part)}
    assert found == expected


def test_finished_components_take_no_further_round(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(components, "new_run_dir", lambda spark, job: str(tmp_path))
    links = spark.createDataFrame([(1, 5), (5, 1), (6, 1), (2, 3), (4, 4)], "x long, y long")
    assert {tuple(r) for r in connected_components(spark, links).collect()} == {(5, 1), (6, 1), (3, 2)}
    assert [path.name for path in tmp_path.iterdir()] == ["0"]
