"""The corpus jobs over stored tables, and the pipeline's stages."""

import random

import pytest

import corpus_pipeline
from compare import diff
from gridtally.llm import jobs
from gridtally.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_copies_match_plain_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, spark_only, sql_only = diff(jobs.exact_copies(spark, tables), tables, jobs.EXACT_COPIES_SQL)
    assert not spark_only and not sql_only


@pytest.mark.parametrize("job", [jobs.near_copies, jobs.document_languages, jobs.document_quality,
                                 jobs.compression_quality, jobs.word_piece_counts, jobs.sentencepiece_round_trip])
def test_every_document_has_one_row(spark, small_tables, job):
    ids = lambda frame: sorted(r.doc_id for r in frame.select("doc_id").collect())
    assert ids(job(spark, small_tables)) == ids(read_table(spark, small_tables, "documents"))


def test_pipeline_drops_bad_and_repeated_documents_only(spark, make_docs, tmp_path):
    def prose(seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(120))

    # Made-up documents: clean ones, copies of the first, and texts that the rules reject.
    rows = [(1, prose(1), "en"), (2, prose(2), "en"), (3, prose(3), "fr"), (4, prose(1) + "\n", "en"),
            (5, prose(1), "en"), (6, prose(1) + " one more word", "en"), (7, "spam spam " * 90, "en"),
            (8, "12 34", "en"), (9, None, None), (2, prose(2), "en")]
    docs = make_docs(rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == make_docs([]).columns, name
    assert sorted(r.doc_id for r in docs.collect()) == [1, 2, 3]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 2, 3}


def test_pipeline_drops_languages_it_never_learned(spark, make_docs):
    def text(syllables, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(80))

    # Made-up languages: each has its own syllables.  The third has no labelled text.
    learned = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ei", "tz"]}
    rows = [(i, text(learned[lang], i), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(100, text(learned["aa"], 100)), (101, text(learned["bb"], 101)), (200, text(["mo", "sat", "ir", "ek"], 200)),
             (201, text("abcdefghijklmnopqrstuvwxyz", 201)), (202, "сегодня хорошая погода " * 9)]
    left = corpus_pipeline.keep_known_languages(spark, make_docs(rows), "")
    assert sorted(r.doc_id for r in left.collect()) == [*range(40), 100, 101]
