"""Runnable corpus jobs, each a function of (spark, tables_dir).

``tables_dir`` holds one Parquet table per input name, such as ``documents``
(doc_id, text, lang, source, n_chars).  Results carry ids, counts and digests;
the operators in this package return the texts and spans themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.compression_rules import compression_verdict
from gridtally.llm.exact_dedup import group_exact_copies
from gridtally.llm.filter_audit import FilterCounters, filter_interactions
from gridtally.llm.impact_index import build_index, search
from gridtally.llm.language_id import fit_language_model, predict_language
from gridtally.llm.near_dedup import near_duplicate_classes
from gridtally.llm.packing import pack_documents
from gridtally.llm.rule_ensemble import document_statistics, fit_rules
from gridtally.llm.sentencepiece_codec import encode_and_decode
from gridtally.llm.token_files import tokenizer_file
from gridtally.llm.warc import find_revisits, make_folder, normalise_archives, read_pages, write_archives
from gridtally.llm.wordpiece import count_word_pieces
from gridtally.sources.stored_streams import stream_table
from gridtally.tables import read_table
from gridtally.workspace import new_run_dir

#: Micro-batches that the filter audit cuts a stored table into.
AUDIT_BATCHES = 4

#: What :func:`exact_copies` returns, in plain SQL.
EXACT_COPIES_SQL = """
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS content
      FROM documents) d
WINDOW same AS (PARTITION BY content)
"""

#: What :func:`nearest_embeddings` returns, in plain SQL.
NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
  WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
  SELECT q.vec_id AS query_id, v.vec_id, CAST(list_inner_product(q.vector, v.vector) AS BIGINT) AS score
  FROM v q JOIN v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

#: What :func:`filter_audit` returns, in plain SQL.
FILTER_AUDIT_SQL = """
WITH d AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), failures AS (
  SELECT part, [CASE WHEN len(words) < 50 THEN 'A' END,
                CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
                CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text) THEN 'C' END,
                CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
                CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END] AS failed,
         coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
  FROM d LEFT JOIN labels USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
  FROM letters a JOIN letters b ON b.l <> a.l JOIN letters c ON c.l NOT IN (a.l, b.l)
  JOIN letters d ON d.l NOT IN (a.l, b.l, c.l) JOIN letters e ON e.l NOT IN (a.l, b.l, c.l, d.l)
), counted AS (
  SELECT part, [l FOR l IN failed IF l IS NOT NULL] AS failed, good, toxic, count(*) AS n
  FROM failures GROUP BY ALL
), stepped AS (
  SELECT part, filter_order, step, n, good, toxic, len(failed) AS failures,
         list_contains(failed, filter_order[step]) AS own,
         len([l FOR l IN failed IF instr(filter_order, l) < step]) > 0 AS gone
  FROM counted CROSS JOIN orders CROSS JOIN range(1, 6) s(step)
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step,
       CAST(coalesce(sum(n) FILTER (WHERE NOT own AND NOT gone), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(n) FILTER (WHERE own AND NOT gone), 0) AS BIGINT) AS removed,
       CAST(coalesce(sum(n) FILTER (WHERE own AND gone), 0) AS BIGINT) AS redundant,
       CAST(coalesce(sum(n) FILTER (WHERE own AND failures = 1), 0) AS BIGINT) AS unique_fails,
       CAST(coalesce(sum(n) FILTER (WHERE own AND NOT gone AND good), 0) AS BIGINT) AS good_lost,
       CAST(coalesce(sum(n) FILTER (WHERE own AND NOT gone AND toxic), 0) AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM stepped GROUP BY part, filter_order, step
"""


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return group_exact_copies(read_table(spark, tables_dir, "documents"))


def compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return (docs.select("doc_id", compression_verdict(F.col("text")).alias("v"))
            .select("doc_id", "v.*"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    return (docs.select("doc_id", is_held_out().alias("held_out"),
                        predict_language(spark, model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1,024 tokens."""
    return pack_documents(spark, read_table(spark, tables_dir, "documents"),
                          tokenizer_file("byte_bpe_50k.tiktoken"))


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many greedy word pieces every document takes."""
    docs = read_table(spark, tables_dir, "documents")
    counts = count_word_pieces(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", counts.alias("c")).select("doc_id", "c.*")


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"),
                              tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document, and which one stays."""
    return near_duplicate_classes(spark, read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels of those not held out.

    A document counts as good from a score of 0.3 on.
    """
    path = new_run_dir(spark, "statistics")
    document_statistics(read_table(spark, tables_dir, "documents")).write.parquet(path)
    statistics = spark.read.parquet(path)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_rules(spark, statistics.join(labels.where(~is_held_out()), "doc_id"))
    return (statistics.select("doc_id", is_held_out().alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, by inner product."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    path = f"{new_run_dir(spark, 'embeddings')}/index"
    build_index(embeddings).write.parquet(path)
    return search(spark.read.parquet(path), embeddings.where("vec_id % 50 = 0"), 5)


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order."""
    docs = read_table(spark, tables_dir, "documents")
    counters = FilterCounters(spark, new_run_dir(spark, "filter-audit"), read_table(spark, tables_dir, "labels"),
                              docs.count())
    files = -(-len(docs.inputFiles()) // AUDIT_BATCHES)
    counters.run(stream_table(spark, tables_dir, "documents", docs.schema, files))
    return filter_interactions(spark, counters.counts())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, digest and record type of every page, archived, normalised and read back."""
    folder = new_run_dir(spark, "warc")
    make_folder(f"{folder}/raw")
    write_archives(find_revisits(read_table(spark, tables_dir, "pages")), f"{folder}/raw").write.parquet(f"{folder}/archives")
    index = normalise_archives(spark, spark.read.parquet(f"{folder}/archives"), f"{folder}/normalised")
    return read_pages(index).drop("html")
