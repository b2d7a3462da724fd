"""Stores that persist: replays, later runs, merges and odd beginnings."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridtally.operators.tariffs import tariff_prices
from gridtally.plans import landed
from gridtally.schemas import STATUS_CELL
from gridtally.sinks.documents import append_documents, read_documents
from gridtally.sinks.text import read_text_lines, write_raw_lines
from gridtally.sinks.topics import publish
from gridtally.sinks.wide_column import StatusStore, current_values
from gridtally.sources.lookups import scan_lookups
from gridtally.sources.topics import read_topics
from gridtally.streaming.runs import session_settings

RESULT = ("seq long, batch_id long, meter_id int, tariff string, timestamp string, meter_usage int, "
          "zip_code int, u_price double, avg_price double, exceed_status string")


def results(spark, *rows):
    """Rows of (seq, batch_id, meter_id, usage)."""
    return spark.createDataFrame([(seq, batch, meter, "standard", "t", usage, 1, usage * 2.0, 5.0, "N")
                                  for seq, batch, meter, usage in rows], RESULT)


def stored(spark, folder):
    return Counter((r.batch_id, r.meter_data.split('"meter_usage":')[1].split(",")[0])
                   for r in read_documents(spark, folder).collect())


def test_a_replayed_batch_replaces_its_own_documents(spark, scratch):
    assert read_documents(spark, scratch).count() == 0
    append_documents(results(spark, (1, 1, 7, 10), (1, 1, 7, 10), (2, 2, 7, 20)), scratch)
    append_documents(results(spark, (3, 3, 7, 30)), scratch)
    expected = Counter({(1, "10"): 2, (2, "20"): 1, (3, "30"): 1})
    assert stored(spark, scratch) == expected
    for _ in range(2):
        append_documents(results(spark, (2, 2, 7, 21)), scratch)
        assert stored(spark, scratch) == Counter({(1, "10"): 2, (2, "21"): 1, (3, "30"): 1})


def test_a_job_adds_to_its_output_folder(spark, small_tables, scratch):
    first = landed.sink_document_append(spark, small_tables, scratch).count()
    assert landed.sink_document_append(spark, small_tables, scratch).count() == first
    append_documents(results(spark, (1, -5, 7, 10)), f"{scratch}/documents")
    assert read_documents(spark, f"{scratch}/documents").count() == first + 1


def test_merged_store_is_where_the_next_run_starts(spark, scratch):
    initial = spark.createDataFrame([("7_t", "meta", "note", bytearray(b"old"), 5), ("8_t", "cf", "tariff", bytearray(b"x"), 2**45)],
                                    STATUS_CELL)
    store = StatusStore(spark, scratch, initial)
    store.upsert(results(spark, (1, 1, 7, 10), (2, 1, 7, 20), (3, 1, 8, 5)))
    merged = {(r.row_key, r.qualifier): bytes(r.value) for r in current_values(store.merge()).collect()}
    assert len(merged) == 13 and merged["7_t", "note"] == b"old"
    assert merged["7_t", "meter_usage"] == (20).to_bytes(4, "big") and merged["8_t", "tariff"] == b"standard"
    later = StatusStore(spark, scratch)  # without the first cells: they are in the merged store
    assert {(r.row_key, r.qualifier): bytes(r.value) for r in later.cells().collect()} == merged
    later.upsert(results(spark, (9, 2, 7, 30)))
    usage = {r.row_key: bytes(r.value) for r in later.merge().where("qualifier = 'meter_usage'").collect()}
    assert usage == {"7_t": (30).to_bytes(4, "big"), "8_t": (5).to_bytes(4, "big")}


def test_replaying_an_earlier_batch_changes_nothing(spark, scratch):
    usage = lambda cells: {r.row_key: int.from_bytes(r.value, "big") for r in cells.where("qualifier = 'meter_usage'").collect()}
    first = results(spark, (1, 1, 7, 10), (2, 1, 8, 5))
    store = StatusStore(spark, scratch, spark.createDataFrame(
        [("8_t", "cf", "meter_usage", bytearray(b"old!"), 2**60)], STATUS_CELL))
    store.upsert(first)
    store.upsert(results(spark, (3, 2, 7, 20)))
    before = {tuple(r)[:4] for r in store.cells().collect()}
    store.upsert(first)
    assert {tuple(r)[:4] for r in store.cells().collect()} == before
    assert usage(store.merge()) == {"7_t": 20, "8_t": 5}
    store.upsert(first)  # also after a merge
    assert {tuple(r)[:4] for r in store.cells().collect()} == before
    store.upsert(results(spark, (1, 1, 7, 11), (2, 1, 8, 6)))  # a corrected batch counts where it is the last
    assert usage(store.cells()) == {"7_t": 20, "8_t": 6}


def test_a_job_without_status_cells_table(spark, small_tables, tmp_path):
    for name in ("meter_readings", "tariffs"):
        shutil.copy(f"{small_tables}/{name}.parquet", tmp_path)
    assert landed.usage_status_readings(spark, str(tmp_path)).count() > 0


def test_text_of_a_replayed_batch(spark, scratch):
    assert read_text_lines(spark, scratch).count() == 0
    for batch, line in ((0, "a"), (1, "b"), (0, "a")):
        write_raw_lines(spark.createDataFrame([(line,), (line,)], "line string"), scratch, batch)
    assert sorted(r.line for r in read_text_lines(spark, scratch).collect()) == ["a", "a", "b", "b"]


def test_offsets_stay_distinct_over_publishes(spark, scratch):
    lines = spark.createDataFrame([(str(i),) for i in range(30)], "value string").repartition(3)
    assert [publish(lines, scratch, "t") for _ in range(2)] == [30, 30]
    assert len({r.kafka_offset for r in read_topics(spark, scratch, "t").collect()}) == 60
    assert read_topics(spark, scratch, "nobody-wrote-this").count() == 0


@pytest.mark.parametrize("column", ["standard_price", "other_price"])
def test_a_bad_price_fails_whichever_column_is_read(spark, column):
    tariffs = spark.createDataFrame([(1, "standard", "2"), (2, "peak", "abc")], "seq long, teriff_type string, price string")
    with pytest.raises(Exception, match="tariff price is not a finite number: abc"):
        tariff_prices(tariffs).select(column).collect()


def test_any_named_lookup_collection(spark):
    zips = spark.createDataFrame([(12, "north"), (13, None)], "zip int, area string")
    rows = {(r.collection, r.seq, r.lookup_key, r.lookup_value) for r in scan_lookups({"zips": zips}, "zips,zips").collect()}
    assert rows == {("zips", None, "12", '{"zip":12,"area":"north"}'), ("zips", None, "13", '{"zip":13}')}
    assert spark.table("zips").count() == 2


def test_an_empty_store(spark, scratch):
    assert StatusStore(spark, scratch).cells().count() == 0
    assert StatusStore(spark, scratch, spark.createDataFrame([], STATUS_CELL)).merge().count() == 0


def test_the_lines_of_one_batch_are_read_by_several_tasks(spark, scratch):
    write_raw_lines(spark.range(800).selectExpr("cast(id AS string) AS line").repartition(8), scratch, 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as for a text of any size
        lines = read_text_lines(spark, scratch).withColumn("task", F.spark_partition_id()).collect()
    assert len(lines) == 800 and len({r.task for r in lines}) > 1
