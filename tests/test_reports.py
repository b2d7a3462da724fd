"""Reports on small inputs with results written out."""

from gridtally.operators.exports import wide_column_cells
from gridtally.plans import landed
from gridtally.plans.reports import file_report, profile_fields, reconcile, registered_users, top_exceeders
from gridtally.sinks.wide_column import StatusStore
from gridtally.sources.text_dir import read_text_dir
from gridtally.tables import read_table

RESULT = ("seq long, batch_id long, meter_id int, tariff string, timestamp string, meter_usage int, "
          "zip_code int, u_price double, avg_price double, exceed_status string")


def test_top_exceeders_rank_ties_by_meter_and_survive_odd_text(spark):
    # Made-up documents with quotes, backslashes and commas in their texts.
    docs = [(1, '{"meter_id":%d,"tariff":"a\\"\\\\,é","timestamp":"t,","meter_usage":1,"zip_code":%d,'
                '"u_price":2.5,"avg_price":1.0,"exceed_status":"%s"}' % row)
            for row in [(9, 1, "Y"), (9, 1, "Y"), (4, 1, "Y"), (3, 1, "Y"), (5, 1, "N"), (4, 2, "Y"), (6, 3, "N")]]
    frame = spark.createDataFrame(docs, "batch_id long, meter_data string")
    assert sorted(map(tuple, top_exceeders(frame, 2).collect())) == [(1, 1, 9, 2, 5.0), (1, 2, 3, 1, 2.5), (2, 1, 4, 1, 2.5)]


def test_users_by_meter(spark):
    rows = [("007", "b"), (" 7 ", "a"), ("7", "a"), ("7", None), ("7\t", "tab"), ("-7", "sign"), ("x", "y"), ("99999999999", "big"), ("8", None)]
    got = registered_users(spark.createDataFrame(rows, "meter_id string, user_info string")).collect()
    assert [(r.meter_id, r.users) for r in got] == [(7, ["a", "b"])]


def test_reconciling_lists_each_kind_of_difference(spark):
    row = lambda meter, flag, seq=1: (seq, 1, meter, "standard", "t", 10, 1, 20.0, 5.0, flag)
    old = spark.createDataFrame([row(1, "Y"), row(2, "N"), row(3, "N")], RESULT)
    cells = wide_column_cells(old).selectExpr("*", "5L AS version").where("row_key != '2_t' OR qualifier != 'tariff'")
    new = spark.createDataFrame([row(1, "N"), row(1, "Y", 2), row(2, "N"), row(4, "Y")], RESULT)
    assert {tuple(r) for r in reconcile(new, cells).collect()} == {
        ("2_t", "changed", "N", "N"), ("3_t", "no_result", None, "N"), ("4_t", "not_stored", "Y", None)}


def test_after_an_upsert_only_unmatched_keys_differ(spark, small_tables, scratch):
    results = landed.landed_results(spark, small_tables)
    cells = read_table(spark, small_tables, "status_cells")
    before = {tuple(r) for r in reconcile(results, cells).collect() if r.difference == "no_result"}
    store = StatusStore(spark, scratch, cells)
    store.upsert(results)
    assert {tuple(r) for r in reconcile(results, store.merge()).collect()} == before


def test_report_of_a_live_directory(spark, scratch, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"meter_id,tariff\n\n7,standard,t,1,1\r\n \n\r\n")
    row = file_report(read_text_dir(spark, str(tmp_path)), f"{scratch}/quarantine").first()
    assert tuple(row)[1:] == (5, 2, 1, 2, 1)
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == [1, 4]


def test_profile_counts_exactly(spark):
    frame = spark.createDataFrame([("a", 1), ("a", None), ("a ", None), ("", None)], "`x.y` string, n int")
    assert {tuple(r) for r in profile_fields(frame, "c").collect()} == {("c", "x.y", 4, 0, 3), ("c", "n", 4, 3, 1)}
    assert {tuple(r)[2:] for r in profile_fields(frame.limit(0), "c").collect()} == {(0, 0, 0)}
