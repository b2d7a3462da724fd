"""Reading a real drop directory and publishing to topic folders."""

import os
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtally.operators.lines import lines_directly_in, non_empty
from gridtally.sinks.new_files import NewFileLoader
from gridtally.sinks.topics import publish
from gridtally.functions.pricing import TariffPrices
from gridtally.plans.files import load_new_files, status_of_lines
from gridtally.sources import text_dir
from gridtally.sources.text_dir import read_text_dir
from gridtally.sources.topics import read_topics, topic_names


def make_drop_dir():
    root = tempfile.mkdtemp(prefix="gridtally-drop-")
    with open(os.path.join(root, "a.csv"), "w", newline="") as f:
        f.write("a\n\n \nb\r\n")
    with open(os.path.join(root, ".hidden.csv"), "w", newline="") as f:
        f.write("h1\nh2")
    with open(os.path.join(root, "_part.csv"), "w", newline="") as f:
        f.write("u\n")
    os.makedirs(os.path.join(root, "archive"))
    with open(os.path.join(root, "archive", "old.csv"), "w") as f:
        f.write("old\n")
    os.makedirs(os.path.join(root, "day=2026-03-01"))
    with open(os.path.join(root, "day=2026-03-01", "d.csv"), "w") as f:
        f.write("d\n")
    return root


def test_read_text_dir_reads_hidden_files_but_not_subfolders(spark):
    root = make_drop_dir()
    lines = read_text_dir(spark, root)
    got = sorted((os.path.basename(r.file_path), r.value) for r in lines.collect())
    assert got == sorted([("a.csv", "a"), ("a.csv", ""), ("a.csv", " "), ("a.csv", "b"),
                          (".hidden.csv", "h1"), (".hidden.csv", "h2"), ("_part.csv", "u")])
    assert sorted(r.value for r in non_empty(lines).collect()) == sorted(
        ["a", " ", "b", "h1", "h2", "u"])
    assert [(r.line_no, r.value) for r in lines.where("file_path LIKE '%/a.csv'").orderBy("line_no").collect()] == [
        (1, "a"), (2, ""), (3, " "), (4, "b")]


def test_unreadable_files_are_skipped_and_long_ones_read_in_chunks(spark, caplog, monkeypatch):
    root = make_drop_dir()
    lines = read_text_dir(spark, root)
    os.rename(os.path.join(root, "a.csv"), os.path.join(root, "archive", "moved.csv"))  # gone after the listing
    assert sorted(r.value for r in lines.collect()) == ["h1", "h2", "u"]
    gone = "file://" + os.path.join(root, "a.csv")
    split = pd.DataFrame({"file_path": [gone], "modified_ts": None, "start": 0, "end": 8, "breaks": 0, "size": 9})
    assert list(text_dir._read_splits(iter([split]))) == []
    assert [list(c["breaks"]) for c in text_dir._count_splits(iter([split]))] == [[0]]
    assert caplog.text.count(f"skipping unreadable file {gone}") == 2
    monkeypatch.setattr(text_dir, "LINES_PER_CHUNK", 2)
    chunks = list(text_dir.read_lines("file://" + os.path.join(root, "archive", "moved.csv"), 0, 8, 0))
    assert [list(c["line_no"]) for c in chunks] == [[1, 2], [3, 4]]


def test_one_file_is_read_by_many_tasks_with_the_numbers_of_one_reader(spark, monkeypatch):
    pick = random.Random(4)
    text = b"".join(pick.choice([b"\n", b"\r\n", b"7,standard,t,10,1\n", "\u0663\r x".encode(), b"long " * 30])
                    for _ in range(400))
    folder = tempfile.mkdtemp(prefix="gridtally-drop-")
    for name, content in (("big", text), ("ends-with-a-break", text + b"\n"), ("one-line", b"x" * 300), ("empty", b"")):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    monkeypatch.setattr(text_dir, "SPLIT_BYTES", 97)
    read = read_text_dir(spark, folder)
    expected = set()
    for name, content in (("big", text), ("ends-with-a-break", text + b"\n"), ("one-line", b"x" * 300)):
        lines = content.split(b"\n")[:-1] if content.endswith(b"\n") else content.split(b"\n")
        expected |= {(name, n, line.removesuffix(b"\r").decode()) for n, line in enumerate(lines, 1)}
    rows = read.select("file_path", "line_no", "value", F.spark_partition_id().alias("task")).collect()
    assert {(os.path.basename(r.file_path), r.line_no, r.value) for r in rows} == expected and len(rows) == len(expected)
    assert len({r.task for r in rows if r.file_path.endswith("/big")}) > 20


def test_backfill_of_a_live_directory(spark, scratch):
    folder = tempfile.mkdtemp(prefix="gridtally-drop-")
    with open(os.path.join(folder, "in.csv"), "w") as f:
        f.write("7,standard,t,10,1\nbad\n8,peak,t,10,1\n")
    rows = status_of_lines(read_text_dir(spark, folder), TariffPrices(2.0, 4.0), f"{scratch}/quarantine").collect()
    assert {(r.line_no, r.u_price, r.avg_price, r.exceed_status) for r in rows} == {
        (1, 20.0, 30.0, "N"), (3, 40.0, 30.0, "Y")}
    assert [r.line_no for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [2]


def test_read_text_dir_raises_when_missing(spark):
    with pytest.raises(FileNotFoundError):
        read_text_dir(spark, "/nonexistent/drop-dir")


def test_lines_table_form(spark):
    rows = [("/in/a", 1, "x\r"), ("/in/a", 2, ""), ("/in/.h", 1, " "), ("/in/sub/b", 1, "y"),
            ("/in2/c", 1, "z")]
    df = spark.createDataFrame(rows, "file_path string, line_no int, value string")
    got = sorted(tuple(r) for r in lines_directly_in(df, "/in").collect())
    assert got == sorted([("/in/a", 1, "x"), ("/in/a", 2, ""), ("/in/.h", 1, " ")])
    with pytest.raises(FileNotFoundError):
        lines_directly_in(df, "/missing")


def test_topic_names_split_and_dedupe():
    assert topic_names("a,a,b") == ["a", "b"]
    assert topic_names("meter-raw,meter-east,meter-raw,meter-west") == [
        "meter-raw", "meter-east", "meter-west"]


def test_publish_counts_and_reads_back(spark, scratch):
    df = spark.createDataFrame([("a",), ("a",), (" ",), ("b\r",)], "value string")
    assert publish(df, f"{scratch}/topics", "t1") == 4
    assert publish(df.limit(1), f"{scratch}/topics", "t1") == 1
    back = read_topics(spark, f"{scratch}/topics", "t1")
    assert sorted(r.value for r in back.collect()) == sorted(["a", "a", "a", " ", "b\r"])
    offsets = [r.kafka_offset for r in back.collect()]
    assert len(set(offsets)) == len(offsets)


def test_publish_continues_offsets_from_the_log_end(spark, scratch):
    df = spark.createDataFrame([(f"m{i}",) for i in range(50)], "value string").repartition(3)
    root = f"{scratch}/topics"
    assert publish(df, root, "t2") == 50
    first = read_topics(spark, root, "t2").collect()
    assert publish(df, root, "t2") == 50
    both = read_topics(spark, root, "t2").collect()
    assert len(both) == 100
    assert len({r.kafka_offset for r in both}) == 100
    assert min(r.kafka_offset for r in both if r not in first) > max(r.kafka_offset for r in first)


def test_load_directory_to_topic(spark, scratch):
    from gridtally.plans.files import load_directory_to_topic

    root = make_drop_dir()
    sent = load_directory_to_topic(spark, root, f"{scratch}/topics", "load")
    back = sorted(r.value for r in read_topics(spark, f"{scratch}/topics", "load").collect())
    assert sent == 6 and back == sorted(["a", " ", "b", "h1", "h2", "u"])
    with pytest.raises(FileNotFoundError):
        load_directory_to_topic(spark, f"{root}/missing", f"{scratch}/topics", "load")


def test_offsets_have_no_gaps_in_any_partition(spark, scratch):
    for texts, tasks in ((range(50), 7), (range(0), 1), (range(30), 3), (["last"], 2)):
        lines = spark.createDataFrame([(str(t),) for t in texts], "value string").repartition(tasks)
        assert publish(lines, scratch, "t", partitions=4) == len(texts)
    found = {}
    for r in read_topics(spark, scratch, "t").collect():
        found.setdefault(r.kafka_partition, []).append(r.kafka_offset)
    assert len(found) == 4 and sum(map(len, found.values())) == 81
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in found.values())
    with pytest.raises(ValueError):
        publish(lines, scratch, "t", partitions=4, order=("value",))


def test_a_filling_directory_is_loaded_file_by_file(spark, scratch, monkeypatch):
    folder = tempfile.mkdtemp(prefix="gridtally-drop-")

    def drop(name, content, modified):
        with open(os.path.join(folder, name), "w") as f:
            f.write(content)
        os.utime(os.path.join(folder, name), (modified, modified))

    topic = lambda: [(r.kafka_offset, r.run, r.value) for r in
                     NewFileLoader(spark, scratch, "load").messages().orderBy("kafka_offset").collect()]
    drop("b", "b1\n\nb2\n", 100)
    drop("a", "a1\n", 200)
    assert load_new_files(spark, folder, scratch, "load") == 3
    assert load_new_files(spark, folder, scratch, "load") == 0
    first = [(0, 1, "b1"), (1, 1, "b2"), (2, 1, "a1")]
    assert topic() == first
    drop("c", "c1\n", 50)
    monkeypatch.setattr("gridtally.sinks.new_files.publish", None)  # the run fails after it has recorded its files
    with pytest.raises(TypeError):
        load_new_files(spark, folder, scratch, "load")
    monkeypatch.undo()
    assert topic() == first
    assert load_new_files(spark, folder, scratch, "load") == 1
    assert topic() == [*first, (3, 4, "c1")]
