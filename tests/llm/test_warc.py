import gzip
import io

import pytest

from gridtally.llm import warc
from gridtally.llm.warc import (find_revisits, finished_file, make_folder, normalise_archives, page_record,
                                read_pages)

LARGE = 2**60 + 1  # more digits than a floating-point number holds
DATE = "2026-01-01T00:00:00Z"
PAGES = [(LARGE, "http://a/ü b\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (LARGE - 1, "http://c", None), (LARGE + 5, "http://d", ""),
         (4, "http://e", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (6, "http://f", "x" * 3_000_000), (6, "http://f", "x" * 3_000_000)]
TABLE = "page_id long, url string, html string, digest string, refers_to string"


@pytest.fixture()
def archives(spark, scratch):
    """Two archives that are one gzip stream each, and an empty one."""
    make_folder(scratch)
    pages = spark.createDataFrame([(*p, "x", "y") for p in PAGES], TABLE)
    records = [page_record(*r, DATE) for r in find_revisits(pages).collect()]
    paths = []
    for name, part in (("one", records[:3]), ("two", records[3:]), ("none", [])):
        paths.append(f"{scratch}/{name}.warc.gz")
        with finished_file(paths[-1]) as out:
            out.write(gzip.compress(b"".join(part)))
    return spark.createDataFrame([(p,) for p in paths], "archive string")


def test_round_trip_through_the_normaliser(spark, archives, scratch):
    index = normalise_archives(spark, archives, f"{scratch}/members")
    rows = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to, r.html) for r in read_pages(index).collect()),
                  key=str)
    long = "x" * 3_000_000
    assert rows == sorted([
        (1, 9, "response", None, "<p>é</p>"), (LARGE, 9, "revisit", 1, None), (LARGE - 1, 0, "response", None, ""),
        (LARGE + 5, 0, "revisit", LARGE - 1, None), (4, 33, "response", None, PAGES[4][2]),
        (6, len(long), "response", None, long), (6, len(long), "response", None, long)], key=str)


def test_pages_are_handed_on_in_small_groups(spark, archives, scratch, monkeypatch):
    monkeypatch.setattr(warc, "HELD_CHARS", 10)
    pages = read_pages(normalise_archives(spark, archives, f"{scratch}/members")).collect()
    assert sorted(p.page_id for p in pages) == sorted(p[0] for p in PAGES)


def test_each_member_stands_alone_and_the_file_stays_a_gzip_file(spark, archives, scratch):
    index = normalise_archives(spark, archives, f"{scratch}/members").orderBy("archive", "offset").collect()
    for archive in {r.archive for r in index}:
        with open(archive, "rb") as file:
            data = file.read()
        end, whole = 0, b""
        for r in (r for r in index if r.archive == archive):
            assert r.offset == end
            end += r.length
            whole += gzip.decompress(data[r.offset:end])
        assert end == len(data)
        assert gzip.GzipFile(fileobj=io.BytesIO(data)).read() == whole


def test_header_lines_cannot_be_forged():
    head = page_record(3, PAGES[0][1], "", None, DATE).split(b"\r\n\r\n")[0]
    assert b"\r\nX: y" not in head


def test_no_archives(spark, scratch):
    none = spark.createDataFrame([], "archive string")
    assert read_pages(normalise_archives(spark, none, f"{scratch}/members")).count() == 0
