"""WARC archives of web pages: records, a normaliser for gzip streams, and indexed reading.

Some archives are one gzip stream over the whole file, which can only be read
from the start.  The normaliser inflates such a file once and writes every
record as a gzip member of its own, with an index of where each one lies.

Archives are read and written inside Spark tasks through pyarrow's file
systems, so folders can be local, shared or in an object store.  A file gets
its name only when it is complete, so a task that is run again does no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
#: A task that reads pages hands them on once they have this many characters.
HELD_CHARS = 8 << 20
#: Payloads from this size on are stored once; later copies refer to the first.
LEAST_REVISIT_BYTES = 0

_INDEX = "archive string, offset bigint, length bigint, record_id string, warc_type string"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")


def find_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``page_id, url, html, refers_to``: for each page whose payload a smaller page_id has, that page.

    A null html is an empty payload.  Rows that repeat a page_id stay and share
    its result.
    """
    known = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
             .withColumn("digest", F.sha1(F.col("html").cast("binary"))))
    first = (known.where(F.octet_length("html") >= least_bytes)
             .groupBy("digest").agg(F.min("page_id").alias("first_id")))
    return (known.join(first, "digest", "left")
            .select("page_id", "url", "html",
                    F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")).alias("refers_to")))


def page_record(page_id: int | str | None, url: str | None, html: str, refers_to: int | str | None,
                date: str) -> bytes:
    """One WARC record: the response, or a revisit that keeps its HTTP headers and leaves the payload out.

    Page ids may come as text.
    """
    payload = html.encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
               f"WARC-Target-URI: {quote(url or 'about:blank', safe=string.punctuation)}",
               f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_IDENTICAL}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_folder(path: str) -> None:
    files, name = fs.FileSystem.from_uri(path)
    files.create_dir(name)


@contextmanager
def finished_file(path: str) -> Iterator[BinaryIO]:
    """A file to write that appears under ``path`` once it is complete."""
    files, name = fs.FileSystem.from_uri(path)
    part = f"{name}.{uuid.uuid4().hex}.part"
    with files.open_output_stream(part) as out:
        yield out
    files.move(part, name)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`find_revisits` as archives that are one gzip stream each, one per partition.

    Returns their paths, column ``archive``.  Store them before use, or the archives are written again.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        with finished_file(path) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as stream:
            for batch in batches:
                for page_id, url, html, refers_to in batch.itertuples(index=False):
                    stream.write(page_record(page_id, url, html, refers_to, date))
        yield pd.DataFrame({"archive": [path]})

    as_text = pages.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    return as_text.mapInPandas(write, "archive string")


def _read_headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The raw header lines up to the empty one, and their fields by lower-case name."""
    raw, fields = [], {}
    while line := stream.readline():
        raw.append(line)
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.lower()] = value.strip()
        if not line.strip() and len(raw) > 1:
            break
        if not line.strip():
            raw.clear()  # empty lines between records
    return b"".join(raw), fields


def split_archive(archive: str, target: str) -> None:
    """Rewrite a gzip file of WARC records with one member per record, and index it.

    Works through the stream in chunks, whatever the size of its records.  The
    index, ``<target>.idx``, has a line of tab-separated values per record.
    """
    files, name = fs.FileSystem.from_uri(archive)
    offset, lines = 0, []
    with (files.open_input_stream(name, compression=None) as source, finished_file(target) as out,
          gzip.GzipFile(fileobj=io.BufferedReader(source, CHUNK_BYTES)) as records):
        while True:
            head, fields = _read_headers(records)
            if not head:
                break
            packer = zlib.compressobj(wbits=31)
            length = out.write(packer.compress(head)) or 0
            left = int(fields["content-length"]) + 4  # with the two line ends after the block
            while left:
                chunk = records.read(min(left, CHUNK_BYTES))
                if not chunk:
                    raise EOFError(f"{archive} ends inside record {fields.get('warc-record-id')}")
                length += out.write(packer.compress(chunk)) or 0
                left -= len(chunk)
            length += out.write(packer.flush()) or 0
            lines.append(f"{target}\t{offset}\t{length}\t{fields['warc-record-id']}\t{fields['warc-type']}\n")
            offset += length
    with finished_file(f"{target}.idx") as out:
        out.write("".join(lines).encode())


def normalise_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every file in column ``archive`` into ``folder``, one task each.

    Returns the index, one row per record: ``archive, offset, length, record_id,
    warc_type``.  The files in ``archive`` must have different names.  Without
    archives the index is empty.
    """
    make_folder(folder)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                split_archive(archive, f"{folder}/{archive.rsplit('/', 1)[-1]}")
            yield batch

    paths = archives.select("archive").distinct()
    count = max(1, paths.count())
    paths.repartition(count).mapInPandas(split, "archive string").write.format("noop").mode("overwrite").save()
    return spark.read.schema(_INDEX).option("pathGlobFilter", "*.idx").csv(folder, sep="\t")


def _page_of(field: str | None) -> int | None:
    found = _PAGE_ID.search(field or "")
    return int(found[1]) if found else None


def _pages(found: list[tuple]) -> pd.DataFrame:
    # As objects, ids next to missing ones stay whole numbers.
    return pd.DataFrame(found, dtype=object, columns=[
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"])


def read_pages(index: DataFrame) -> DataFrame:
    """The pages behind index rows, each read by itself from its place in the archive.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    html``.  Size and digest are those of the full payload; a revisit has them
    from its headers, and no html.  A response whose payload doesn't match its
    digest raises an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, rows in batch.groupby("archive"):
                files, name = fs.FileSystem.from_uri(archive)
                found, held = [], 0
                with files.open_input_file(name) as source:
                    for offset, length in zip(rows["offset"], rows["length"]):
                        record = io.BytesIO(gzip.decompress(source.read_at(length, offset)))
                        _, fields = _read_headers(record)
                        _, http = _read_headers(record)
                        size = int(http["content-length"])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        payload = None
                        if fields["warc-type"] == "response":
                            payload = record.read(size)
                            if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                                raise ValueError(f"damaged record {fields['warc-record-id']} in {archive}")
                            payload = payload.decode("utf-8")
                        found.append((_page_of(fields["warc-record-id"]), size, digest, fields["warc-type"],
                                      _page_of(fields.get("warc-refers-to")), payload))
                        held += len(payload or "")
                        if held >= HELD_CHARS:
                            yield _pages(found)
                            found, held = [], 0
                yield _pages(found)

    return index.mapInPandas(read, "page_id bigint, payload_bytes bigint, payload_digest string, "
                                   "record_type string, refers_to bigint, html string")
