import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn.llm import archives
from cairn.session import run_dir

# Archives, addresses and pages are made up for the test.
V1, V2 = (b"1 0 maker\nURL IP-address Archive-date Content-type Archive-length\n",
          b"2 0 maker\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n")


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc(name, version, pages):
    """An ARC file of (page number, payload); a number of None leaves the HTTP head without one."""
    out = b"filedesc://%b 0.0.0.0 20030101000000 text/plain %d\n%b\n" % (name, len(version), version)
    for number, payload in pages:
        head = b"HTTP/1.0 200 OK\r\n" + (b"x-page-id: %d\r\n" % number if number is not None else b"") + b"\r\n"
        middle = b"200 - - 99 file.arc " if version is V2 else b""
        out += b"http://example.org/a page 192.0.2.7 20030405060708 text/html %b%d\n%b%b\n" % (middle, len(head + payload), head, payload)
    return out


PAGES = [(1, b""), (2, b"same"), (3, b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (4, b"same"), (5, b"\xff\x00 bytes"), (6, b"x" * 200_000),
         (None, b"no number"), (7, b""), (9, b"same"), (9, b"same"), (8, b"http://example.org/ 1.1.1.1 20030405060708 text/html 5\n")]


@pytest.fixture
def files(spark):
    return spark.createDataFrame([("one.arc", arc(b"one", V1, PAGES[:5])), ("two.arc.gz", gzip.compress(arc(b"two", V2, PAGES[5:]))),
                                  ("three.arc", arc(b"three", V1, [])), ("four.arc", None)], "path string, content binary")


def test_pages_survive_conversion(spark, files):
    got = archives.converted_pages(files, run_dir(spark, "warc")).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in got) == Counter((n, len(p), digest(p)) for n, p in PAGES)
    kinds = Counter((r.page_id, r.record_type, r.refers_to) for r in got)
    assert kinds == Counter([(1, "revisit", 7), (2, "revisit", 9), (3, "response", None), (4, "revisit", 9), (5, "response", None), (6, "response", None),
                             (None, "response", None), (7, "response", None), (9, "revisit", 9), (9, "response", None), (8, "response", None)])


def test_written_records(spark, files):
    out = run_dir(spark, "warc")
    archives.convert_archives(files, F.lit(None), out)
    records = {r.record_id: r for r in archives.warc_records(spark, out).collect()}
    assert Counter(bytes(r.payload) for r in records.values() if r.record_type == "response") == Counter({p for _, p in PAGES})
    for r in records.values():
        assert (r.url, r.date, r.http[:8]) == ("http://example.org/a page", "2003-04-05T06:07:08Z", "HTTP/1.0")
        if r.record_type == "revisit":
            assert records[r.refers_to].record_type == "response" and records[r.refers_to].payload_digest == r.payload_digest


def test_long_archives_are_split_over_files(spark, monkeypatch):
    monkeypatch.setattr(archives, "FILE_RECORDS", 10)
    out = run_dir(spark, "warc")
    pages = [(i, b"page %d" % (i // 2)) for i in range(95)]
    got = archives.converted_pages(spark.createDataFrame([("one.arc", arc(b"one", V1, pages))], "path string, content binary").coalesce(1), out).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in got) == Counter(
        (i, "revisit", i + 1) if i % 2 == 0 and i < 94 else (i, "response", None) for i in range(95))
    sizes = [len(list(archives.read_warc(r.content))) for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(out).collect()]
    assert sum(sizes) == 95 and max(sizes) <= 10


def test_no_archives_and_broken_ones(spark, files):
    assert archives.converted_pages(files.limit(0), run_dir(spark, "warc")).count() == 0
    with pytest.raises(ValueError, match="not a header line"):
        list(archives.read_arc(arc(b"one", V1, PAGES[:2]) + b"rubbish\n"))
