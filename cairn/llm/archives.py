"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file begins with a version block, whose second line tells which fields the header lines
of its records have. Records are read by their declared lengths, so nothing in a payload can be
taken for a header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.staging import stage

#: Fields of a record's header line by version; the URL comes first and may hold spaces.
ARC_FIELDS = {
    "1": ["ip", "date", "content_type", "length"],
    "2": ["ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
RECORD = ("record_id string, url string, ip string, date string, http string, payload binary, payload_bytes long, "
          "payload_digest string, block_digest string")
_MADE_OF = [c.split()[0] for c in RECORD.split(", ")]
#: Records in one written file, at most.
FILE_RECORDS = 10_000
_END = "\r\n"


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its empty line, and body; blocks of other protocols have no head."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, body = block.partition(b"\r\n\r\n")
    return head + gap, body


def read_arc(content: bytes) -> Iterator[tuple[int, dict, bytes]]:
    """Number, header fields and block of every record of an ARC file, its version block left out."""
    file = _opened(content)
    fields, number = ARC_FIELDS["1"], 0
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields))
        if number == 0 and line.startswith(b"filedesc:"):
            # The version block's own header is always of version 1.
            values = line.decode("utf-8", "replace").split()
            version = file.read(int(values[-1])).split(None, 1)[:1]
            fields = ARC_FIELDS.get((version or [b"1"])[0].decode(), ARC_FIELDS["1"])
        else:
            if len(values) != len(fields) + 1 or not values[-1].isdigit():
                raise ValueError(f"not a header line of an ARC record: {line[:200]!r}")
            yield number, dict(zip(["url", *fields], values)), file.read(int(values[-1]))
        number += 1


def arc_records(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of ARC files given as `path, content`, as the binary file source reads them.

    Identifiers are made from the file's path and the record's place in it, so converting a file
    again gives the same ones. Dates of 14 digits become ISO dates. Digests are the base32 SHA-1
    of the block and of the payload, the part after the HTTP head.
    """

    def read(batches):
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                rows = []
                for number, fields, block in read_arc(content or b""):
                    http, payload = split_http(block)
                    digest = _digest(payload)
                    date = fields["date"].ljust(14, "0")
                    rows.append((str(uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{number}")), fields["url"], fields["ip"],
                                 f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                                 http.decode("utf-8", "replace"), payload if payloads else None, len(payload), digest,
                                 _digest(block) if http and payloads else digest))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=_MADE_OF)
                        rows = []
                yield pd.DataFrame(rows, columns=_MADE_OF)

    return archives.select("path", "content").mapInPandas(read, RECORD)


def http_field(name: str, of: str = "http") -> Column:
    """Value of a field in an HTTP head; null if it isn't there."""
    value = F.regexp_extract(of, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def convert_archives(archives: DataFrame, rank: Column, out: str) -> None:
    """Write ARC files (`path, content`) as WARC files to the folder `out`.

    Of records with equal payloads, the one with the largest `rank` (an expression over the
    columns of RECORD; nulls lowest) is written as a response and the others as revisits that
    refer to it. Each task writes gzipped files of at most FILE_RECORDS records, so that readers can hold a file.
    """
    keyed = arc_records(archives, payloads=False).select("payload_digest", F.struct(rank.alias("rank"), "record_id", "url", "date").alias("key"))
    shared = stage(keyed.groupBy("payload_digest").agg(F.max("key").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"),
                   "shared-payloads")
    records = arc_records(archives).join(shared, "payload_digest", "left")
    again = F.col("original.record_id") != F.col("record_id")
    head = F.concat_ws(
        _END, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").when(F.col("http") == "", "resource").otherwise("response")),
        F.format_string("WARC-Record-ID: <urn:uuid:%s>", "record_id"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(~F.coalesce(again, F.lit(False)), F.concat(F.lit("WARC-Block-Digest: sha1:"), "block_digest")),
        F.concat(F.lit("Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(again, F.concat_ws(
            _END, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.format_string("WARC-Refers-To: <urn:uuid:%s>", "original.record_id"),
            F.concat(F.lit("WARC-Refers-To-Target-URI: "), "original.url"), F.concat(F.lit("WARC-Refers-To-Date: "), "original.date"))),
        F.when(F.col("http") != "", F.lit("Content-Type: application/http; msgtype=response")))
    # Payloads are bytes; as a string column they pass through the text writer unchanged.
    block = F.concat("http", F.when(again, "").otherwise(F.col("payload").cast("string")))
    length = F.concat(F.lit(f"{_END}Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END + _END))
    (records.select(F.concat(head, length, block)).write.option("lineSep", _END + _END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(out))


def read_warc(content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields, by names in lower case, and block of every record of a WARC file."""
    file = _opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def warc_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files in a folder.

    `record_id, record_type, refers_to` (a record_id), `url, date, http, payload, payload_bytes,
    payload_digest`. Size and digest of a response are taken from the payload itself; a digest
    that differs from the declared one fails the read. A revisit has no payload and keeps the
    figures of the full one.
    """
    names = ["record_id", "record_type", "refers_to", "url", "date", "http", "payload", "payload_bytes", "payload_digest"]
    bare = lambda identifier: identifier.strip("<>").removeprefix("urn:uuid:") if identifier else None

    def read(batches):
        for files in batches:
            for content in files["content"]:
                rows = []
                for fields, block in read_warc(content):
                    http, payload = split_http(block)
                    size, digest = int(fields.get("payload-length", 0)), fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    if fields["warc-type"] != "revisit":
                        size, declared, digest = len(payload), digest, _digest(payload)
                        if declared not in ("", digest):
                            raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
                    rows.append((bare(fields["warc-record-id"]), fields["warc-type"], bare(fields.get("warc-refers-to")), fields.get("warc-target-uri"),
                                 fields.get("warc-date"), http.decode("utf-8", "replace"), payload if payloads else None, size, digest))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInPandas(read, "record_id string, record_type string, refers_to string, url string, date string, http string, "
                                   "payload binary, payload_bytes long, payload_digest string")


def converted_pages(archives: DataFrame, out: str) -> DataFrame:
    """Convert ARC files of crawled pages to WARC files in `out` and read those back.

    Pages carry their number in the field `X-Page-Id` of the HTTP head; of equal payloads, the
    page with the largest number is the response. Returns `page_id, payload_bytes,
    payload_digest, record_type, refers_to`, the last a page_id. Pages without a number are
    converted too and have a null.
    """
    number = http_field("X-Page-Id").cast("long")
    convert_archives(archives, number, out)
    pages = stage(warc_records(archives.sparkSession, out, payloads=False)
                  .select("record_id", "record_type", F.col("refers_to").alias("original"), number.alias("page_id"), "payload_bytes", "payload_digest"), "warc-pages")
    kept = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    revisits = pages.filter("record_type = 'revisit'")
    originals = pages.filter("record_type != 'revisit'").select(F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"))
    return (pages.filter("record_type != 'revisit'").select(*kept, F.lit(None).cast("long").alias("refers_to"))
            .union(revisits.join(originals, "original").select(*kept, "refers_to")))
