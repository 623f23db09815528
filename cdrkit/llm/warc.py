"""Web archives in the WARC format: writing with deduplication, and reading that survives damage.

Each record is a gzip member of its own. The reader checks every record, packed or
plain. After a bad one it goes on from the next valid gzip member or the next
version line with a valid record, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrkit.sinks.scratch import stored
from cdrkit.session import scratch_path
from cdrkit.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERSION = b"WARC/1."
VERSION_LINE = re.compile(rb"(?<=\n)WARC/1\.")
MEMBER = b"\x1f\x8b\x08"
#: An empty gzip member; like every member under 16 MB it ends in a zero byte.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
PAGES_PER_ARCHIVE = 4000
RECORDS = ("archive string, offset long, length long, problem string, record_type string, record_id string, "
           "refers_to string, uri string, payload_digest string, payload_bytes long, payload binary")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit (``refers_to`` given) keeps the headers of its page but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s", "%20", uri) if uri else None,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
              "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """``data`` as one gzip member, or two, so that the last byte is zero."""
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    member = packer.compress(data) + packer.flush()
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def repeated_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, first): pages whose payload a page with a smaller id also has."""
    payload = F.coalesce("html", F.lit(""))
    sums = pages.select("page_id", F.sha1(payload).alias("sum"), F.octet_length(payload).alias("size"))
    sums = stored(sums.filter(F.col("size") >= least_bytes).drop("size"), "payload-sums")
    firsts = sums.groupBy("sum").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return stored(sums.join(firsts, "sum").filter("page_id > first").select("page_id", "first").distinct(), "revisits")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   pages_per_archive: int = PAGES_PER_ARCHIVE) -> None:
    """Write pages (page_id, url, html) as ``.warc.gz``-style archives into the folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is stored in full and the others refer to it. Null html is an empty
    payload. Spark's text writer puts the finished bytes into the shared store and
    commits them task by task; its line separator is each member's last, zero, byte.
    """

    @F.pandas_udf("binary")
    def member(page_id: pd.Series, url: pd.Series, html: pd.Series, first: pd.Series) -> pd.Series:
        rows = zip(page_id, url, html, first)
        return pd.Series([gzip_member(build_record(f"urn:page:{i}", u, (h or "").encode(), f and f"urn:page:{f}", date))[:-1]
                          for i, u, h, f in rows])

    first = repeated_payloads(pages, least_bytes)
    text = [F.col("page_id").cast("string"), F.col("url"), F.col("html"), F.col("first").cast("string")]
    (pages.join(first, "page_id", "left").select(member(*text).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", pages_per_archive).text(path))


def read_record(data: bytes, at: int) -> tuple[int, str | None, dict, bytes]:
    """(end, problem, fields, block) of the plain record at ``at``; with a problem, only that counts."""
    end = data.find(b"\r\n\r\n", at) if data.startswith(VERSION, at) else -1
    if end < 0:
        return at, "no record header", {}, b""
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    stop = end + 4 + int(size) if size.isdecimal() else -1
    if stop < 0 or data[stop:stop + 4] != b"\r\n\r\n":
        return at, "wrong length", {}, b""
    block, claimed = data[end + 4:stop], fields.get("warc-block-digest", "")
    if claimed.startswith("sha1:") and claimed[5:] != digest(block):
        return at, "wrong digest", {}, b""
    return stop + 4, None, fields, block


def parse_records(data: bytes) -> Iterator[tuple[int, int, str | None, dict, bytes]]:
    """(offset, length, problem, fields, block) for each record or gap in the content of a gzip member."""
    at = 0
    while at < len(data):
        stop, problem, fields, block = read_record(data, at)
        if problem:
            following = VERSION_LINE.search(data, at + 1)
            stop = following.start() if following else len(data)
        yield at, stop - at, problem, fields, block
        at = stop


def unpack_member(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and where it ends, or None if it is damaged."""
    reader, parts, fed = zlib.decompressobj(31), [], at
    try:
        while not reader.eof and fed < len(data):
            parts.append(reader.decompress(data[fed:fed + step]))
            fed += step
    except zlib.error:
        return None
    return (b"".join(parts), min(fed, len(data)) - len(reader.unused_data)) if reader.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict, bytes]]:
    """Records and gaps of an archive, gzipped or plain; offsets count the stored bytes.

    A plain archive may hold gzipped payloads, so the form is judged record by record.
    """
    at = lost = member = line = 0
    why = None
    while at < len(data):
        found, end = [], at
        if data.startswith(MEMBER, at):
            content, end = unpack_member(data, at) or (None, at)
            if content and VERSION in content:
                found = ((at, end - at, *record) for _, _, *record in parse_records(content))
            elif content == b"" and at == lost:  # fills up the member before
                at = lost = end
                continue
            problem = "damaged member"
        else:
            stop, problem, fields, block = read_record(data, at)
            if not problem:
                found, end = [(at, stop - at, None, fields, block)], stop
        if found:
            if at > lost:
                yield lost, at - lost, why, {}, b""
            yield from found
            at = lost = end
            why = None
            continue
        why = why or problem
        at = max(end, at + 1)
        if member < at:
            member = data.find(MEMBER, at) % (len(data) + 1)
        if line < at:
            following = VERSION_LINE.search(data, at)
            line = following.start() if following else len(data)
        at = min(member, line)
    if at > lost:
        yield lost, at - lost, why, {}, b""


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record found in the archives under ``path``, and one per gap.

    A gap has ``problem`` set and no record fields. ``payload_bytes`` and
    ``payload_digest`` describe the whole payload, also for revisits, whose payload is
    null. One archive is read in one piece, so archives should be of common size (up
    to about 1 GB).
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                out = []
                for offset, length, problem, fields, block in salvage(data):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    sized = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
                    kind = fields.get("warc-type")
                    sums = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    if kind == "response" and sums and sums != digest(payload):
                        problem, fields, kind, sums = "wrong payload", {}, None, None
                    full = int(sized[1]) if kind == "revisit" and sized else len(payload)
                    out.append((name, offset, length, problem, kind, fields.get("warc-record-id", "").strip("<>") or None,
                                fields.get("warc-refers-to", "").strip("<>") or None, fields.get("warc-target-uri"), sums,
                                None if problem else full, payload if with_payload and kind != "revisit" else None))
                    if len(out) >= 1000:
                        yield pd.DataFrame(out, columns=names)
                        out = []
                yield pd.DataFrame(out, columns=names)

    names = [field.split()[0] for field in RECORDS.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(rows, RECORDS)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    found = read_archives(spark, path, with_payload=False).filter(F.col("problem").isNull())
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page("refers_to").alias("refers_to"), "archive", "offset")
