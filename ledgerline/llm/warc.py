"""Web archives: writing pages as gzipped WARC records, and reading archives in parallel.

Each record is a gzip member of its own, so a reader can start inside a file. A task looks
for the gzip magic number in its range of bytes, and takes a place for a record's start only if
what follows decodes to a WARC header and to a row of further members. From there it goes from member to member, and reads every
record that starts in its range to its end, also beyond the range.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_root

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
SPLIT = 32 << 20
FILE_BYTES = 1 << 30
LEAST_BYTES = 100
MOST_TASKS = 20_000
#: How far members must follow one another for the first of them to count as a record of this file.
TRUSTED = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member: a response with its payload, or a revisit that names the response with an equal one."""
    revisit = pd.notna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{int(refers_to)}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` rows as WARC records to new files in ``folder``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest ``page_id`` is a
    response and the others are revisits of it; shorter pages are all responses, and so are pages without an id.
    Null pages have an empty payload. ``folder`` must be reachable from every executor.

    Returns ``path, bytes, records`` of the files written. A task that is run again writes new
    files, and only those of the attempt that counted are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = (
        hashed.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    marked = hashed.join(firsts, "digest", "left").withColumn("refers_to", F.expr("if(page_id > first, first, null)"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, path, size, records = None, "", 0, 0
        for frame in frames:
            for row in frame.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, path, size, records = store.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}", 0, 0
                size += out.write(record_bytes(row.page_id, row.url, row.payload, row.digest, row.refers_to, date))
                records += 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "bytes": [size], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [size], "records": [records]})

    columns = marked.select("page_id", "url", "payload", "digest", "refers_to")
    return columns.mapInPandas(write, "path string, bytes long, records long").checkpoint()


def unpack(source, at: int) -> tuple[bytes, int]:
    """The data of the gzip member at a place in an open file, and where the member ends."""
    source.seek(at)
    unpacked, parts = zlib.decompressobj(31), []
    while not unpacked.eof:
        data = source.read(CHUNK)
        if not data:
            raise ValueError(f"the record at byte {at} is cut off")
        at += len(data)
        parts.append(unpacked.decompress(data))
    return b"".join(parts), at - len(unpacked.unused_data)


def members(source, start: int, stop: int) -> Iterator[bytes]:
    """Decoded gzip members of an open file that start in a range of bytes and hold WARC records."""
    at = first_record(source, start, stop)
    while at is not None and at < stop:
        record, at = unpack(source, at)
        yield record
        source.seek(at)
        if source.read(3) != MAGIC:  # padding, or the end of the file
            at = first_record(source, at, stop)


def is_record(source, at: int) -> bool:
    """Whether a record of this file starts at a place.

    Its header must have the fields that every record has. Records of an archive that is itself a
    record's payload look the same, but what follows the last of them is no member. Members must therefore follow one
    another to the file's end, or for ``TRUSTED`` bytes; the records of a larger archive inside a record, stored
    without compression, are taken for the file's own.
    """
    source.seek(at)
    try:
        head = zlib.decompressobj(31).decompress(source.read(CHUNK), CHUNK).partition(b"\r\n\r\n")[0].lower()
        if not head.startswith(b"warc/") or b"\r\nwarc-type:" not in head or b"\r\ncontent-length:" not in head:
            return False
        end = at
        while end < at + TRUSTED:
            _, end = unpack(source, end)
            source.seek(end)
            following = source.read(3)
            if following != MAGIC:
                return not following.strip(b"\0")
        return True
    except (zlib.error, ValueError):
        return False  # the same three bytes inside a member's data


def first_record(source, start: int, stop: int) -> int | None:
    """Where the first record starts in a range of bytes."""
    while start < stop:
        source.seek(start)
        data = source.read(CHUNK)
        if len(data) < len(MAGIC):
            return None
        found = data.find(MAGIC)
        while 0 <= found < stop - start:
            if is_record(source, start + found):
                return start + found
            found = data.find(MAGIC, found + 1)
        start += len(data) - len(MAGIC) + 1
    return None


def parse_record(record: bytes) -> dict:
    """Header fields of a record that concern its payload, and the payload."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    length = next((line[15:] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), b"0")
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(length) if revisit else len(payload),
        "payload_digest": fields.get("WARC-Payload-Digest", "").rpartition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, split_bytes: int = SPLIT, tasks: int = MOST_TASKS) -> DataFrame:
    """Read the records of gzipped WARC files, given by ``path`` and ``bytes``, in ranges of ``split_bytes``.

    Each range has its own task; beyond ``tasks`` of them, tasks read several.

    Returns ``record_id, record_type, refers_to, url, payload_bytes, payload_digest, payload``. Size and digest are
    taken from the payload itself, or from the header of a revisit, whose payload is null. Records
    without an HTTP message, such as a file's description, are left out.
    """
    ranges = files.where("bytes > 0").select(
        "path", F.explode(F.expr(f"sequence(0L, bytes - 1, {split_bytes}L)")).alias("start")
    )

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, start in zip(frame["path"], frame["start"], strict=True):
                store, place = open_store(path)
                with store.open_input_file(place) as source:
                    rows, size = [], 0
                    for record in members(source, start, start + split_bytes):
                        if b"application/http" in record[: record.find(b"\r\n\r\n")]:
                            rows.append(parse_record(record))
                            size += len(record)
                        if size > 8 * CHUNK:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                    if rows:
                        yield pd.DataFrame(rows)

    return ranges.repartition(min(max(ranges.count(), 1), tasks)).mapInPandas(
        read,
        "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary",
    )


def page_archives(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Archive all pages as WARC files and read them back: type, size and digest of every page's record."""
    folder = folder or posixpath.join(work_root(spark), f"archives-{uuid.uuid4().hex}")
    written = write_archives(spark.read.parquet(f"{source}/pages.parquet"), folder)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archives(written.select("path", "bytes")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
