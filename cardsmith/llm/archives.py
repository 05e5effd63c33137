"""Web archives in seekable Zstandard files.

Pages become WARC records. Records are grouped into frames that can each be read
alone; a table of the frames' sizes closes the file, in the seekable format that
Zstandard tools know. A record is found by its file, its frame and its offset in
the frame, so reading one page decompresses one frame.

Of records with equal payloads the one with the smallest id holds the payload;
the others are short ``revisit`` records that refer to it.

Spark itself writes and reads the files, so they can lie in any store that it
reaches, and a lost task leaves no half-written file. Its text writer ends each
row with a separator. Here that is the last byte of the seek table, which is
always the same, so a file with one row is exactly one archive.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of records in a frame, and compressed bytes in a file, about.
FRAME_BYTES = 1 << 20
FILE_BYTES = 8 << 20
# Payloads below this size are stored again rather than referred to.
LEAST_SHARED = 100

# Numbers of the seekable format: a skippable frame, and the end of the file.
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
LAST_BYTE = "\u008f"

INDEX = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, frame int, offset long, length long"


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record. A revisit has the payload's length and digest, but not
    the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


class _File:
    """An archive that is being filled."""

    def __init__(self):
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.open: list[bytes] = []
        self.waiting = self.size = 0

    def add(self, data: bytes) -> None:
        self.open.append(data)
        self.waiting += len(data)
        if self.waiting >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.waiting))
            self.size += len(frame)
            self.open, self.waiting = [], 0

    def content(self) -> bytes:
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        return b"".join(self.frames) + struct.pack("<II", SKIPPABLE, len(table)) + table


def _archives(date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda f: pa.RecordBatch.from_arrays([pa.array([f.content()[:-1]], pa.binary())], ["content"])
        file = _File()
        for batch in batches:
            for row in zip(*(batch.column(k) for k in range(5))):
                page_id, url, payload, digest, refers_to = (x.as_py() for x in row)
                file.add(record(page_id, url, payload or b"", digest, refers_to, date))
                if file.size >= FILE_BYTES:
                    yield out(file)
                    file = _File()
        if file.frames or file.open:
            yield out(file)

    return write


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page into archives in a new ``folder``.

    ``date`` is the time of capture in the records. A null page has an empty
    payload. Pages whose id is null are all responses. Rows with equal ids
    and equal payloads are all responses or all revisits.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Who refers to whom is settled on small rows; the payloads move once.
    keys = rows.where((F.length("payload") >= LEAST_SHARED) & F.col("id").isNotNull()).select("id", "digest")
    first = keys.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = keys.join(first, "digest").where("id != refers_to").select("id", "digest", "refers_to").distinct()
    placed = rows.join(again, ["id", "digest"], "left").select("id", "url", "payload", "digest", "refers_to")
    files = placed.mapInArrow(_archives(date), "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", LAST_BYTE).text(folder)


def seek_table(file: BinaryIO) -> list[tuple[int, int, int]]:
    """Offset, compressed size and size of each frame of an archive."""
    file.seek(-9, 2)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE or flags & 0x7F:
        raise ValueError("not a seekable archive")
    entry = 12 if flags & 0x80 else 8
    file.seek(-9 - entry * count, 2)
    data, at, out = file.read(entry * count), 0, []
    for k in range(count):
        packed, size = struct.unpack_from("<II", data, entry * k)
        out.append((at, packed, size))
        at += packed
    return out


def read_record(file: BinaryIO, frame: int, offset: int, length: int) -> bytes:
    """One record, from the one frame that holds it."""
    at, packed, size = seek_table(file)[frame]
    file.seek(at)
    return zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=size)[offset : offset + length]


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``at``."""
    stop = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:stop].decode("utf-8").split("\r\n")[1:])
    end = stop + 4 + int(head["Content-Length"])
    return head, data[stop + 4 : end], end + 4


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import io

    name = lambda urn: urn[len("<urn:page:") : -1] or None
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            data, rows = content.as_py(), []
            for k, (at, packed, size) in enumerate(seek_table(io.BytesIO(data))):
                frame, place = zstandard.ZstdDecompressor().decompress(data[at : at + packed], max_output_size=size), 0
                while place < len(frame):
                    head, block, end = parse_record(frame, place)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                    if head["WARC-Type"] == "response":
                        stated, found = len(payload), hashlib.sha256(payload).hexdigest()
                        if found != digest:
                            raise ValueError(f"damaged record {head['WARC-Record-ID']} in {path}")
                    refers_to = head.get("WARC-Refers-To")
                    rows.append((path.as_py(), name(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], refers_to and name(refers_to), stated, digest, k, place, end - place))
                    place = end
            names = ["file", *(c.split()[0] for c in INDEX.split(", "))]
            kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archives of a folder, check their payloads, and return for each
    record what it says and where it lies: ``file``, ``frame``, and ``offset``
    and ``length`` in the frame."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_index, f"file string, {INDEX}")
