"""Web archives as seekable Zstandard bundles.

Each task writes its records into WARC files of its own.  Records are grouped
into independent Zstandard frames; the file ends with a seek table, a skippable frame
that lists every frame's compressed and plain size, which ordinary Zstandard readers
ignore.  An index maps each record to its file, frame and offset inside the
frame, so one record costs one frame to read.

Of records with equal payloads one is stored in full; the others are ``revisit`` records
that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldwatch.llm.tables import keep
from yieldwatch.session import run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# The seekable format: a skippable frame's magic number, and the footer's.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "page_id long, bundle string, frame int, start int, length int"
_READ = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
         "url string, payload binary")


def payload(html: Column) -> Column:
    return F.coalesce(html, F.lit("")).cast("binary")


class BundleWriter:
    """Writes records to one seekable file; ``add`` returns ``(frame, start, length)``."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes, self.size = out, frame_bytes, 0
        self.pending, self.held, self.frames = [], 0, []
        self.zstd = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, record: bytes) -> tuple[int, int, int]:
        if self.held and self.held + len(record) > self.frame_bytes:
            self._end_frame()
        at = len(self.frames), self.held, len(record)
        self.pending.append(record)
        self.held += len(record)
        return at

    def _end_frame(self) -> None:
        packed = self.zstd.compress(b"".join(self.pending))
        self.out.write(packed)
        self.frames.append((len(packed), self.held))
        self.size += len(packed)
        self.pending, self.held = [], 0

    def close(self) -> None:
        if self.held:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a seekable file, found through its seek table."""

    def __init__(self, source):
        self.source, end = source, source.size()
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("the bundle has no seek table")
        sizes = struct.iter_unpack("<II", self._at(end - 9 - 8 * count, 8 * count))
        self.frames, at = [], 0
        for packed, plain in sizes:
            self.frames.append((at, packed, plain))
            at += packed

    def _at(self, start: int, length: int) -> bytes:
        self.source.seek(start)
        return self.source.read(length)

    def frame(self, k: int) -> bytes:
        at, packed, plain = self.frames[k]
        return zstandard.ZstdDecompressor().decompress(self._at(at, packed), max_output_size=plain)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: int, url: str | None, data: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP header, with the payload's length, and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(data)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{_digest(data)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:  # a line break in a URL must not start a header
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
        data = b""
    head.append(f"Content-Length: {len(http) + len(data)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + data + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record made by :func:`warc_record`; a payload that fails its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda text: int(re.search(r"page:(-?\d+)", text)[1])
    out = {
        "page_id": number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": number(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
        "url": fields.get("WARC-Target-URI"), "payload": body,
    }
    if out["record_type"] == "response" and _digest(body) != out["payload_digest"]:
        raise ValueError(f"payload of page {out['page_id']} doesn't match its digest")
    return out


def originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, refers_to)`` of the pages whose payload a page with a larger id also has."""
    data = payload(F.col("html"))
    rows = pages.select("page_id", F.sha2(data, 256).alias("same"), F.octet_length(data).alias("size"))
    rows = rows.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
    last = rows.groupBy("same").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return rows.join(last, "same").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a record per page to bundles in ``folder`` and return the index.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  A null html is
    an empty payload, a null url leaves the header out, pages without an id
    can't be named and are left out.  Payloads under ``least_bytes`` are always stored.
    The index only names files whose task ended well: a repeated task writes
    new files, and those of the lost attempt are never read.
    """
    pages = pages.where(F.col("page_id").isNotNull())
    rows = pages.select("page_id", "url", payload(F.col("html")).alias("payload")).join(
        originals(pages, least_bytes), "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        writer, name = None, None
        for batch in batches:
            index = []
            for page_id, url, data, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None or writer.size >= bundle_bytes:
                    if writer:
                        writer.close()
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = BundleWriter(store.open_output_stream(f"{root}/{name}", compression=None), frame_bytes)
                index.append((page_id, name, *writer.add(warc_record(page_id, url, data, refers_to, date))))
            if index:
                columns = [pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "bundle", "frame", "start", "length"])
        if writer:
            writer.close()

    return keep(rows.mapInArrow(write, _INDEX), "warc-index")


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` names, read back frame by frame.

    Rows next to each other usually share a frame, which is then unpacked once.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, reader, number, frame = None, None, None, b""
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            out, held = [], 0
            for _, bundle, k, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if bundle != name:
                    name, reader, number = bundle, BundleReader(store.open_input_file(f"{root}/{bundle}")), None
                if k != number:
                    number, frame = k, reader.frame(k)
                record = parse_record(frame[start:start + length])
                if not with_payload:
                    record["payload"] = None
                out.append([record[n] for n in names])
                held += length if with_payload else 0
                if held > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out, held = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return index.mapInArrow(read, _READ)


def archive_folder(spark) -> str:
    """A new folder for bundles in the cluster's shared folder."""
    folder = run_dir(spark, "warc")
    folder = folder if "://" in folder else f"file://{folder}"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return folder
