"""Web archives in seekable Zstandard bundles.

A bundle is a WARC file compressed in independent frames of whole records. Its
last frame is a skippable one that lists the compressed and the full size of
every other frame (the Zstandard seekable format), so ordinary tools can unpack
the bundle and a reader that knows a record's frame can fetch it alone. The
index table maps each page to its bundle, frame and place inside the frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.tables import slices, stage
from ridecast.session import new_work_dir, ship_package

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
TASK_BYTES = 64 << 20
DATE = "1970-01-01T00:00:00Z"

INDEX_SCHEMA = "page_id bigint, bundle string, frame int, start bigint, length bigint"
RECORD_SCHEMA = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, url string, payload binary"
_INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("url", pa.string()), ("payload", pa.binary())])


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit has no body but states the payload's digest and size."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", DATE),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Payload-Length", str(len(payload))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    fields.append(("Content-Length", str(len(payload))))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of ``RECORD_SCHEMA`` from one record; digest and size of a response are taken from its body."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = body[:int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    page = fields["WARC-Record-ID"][10:-1]
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": int(page) if page else None,
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To"][10:-1]) if revisit else None,
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
        "payload_digest": (base64.b32decode(fields["WARC-Payload-Digest"][5:]) if revisit else hashlib.sha1(payload).digest()).hex(),
        "url": url if url is None else url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
        "payload": None if revisit else payload,
    }


class BundleWriter:
    """Writes records to one bundle, frame by frame."""

    def __init__(self, path: str, frame_bytes: int = FRAME_BYTES):
        store, inner = fs.FileSystem.from_uri(path)
        self.path, self.frame_bytes, self.written = path, frame_bytes, 0
        self._out = store.open_output_stream(inner, compression=None)
        self._records: list[bytes] = []
        self._held, self._frames = 0, []

    def add(self, record: bytes) -> tuple[int, int, int]:
        """Append a record; returns its frame, its start in the unpacked frame and its length."""
        if self._records and self._held + len(record) > self.frame_bytes:
            self._end_frame()
        place = len(self._frames), self._held, len(record)
        self._records.append(record)
        self._held += len(record)
        return place

    def _end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self._records))
        self._out.write(packed)
        self._frames.append((len(packed), self._held))
        self.written += len(packed)
        self._records, self._held = [], 0

    def close(self) -> None:
        """Write the last frame and the seek table."""
        if self._records:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self._frames) + struct.pack("<IBI", len(self._frames), 0, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self._out.close()


class BundleReader:
    """Unpacks single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        self._file = store.open_input_file(inner)
        size = self._file.size()
        count, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        entries = self._file.read_at(8 * count, size - 9 - 8 * count)
        self._frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", entries):
            self._frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        """The unpacked records of one frame."""
        at, packed, full = self._frames[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), max_output_size=full)

    def close(self) -> None:
        self._file.close()


def find_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``page_id, digest, refers_to`` of payloads that also occur under a larger ``page_id``.

    Only payloads of at least ``least_bytes`` bytes count; ``refers_to`` is the
    largest id with that payload. A repeated id may have several payloads, so the
    digest is part of the answer. Copies are counted before they are joined, and
    only payloads that repeat take part in the join.
    """
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", F.sha1(F.encode(html, "UTF-8")).alias("digest"), F.octet_length(html).alias("size"))
    payloads = stage(payloads.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()), "page-digests")
    repeated = payloads.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    repeated = stage(repeated.drop("copies"), "page-repeats")
    return payloads.join(repeated, ["digest", "size"]).where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id, url, html``) and return the index of all records.

    Each task writes its own bundles to ``folder``, which the cluster must share.
    A task that is run again writes under new names, and the index lists
    only the bundles of the attempt that finished. Null html is an empty payload.
    """
    ship_package(pages.sparkSession)
    revisits = stage(find_revisits(pages), "page-revisits").withColumnRenamed("page_id", "revisit_id")
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    records = (pages.select("page_id", "url", "html").join(revisits, (F.col("page_id") == F.col("revisit_id")) & (digest == F.col("digest")), "left")
               .drop("revisit_id", "digest"))
    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        writer, bundles = None, 0
        for batch in slices(batches, "html"):
            rows = []
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if writer is None:
                    writer, bundles = BundleWriter(f"{name}-{bundles:04d}.warc.zst", frame_bytes), bundles + 1
                frame, start, length = writer.add(warc_record(page_id, url, (html or "").encode(), refers_to))
                rows.append({"page_id": page_id, "bundle": writer.path, "frame": frame, "start": start, "length": length})
                if writer.written >= bundle_bytes:
                    writer.close()
                    writer = None
            yield pa.RecordBatch.from_pylist(rows, _INDEX)
        if writer is not None:
            writer.close()

    return stage(records.mapInArrow(write, INDEX_SCHEMA), "page-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists (all, or any selection of its rows), with the columns of ``RECORD_SCHEMA``.

    Rows of one frame meet in one task, which unpacks the frame once and cuts the
    records out by their places.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, bundle, number, frame = None, None, None, b""
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if row["bundle"] != bundle:
                    if reader is not None:
                        reader.close()
                    reader, bundle, number = BundleReader(row["bundle"]), row["bundle"], None
                if row["frame"] != number:
                    number = row["frame"]
                    frame = reader.frame(number)
                rows.append(parse_record(frame[row["start"]:row["start"] + row["length"]]))
                held += row["length"]
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)
        if reader is not None:
            reader.close()

    size = index.agg(F.sum("length")).first()[0] or 0  # index rows are small, but each stands for a record
    by_frame = index.repartition(-(-size // TASK_BYTES) or 1, "bundle", "frame").sortWithinPartitions("bundle", "frame", "start")
    return by_frame.mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` below the shared work folder and read every record back."""
    return read_records(write_bundles(pages, new_work_dir(pages.sparkSession, "web-archive")))
