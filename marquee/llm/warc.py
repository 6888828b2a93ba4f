"""Write pages to seekable, Zstandard-compressed WARC archives, and read them back.

Records are grouped into frames that decompress on their own. Each archive
ends with a seek table of its frames, in a frame that plain Zstandard readers
skip. The index maps each record to its archive, frame and place in the frame,
so one record can be read without the rest.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import arrow_schema, stored

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
INDEX = "record string, archive string, frame int, begin long, length long"
RECORD = ("record string, type string, refers_to string, url string, payload_bytes long, payload_digest string, "
          "payload binary")
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable Zstandard format
AS_WRITTEN = "Page-Address"  # a field for addresses with characters that no URI may hold
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", least_bytes: int = 0) -> DataFrame:
    """Write one record for each row of ``pages`` (id_col, url, html) under ``folder``; return the index.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the
    smallest id holds the payload and the others refer to it. Rows that repeat
    the smallest id hold it too; null ids are never referred to. A null html
    is an empty payload. ``folder``: shared storage, in a form that
    ``pyarrow.fs`` can open. Only archives named in the index count: those
    that a lost or repeated task leaves behind are never read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    # The stored size lets the planner send this table to the pages, not the pages to it, while it is small.
    rows = rows.join(stored(copies, "copies"), "digest", "left")
    rows = rows.select(F.col("id").cast("string"), "url", "payload",
                       F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string").alias("refers_to"))
    schema = arrow_schema(INDEX)

    def write(batches):
        archive = None
        for batch in batches:
            for row in _rows(batch):
                if archive is None:
                    archive = Archive(folder)
                archive.add(row["id"], _record(row, date))
                if archive.size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pylist(archive.close(), schema)
                    archive = None
        if archive is not None:
            yield pa.RecordBatch.from_pylist(archive.close(), schema)

    return stored(rows.mapInArrow(write, INDEX), "archive_index")


def _rows(batch: pa.RecordBatch):
    """One row at a time, so that payloads aren't all copied at once."""
    for k in range(batch.num_rows):
        yield {name: batch[name][k].as_py() for name in batch.schema.names}


class Archive:
    """An archive being written by one task."""

    def __init__(self, folder: str):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.uri = f"{folder.rstrip('/')}/{name}"
        self.out = files.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)
        self.frame, self.frames, self.index, self.size = bytearray(), [], [], 0
        self.packer = zstandard.ZstdCompressor(level=3)
        self.add(None, _head("warcinfo", None, {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))

    def add(self, record: str | None, content: bytes) -> None:
        if self.frame and len(self.frame) + len(content) > FRAME_BYTES:
            self.end_frame()
        self.index.append({"record": record, "archive": self.uri, "frame": len(self.frames), "begin": len(self.frame), "length": len(content)})
        self.frame += content

    def end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.out.write(packed)
        self.frames.append((len(packed), len(self.frame)))
        self.size += len(packed)
        self.frame = bytearray()

    def close(self) -> list[dict]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return self.index[1:]


def _head(kind: str, record: str | None, fields: dict[str, str], block: bytes) -> bytes:
    name = f"page:{quote(record, safe='')}" if record is not None else f"uuid:{uuid.uuid4()}"
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{name}>", **fields, "Content-Length": str(len(block))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"]
    fields = {"WARC-Date": date, "WARC-Payload-Digest": f"sha1:{_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if row["url"] is not None:
        fields["WARC-Target-URI"] = address = quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~")
        if address != row["url"]:
            fields[AS_WRITTEN] = json.dumps(row["url"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if row["refers_to"] is None:
        return _head("response", row["id"], fields, http + payload)
    fields |= {"WARC-Refers-To": f"<urn:page:{quote(row['refers_to'], safe='')}>", "WARC-Profile": REVISIT}
    return _head("revisit", row["id"], fields, http)


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` names: all of an archive's, or any chosen ones.

    Returns the columns of ``RECORD``. Digest and size are those of the full
    payload, computed from it where the record holds it; a payload that its
    digest doesn't fit is an error. payload is null for records that refer to
    another, and everywhere without ``payloads``. Each frame is read once.
    """
    schema = arrow_schema(RECORD)

    def read(batches):
        at, frame = None, b""
        for batch in batches:
            out, size = [], 0
            for row in batch.to_pylist():
                if at != (row["archive"], row["frame"]):
                    at = row["archive"], row["frame"]
                    frame = _read_frame(*at)
                out.append(_parse(frame[row["begin"]:row["begin"] + row["length"]], payloads))
                size += row["length"] if payloads else 200
                if size > 8 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, schema)

    return index.repartition("archive", "frame").sortWithinPartitions("archive", "frame", "begin").mapInArrow(read, RECORD)


def _read_frame(archive: str, number: int) -> bytes:
    files, path = FileSystem.from_uri(archive)
    with files.open_input_file(path) as source:
        end = source.size()
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError(f"{archive} has no seek table")
        source.seek(end - 9 - 8 * count)
        sizes = struct.unpack(f"<{2 * count}I", source.read(8 * count))
        source.seek(sum(sizes[:2 * number:2]))
        return zstandard.ZstdDecompressor().decompress(source.read(sizes[2 * number]))


def _parse(record: bytes, payloads: bool) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and _digest(payload) != said:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't fit its digest")
    name = lambda field: unquote(fields[field][1:-1].removeprefix("urn:page:")) if field in fields and fields[field].startswith("<urn:page:") else None
    length = len(payload) if whole else int(http.rpartition(b"Content-Length: ")[2])
    return {"record": name("WARC-Record-ID"), "type": fields["WARC-Type"], "refers_to": name("WARC-Refers-To"),
            "url": json.loads(fields[AS_WRITTEN]) if AS_WRITTEN in fields else fields.get("WARC-Target-URI"),
            "payload_bytes": length, "payload_digest": said, "payload": payload if whole and payloads else None}
