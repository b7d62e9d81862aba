"""Web archives: reading legacy ARC files and turning them into WARC files.

An ARC file begins with a version block that states how the header line of
each record is laid out: five fields in version 1, ten in version 2. The last
field is the length of what follows. Conversion gives every record what WARC asks
for and ARC lacks: a record id that is the same on every run, an ISO date, a type
and a SHA-1 digest of the payload. Records that repeat a payload become
revisits that name the record holding it.

Archives are written by Spark's text writer, one row for each record, with the
record separator as line separator; they are read back by declared lengths.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.joins import checked_broadcast
from tributary.session import materialize

RECORD_END = "\r\n\r\n"
READ_BYTES = 1 << 20          # decompressed at a time
BATCH_BYTES = 4 << 20         # of record contents handed to Spark at a time
MIN_REVISIT_BYTES = 0         # payloads from this size on are stored once

ARC_FIELDS = {b"1": 5, b"2": 10}    # of a record's header line, by version

ARC_SCHEMA = """url string, ip string, date string, content_type string, http_head string, payload binary,
    payload_bytes long, payload_digest string, sequence long, damage string"""
WARC_SCHEMA = """record_id string, record_type string, uri string, date string, payload_digest string,
    refers_to string, sequence long, payload_bytes long, stored_digest string, damage string"""


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ARC files under ``path`` but the version blocks.

    ``http_head`` is the response's status line and headers, ``payload`` what
    follows them, ``sequence`` the number in an ``X-Sequence`` header (null if
    none). Empty files and files that hold a version block alone give no rows.

    ``damage`` is null for whole records. A record that the file breaks off in keeps
    what is there of it, marked ``cut off``. Where a header or version block can't be
    read, nothing tells where the next record begins: one row marked ``unreadable
    header``, with the header line as its ``url``, stands for the rest of the file.
    """
    return _files(spark, path).mapInArrow(lambda batches: _tables(_arc_rows, ARC_SCHEMA, batches), ARC_SCHEMA)


def write_warc(records: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes ARC records (as ``read_arc`` gives them) as gzipped WARC files under ``path``.

    Of the records with equal payloads the one with the largest ``sequence`` is the
    response; the others are revisits without a payload that refer to it.
    Smaller payloads than ``min_revisit_bytes``, and records without a sequence
    number, are always responses. Damaged records are left out.
    """
    records = records.where("damage is null")
    held = (records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
            .agg(F.max("sequence").alias("holder"), F.min("sequence").alias("smallest")).where("smallest < holder"))
    holders = materialize(held.select("payload_digest", "holder"), "payload-holders")
    typed = (records.join(checked_broadcast(holders, 500_000), "payload_digest", "left")
             .withColumn("holder", F.when(F.col("sequence") < F.col("holder"), F.col("holder"))))
    typed.mapInArrow(_warc_texts, "value binary").select(F.col("value").cast("string").alias("value")).write.option(
        "lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Header fields of every WARC record under ``path``, with length and digest of the stored payload.

    ``damage`` is ``cut off`` for a record that its file breaks off in, else null.
    """
    return _files(spark, path).mapInArrow(lambda batches: _tables(_warc_rows, WARC_SCHEMA, batches), WARC_SCHEMA)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(url: str, sequence: int | None, digest: str) -> str:
    """The same identifier for the same record on every run; without a sequence number, by its URL."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url if sequence is None else sequence} {digest}')}>"


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")


class _Stream:
    """Bytes of a gzipped file, decompressed as they are asked for."""

    def __init__(self, content: bytes) -> None:
        self.rest, self.inflate, self.ready = memoryview(content), zlib.decompressobj(31), bytearray()

    def _more(self) -> bool:
        if self.inflate.eof:                               # archives may hold one member for each record
            self.rest, self.inflate = memoryview(self.inflate.unused_data + bytes(self.rest)), zlib.decompressobj(31)
        if not len(self.rest):
            return False
        try:
            self.ready += self.inflate.decompress(self.rest[:READ_BYTES])
        except zlib.error:                                 # what follows damaged bytes can't be decompressed
            self.rest = memoryview(b"")
            return False
        self.rest = self.rest[READ_BYTES:]
        return True

    def take(self, length: int) -> bytes:
        while len(self.ready) < length and self._more():
            pass
        taken = bytes(self.ready[:length])
        del self.ready[:length]
        return taken

    def upto(self, end: bytes) -> bytes | None:
        """What stands before the next ``end``, which is passed over; None at the end of the file."""
        searched = 0
        while (at := self.ready.find(end, searched)) < 0:
            searched = max(0, len(self.ready) - len(end))
            if not self._more():
                return None
        return self.take(at + len(end))[:-len(end)]


def _tables(rows, schema: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in schema.split(",")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in schema.split(",")]
    for batch in batches:
        for content in batch.column("content"):
            pending, size = [], 0
            for row in rows(_Stream(content.as_py())):
                pending.append(row)
                size += 500 + sum(len(v) for v in row if isinstance(v, bytes))
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pending), kinds)], names)
                    pending, size = [], 0
            if pending:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pending), kinds)], names)


def _number(headers: str, name: str) -> int | None:
    for line in headers.split("\r\n"):
        key, _, value = line.partition(":")
        if key.strip().lower() == name and value.strip().lstrip("-").isdigit():
            return int(value)
    return None


def _arc_rows(stream: _Stream) -> Iterator[tuple]:
    """Records by the layout of the file's own version block."""
    block = stream.upto(b"\n")
    if block is None:
        return
    length = block.split(b" ")[-1]
    version = stream.take(int(length)).split(b" ")[0] if length.isdigit() else b""
    if version not in ARC_FIELDS:
        yield _unreadable(block)
        return
    while (line := stream.upto(b"\n")) is not None:
        if not line:
            continue                                       # the line feed after each record
        header = line.decode("utf-8", "replace").rsplit(" ", ARC_FIELDS[version] - 1)
        if len(header) < ARC_FIELDS[version] or not line.split(b" ")[-1].isdigit():
            yield _unreadable(line)
            return
        url, ip, date, kind, *_, length = header
        content = stream.take(int(length))
        head, _, payload = content.partition(b"\r\n\r\n") if content.startswith(b"HTTP/") else (b"", b"", content)
        head = head.decode("utf-8", "replace")
        yield (url, ip, date, kind, head, payload, len(payload), payload_digest(payload), _number(head, "x-sequence"),
               "cut off" if len(content) < int(length) else None)


def _unreadable(line: bytes) -> tuple:
    return (line.decode("utf-8", "replace"), *[None] * 8, "unreadable header")


def _iso_date(date: str) -> str:
    padded = date.ljust(14, "0")
    return f"{padded[:4]}-{padded[4:6]}-{padded[6:8]}T{padded[8:10]}:{padded[10:12]}:{padded[12:14]}Z"


def _warc_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole WARC records without the separator that ends them."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 200):
            texts = []
            for r in batch.slice(begin, 200).to_pylist():
                revisit = r["holder"] is not None
                head = r["http_head"].encode() + b"\r\n\r\n" if r["http_head"] else b""
                content = head + (b"" if revisit else r["payload"])
                fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response' if head else 'resource'}",
                          f"WARC-Record-ID: {record_id(r['url'], r['sequence'], r['payload_digest'])}",
                          f"WARC-Target-URI: {r['url']}", f"WARC-Date: {_iso_date(r['date'])}", f"WARC-IP-Address: {r['ip']}",
                          f"WARC-Payload-Digest: sha1:{r['payload_digest']}", f"X-Payload-Length: {r['payload_bytes']}",
                          f"Content-Type: {'application/http; msgtype=response' if head else r['content_type']}"]
                if revisit:
                    fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                               f"WARC-Refers-To: {record_id(r['url'], r['holder'], r['payload_digest'])}",
                           f"X-Refers-To-Sequence: {r['holder']}"]
                fields.append(f"Content-Length: {len(content)}")
                texts.append("\r\n".join(fields).encode() + b"\r\n\r\n" + content)
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["value"])


def _warc_rows(stream: _Stream) -> Iterator[tuple]:
    while (head := stream.upto(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        length = int(fields["Content-Length"])
        content = stream.take(length)
        stream.take(len(RECORD_END))
        http, _, payload = content.partition(b"\r\n\r\n") if content.startswith(b"HTTP/") else (b"", b"", content)
        yield (fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Target-URI"], fields["WARC-Date"],
               fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("X-Refers-To-Sequence"),
               _number(http.decode("utf-8", "replace"), "x-sequence"), int(fields["X-Payload-Length"]),
               payload_digest(payload), "cut off" if len(content) < length else None)
