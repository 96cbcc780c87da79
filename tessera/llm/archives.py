"""Conversion of legacy ARC archives to WARC, with repeated payloads stored once."""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

# Fields of a record's header line by the version in the archive's first record.
_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard one for URLs
_BATCH_BYTES = 16_000_000
_RECORD = {
    "record_id": pa.string(), "url": pa.string(), "ip": pa.string(), "date": pa.string(), "head": pa.binary(),
    "payload": pa.binary(), "digest": pa.string(), "payload_bytes": pa.int64()}
_READ = {"record_id": pa.string(), "type": pa.string(), "url": pa.string(), "date": pa.string(), "head": pa.binary(),
         "refers_to": pa.string(), "digest": pa.string(), "payload_bytes": pa.int64()}


def _opened(content: bytes) -> io.BufferedIOBase:
    """An archive's bytes as a stream, unpacked on the way if they are gzip members."""
    if content[:2] != b"\x1f\x8b":
        return io.BytesIO(content)

    class Unpacked(io.RawIOBase):
        source, unpack = io.BytesIO(content), zlib.decompressobj(31)

        def readable(self) -> bool:
            return True

        def readinto(self, buffer) -> int:
            while True:
                if self.unpack.eof:
                    rest = self.unpack.unused_data
                    self.source.seek(-len(rest), io.SEEK_CUR)
                    self.unpack = zlib.decompressobj(31)
                data = self.unpack.unconsumed_tail or self.source.read(1 << 16)
                if not data:
                    return 0
                out = self.unpack.decompress(data, len(buffer))
                if out:
                    buffer[:len(out)] = out
                    return len(out)

    return io.BufferedReader(Unpacked(), 1 << 16)


def arc_records(archive: str, content: bytes) -> Iterator[dict]:
    """The documents of an ARC archive of version 1 or 2.

    The first record describes the archive; its body begins with the version, which tells
    the fields of all header lines. A declared length says where a record ends. An HTTP
    response is divided into its head and its payload; other content is payload alone. A
    record that ends early is kept as far as it goes. Raises ValueError where no header line
    stands that fits the version.
    """
    stream, fields, at = _opened(content), _FIELDS[b"1"], 0
    while line := stream.readline():
        start, at = at, at + len(line)
        if not line.strip():
            continue
        parts = line.rstrip(b"\r\n").split(b" ")
        if parts[0].startswith(b"filedesc:"):
            body = stream.read(int(parts[-1]))
            at += len(body)
            version = body.split(b" ", 1)[0].strip()
            if version not in _FIELDS:
                raise ValueError(f"{archive}: unknown ARC version {version!r}")
            fields = _FIELDS[version]
            continue
        # A URL may hold spaces, so the fields are counted from the end.
        split = len(parts) - len(fields) + 1
        if split < 1 or not parts[-1].isdigit():
            raise ValueError(f"{archive}: no ARC header line at {start}")
        found = dict(zip(fields, [b" ".join(parts[:split]), *parts[split:]]))
        body = stream.read(int(found["length"]))
        at += len(body)
        head, mark, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
        text = {name: value.decode("utf-8", "replace") for name, value in found.items()}
        yield {"record_id": f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{archive}#{start}')}>", "url": text["url"], "ip": text["ip"],
               "date": text["date"], "head": head + mark, "payload": payload,
               "digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload)}


def _batches(rows: Iterator[dict], schema: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row.get("payload") or b"")
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, pa.schema(schema))
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, pa.schema(schema))


def read_arc(archives: DataFrame) -> DataFrame:
    """All documents of ARC archives, given by ``path`` and ``content`` as ``binaryFile`` reads them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((record for batch in batches for path, content in zip(batch.column("path"), batch.column("content"))
                             for record in arc_records(path.as_py(), content.as_py())), _RECORD)

    return archives.select("path", "content").mapInArrow(
        read, "record_id string, url string, ip string, date string, head binary, payload binary, digest string, payload_bytes long")


def mark_revisits(records: DataFrame, order: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``, ``refers_to_url`` and ``refers_to_date`` to records whose payload another one stores.

    Of the records with equal payloads of at least ``min_bytes`` the one highest by ``order``
    (then by its id) stores it; for that one and all unrepeated or smaller ones the new
    columns are null. Only digests are brought together to find them, combined per task.
    """
    rank = F.struct(F.col(order).alias("rank"), "record_id", "url", "date")
    stored = (records.where(F.col("payload_bytes") >= min_bytes).groupBy("digest", "payload_bytes")
              .agg(F.count("*").alias("n"), F.max(rank).alias("stored")).where("n > 1").drop("n"))
    other = F.col("stored.record_id") != F.col("record_id")
    return records.join(stored, ["digest", "payload_bytes"], "left").select(
        *records.columns, *(F.when(other, F.col(f"stored.{name}")).alias(new) for name, new in (
            ("record_id", "refers_to"), ("url", "refers_to_url"), ("date", "refers_to_date"))))


def _warc_date(date: str | None) -> str:
    """14 digits as in ARC (missing ones are the first of their kind) as an ISO time in UTC."""
    digits = ((date or "") + "19700101000000"[len(date or ""):])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def warc_record(row: dict) -> bytes:
    """A response or revisit record without the two line ends that close it."""
    revisit = row["refers_to"] is not None
    block = row["head"] if revisit else row["head"] + row["payload"]
    sha1 = lambda digest: base64.b32encode(digest).decode()
    # Control characters would break the header; URLs hold none.
    clean = lambda value: "".join(c for c in value or "" if c >= " ")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": _warc_date(row["date"]),
        "WARC-Target-URI": clean(row["url"]),
        "WARC-IP-Address": clean(row["ip"]),
        "WARC-Payload-Digest": "sha1:" + sha1(bytes.fromhex(row["digest"])),
        "WARC-Block-Digest": "sha1:" + sha1(hashlib.sha1(block).digest()),
        "WARC-Payload-Length": row["payload_bytes"],
    }
    if revisit:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": row["refers_to"], "WARC-Refers-To-Target-URI": clean(row["refers_to_url"]),
                    "WARC-Refers-To-Date": _warc_date(row["refers_to_date"])}
    headers |= {"Content-Type": "application/http; msgtype=response" if row["head"] else "application/octet-stream",
                "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (see ``mark_revisits``) to gzipped WARC files below the new folder ``path``.

    Each task writes one file, so files are about as large as the tasks' input.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([warc_record(row) for row in batch.to_pylist()], pa.binary())], ["value"])

    # The cast keeps all bytes as they are, and the separator is the end of a WARC record.
    (records.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of a WARC file; payload digest and length of responses are computed anew."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        http = headers.get("content-type", "").startswith("application/http")
        head, mark, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        revisit = headers["warc-type"] == "revisit"
        stated = base64.b32decode(headers["warc-payload-digest"].partition(":")[2]).hex() if revisit else ""
        yield {"record_id": headers["warc-record-id"], "type": headers["warc-type"], "url": headers.get("warc-target-uri"),
               "date": headers.get("warc-date"), "head": head + mark, "refers_to": headers.get("warc-refers-to"),
               "digest": stated or hashlib.sha1(payload).hexdigest(),
               "payload_bytes": int(headers["warc-payload-length"]) if revisit else len(payload)}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """What the WARC files below ``path`` say of each record, without payloads."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((record for batch in batches for content in batch.column("content")
                             for record in warc_records(content.as_py())), _READ)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, "record_id string, type string, url string, date string, head binary, refers_to string, digest string, payload_bytes long")
