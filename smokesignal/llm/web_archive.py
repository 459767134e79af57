"""Zstandard web archives: one compressed frame per WARC record.

An archive starts with a skippable frame that holds a compression dictionary,
trained on the first records of the archive.  Every record is a frame of its
own, so a reader decodes record after record without holding the archive.
A page whose payload another page already has is stored as a ``revisit``
record that names the first page and carries no payload.

Tasks write archives straight to the output folder under names of their own
and report them in a manifest; readers take the archives from the manifest, so
files of failed or repeated tasks are never read.

Edge cases: a null payload is an empty one, a null address is left out of the
record.  Records with equal ids and payloads are all kept.  Other columns of
the input are ignored.  An empty table gives no archive.  A damaged record is
returned with its ``problem``; after a damaged frame the rest of that archive
cannot be located and is not read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.llm.textbuffer import text_slices
from smokesignal.session import materialize, new_work_dir

DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes after which a task starts its next archive.
ARCHIVE_BYTES = 64 << 20
#: Bytes of records that a dictionary is trained on, and its size.
SAMPLE_BYTES = 2 << 20
DICTIONARY_BYTES = 32 << 10
_READ_BYTES = 64 << 10

MANIFEST = "path string, records long, bytes long"
RECORDS = (
    "path string, record_number long, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, "
    "payload binary, problem string"
)


def mark_revisits(
    pages: DataFrame, record_id: str, payload: str, minimum_bytes: int = 0
) -> DataFrame:
    """Add ``refers_to``: the smallest record id with the same payload, if another.

    Payloads shorter than ``minimum_bytes`` refer to nothing.  Only digests
    that repeat are joined back to the pages.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    pages = pages.drop("refers_to", "content_hash").withColumn(
        "content_hash", F.when(F.octet_length(content) >= minimum_bytes, F.sha2(content, 256))
    )
    repeated = (
        pages.where("content_hash is not null")
        .groupBy("content_hash")
        .agg(F.min(record_id).alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers = F.when(~F.col(record_id).eqNullSafe(F.col("first_id")), F.col("first_id"))
    return (
        pages.join(repeated, "content_hash", "left")
        .withColumn("refers_to", refers)
        .drop("content_hash", "first_id")
    )


def _record(record_id, address, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{'' if record_id is None else record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if address is not None:
        headers.append("WARC-Target-URI: " + " ".join(address.split()))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _train(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from a bounded sample; an empty one where the sample is too small."""
    sample, size = [], 0
    for record in records:
        if size < SAMPLE_BYTES:
            sample.append(record[: SAMPLE_BYTES - size])
            size += len(sample[-1])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, level=3)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"")


class _ArchiveWriter:
    """Writes one archive: the dictionary frame, then a frame per record."""

    def __init__(self, folder: str, first: list[bytes]):
        self.path = f"{folder}/records-{uuid.uuid4().hex}.warc.zst"
        store, place = fs.FileSystem.from_uri(self.path)
        self.file = store.open_output_stream(place, compression=None)
        dictionary = _train(first)
        content = dictionary.as_bytes()
        self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(
            level=3, dict_data=dictionary if content else None, write_content_size=True
        )
        self.records = self.taken = 0

    def write(self, record: bytes) -> None:
        self.file.write(self.compressor.compress(record))
        self.records += 1
        self.taken += len(record)

    def close(self) -> dict:
        size = self.file.tell()
        self.file.close()
        return {"path": self.path, "records": self.records, "bytes": size}


def write_archives(
    pages: DataFrame,
    folder: str,
    record_id: str = "page_id",
    address: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row below ``folder`` and return the archives written.

    ``refers_to`` (see ``mark_revisits``) makes a row a revisit.  ``folder``
    is an existing folder or URI that every executor can write to.
    """
    rows = pages.select(
        F.col(record_id).alias("record_id"),
        F.col(address).alias("address"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
        "refers_to",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, written = None, []
        for part in text_slices(batches, "payload"):
            columns = [part.column(c).to_pylist() for c in part.schema.names]
            records = [_record(*row, date) for row in zip(*columns, strict=True)]
            archive = archive or _ArchiveWriter(folder, records)
            for record in records:
                archive.write(record)
            if archive.taken >= ARCHIVE_BYTES:
                written.append(archive.close())
                archive = None
        if archive:
            written.append(archive.close())
        if written:
            yield pa.RecordBatch.from_pylist(written)

    return materialize(rows.mapInArrow(run, MANIFEST))


def _frames(file: BinaryIO) -> Iterator[bytes]:
    """The content of every frame after the leading dictionary frame."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("no dictionary frame at the start")
    content = file.read(size)
    dictionary = zstandard.ZstdCompressionDict(content) if content else None
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    rest = file.read(_READ_BYTES)
    while rest:
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else file.read(_READ_BYTES)
        rest = rest or file.read(_READ_BYTES)
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _plain_id(value: str | None) -> str | None:
    return (value or "").removeprefix("<urn:record:").removesuffix(">") or None


def parse_record(record: bytes) -> dict:
    """Fields of one record; raises ``ValueError`` where it breaks the format."""
    head, border, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not border:
        raise ValueError("no WARC header")
    headers = _headers(head)
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in headers:
            raise ValueError(f"header {name} is missing")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("the block does not have its stated length")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    full_length = int(_headers(http)["content-length"])
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = headers["warc-type"] == "revisit"
    if not revisit:
        if len(payload) != full_length:
            raise ValueError("the payload does not have its stated length")
        if digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError("the payload does not have its stated digest")
    return {
        "record_type": headers["warc-type"],
        "record_id": _plain_id(headers["warc-record-id"]),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": _plain_id(headers.get("warc-refers-to")),
        "payload_digest": digest,
        "payload_bytes": full_length,
        "payload": None if revisit else payload,
    }


def _read_archive(path: str) -> Iterator[dict]:
    store, place = fs.FileSystem.from_uri(path)
    number = 0
    with store.open_input_stream(place, compression=None) as file:
        try:
            for frame in _frames(file):
                row = {"path": path, "record_number": number}
                try:
                    row |= parse_record(frame)
                except (ValueError, KeyError) as fault:
                    row["problem"] = str(fault)
                yield row
                number += 1
        except (ValueError, struct.error, zstandard.ZstdError) as fault:
            yield {"path": path, "record_number": number, "problem": str(fault)}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives named in the column ``path``, validated.

    Digests and lengths are those of the full payload, also for revisits.
    """
    paths = archives.select("path")
    schema = paths.sparkSession.createDataFrame([], RECORDS).schema
    names = [(f.name, _ARROW[f.dataType.simpleString()]) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for row in _read_archive(path):
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if size > _READ_BYTES * 64 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(names))
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(names))

    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORDS)


_ARROW = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def page_archive_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and read the archives back: one row per page.

    Of pages with equal payloads the one with the smallest id is a response
    and the others revisit it.
    """
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    folder = new_work_dir(spark, "archives")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    records = read_archives(write_archives(mark_revisits(pages, "page_id", "html"), folder))
    damaged = F.raise_error(F.concat_ws(": ", "path", "problem"))
    return records.select(
        F.when(F.col("problem").isNotNull(), damaged)
        .otherwise(F.col("record_id").cast("long"))
        .alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
