"""Web archives (WARC 1.1) as chunked record tables.

A record is a run of rows with the same record id and rising chunk numbers. Writing
and reading stream one chunk at a time, so a payload of any size passes through a task
in pieces. On reading, every chunk carries the length and SHA-256 digest of the payload up to
and including it; the last chunk's are those of the whole payload.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from panelkit.session import ship_package
from panelkit.sources.files import _filesystem

CHUNK_BYTES = 1 << 20
#: A new archive file begins once one has this many bytes; each is read by one task.
FILE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 100
MANIFEST = "_files.json"
WRITTEN = ("record_id", "chunk_no", "record_type", "target_uri", "refers_to", "payload_length", "payload_digest", "payload")
READ_SCHEMA = ("record_id string, chunk_no int, record_type string, target_uri string, refers_to string, "
               "payload_length long, payload_digest string, payload binary, is_last boolean")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcFormatError(ValueError):
    """An archive does not follow the format or is cut short."""


def record_table(pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                 chunk_bytes: int = CHUNK_BYTES, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Turn pages into the rows of WARC records, payloads cut to chunks of ``chunk_bytes``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is a response and the others revisit it without a payload of their own.
    Smaller payloads are always responses. A null payload is empty. Rows that repeat the smallest
    id are responses too.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("target_uri"),
                        F.coalesce(F.encode(F.col(payload_col).cast("string"), "UTF-8"), F.lit(b"")).alias("bytes"))
    rows = rows.select("*", F.octet_length("bytes").cast("long").alias("payload_length"), F.sha2("bytes", 256).alias("payload_digest"))
    shared = (rows.filter(F.col("payload_length") >= min_revisit_bytes).groupBy("payload_digest")
              .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
              .select(F.col("payload_digest").alias("shared_digest"), "first_id"))
    rows = rows.join(shared, F.col("payload_digest") == F.col("shared_digest"), "left")
    revisit = F.coalesce(F.col("first_id") != F.col("id"), F.lit(False))
    count = F.greatest(F.ceil(F.col("payload_length") / chunk_bytes), F.lit(1))
    chunks = F.transform(F.sequence(F.lit(0).cast("long"), count - 1),
                         lambda k: F.substring(F.col("bytes"), (k * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)))
    return rows.select(
        F.col("id").cast("string").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(revisit, F.col("first_id").cast("string")).alias("refers_to"), "payload_length", "payload_digest",
        F.posexplode(F.when(revisit, F.array(F.lit(b""))).otherwise(chunks)).alias("chunk_no", "payload")).select(*WRITTEN)


def _urn(record_id: str | None) -> str:
    return f"<urn:record:{record_id or ''}>"


def _record_id(urn: str | None) -> str | None:
    return (urn or "")[len("<urn:record:"):-1] or None


def _head(row: dict, date: str) -> bytes:
    """Everything of a record that stands before its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_length']}\r\n\r\n").encode()
    revisit = row["record_type"] == "revisit"
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": _urn(row["record_id"]), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha256:{row['payload_digest']}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(http) + (0 if revisit else row["payload_length"])}
    if row["target_uri"] is not None:
        fields["WARC-Target-URI"] = row["target_uri"].replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Refers-To": _urn(row["refers_to"]), "WARC-Profile": _REVISIT_PROFILE}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + http


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes each task's records to files of its own; the manifest lists those of finished tasks."""

    def __init__(self, path: str, date: str, file_bytes: int):
        self.path, self.date, self.file_bytes = path.rstrip("/"), date, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, base = _filesystem(self.path)
        filesystem.create_dir(base)
        names: list[str] = []
        out, size, open_record = None, 0, False
        for batch in iterator:
            heads = batch.drop_columns(["payload"]).to_pylist()
            for row, payload in zip(heads, batch.column("payload")):
                if row["chunk_no"] == 0:
                    if open_record:
                        out.write(b"\r\n\r\n")
                    if out is None or size >= self.file_bytes:
                        if out is not None:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc")
                        out, size = filesystem.open_output_stream(f"{base}/{names[-1]}"), 0
                    head = _head(row, self.date)
                    out.write(head)
                    size, open_record = size + len(head), True
                data = payload.as_buffer()
                out.write(data)
                size += data.size
        if out is not None:
            out.write(b"\r\n\r\n")
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, base = _filesystem(self.path)
        filesystem.create_dir(base)
        with filesystem.open_output_stream(f"{base}/{MANIFEST}") as out:
            out.write(json.dumps(sorted(n for m in messages if m for n in m.names)).encode())

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, base = _filesystem(self.path)
        for name in (n for m in messages if m for n in m.names):
            filesystem.delete_file(f"{base}/{name}")


def _fields(stream, path: str) -> dict[str, str]:
    """Header lines up to the empty line, by lower-case name."""
    out = {}
    while (line := stream.readline()) != b"\r\n":
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise WarcFormatError(f"{path}: broken header line {line[:80]!r}")
        out[name.strip().lower()] = value.strip()
    return out


def read_chunks(stream, path: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunk rows of all records of an archive, in order.

    Raises ``WarcFormatError`` when a record ends early or its payload does not match
    the digest in its header.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise WarcFormatError(f"{path}: expected a record, found {version[:40]!r}")
        fields = _fields(stream, path)
        left = int(fields["content-length"])
        begin = stream.tell()
        stream.readline()
        http = _fields(stream, path)
        left -= stream.tell() - begin
        declared = fields.get("warc-payload-digest", "").removeprefix("sha256:")
        row = {"record_id": _record_id(fields.get("warc-record-id")), "record_type": fields["warc-type"],
               "target_uri": fields.get("warc-target-uri"), "refers_to": _record_id(fields.get("warc-refers-to"))}
        if row["record_type"] == "revisit":
            stream.read(left)
            yield row | {"chunk_no": 0, "payload": b"", "payload_length": int(http["content-length"]),
                         "payload_digest": declared, "is_last": True}
        else:
            digest, length, number = hashlib.sha256(), 0, 0
            while True:
                data = stream.read(min(chunk_bytes, left))
                if left and not data:
                    raise WarcFormatError(f"{path}: a payload ends {left} bytes early")
                digest.update(data)
                length, left = length + len(data), left - len(data)
                if not left and declared and declared != digest.hexdigest():
                    raise WarcFormatError(f"{path}: the payload of {row['record_id']} does not match its digest")
                yield row | {"chunk_no": number, "payload": data, "payload_length": length,
                             "payload_digest": digest.hexdigest(), "is_last": not left}
                number += 1
                if not left:
                    break
        if stream.read(4) != b"\r\n\r\n":
            raise WarcFormatError(f"{path}: a record does not end where it should")


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, chunk_bytes: int):
        self.path, self.names, self.chunk_bytes = path.rstrip("/"), schema.names, chunk_bytes

    def partitions(self) -> list[InputPartition]:
        filesystem, base = _filesystem(self.path)
        with filesystem.open_input_stream(f"{base}/{MANIFEST}") as file:
            return [InputPartition(name) for name in json.loads(file.read())] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        types = {"record_id": pa.string(), "chunk_no": pa.int32(), "record_type": pa.string(), "target_uri": pa.string(),
                 "refers_to": pa.string(), "payload_length": pa.int64(), "payload_digest": pa.string(),
                 "payload": pa.binary(), "is_last": pa.bool_()}
        schema = pa.schema([(n, types[n]) for n in self.names])
        filesystem, base = _filesystem(self.path)
        rows, size = [], 0
        with pa.BufferedInputStream(filesystem.open_input_stream(f"{base}/{partition.value}"), 1 << 20) as raw:
            for row in read_chunks(_Lines(raw), partition.value, self.chunk_bytes):
                rows.append({n: row[n] for n in self.names})
                size += len(row["payload"])
                if size >= 8 * self.chunk_bytes or len(rows) >= 4096:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


class _Lines:
    """``readline``, ``read`` and ``tell`` over a forward-only stream."""

    def __init__(self, stream, block: int = 1 << 16):
        self.stream, self.block, self.held, self.at, self.position = stream, block, b"", 0, 0

    def _fill(self) -> bool:
        more = self.stream.read(self.block)
        self.held, self.at = self.held[self.at:] + more, 0
        return bool(more)

    def readline(self) -> bytes:
        while (end := self.held.find(b"\n", self.at)) < 0:
            if not self._fill():
                end = len(self.held) - 1
                break
        line = self.held[self.at:end + 1]
        self.at += len(line)
        self.position += len(line)
        return line

    def read(self, n: int) -> bytes:
        if len(self.held) - self.at < n:
            self.held, self.at = self.held[self.at:] + self.stream.read(n - len(self.held) + self.at), 0
        data = self.held[self.at:self.at + n]
        self.at += len(data)
        self.position += len(data)
        return data

    def tell(self) -> int:
        return self.position


class WarcDataSource(DataSource):
    """``format("warc")``: options ``path``, ``date``, ``fileBytes`` and ``chunkBytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("chunkBytes", CHUNK_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options["date"], int(self.options.get("fileBytes", FILE_BYTES)))


def write_warc(records: DataFrame, path: str, date: str, file_bytes: int = FILE_BYTES) -> None:
    """Write a record table to archive files in the new folder ``path``.

    The chunks of a record must stand in one partition and in order, as ``record_table``
    leaves them. ``date`` is the capture time of all records (ISO 8601, UTC). ``path`` is a
    folder or URI that every executor reaches through Arrow's file systems. A repeated
    task writes files of its own, and only the files of finished tasks are listed.
    """
    ship_package(records.sparkSession)
    records.sparkSession.dataSource.register(WarcDataSource)
    (records.select(*WRITTEN).write.format("warc").mode("append").option("date", date)
     .option("fileBytes", file_bytes).save(path))


def read_warc(spark: SparkSession, path: str, columns: str = READ_SCHEMA, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives that ``write_warc`` listed in ``path``; ``columns`` selects fields of the chunk rows."""
    ship_package(spark)
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").schema(columns).option("chunkBytes", chunk_bytes).load(path)
