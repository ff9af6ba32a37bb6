"""dBase III tables as a partitioned Spark source.

The driver reads only each file's header (field descriptors, record count
and width); every partition is a range of fixed-width records that an
executor reads with one seek. Records marked deleted are skipped. Character
fields are returned as raw bytes (never decoded) with the padding removed;
numeric fields are parsed from their text, a blank field being null.
Versions other than dBase III without memo are rejected with a clear error.

Usage::

    register(spark)
    df = spark.read.format("dbf").option("recordsPerPartition", 100000).load(folder)
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from panelkit.session import ship_package
from panelkit.sources.files import list_files, open_input, ranges

# Version byte of dBase III files without memo fields, the only one accepted.
DBASE_III = 0x03
DELETED = ord("*")
# Bytes of records decoded at a time, so that wide records take no more memory than narrow ones.
BATCH_BYTES = 8 << 20


class DbfFormatError(ValueError):
    """The file is not a supported dBase table."""


@dataclass(frozen=True)
class DbfField:
    name: str
    kind: str
    length: int
    decimals: int
    offset: int


@dataclass(frozen=True)
class DbfHeader:
    path: str
    n_records: int
    header_length: int
    record_length: int
    fields: tuple[DbfField, ...]


def read_header(path: str) -> DbfHeader:
    with open_input(path) as fh:
        head = fh.read(32)
        if len(head) < 32:
            raise DbfFormatError(f"{path}: too short for a dBase header")
        if head[0] != DBASE_III:
            raise DbfFormatError(f"{path}: dBase version byte 0x{head[0]:02X} is not supported "
                                 f"(only dBase III without memo, 0x{DBASE_III:02X})")
        n, hlen, rlen = struct.unpack("<IHH", head[4:12])
        desc = fh.read(hlen - 32)
    fields, pos, offset = [], 0, 1
    while pos < len(desc) and desc[pos] != 0x0D:
        d = desc[pos : pos + 32]
        name = d[:11].split(b"\0", 1)[0].decode("ascii")
        kind = chr(d[11])
        length, decimals = d[16], d[17]
        if kind == "C":
            # Character fields longer than 255 bytes keep the high byte of
            # their width in the decimal-count byte (a common extension).
            length, decimals = d[16] + 256 * d[17], 0
        if kind not in "CNFL":
            raise DbfFormatError(f"{path}: field {name} has unsupported type {kind!r}")
        fields.append(DbfField(name, kind, length, decimals, offset))
        offset += length
        pos += 32
    if offset != rlen:
        raise DbfFormatError(f"{path}: field widths ({offset}) do not match the record length ({rlen})")
    return DbfHeader(path, n, hlen, rlen, tuple(fields))


def spark_type(f: DbfField):
    if f.kind == "C":
        return BinaryType()
    if f.kind == "L":
        return BooleanType()
    if f.kind == "N" and f.decimals == 0 and f.length <= 18:
        return LongType()
    return DoubleType()


def _trimmed(raw: np.ndarray, pad: int, kind: pa.DataType) -> pa.Array:
    """Rows of fixed-width bytes without their trailing pad; rows of pad alone are null."""
    filled = raw != pad
    sizes = np.where(filled.any(axis=1), raw.shape[1] - filled[:, ::-1].argmax(axis=1), 0)
    kept = np.ascontiguousarray(raw[np.arange(raw.shape[1]) < sizes[:, None]])
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    values = pa.Array.from_buffers(kind, len(raw), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return pc.if_else(pa.array(sizes > 0), values, pa.scalar(None, kind))


def _decode(block: np.ndarray, f: DbfField, dtype, pad: bytes) -> pa.Array:
    raw = block[:, f.offset : f.offset + f.length]
    if f.kind == "C":
        return _trimmed(raw, pad[0], pa.binary())
    text = pc.ascii_trim_whitespace(_trimmed(raw, 0x20, pa.string()))
    if f.kind == "L":
        text = pc.ascii_upper(text)
        true, false = pc.is_in(text, pa.array(["T", "Y"])), pc.is_in(text, pa.array(["F", "N"]))
        return pc.if_else(pc.or_(true, false), true, pa.scalar(None, pa.bool_()))
    return text.cast(pa.int64() if isinstance(dtype, LongType) else pa.float64())


@dataclass(frozen=True)
class DbfRange(InputPartition):
    header: DbfHeader
    start: int
    end: int


class DbfReader(DataSourceReader):
    def __init__(self, headers: list[DbfHeader], schema: StructType, per_part: int, pad: bytes):
        self.headers, self.schema, self.per_part, self.pad = headers, schema, per_part, pad

    def partitions(self):
        parts = [DbfRange(h, s, e) for h in self.headers for s, e in ranges(h.n_records, self.per_part)]
        return parts or [DbfRange(self.headers[0], 0, 0)]

    def read(self, partition: DbfRange):
        h = partition.header
        by_name = {f.name: f for f in h.fields}
        missing = [n for n in self.schema.names if n not in by_name]
        if missing:
            raise DbfFormatError(f"{h.path}: no field {missing[0]}")
        per_batch = max(1, BATCH_BYTES // h.record_length)
        with open_input(h.path) as fh:
            fh.seek(h.header_length + partition.start * h.record_length)
            for start in range(partition.start, partition.end, per_batch):
                count = min(per_batch, partition.end - start)
                buf = fh.read(count * h.record_length)
                if len(buf) != count * h.record_length:
                    raise DbfFormatError(f"{h.path}: the file ends before its {h.n_records} records do")
                block = np.frombuffer(buf, dtype=np.uint8).reshape(count, h.record_length)
                block = block[block[:, 0] != DELETED]
                yield pa.RecordBatch.from_arrays(
                    [_decode(block, by_name[f.name], f.dataType, self.pad) for f in self.schema.fields],
                    names=self.schema.names)


class DbfDataSource(DataSource):
    """``spark.read.format("dbf")``: options ``path``, ``recordsPerPartition`` and
    ``padByte`` (the byte that fills character fields, a space by default)."""

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def _headers(self) -> list[DbfHeader]:
        headers = [read_header(f) for f in list_files(self.options["path"], (".dbf",))]
        first = headers[0]
        for h in headers[1:]:
            if [(f.name, spark_type(f)) for f in h.fields] != [(f.name, spark_type(f)) for f in first.fields]:
                raise DbfFormatError(f"{h.path}: fields differ from {first.path}")
        return headers

    def schema(self) -> StructType:
        return StructType([StructField(f.name, spark_type(f)) for f in self._headers()[0].fields])

    def reader(self, schema: StructType) -> DbfReader:
        per_part = int(self.options.get("recordsPerPartition", 1_000_000))
        pad = bytes([int(self.options.get("padByte", 0x20))])
        return DbfReader(self._headers(), schema, per_part, pad)


def register(spark: SparkSession) -> None:
    """Make ``format("dbf")`` available in this session."""
    ship_package(spark)
    spark.dataSource.register(DbfDataSource)


def read_dbf(spark: SparkSession, path: str, schema: str | StructType | None = None,
             records_per_partition: int = 1_000_000, pad_byte: int = 0x20):
    """Read every ``.dbf`` file under ``path``, skipping deleted records."""
    register(spark)
    reader = (spark.read.format("dbf").option("recordsPerPartition", records_per_partition)
              .option("padByte", pad_byte))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
