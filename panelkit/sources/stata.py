"""Stata ``.dta`` tables (formats 114, 115, 117 and 118) as a partitioned Spark source.

The driver reads only each file's header (variable names, types and the
data offset); every partition is a range of fixed-width records that an
executor reads with one seek and decodes with NumPy into Arrow batches.
Stata's missing-value codes become nulls. Other format versions, long strings
(strL) and files that end before their last record are rejected with a clear error.
A folder may mix the formats.

Usage::

    register(spark)
    df = spark.read.format("stata").option("recordsPerPartition", 100000).load(folder)
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelkit.session import ship_package
from panelkit.sources.files import list_files, open_input, ranges

BINARY_RELEASES = (114, 115)
TAGGED_RELEASES = (117, 118)
SUPPORTED_RELEASES = BINARY_RELEASES + TAGGED_RELEASES
BATCH_RECORDS = 65_536

# Stata storage type codes (formats 117/118) and their byte widths.
_DOUBLE, _FLOAT, _LONG, _INT, _BYTE, _STRL = 65526, 65527, 65528, 65529, 65530, 32768
_WIDTH = {_DOUBLE: 8, _FLOAT: 4, _LONG: 4, _INT: 2, _BYTE: 1}
# The same types as formats 114/115 number them; 1 to 244 are text widths.
_BINARY_TYPES = {251: _BYTE, 252: _INT, 253: _LONG, 254: _FLOAT, 255: _DOUBLE}
# Largest non-missing value of each integer type; larger codes are missing.
_INT_MAX = {_BYTE: 100, _INT: 32740, _LONG: 2147483620}
# Smallest missing value of each floating type (2**127 and 2**1023).
_FLOAT_MISSING = {_FLOAT: 2.0 ** 127, _DOUBLE: 2.0 ** 1023}


class StataFormatError(ValueError):
    """The file is not a supported Stata table."""


@dataclass(frozen=True)
class StataHeader:
    path: str
    release: int
    little: bool
    names: tuple[str, ...]
    types: tuple[int, ...]
    n_records: int
    data_offset: int

    @property
    def encoding(self) -> str:
        """Text is UTF-8 from format 118 on, and Latin-1 before."""
        return "utf-8" if self.release >= 118 else "latin-1"

    @property
    def record_width(self) -> int:
        return sum(_type_width(t) for t in self.types)


def _type_width(code: int) -> int:
    if 1 <= code <= 2045:
        return code
    if code in _WIDTH:
        return _WIDTH[code]
    if code == _STRL:
        raise StataFormatError("long strings (strL) are not supported")
    raise StataFormatError(f"unknown Stata storage type {code}")


def _expect(buf: bytes, pos: int, tag: bytes) -> int:
    if buf[pos : pos + len(tag)] != tag:
        raise StataFormatError(f"expected {tag!r} at byte {pos}")
    return pos + len(tag)


def _text(raw: bytes, encoding: str) -> str:
    return raw.split(b"\0", 1)[0].decode(encoding, errors="replace")


def read_header(path: str) -> StataHeader:
    """Parse the variables, record count and data offset of a file."""
    with open_input(path) as fh:
        parse = _tagged_header if fh.read(11) == b"<stata_dta>" else _binary_header
        try:
            header = parse(fh, path)
        except struct.error as short:
            raise StataFormatError(f"{path}: the file ends inside its header") from short
        header.record_width  # validates every type
        return header


def _binary_header(fh, path: str) -> StataHeader:
    """Formats 114 and 115: fixed-width fields without tags."""
    fh.seek(0)
    head = fh.read(109)
    if not head or head[0] not in BINARY_RELEASES:
        found = f"Stata format {head[0]}" if head else "an empty file"
        raise StataFormatError(f"{path}: {found} is not supported "
                               f"(supported: {', '.join(map(str, SUPPORTED_RELEASES))})")
    e = "<" if head[1:2] == b"\x02" else ">"
    k, n = struct.unpack(e + "HI", head[4:10])
    types = tuple(_BINARY_TYPES.get(code, code) for code in fh.read(k))
    names = fh.read(33 * k)
    # Skipped: sort order, display formats, value label names and variable labels.
    fh.seek(109 + 34 * k + 2 * (k + 1) + (49 + 33 + 81) * k)
    while True:  # optional notes, each a type byte and a length; both zero end them
        kind, length = struct.unpack(e + "BI", fh.read(5))
        if kind == 0 and length == 0:
            break
        fh.seek(fh.tell() + length)
    return StataHeader(path, head[0], e == "<", tuple(_text(names[i * 33 : (i + 1) * 33], "latin-1") for i in range(k)),
                       types, n, fh.tell())


def _tagged_header(fh, path: str) -> StataHeader:
    """Formats 117 and 118: sections between tags, found through the file's map."""
    fh.seek(0)
    head = fh.read(4096)
    pos = _expect(head, 0, b"<stata_dta><header><release>")
    release = int(head[pos : pos + 3])
    if release not in TAGGED_RELEASES:
        raise StataFormatError(f"{path}: Stata format {release} is not supported "
                               f"(supported: {', '.join(map(str, SUPPORTED_RELEASES))})")
    pos = _expect(head, pos + 3, b"</release><byteorder>")
    order = head[pos : pos + 3]
    little = order == b"LSF"
    if order not in (b"LSF", b"MSF"):
        raise StataFormatError(f"{path}: unknown byte order {order!r}")
    e = "<" if little else ">"
    pos = _expect(head, pos + 3, b"</byteorder><K>")
    (k,) = struct.unpack(e + "H", head[pos : pos + 2])
    pos = _expect(head, pos + 2, b"</K><N>")
    if release == 117:
        (n,) = struct.unpack(e + "I", head[pos : pos + 4])
        pos += 4
    else:
        (n,) = struct.unpack(e + "Q", head[pos : pos + 8])
        pos += 8
    pos = _expect(head, pos, b"</N><label>")
    if release == 117:
        label_len = head[pos]
        pos += 1
    else:
        (label_len,) = struct.unpack(e + "H", head[pos : pos + 2])
        pos += 2
    pos = _expect(head, pos + label_len, b"</label><timestamp>")
    ts_len = head[pos]
    pos = _expect(head, pos + 1 + ts_len, b"</timestamp></header><map>")
    fh.seek(pos)
    offsets = struct.unpack(e + "14Q", fh.read(14 * 8))
    fh.seek(offsets[2] + len(b"<variable_types>"))
    types = struct.unpack(e + f"{k}H", fh.read(2 * k))
    name_len = 33 if release == 117 else 129
    fh.seek(offsets[3] + len(b"<varnames>"))
    raw = fh.read(name_len * k)
    names = tuple(_text(raw[i * name_len : (i + 1) * name_len], "utf-8") for i in range(k))
    return StataHeader(path, release, little, names, types, n, offsets[9] + len(b"<data>"))


def spark_type(code: int):
    if 1 <= code <= 2045:
        return StringType()
    if code in (_BYTE, _INT, _LONG):
        return IntegerType()
    return DoubleType()


def _decode_column(block: np.ndarray, offset: int, code: int, header: StataHeader) -> pa.Array:
    e = "<" if header.little else ">"
    n = block.shape[0]
    width = _type_width(code)
    raw = np.ascontiguousarray(block[:, offset : offset + width])
    if 1 <= code <= 2045:
        return pa.array([_text(bytes(r), header.encoding) for r in raw], type=pa.string())
    dtype = {_BYTE: "i1", _INT: e + "i2", _LONG: e + "i4", _FLOAT: e + "f4", _DOUBLE: e + "f8"}[code]
    vals = raw.view(dtype).reshape(n)
    if code in _INT_MAX:
        missing = vals > _INT_MAX[code]
        return pa.array(vals.astype(np.int32), mask=missing, type=pa.int32())
    missing = vals >= _FLOAT_MISSING[code]
    return pa.array(vals.astype(np.float64), mask=missing, type=pa.float64())


@dataclass(frozen=True)
class StataRange(InputPartition):
    header: StataHeader
    start: int
    end: int


class StataReader(DataSourceReader):
    def __init__(self, headers: list[StataHeader], schema: StructType, per_part: int):
        self.headers, self.schema, self.per_part = headers, schema, per_part

    def partitions(self):
        parts = [StataRange(h, s, e) for h in self.headers for s, e in ranges(h.n_records, self.per_part)]
        return parts or [StataRange(self.headers[0], 0, 0)]

    def read(self, partition: StataRange):
        h = partition.header
        width = h.record_width
        offsets, pos = {}, 0
        for name, code in zip(h.names, h.types):
            offsets[name] = (pos, code)
            pos += _type_width(code)
        missing = [n for n in self.schema.names if n not in offsets]
        if missing:
            raise StataFormatError(f"{h.path}: no variable {missing[0]}")
        with open_input(h.path) as fh:
            fh.seek(h.data_offset + partition.start * width)
            for start in range(partition.start, partition.end, BATCH_RECORDS):
                count = min(BATCH_RECORDS, partition.end - start)
                buf = fh.read(count * width)
                if len(buf) != count * width:
                    raise StataFormatError(f"{h.path}: the file ends before its {h.n_records} records do")
                block = np.frombuffer(buf, dtype=np.uint8).reshape(count, width)
                yield pa.RecordBatch.from_arrays(
                    [self._column(block, *offsets[f.name], h, f.dataType) for f in self.schema.fields],
                    names=self.schema.names)

    @staticmethod
    def _column(block: np.ndarray, offset: int, code: int, header: StataHeader, dtype) -> pa.Array:
        found = _decode_column(block, offset, code, header)
        target = {LongType: pa.int64(), IntegerType: pa.int32(), DoubleType: pa.float64()}.get(type(dtype))
        return found if target is None or found.type == target else found.cast(target, safe=False)


class StataDataSource(DataSource):
    """``spark.read.format("stata")``: options ``path`` and ``recordsPerPartition``."""

    @classmethod
    def name(cls) -> str:
        return "stata"

    def _headers(self) -> list[StataHeader]:
        files = list_files(self.options["path"], (".dta",))
        headers = [read_header(f) for f in files]
        first = headers[0]
        for h in headers[1:]:
            if (h.names, tuple(spark_type(t) for t in h.types)) != (
                    first.names, tuple(spark_type(t) for t in first.types)):
                raise StataFormatError(f"{h.path}: variables differ from {first.path}")
        return headers

    def schema(self) -> StructType:
        first = self._headers()[0]
        return StructType([StructField(n, spark_type(t)) for n, t in zip(first.names, first.types)])

    def reader(self, schema: StructType) -> StataReader:
        per_part = int(self.options.get("recordsPerPartition", 1_000_000))
        return StataReader(self._headers(), schema, per_part)


def register(spark: SparkSession) -> None:
    """Make ``format("stata")`` available in this session."""
    ship_package(spark)
    spark.dataSource.register(StataDataSource)


def read_stata(spark: SparkSession, path: str, schema: str | StructType | None = None,
               records_per_partition: int = 1_000_000):
    """Read every ``.dta`` file under ``path``; ``schema`` selects and types columns."""
    register(spark)
    reader = spark.read.format("stata").option("recordsPerPartition", records_per_partition)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
