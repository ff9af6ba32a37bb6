"""Fill-in-middle transformation: documents rearranged so that a model learns to fill gaps.

A document is never copied while it is rearranged. It is a piece table: descriptors
``(buffer, start, end)`` over two immutable buffers, the text itself and the sentinels.
A cut splits the text's descriptor, an arrangement permutes the parts between sentinels,
the inverse permutation restores the document, and digests are fed descriptor by descriptor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelkit.llm.textbytes import NON_SPACE, spans, text_slices
from panelkit.session import ship_package

SENTINELS = ("<P>", "<S>", "<M>")
PLAIN = "plain"
#: Sentinels and parts in the order of each form.
LAYOUTS = {
    "psm": ("<P>", "prefix", "<S>", "suffix", "<M>", "middle"),
    "spm": ("<S>", "suffix", "<P>", "prefix", "<M>", "middle"),
}
_PARTS = ("prefix", "middle", "suffix")

#: A stretch of a buffer: the buffer, its first byte and the byte after its last.
Piece = tuple[memoryview, int, int]


def cut(piece: Piece, *places: int) -> list[Piece]:
    """Split a descriptor at places counted from its start, in rising order."""
    buffer, start, end = piece
    edges = [start, *(start + p for p in places), end]
    return [(buffer, a, b) for a, b in zip(edges[:-1], edges[1:])]


def arrange(parts: dict[str, Piece], form: str) -> list[Piece]:
    """The parts in the order of ``form``, with its sentinels between them."""
    return [parts[name] if name in parts else (memoryview(name.encode()), 0, len(name)) for name in LAYOUTS[form]]


def restore(whole: Piece, form: str) -> list[Piece]:
    """The parts of an arranged document in their first order, found by its sentinels."""
    if form == PLAIN:
        return [whole]
    buffer, start, end = whole
    data, found, at = bytes(buffer[start:end]), {}, 0
    layout = LAYOUTS[form]
    for mark, name, following in zip(layout[::2], layout[1::2], (*layout[2::2], None)):
        first = at + len(mark)
        at = data.index(following.encode(), first) if following else len(data)
        found[name] = (buffer, start + first, start + at)
    return [found[name] for name in _PARTS]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the pieces' bytes in order, as lower-case hex."""
    total = hashlib.sha256()
    for buffer, start, end in pieces:
        total.update(buffer[start:end])
    return total.hexdigest()


def _draws(id_col: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 from a keyed hash of the id, the same wherever the row is read."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(key, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   share_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Cut ``share_percent`` of all texts in three and move the middle to the end.

    The text is cut between words; each word keeps the white space before it, and white space
    at the end is a unit of its own. Both cuts, and whether the suffix comes first (``spm``) or
    the prefix (``psm``), depend on the seed and the id alone. Texts that are null, empty or
    already hold a sentinel stay as they are (``plain``); null counts as empty.

    Returns ``id_col``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (null if
    plain), ``output`` and ``output_sha256``, one row per input row.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    first, second, chosen, order = _draws(F.col(id_col), seed)
    plain = (text == "") | (chosen % 100 >= share_percent)
    for mark in SENTINELS:
        plain = plain | text.contains(mark)
    form = F.when(plain, PLAIN).when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), form.alias("form"), first.alias("first"), second.alias("second"))
    schema = StructType([
        StructField("id", rows.schema["id"].dataType), StructField("n", LongType()), StructField("form", StringType()),
        StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()), StructField("output", StringType()),
        StructField("output_sha256", StringType())])
    return rows.mapInArrow(_transform(schema), schema).withColumnRenamed("id", id_col)


def _transform(schema: StructType):
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column(1)):
                part = batch.slice(begin, end - begin)
                forms = part.column(2).to_pylist()
                draws = np.stack([part.column(k).to_numpy() for k in (3, 4)], axis=1)
                columns = _rearranged(data, offsets, forms, draws)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=schema.names)

    return transform


def _rearranged(data: np.ndarray, offsets: np.ndarray, forms: list[str], draws: np.ndarray) -> list[pa.Array]:
    _, ends, first = spans(data, offsets, NON_SPACE)
    buffer = memoryview(np.ascontiguousarray(data))
    counts, chars, outputs, digests = [], [], [], []
    for k, form in enumerate(forms):
        start, end = int(offsets[k]), int(offsets[k + 1])
        edges = ends[first[k]:first[k + 1]]
        n = len(edges) + int(end > (edges[-1] if len(edges) else start))
        counts.append(n)
        pieces, sizes = [(buffer, start, end)], (None, None)
        if form != PLAIN:
            places = sorted(int(h) % (n + 1) for h in draws[k])
            places = [0 if p == 0 else (end if p > len(edges) else int(edges[p - 1])) - start for p in places]
            parts = dict(zip(_PARTS, cut(pieces[0], *places)))
            sizes = tuple(_characters(data[parts[name][1]:parts[name][2]]) for name in _PARTS[:2])
            pieces = arrange(parts, form)
        chars.append(sizes)
        outputs.append(b"".join(b[i:j] for b, i, j in pieces))
        digests.append(digest(pieces))
    return [pa.array(counts, pa.int64()), pa.array(forms, pa.string()), *(pa.array([c[i] for c in chars], pa.int64()) for i in range(2)),
            pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())]


def _characters(data: np.ndarray) -> int:
    """Code points of UTF-8 bytes: every byte but the continuing ones starts one."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def restore_texts(rows: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """Undo ``fill_in_middle``: adds ``restored`` and ``restored_sha256``, from the output and its form alone.

    A null output restores to an empty text.
    """
    ship_package(rows.sparkSession)
    schema = StructType([*rows.schema.fields, StructField("restored", StringType()), StructField("restored_sha256", StringType())])
    output, form = rows.columns.index(output_col), rows.columns.index(form_col)

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch.column(output)):
                part, buffer = batch.slice(begin, end - begin), memoryview(np.ascontiguousarray(data))
                found = [restore((buffer, int(a), int(b)), kind or PLAIN)
                         for a, b, kind in zip(offsets[:-1], offsets[1:], part.column(form).to_pylist())]
                texts = pa.array([b"".join(b[i:j] for b, i, j in pieces) for pieces in found], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts, pa.array([digest(p) for p in found], pa.string())],
                                                 names=schema.names)

    return rows.mapInArrow(undo, schema)
