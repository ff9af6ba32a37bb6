"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for a packing, so the plan is made
from a histogram with one entry per length. It fills gaps exactly with one, two or
three pieces where the stock allows, then packs the rest by best fit. Spark deals the
pieces to the planned places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from panelkit.llm.textbytes import text_slices
from panelkit.llm.tokenization import Encoder
from panelkit.session import scratch_dir, ship_package

CAPACITY = 1024
END_OF_TEXT = 2
#: Text encoded at a time, which sets the memory of a task.
ENCODED_BYTES = 1 << 20
#: Parts into which the pieces of one length are dealt for numbering.
DEALS = 256

_ENCODERS: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """The encoder of a definition, built once per Python worker."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every whole text, close it with ``end_id`` and cut it to pieces of ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (tokens of the text before it),
    ``length`` and ``token_ids`` (little-endian unsigned 32-bit). Only texts longer than
    ``capacity`` are cut; the first piece takes what does not fill a whole one. A null or
    empty text is the single token ``end_id``. ``tokenizer_path`` is a local file in
    the JSON format of the ``tokenizers`` library, read on the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("piece", IntegerType()),
                         StructField("start", LongType()), StructField("length", LongType()),
                         StructField("token_ids", BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for first_row, _, data, offsets in text_slices(batch.column(1), ENCODED_BYTES):
                found, bounds = encoder.encode(data, offsets)
                owner, piece, start, length, ids = [], [], [], [], []
                for k, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
                    tokens = np.append(found[low:high], np.uint32(end_id)).astype("<u4")
                    head = len(tokens) % capacity or capacity
                    cuts = [0, *range(head, len(tokens) + 1, capacity)]
                    for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        owner.append(first_row + k)
                        piece.append(number)
                        start.append(a)
                        length.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names)

    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


@dataclass
class PackingPlan:
    """Runs of equal sequences: how often each occurs and the pieces inside it."""

    capacity: int
    patterns: list[tuple[int, Counter]] = field(default_factory=list)

    @property
    def n_sequences(self) -> int:
        return sum(times for times, _ in self.patterns)


class _Sums:
    """For every total up to the capacity, lengths in stock that make it up: one, two or three."""

    def __init__(self, stock: np.ndarray):
        size = len(stock)
        self.pair, self.triple = np.zeros(size, np.int64), np.zeros(size, np.int64)
        lengths = np.flatnonzero(stock)
        for a in lengths:  # ascending, so the largest part of a total is kept
            others = lengths[(lengths <= a) & (lengths < size - a)]
            others = others if stock[a] > 1 else others[others < a]
            self.pair[a + others] = a
        paired = np.flatnonzero(self.pair)
        for a in lengths:
            rest = paired[(self.pair[paired] <= a) & (paired < size - a)]
            self.triple[a + rest] = a

    def ways(self, gap: int, stock: np.ndarray) -> Iterator[list[int]]:
        if stock[gap]:
            yield [gap]
        if self.pair[gap]:
            yield [int(self.pair[gap]), int(gap - self.pair[gap])]
        if self.triple[gap]:
            rest = int(gap - self.triple[gap])
            yield [int(self.triple[gap]), int(self.pair[rest]), int(rest - self.pair[rest])]


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """Plan sequences for ``counts`` pieces of each length.

    Longest pieces first, each gap is filled exactly by a combination in stock, as
    many times as the stock allows. What finds no exact partner is packed by best fit,
    again in runs of equal sequences. Exact sequences can take the fillers of other long pieces, so the
    plan is also made without those of short pieces alone, and without any, which is plain best fit. The one
    with the fewest sequences is returned. Work depends on the number of lengths only.
    """
    plans = [_plan(counts, capacity, shortest) for shortest in (1, capacity // 2 + 1, capacity + 1)]
    return min(plans, key=lambda plan: plan.n_sequences)


def _plan(counts: dict[int, int], capacity: int, shortest: int) -> PackingPlan:
    """One plan whose exact sequences hold a piece of at least ``shortest`` tokens."""
    stock = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        stock[length] = n
    plan = PackingPlan(capacity)
    if stock[capacity]:
        plan.patterns.append((int(stock[capacity]), Counter({capacity: 1})))
        stock[capacity] = 0

    sums = _Sums(stock)
    for length in range(capacity - 1, shortest - 1, -1):
        fresh = False
        while stock[length]:
            for others in sums.ways(capacity - length, stock):
                pattern = Counter([length, *others])
                times = min(int(stock[x]) // k for x, k in pattern.items())
                if times:
                    break
            else:
                if fresh:
                    break
                sums, fresh = _Sums(stock), True
                continue
            fresh = False
            plan.patterns.append((times, pattern))
            for x, k in pattern.items():
                stock[x] -= times * k

    open_: dict[int, list[tuple[int, Counter]]] = {}
    for length in range(capacity - 1, 0, -1):
        left = int(stock[length])
        while left:
            gap = min((g for g in open_ if g >= length), default=None)
            if gap is None:
                each = min(capacity // length, left)
                times, pattern, room = left // each, Counter({length: each}), capacity - each * length
            else:
                held, pattern = open_[gap].pop()
                each = min(gap // length, left)
                times = min(held, left // each)
                if held > times:
                    open_[gap].append((held - times, pattern))
                if not open_[gap]:
                    del open_[gap]
                pattern, room = pattern + Counter({length: each}), gap - each * length
            open_.setdefault(room, []).append((times, pattern))
            left -= times * each
    plan.patterns += [p for same in open_.values() for p in same]
    return plan


def _places(plan: PackingPlan) -> np.ndarray:
    """Rows of (length, first rank, pieces per sequence, first sequence, offset), sorted."""
    used: Counter = Counter()
    rows, sequence = [], 0
    for times, pattern in plan.patterns:
        offset = 0
        for length, each in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Give every piece a place: ``sequence_id`` and ``offset`` (its first token there).

    ``pieces`` may carry any other columns; they are returned unchanged. Offsets in a
    sequence are gapless from 0. Pieces of one length are dealt to ``DEALS`` parts and
    numbered inside each, so a length shared by a third of all pieces is spread over
    many tasks. The histogram and the plan have at most ``capacity * DEALS`` entries.
    Lengths must lie between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    scratch_dir(spark)
    columns = pieces.columns
    dealt = pieces.select(F.struct(*[F.col(c) for c in columns]).alias("piece"), F.col(length_col).cast("long").alias("length"),
                          F.monotonically_increasing_id().alias("row")).checkpoint()
    dealt = dealt.withColumn("deal", F.pmod(F.xxhash64("row"), F.lit(DEALS)).cast("int"))
    sizes = dealt.groupBy("length", "deal").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if len(sizes) and not sizes["length"].between(1, capacity).all():
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    counts = np.zeros((capacity + 1, DEALS), dtype=np.int64)
    counts[sizes["length"].to_numpy(dtype=np.int64), sizes["deal"].to_numpy(dtype=np.int64)] = sizes["n"]
    before = np.cumsum(counts, axis=1) - counts
    totals = counts.sum(axis=1)
    places = _places(plan_packing({int(k): int(totals[k]) for k in np.flatnonzero(totals)}, capacity))
    shared = spark.sparkContext.broadcast((before, places))

    order = Window.partitionBy("length", "deal").orderBy("row")
    numbered = dealt.withColumn("number", F.row_number().over(order).cast("long")).select("piece", "length", "deal", "number")
    schema = StructType([numbered.schema["piece"], StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, places = shared.value
        keys = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            length, deal, number = (batch.column(k).to_numpy() for k in (1, 2, 3))
            rank = before[length, deal] + number - 1
            row = places[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
            into = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(row[:, 3] + into // row[:, 2]), pa.array(row[:, 4] + into % row[:, 2] * length)],
                names=schema.names)

    return numbered.mapInArrow(place, schema).select("piece.*", "sequence_id", "offset")
