"""Near-duplicate passages across documents, by compact windows of min-hashes.

A passage is a run of hashed five-word shingles. Under one hash function, the least shingle of a run
is its min-hash, and all runs with the same least shingle form one compact window: a node of the Cartesian tree
over the hash values. Two passages share a min-hash as often as they are similar, so with ``WINDOW_HASHES``
functions almost every similar pair lies in at least one pair of windows with equal keys. The windows that two
texts share are joined to stretches, and the stretches are verified on their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.textbytes import LOWER, NON_SPACE, mix, span_hashes, spans, text_slices, window_hashes, window_starts
from panelkit.session import new_scratch_path, ship_package

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Similar passages share the min-hash of one function with a probability of 0.8 or more, of one in five with 0.9997.
WINDOW_HASHES = 5

#: Shingles in the shortest passage.
_LENGTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
#: Of a longer window, this many shingles on each side of the least one are compared. The windows beside it carry on.
_REACH = 64
#: Shingles that the source's part of a passage may be longer on one side.
_SLACK = round((1 / SIMILARITY - 1) * _REACH)
#: A stretch is similar if its score is not negative: common shingles count 1, those of one text only -4.
_ALONE = round(SIMILARITY / (1 - SIMILARITY))
#: Bytes kept of a shingle's hash for the verification.
_WIDTH = 3
#: Shingles verified at a time.
_AT_ONCE = 1 << 20
_APART = 1 << 40
#: A window's place holds the position of its least shingle, above the side on which finer keys extend it (2 bits; 0: both)
#: and its reach before and after that shingle (8 bits each).
_PLACE_BITS = 18
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts of a slice and each text's bounds in them."""
    starts, ends, first = spans(data, offsets, NON_SPACE)
    words = span_hashes(LOWER[data], starts, ends)
    at = window_starts(first, SHINGLE_WORDS)
    hashes = window_hashes(words, SHINGLE_WORDS)[at] if len(at) else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(at, first)


def _next_smaller(values: np.ndarray) -> np.ndarray:
    """For each value the place of the next smaller one, or the length: the right edges of a Cartesian tree."""
    after = np.arange(1, len(values) + 1)
    closed = np.append(values, 0)
    todo = np.flatnonzero(closed[after] > values)
    while len(todo):
        after[todo] = after[after[todo]]
        todo = todo[closed[after[todo]] > values[todo]]
    return after


def _compact_windows(hashes: np.ndarray, first: np.ndarray, function: int) -> tuple[np.ndarray, ...]:
    """Nodes of the Cartesian trees that span a passage: keys, places, and shingles before and after within the node.

    These nodes are the minima of all runs of ``_LENGTH`` shingles, and their neighbours among
    themselves bound them. Of equal values the first is the least.
    """
    runs = window_starts(first, _LENGTH)
    if len(runs) == 0:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    keys = mix(hashes + np.uint64(function))
    place_bits = np.uint64(len(keys).bit_length())
    values = (keys >> place_bits << place_bits) | np.arange(len(keys), dtype=np.uint64)
    lowest, width = values, 1
    while 2 * width <= _LENGTH:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < _LENGTH:
        lowest = np.minimum(lowest[:len(lowest) - (_LENGTH - width)], lowest[_LENGTH - width:])
    places = (lowest[runs] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    places = places[np.append(True, places[1:] != places[:-1])]
    owner = np.searchsorted(first, places, side="right") - 1
    values, n = values[places], len(places)
    ends = np.append(places, len(keys))[_next_smaller(values)]
    begins = np.append(places, -1)[n - 1 - _next_smaller(values[::-1])[::-1]]
    before = places - np.maximum(begins + 1, first[owner])
    after = np.minimum(ends, first[owner + 1]) - 1 - places
    # In text that repeats itself, a node returns with every repeat. One for each passage length is enough.
    same = np.append(False, (keys[places[1:]] == keys[places[:-1]]) & (owner[1:] == owner[:-1]))
    run = (places - np.maximum.accumulate(np.where(same, 0, places))) // _LENGTH
    kept = ~same | (run != np.append(0, run[:-1]))
    # Least values are small, so they are spread again before they serve as keys.
    return mix(keys[places[kept]]), places[kept], np.minimum(before, _REACH)[kept], np.minimum(after, _REACH)[kept]


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All compact windows. A place holds the least shingle's position and the window's reach before and after it."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first_row, _, data, offsets in text_slices(batch.column(1)):
            hashes, first = _shingles(data, offsets)
            for function in range(WINDOW_HASHES):
                keys, places, before, after = _compact_windows(hashes, first, function)
                owner = np.searchsorted(first, places, side="right") - 1
                packed = (places - first[owner] << _PLACE_BITS) | before << 8 | after
                yield pa.RecordBatch.from_arrays([pa.array(ids[first_row + owner]), pa.array(keys.view(np.int64)), pa.array(packed)],
                                                 names=["doc", "key", "place"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each text that is long enough for a passage."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first_row, end_row, data, offsets in text_slices(batch.column(1)):
            hashes, first = _shingles(data, offsets)
            short = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WIDTH])
            texts = pa.Array.from_buffers(pa.binary(), end_row - first_row, [
                None, pa.py_buffer((first * _WIDTH).astype(np.int32).tobytes()), pa.py_buffer(short.tobytes())])
            rows = pa.RecordBatch.from_arrays([pa.array(ids[first_row:end_row]), texts], names=["doc", "shingles"])
            yield rows.filter(pa.array(np.diff(first) >= _LENGTH))


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all rows and the row of each."""
    sizes = pc.binary_length(column).to_numpy() // _WIDTH
    flat = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _WIDTH).astype(np.int64)
    return flat[:, 0] | flat[:, 1] << 8 | flat[:, 2] << 16, np.repeat(np.arange(len(column)), sizes)


def _numbered(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys that tell apart the repeats of a shingle in its row, and the order that sorts them."""
    keys = row << 24 | values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.arange(len(keys))
    opens = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    return keys << 24 | at - np.maximum.accumulate(np.where(opens, at, 0)), order


def _partners(x: np.ndarray, x_row: np.ndarray, y: np.ndarray, y_row: np.ndarray) -> np.ndarray:
    """For each shingle of ``x`` the place of the same one in ``y``, or -1.

    Repeats are paired in order. Then each run of pairs is carried on, forwards and backwards, as far as the texts agree.
    """
    partner = np.full(len(x), -1)
    if len(x) == 0 or len(y) == 0:
        return partner
    (mine, order), (other, other_order) = _numbered(x, x_row), _numbered(y, y_row)
    found = np.minimum(np.searchsorted(other, mine), len(other) - 1)
    met = other[found] == mine
    partner[order[met]] = other_order[found[met]]
    for step in (1, -1):
        at = np.flatnonzero(partner >= 0) + step
        while len(at):
            at = at[(at >= 0) & (at < len(x))]
            to = partner[at - step] + step
            open_end = (partner[at] != to) & (to >= 0) & (to < len(y))
            at, to = at[open_end], to[open_end]
            level = (x_row[at - step] == x_row[at]) & (y_row[to] == x_row[at]) & (y[to] == x[at])
            partner[at[level]] = to[level]
            at = at[level] + step
    return partner


def _similar_stretches(partner: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Similar stretches of ``_LENGTH`` or more, one after the other: first and last place in ``x``, one row each."""
    at = np.flatnonzero(partner >= 0)
    if len(at) == 0:
        return np.zeros((0, 2), np.int64)
    gaps = _ALONE * (np.diff(at) - 1 + np.abs(np.diff(partner[at]) - 1)) + np.where(np.diff(row[at]) > 0, _APART, 0)
    score = np.arange(len(at)) - np.append(0, np.cumsum(gaps))
    best_after = np.maximum.accumulate(score[::-1])[::-1]
    last = np.searchsorted(-best_after, 1 - score, side="right") - 1
    opens = np.flatnonzero(at[last] - at + 1 >= _LENGTH)
    found, k = [], 0
    following = np.searchsorted(opens, last[opens], side="right").tolist()
    while k < len(opens):
        found.append(opens[k])
        k = following[k]
    found = np.array(found, np.int64)
    return np.stack([at[found], at[last[found]]], axis=1)


def _members(starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Distinct values of each stretch, with the stretch's number."""
    sizes = ends - starts + 1
    stretch = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(stretch)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
    return np.unique(stretch << 24 | values[at])


def _verified(found: np.ndarray, x: np.ndarray, y: np.ndarray, partner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches whose shingle sets are similar enough, with their places in ``y``."""
    if len(found) == 0:
        return found, found
    ends = partner[found]
    other = np.stack([ends.min(axis=1), ends.max(axis=1)], axis=1)
    mine, theirs = _members(found[:, 0], found[:, 1], x), _members(other[:, 0], other[:, 1], y)
    sizes = [np.bincount(part >> 24, minlength=len(found)) for part in (mine, theirs, np.intersect1d(mine, theirs, assume_unique=True))]
    kept = sizes[2] >= SIMILARITY * (sizes[0] + sizes[1] - sizes[2])
    return found[kept], other[kept]


def _finer_keys(x: tuple[np.ndarray, ...], y: tuple[np.ndarray, ...], step: int) -> tuple[np.ndarray, np.ndarray]:
    """New keys of windows that lie in no similar stretch: their numbers and keys.

    Texts that agree with each other further than with the source, forwards or backwards by ``step``, leave it at the same
    place and go on with the same shingles. The key stands for all shingles up to there, so whoever shares it leaves the
    next source later. Each side holds the shingles, the windows' places, and the bounds of their rows.
    """
    ahead = step * np.arange(1, _REACH + 1)
    sides = []
    for (values, at, low, high), outside in ((x, -1), (y, -2)):
        index = at[:, None] + ahead
        sides.append(np.where((index >= low[:, None]) & (index < high[:, None]), values[np.clip(index, 0, len(values) - 1)], outside))
    differs = sides[0][:, :-1] != sides[1][:, :-1]
    leaves, rows = differs.argmax(axis=1), np.arange(len(differs))
    kept = np.flatnonzero(differs.any(axis=1) & (sides[0][rows, leaves] >= 0) & (sides[0][rows, leaves + 1] >= 0))
    marked = mix(sides[0][kept].astype(np.uint64) | np.arange(_REACH, dtype=np.uint64) << np.uint64(24))
    run = np.cumsum(marked, axis=1)[np.arange(len(kept)), leaves[kept] + 1]
    return kept, mix(run + mix((x[0][x[1][kept]] << 8 | leaves[kept]).astype(np.uint64) + np.uint64(step + 2 << 50)))


_COMPARED = "doc long, source long, start long, end long, source_start long, source_end long, key long, place long"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar stretches of pairs of texts, and finer keys for the windows outside of them."""
    for whole in batches:
        sizes = np.cumsum(pc.binary_length(whole.column("mine")).to_numpy() + pc.binary_length(whole.column("other")).to_numpy())
        cuts = np.flatnonzero(np.diff(sizes // (_WIDTH * _AT_ONCE), prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(whole))):
            batch = whole.slice(a, b - a)
            doc, source, low, source_low = (batch.column(c).to_numpy() for c in ("doc", "source", "low", "source_low"))
            (x, x_row), (y, y_row) = _values(batch.column("mine")), _values(batch.column("other"))
            x_first, y_first = (np.searchsorted(r, np.arange(len(batch) + 1)) for r in (x_row, y_row))
            hits, of = pc.list_flatten(batch.column("hits")), pc.list_parent_indices(batch.column("hits")).to_numpy()
            places, source_places = hits.field("place").to_numpy(), hits.field("source_place").to_numpy()
            at, source_at = (places >> _PLACE_BITS) - low[of] + x_first[of], (source_places >> _PLACE_BITS) - source_low[of] + y_first[of]
            partner = _partners(x, x_row, y, y_row)
            # A text that is compared with itself must not meet its own place.
            itself = (doc == source)[x_row] & (partner - y_first[x_row] + source_low[x_row] == np.arange(len(x)) - x_first[x_row] + low[x_row])
            partner[itself] = -1
            found, other = _verified(_similar_stretches(partner, x_row), x, y, partner)
            row = x_row[found[:, 0]]
            begin, source_begin = (low - x_first[:-1])[row], (source_low - y_first[:-1])[row]
            none = pa.nulls(len(found), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(v) for v in (doc[row], source[row], found[:, 0] + begin, found[:, 1] + begin + SHINGLE_WORDS,
                                       other[:, 0] + source_begin, other[:, 1] + source_begin + SHINGLE_WORDS)] + [none, none],
                names=["doc", "source", "start", "end", "source_start", "source_end", "key", "place"])
            k = np.searchsorted(found[:, 0], at, side="right") - 1
            outside = np.flatnonzero((k < 0) | (at > np.append(found[:, 1], -1)[k]))
            side = places[outside] >> 16 & 3
            for number, step in ((1, 1), (2, -1)):
                rest = outside[(side == 0) | (side == number)]
                for part in np.split(rest, range(8192, len(rest), 8192)):
                    own = of[part]
                    some, keys = _finer_keys((x, at[part], x_first[own], x_first[own + 1]), (y, source_at[part], y_first[own], y_first[own + 1]), step)
                    before, after = places[part[some]] >> 8 & 255, places[part[some]] & 255
                    # The next comparison has to see where the texts really part, beyond the ends of the windows.
                    place = places[part[some]] >> 16 << 16 | number << 16 | (before << 8 | _REACH if step > 0 else _REACH << 8 | after)
                    none = pa.nulls(len(some), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc[own[some]]), *[none] * 5, pa.array(keys.view(np.int64)), pa.array(place)],
                        names=["doc", "source", "start", "end", "source_start", "source_end", "key", "place"])


def _document_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col).cast("string"))


def merged_spans(found: DataFrame, keys: list[str]) -> DataFrame:
    """Unite overlapping and touching stretches (``start``, ``end``) that agree in ``keys``."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("start") > reached), 1).otherwise(0)
    return (found.withColumn("opens", opens)
            .withColumn("stretch", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as a table at ``path``, of which the planner knows the size. Their shuffle files are freed at once."""
    conf = rows.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _slice(low: str, high: str) -> Column:
    """The shingles of a text from ``low`` to ``high``."""
    return F.substring("shingles", F.col(low).cast("int") * _WIDTH + 1, (F.col(high) - F.col(low) + 1).cast("int") * _WIDTH)


def _pairs(windows: DataFrame) -> DataFrame:
    """Every text with the source of each key that it shares, once for all windows that they share.

    The source of a key is the smallest document that has it.
    """
    same_key = Window.partitionBy("key")
    met = (windows.select("doc", "place", F.min(F.struct("doc", "place")).over(same_key).alias("first"), F.max("doc").over(same_key).alias("last"))
           .filter("first.doc <> last").select("doc", "place", F.col("first.doc").alias("source"), F.col("first.place").alias("source_place")))
    before, after = F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    source_before, source_after = F.shiftright("source_place", 8).bitwiseAND(255), F.col("source_place").bitwiseAND(255)
    at, source_at = F.shiftright("place", _PLACE_BITS), F.shiftright("source_place", _PLACE_BITS)
    # Passages with this min-hash lie within both windows. Of repeated documents each window counts once.
    return (met.filter("doc <> source or place <> source_place")
            .select("doc", "source", "place", "source_place", F.when(F.col("doc") == F.col("source"), at - source_at).alias("shift"),
                    F.greatest(at - F.least(before, source_before + _SLACK), F.lit(0)).alias("low"), (at + F.least(after, source_after + _SLACK)).alias("high"),
                    F.greatest(source_at - F.least(source_before, before + _SLACK), F.lit(0)).alias("source_low"),
                    (source_at + F.least(source_after, after + _SLACK)).alias("source_high"))
            .filter(f"shift is null or shift >= {PASSAGE_WORDS}")
            .groupBy("doc", "source", "shift")
            .agg(F.collect_set(F.struct("place", "source_place")).alias("hits"), F.min("low").alias("low"), F.max("high").alias("high"),
                 F.min("source_low").alias("source_low"), F.max("source_high").alias("source_high")).drop("shift"))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the texts of each pair."""
    mine = pairs.join(texts, "doc").withColumn("mine", _slice("low", "high")).drop("shingles", "high")
    both = (mine.join(texts.withColumnRenamed("doc", "source"), "source")
            .select("doc", "source", "hits", "low", "source_low", "mine", _slice("source_low", "source_high").alias("other")))
    return both.mapInArrow(_compare, _COMPARED)


def _repeated_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Similar passages as (``doc``, ``source``, ``start``, ``end``), documents by their keys.

    Every text is compared with the smallest document of each window key. Windows outside the similar stretches
    get finer keys and are compared among themselves, until no two of them share a key. Each finer key
    stands for a common stretch longer by two shingles or more, so there are at most ``_REACH / 2`` rounds,
    however many documents share a key.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_scratch_path(spark, "passages")
    rows = docs.select(_document_key(id_col, text_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    windows = rows.mapInArrow(_window_rows, "doc long, key long, place long")
    texts = rows.mapInArrow(_shingle_rows, "doc long, shingles binary")
    repeated = _stored(rows.groupBy("doc").count().filter("count > 1").select("doc"), f"{folder}/repeated")
    if not repeated.isEmpty():
        once = texts.join(repeated, "doc", "left_semi").dropDuplicates(["doc"])
        texts = texts.join(repeated, "doc", "left_anti").unionByName(once)
    number = 0
    while True:
        pairs = _stored(_pairs(windows), f"{folder}/pairs/{number}")
        if number and pairs.isEmpty():
            break
        # Later rounds need few texts, so only those are passed on.
        live = pairs.select(F.explode(F.array("doc", "source")).alias("doc")).distinct()
        texts = _stored(texts.join(live, "doc", "left_semi"), f"{folder}/texts/{number}")
        compared = _stored(_compared(pairs, texts), f"{folder}/compared/{number}")
        windows = compared.filter("source is null").select("doc", "key", "place")
        number += 1
    # One table holds the results of all rounds, so the plan does not grow with them.
    found = spark.read.schema(_COMPARED).parquet(f"{folder}/compared/*").filter("source is not null").drop("key", "place")
    # Further copies inside a source count where another document has the passage too.
    across, inside = found.filter("doc <> source"), found.filter("doc = source")
    held = across.select("source", F.col("source_start").alias("a"), F.col("source_end").alias("b")).distinct()
    inside = inside.join(held, (inside["source"] == held["source"]) & (held["a"] < inside["source_end"]) & (held["b"] > inside["source_start"]), "left_semi")
    return across.unionByName(inside).select("doc", "source", "start", "end")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``PASSAGE_WORDS`` words or more that nearly repeat one of another document.

    Returns one row per passage: ``id_col``, ``source_id`` (the document that it is compared with) and
    the passage's word positions ``start`` and ``end``. Passages are similar if their sets of
    five-word shingles have a Jaccard similarity of ``SIMILARITY`` or more. All documents that
    share a passage point to one of them, so a passage in thousands of documents costs one
    row each. Further copies inside that one have its own id as ``source_id``. Where two stretches of
    ``PASSAGE_WORDS`` or more repeat, different text between them may be left out. Words are cut at ASCII white space, with A-Z lower-cased. Null, empty and short
    texts have no passages. Fully equal rows count as one document.
    """
    found = merged_spans(_repeated_spans(docs, id_col, text_col), ["doc", "source"])
    names = docs.select(_document_key(id_col, text_col).alias("doc"), F.col(id_col).alias("id")).distinct()
    return (found.join(names.withColumnRenamed("id", id_col), "doc")
            .join(names.select(F.col("doc").alias("source"), F.col("id").alias("source_id")), "source")
            .select(id_col, "source_id", "start", "end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the listed words out of each text."""
    for batch in batches:
        texts, lists = batch.column("text"), batch.column("spans").to_pylist()
        out = texts.to_pylist()
        for first_row, end_row, data, offsets in text_slices(texts):
            if not any(lists[first_row:end_row]):
                continue
            starts, _, first = spans(data, offsets, NON_SPACE)
            starts = np.append(starts, len(data))
            for k in range(end_row - first_row):
                if lists[first_row + k]:
                    kept, at = [], offsets[k]
                    for span in lists[first_row + k]:
                        kept.append(data[at:starts[first[k] + span["start"]]].tobytes())
                        last = first[k] + span["end"]
                        at = starts[last] if last < first[k + 1] else offsets[k + 1]
                    kept.append(data[at:offsets[k + 1]].tobytes())
                    out[first_row + k] = b"".join(kept).decode("utf-8", "replace").strip()
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(out, texts.type)).drop_columns(["spans"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut repeated passages out of all documents but one, keeping the columns of ``docs``.

    The document with the smallest key keeps the passage, once. A document of which nothing is left is
    dropped; one that was empty before stays. Other columns are returned unchanged.
    """
    found = merged_spans(_repeated_spans(docs, id_col, text_col).select("doc", "start", "end"), ["doc"])
    lists = found.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(_document_key(id_col, text_col).alias("doc"), F.col(text_col).cast("string").alias("text"),
                       F.struct(*[F.col(c) for c in rest]).alias("rest")).join(lists, "doc", "left")
    rows = rows.select("text", "rest", "spans", F.col("spans").isNotNull().alias("shortened"))
    cut = rows.mapInArrow(_cut, rows.drop("spans").schema).filter("not shortened or text <> ''")
    return cut.select("rest.*", F.col("text").alias(text_col)).select(*docs.columns)
