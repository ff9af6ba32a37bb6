"""Find benchmark passages inside documents, exactly, by a prefix-filtered join.

Every benchmark item is cut into windows of consecutive words. A document that holds
a window also holds each shingle of it, so looking for one shingle is enough: the
rarest in the corpus. Its occurrences are joined with the windows, windows that
would stick out of the document are dropped, and the rest is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from panelkit.llm.hash_filter import hash_filter, passes
from panelkit.llm.textbytes import ALPHANUMERIC, LOWER, span_hashes, spans, text_slices, window_hashes, window_starts
from panelkit.session import scratch_dir, ship_package

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bits of the fixed-size filter that spares documents' other shingles the join.
FILTER_BITS = 24


def _scan(column: pa.Array):
    """Per slice: first row, lower-cased bytes, word starts, ends, owners' bounds and word hashes."""
    for first_row, _, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, first = spans(data, offsets, ALPHANUMERIC)
        yield first_row, data, starts, ends, first, span_hashes(data, starts, ends)


def item_windows(items: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """The windows of every item: ``item``, ``window`` (its words, space-joined), ``n``, ``shingles``.

    An item of fewer words than a window is one window. ``shingles`` holds the hash of
    the shingle at each offset of the window.
    """
    rows = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([StructField("item", StringType()), StructField("window", StringType()),
                         StructField("n", IntegerType()), StructField("shingles", ArrayType(LongType()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, out = batch.column(0).to_pylist(), {"item": [], "window": [], "n": [], "shingles": []}
            for first_row, data, starts, ends, first, hashes in _scan(batch.column(1)):
                words = [data[a:b].tobytes() for a, b in zip(starts, ends)]
                for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    n = min(window_words, b - a)
                    for at in range(a, b - n + 1) if n else ():
                        out["item"].append(names[first_row + k])
                        out["window"].append(b" ".join(words[at:at + n]).decode("utf-8", "replace"))
                        out["n"].append(int(n))
                        out["shingles"].append(
                            window_hashes(hashes[at:at + n], min(SHINGLE_WORDS, n)).view(np.int64).tolist())
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("item", pa.string()), ("window", pa.string()), ("n", pa.int32()), ("shingles", pa.list_(pa.int64()))]))

    return rows.mapInArrow(cut, schema)


def _found_shingles(first: np.ndarray, hashes: np.ndarray, widths: list[int], bits: np.ndarray):
    """Word positions and hashes of the shingles that pass the filter."""
    for width in widths:
        at = window_starts(first, width)
        shingles = window_hashes(hashes, width)[at] if len(at) else np.zeros(0, np.uint64)
        listed = passes(shingles, bits)
        yield at[listed], shingles[listed]


def _shingle_counts(texts: DataFrame, bits, widths: list[int]) -> DataFrame:
    """How often each listed shingle occurs in the corpus."""
    schema = StructType([StructField("shingle", LongType()), StructField("count", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, _, first, hashes in _scan(batch.column(0)):
                for _, shingles in _found_shingles(first, hashes, widths, bits.value):
                    values, counts = np.unique(shingles, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=schema.names)

    return texts.mapInArrow(count, schema).groupBy("shingle").agg(F.sum("count").alias("count"))


def _candidates(rows: DataFrame, bits, widths: list[int], window_words: int) -> DataFrame:
    """One row per document: ``id``, ``n_words`` and the listed shingles with the words around them."""
    place = StructType([StructField("shingle", LongType()), StructField("at", IntegerType()),
                        StructField("lead", IntegerType()), StructField("around", StringType())])
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("n_words", LongType()),
                         StructField("places", ArrayType(place))])
    arrow_places = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()), ("around", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, starts, ends, first, hashes in _scan(batch.column(1)):
                places: list[list[dict]] = [[] for _ in range(len(first) - 1)]
                for positions, shingles in _found_shingles(first, hashes, widths, bits.value):
                    owners = np.searchsorted(first, positions, side="right") - 1
                    for at, shingle, k in zip(positions.tolist(), shingles.view(np.int64).tolist(), owners.tolist()):
                        low, high = max(int(first[k]), at - window_words + 1), min(int(first[k + 1]), at + window_words)
                        around = b" ".join(data[starts[w]:ends[w]].tobytes() for w in range(low, high))
                        places[k].append({"shingle": shingle, "at": at - int(first[k]), "lead": at - low,
                                          "around": around.decode("utf-8", "replace")})
                ids = batch.column(0).slice(first_row, len(places))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(first)), pa.array(places, arrow_places)], names=schema.names)

    return rows.mapInArrow(scan, schema)


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       window_words: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of every document that stand in a window of a benchmark item.

    Returns one row per input row: ``id_col``, ``n_words``, ``spans`` (the marked
    stretches as ``start`` and ``end`` word positions, merged and in order),
    ``n_hit`` (their words) and ``item_ids`` (the items with a window in the text,
    sorted as strings). Letters A-Z are lower-cased; words consist of letters, digits and
    characters beyond ASCII. Null texts and items have no words. An item without an
    id marks words but is not listed. Repeated rows are judged alike; an empty table
    on either side gives no marks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch_dir(spark)
    listed = item_windows(items, item_id_col, item_text_col, window_words).checkpoint()
    windows = listed.select("window", "n", "shingles").dropDuplicates(["window"])
    widths = sorted({min(SHINGLE_WORDS, r["n"]) for r in windows.select("n").distinct().collect()})
    shingles = windows.select("window", "n", F.posexplode("shingles").alias("offset", "shingle"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    counts = _shingle_counts(rows.select("text"), spark.sparkContext.broadcast(hash_filter(shingles, "shingle", FILTER_BITS)), widths)
    # A window with a shingle that the corpus lacks occurs nowhere and drops out here.
    rarest = (shingles.join(counts, "shingle", "left").groupBy("window", "n")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("key"))
              .filter("key.count > 0").select("window", "n", "key.offset", "key.shingle").checkpoint())

    found = _candidates(rows, spark.sparkContext.broadcast(hash_filter(rarest, "shingle", FILTER_BITS)), widths, window_words)
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    places = found.select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.*")
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("n") <= F.col("n_words"))
    words = F.slice(F.split("around", " "), F.col("lead") - F.col("offset") + 1, F.col("n"))
    same = F.when(inside, F.array_join(words, " ") == F.col("window"))
    hits = places.join(rarest, "shingle").filter(same).select("row", start.alias("start"), (start + F.col("n")).alias("end"), "window")
    hits = hits.checkpoint()

    ordered = Window.partitionBy("row").orderBy("start", "end")
    covered = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(covered.isNull() | (F.col("start") > covered), 1).otherwise(0)
    merged = (hits.select("row", "start", "end").distinct().withColumn("opens", opens)
              .withColumn("group", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("row", "group").agg(F.min("start").alias("start"), F.max("end").alias("end"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
                                  F.sum(F.col("end") - F.col("start")).alias("n_hit")))
    named = (hits.select("row", "window").distinct().join(listed.select("window", "item").distinct(), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("item_ids")))
    none = F.expr("array()")
    return (found.select("row", F.col("id").alias(id_col), "n_words").join(merged, "row", "left").join(named, "row", "left")
            .select(id_col, "n_words", F.coalesce("spans", none.cast("array<struct<start:int,end:int>>")).alias("spans"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", none.cast("array<string>")).alias("item_ids")))
