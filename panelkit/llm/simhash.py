"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into blocks. Two of them that differ in few bits agree on
several whole blocks, so candidates meet in buckets keyed by block values, and their
bit distance is checked there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelkit.llm.components import connected_components
from panelkit.llm.textbytes import LOWER, NON_SPACE, spans, text_slices
from panelkit.session import scratch_dir, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Two blocks more than ``MAX_BITS``, so that close pairs agree on two blocks or more.
SHARED_BLOCKS = 2
#: Members of a bucket that are compared in one piece; larger buckets are split.
PIECE = 512

_BITS = np.arange(63, -1, -1, dtype=np.uint64)


def _fingerprint(words: bytes, starts: np.ndarray, ends: np.ndarray, width: int) -> int:
    """SimHash of one text whose words stand in ``words`` with one space between them."""
    n = len(starts)
    if n == 0:
        return 0
    count = max(1, n - width + 1)
    lasts = ends[width - 1:] if n >= width else ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 65536):
        hashes = np.array([digest(words[a:b], HASH_SEED) for a, b in
                           zip(starts[at:min(at + 65536, count)].tolist(), lasts[at:at + 65536].tolist())], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(((2 * ones > count).astype(np.uint64) << _BITS).sum(dtype=np.uint64))


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of a slice joined by single spaces, with their new places."""
    lengths = ends - starts
    new_starts = np.concatenate([[0], np.cumsum(lengths + 1)])[:-1]
    keep = np.zeros(len(data) + 1, dtype=np.int8)
    np.add.at(keep, starts, 1)
    np.add.at(keep, ends, -1)
    inside = np.cumsum(keep[:-1]).astype(bool)
    out = np.full(int(lengths.sum()) + len(starts), 32, dtype=np.uint8)
    place = np.ones(len(out), dtype=bool)
    place[new_starts + lengths] = False
    out[place] = LOWER[data[inside]]
    return out.tobytes(), new_starts, new_starts + lengths


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The 64-bit SimHash of every whole text: ``id_col`` and ``fingerprint`` (long).

    Letters A-Z are lower-cased and words are cut at ASCII white space. Shingles
    count as often as they occur. A text with fewer words than a shingle is one
    shingle; a null text or one without words has fingerprint zero.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in text_slices(batch.column(1)):
                starts, ends, first = spans(data, offsets, NON_SPACE)
                words, starts, ends = _spaced(data, starts, ends)
                found += [_fingerprint(words, starts[a:b], ends[a:b], shingle_words)
                          for a, b in zip(first[:-1], first[1:])]
            prints = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], names=schema.names)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` items reaches over the given pairs."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    return root


def _linked_within(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each member of a run of equal ``bucket`` to the first one that it reaches over close pairs."""
    lefts, rights = [], []
    at = np.arange(len(prints))
    step = 1
    while True:
        at = at[at + step < len(prints)]
        at = at[bucket[at] == bucket[at + step]]
        if len(at) == 0:
            break
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        lefts.append(close)
        rights.append(close + step)
        step += 1
    if not lefts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    root = _roots(len(prints), np.concatenate(lefts), np.concatenate(rights))
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved].view(np.int64), prints[root[moved]].view(np.int64)


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, piece: int = PIECE) -> DataFrame:
    """Links (``a``, ``b``) with the components of all pairs that differ in at most ``max_bits`` bits.

    ``distinct`` has a column ``fingerprint`` without repeats. The 64 bits are cut
    into ``max_bits + 2`` blocks, and each fingerprint enters one bucket for every
    two blocks. Buckets larger than ``piece`` are dealt to parts by hash, and every
    two parts meet in a task of their own, so no task holds an unbounded bucket. A
    bucket yields at most one link per member and meeting, not all its pairs, so the two
    ends of a link may be joined over members between them.
    """
    ship_package(distinct.sparkSession)
    blocks = max_bits + SHARED_BLOCKS
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << cuts[k + 1]) - (1 << cuts[k])) for k in range(blocks)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), SHARED_BLOCKS)):
        mask = sum(masks[k] for k in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    members = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / piece)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    met = (members.join(sizes, "bucket").select("fingerprint", "bucket", own.alias("own"), parts.alias("parts"), other.alias("other"))
           .select("fingerprint", F.when(F.col("parts") == 1, F.col("bucket")).otherwise(
               F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("meeting")))
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_bucket, kept_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            bucket = np.concatenate([kept_bucket, batch.column(0).to_numpy()])
            prints = np.concatenate([kept_prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            a, b = _linked_within(bucket[:whole], prints[:whole], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            kept_bucket, kept_prints = bucket[whole:], prints[whole:]
        a, b = _linked_within(kept_bucket, kept_prints, max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (met.select("meeting", "fingerprint").repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(link, schema))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``: the smallest id
    reachable over any chain of links, the document's own included. Equal
    fingerprints always share a component. Rows with a null id are grouped too but
    never name a component; if no member has an id, ``component_id`` is null.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words)
    scratch_dir(docs.sparkSession)
    prints = prints.checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    classes = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(classes.join(named, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(id_col, "fingerprint", "component_id"))
