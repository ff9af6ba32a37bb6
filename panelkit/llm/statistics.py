"""Statistics of whole texts, the inputs of the quality models and rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelkit.llm.textbytes import (
    NON_SPACE, mix, span_hashes, spans, sums_by_text, text_slices, window_hashes, window_starts,
)
from panelkit.session import ship_package

#: Counts returned for each text, in this order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "n_upper",
          "n_digits", "n_punctuation", "n_bars", "n_bangs", "n_lines", "n_same_as_previous", "n_distinct_words")
REPEAT_WIDTH = 3


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode("ascii"))] = True
    return table


_SYMBOLS = _flags("#*$%&|<>")
_UPPER = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _flags("0123456789")
_PUNCTUATION = _flags(".,;:!?")
_LEADING = np.ones(256, dtype=bool)
_LEADING[0x80:0xC0] = False
_NOT_NEWLINE = np.ones(256, dtype=bool)
_NOT_NEWLINE[0x0A] = False


def _owners(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def _repeated(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does its text hold it twice or more, and is it the first of its kind there."""
    keys = values ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    repeated, leading = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    repeated[order] = same[1:] | same[:-1]
    leading[order] = ~same[:-1]
    return repeated, leading


def count_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``COUNTS`` of each text of a slice, one row per text."""
    starts, ends, first = spans(data, offsets, NON_SPACE)
    words, owner = span_hashes(data, starts, ends), _owners(first)
    _, new_word = _repeated(owner, words)

    at = window_starts(first, REPEAT_WIDTH)
    again, _ = _repeated(owner[at], window_hashes(words, REPEAT_WIDTH)[at]) if len(at) else (np.zeros(0, bool), None)
    covered = np.zeros(len(words), dtype=bool)
    for k in range(REPEAT_WIDTH):
        covered[at[again] + k] = True

    line_starts, line_ends, line_first = spans(data, offsets, _NOT_NEWLINE)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(ends, line_starts, side="right")
    line_owner = _owners(line_first)
    lines = span_hashes(data, line_starts, line_ends)
    dup = np.zeros(len(lines), dtype=bool)
    dup[has_word] = ~_repeated(line_owner[has_word], lines[has_word])[1]

    same = np.zeros(len(words), dtype=bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    letters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_LEADING[data], out=letters[1:])
    flagged = [sums_by_text(table[data], offsets) for table in
               (_SYMBOLS, _UPPER, _DIGITS, _PUNCTUATION, _flags("|"), _flags("!"))]
    return np.stack([
        np.diff(first), sums_by_text(letters[ends] - letters[starts], first), flagged[0],
        sums_by_text(dup, line_first), sums_by_text(covered, first), np.diff(offsets), *flagged[1:],
        sums_by_text(has_word, line_first), sums_by_text(same, first), sums_by_text(new_word, first)], axis=1)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [count_texts(data, offsets) for _, _, data, offsets in text_slices(batch.column(1))]
        counts = np.concatenate(parts) if parts else np.zeros((0, len(COUNTS)), np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(np.ascontiguousarray(counts[:, i])) for i in range(len(COUNTS)))],
            names=["id", *COUNTS])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count words, symbols, repeats and more in every whole text.

    Returns ``id_col`` and the ``COUNTS`` columns, one row per input row; other
    columns of ``docs`` are not read. A word is a run of characters other than
    ASCII white space. ``n_dup_lines`` counts the lines holding a word that equal
    an earlier line. ``n_repeat_words`` counts the words inside three-word windows
    that the text holds twice or more. A null or empty text has zero counts.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType),
                         *(StructField(c, LongType()) for c in COUNTS)])
    return rows.mapInArrow(_count_batches, schema).withColumnRenamed("id", id_col)


def shares(counts):
    """Length-free features from ``COUNTS``; works on Spark columns and NumPy arrays alike.

    ``counts`` maps a count's name to its column or array.
    """
    words = counts["n_words"] + 1.0
    size = counts["n_bytes"] + 1.0
    return {
        "symbols_per_word": counts["n_symbols"] / words,
        "bars_per_word": counts["n_bars"] / words,
        "bangs_per_word": counts["n_bangs"] / words,
        "upper_share": counts["n_upper"] / size,
        "digit_share": counts["n_digits"] / size,
        "punctuation_per_word": counts["n_punctuation"] / words,
        "chars_per_word": counts["word_chars"] / words,
        "repeat_share": counts["n_repeat_words"] / words,
        "dup_line_share": counts["n_dup_lines"] / (counts["n_lines"] + 1.0),
        "same_word_share": counts["n_same_as_previous"] / words,
        "distinct_share": counts["n_distinct_words"] / words,
        "n_words": counts["n_words"] * 1.0,
    }


FEATURES = ("symbols_per_word", "bars_per_word", "bangs_per_word", "upper_share", "digit_share",
            "punctuation_per_word", "chars_per_word", "repeat_share", "dup_line_share", "same_word_share",
            "distinct_share", "n_words")


def feature_matrix(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` of each row of a matrix of ``COUNTS``."""
    named = shares({c: counts[:, i].astype(np.float64) for i, c in enumerate(COUNTS)})
    return np.stack([named[f] for f in FEATURES], axis=1)
