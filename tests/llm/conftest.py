"""Small tables with the odd rows that every text operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id string, key long, doc long, row long, "
          "component string, label int, spans string, n int")


def words(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns named like internal ones."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1, 2, 3, "y", 4, "z", 5) for i, t in rows], SCHEMA)

    return make


@pytest.fixture()
def odd_rows():
    """Null and empty texts, a null id, repeated rows, a tie and a very long text (all made up)."""
    text = words(1, 80)
    return [(1, text), (1, text), (2, None), (3, ""), (4, " \n\t "), (None, words(2, 60)), (5, "word"), (6, "é ß 中文 ..."),
            (7, words(3, 120_000)), (8, text), (9, "12 34 !!")]
