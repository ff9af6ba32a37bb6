"""The corpus pipeline on small made-up tables: every stage decides by row, and clean documents stay."""

from __future__ import annotations

import os
import re

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import words

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, document int"


def _docs(spark, rows, lang="en"):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "mine", k) for k, (i, t) in enumerate(rows)], _SCHEMA)


def _kept(frame):
    return sorted(r["document"] for r in frame.collect())


@pytest.fixture()
def folder(spark, scratch):
    item = words(900, 14)
    spark.createDataFrame([("b1", item), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, item


def test_language_stage_drops_letterless_rows_only(spark):
    rows = [(1, words(1, 30)), (1, "12 !!"), (None, words(2, 30)), (None, None), (4, ""), (5, words(3, 30))]
    unlabelled = pipeline.keep_known_languages(spark, _docs(spark, rows, None), "")
    assert _kept(unlabelled) == [0, 2, 5]
    labelled = _docs(spark, rows * 9).union(_docs(spark, [(70, words(8, 30))], None))
    kept = pipeline.keep_known_languages(spark, labelled, "")
    assert kept.columns == labelled.columns and kept.count() == 28 and {r["lang"] for r in kept.collect()} == {"en"}


def test_leak_stage_judges_rows_and_not_ids(spark, folder):
    base, item = folder
    rows = [(1, words(1, 20) + " " + item), (1, words(2, 40)), (None, item), (None, words(3, 40)), (5, None)]
    kept = pipeline.drop_benchmark_leaks(spark, _docs(spark, rows), base)
    assert _kept(kept) == [1, 3, 4] and {r["row_key"] for r in kept.collect()} == {"mine"}


def test_near_duplicate_stage_keeps_the_callers_columns(spark):
    text = words(5, 60)
    kept = pipeline.keep_one_of_near_duplicates(spark, _docs(spark, [(3, text), (2, text), (None, text), (9, words(6, 60))]), "")
    assert _kept(kept) == [1, 3] and {r["row_key"] for r in kept.collect()} == {"mine"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
@pytest.mark.parametrize("lang", ["en", None])
def test_whole_run_keeps_clean_documents(spark, folder, lang):
    base, item = folder
    passage = words(50, 60)
    rows = [(k, words(100 + k, 50)) for k in range(12)]
    rows += [(20, rows[0][1]), (21, "-- 42"), (22, words(200, 30) + " " + item), (23, words(201, 50) + " " + passage), (24, words(202, 50) + " " + passage)]
    _docs(spark, rows, lang).write.parquet(f"{base}/documents.parquet")
    packed = pipeline.run(spark, base).toPandas()
    assert set(packed["doc_id"]) == {*range(12), 23, 24}
    sizes = packed.groupby("doc_id")["length"].sum()
    assert min(sizes[23], sizes[24]) < 0.7 * max(sizes[23], sizes[24])  # one of them lost the shared passage
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024


def test_stages_are_named_in_order():
    assert [re.sub(r"\W", "", name) for name, _ in pipeline.STAGES] == [
        "languageidentification", "nearduplicatedocuments", "repeatedpassages", "benchmarkdecontamination", "sequencepacking"]
