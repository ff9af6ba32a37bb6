"""Prepare a document corpus for language-model training.

``STAGES`` lists the steps in order. Each takes the documents that its predecessor
kept and returns those that it keeps, with the same columns; the last one returns the
places of the remaining documents' tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import find_contamination
from panelkit.llm.jobs import pack_documents
from panelkit.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from panelkit.llm.passages import remove_repeated_passages
from panelkit.llm.simhash import near_duplicates
from panelkit.session import new_scratch_path, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined: those without a letter.

    Documents without a ``lang`` get the predicted one. If no document has one, nothing can be
    learned, and all documents with a letter stay as they are.
    """
    model = fit_language_model(docs)
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # The row itself travels as the id, so that null or repeated ids cannot mix rows up.
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = identify_language(rows, model, "document").filter(F.col("lang_pred") != UNDETERMINED)
    return found.select("document.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keyed_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows as ``document``, each with a stored ``row_key`` of its own, since ids may be null or repeated."""
    path = new_scratch_path(spark, "rows")
    docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row_key")).write.parquet(path)
    return spark.read.parquet(path)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    rows = keyed_rows(spark, docs)
    groups = near_duplicates(rows, "row_key", "document.text").join(rows.select("row_key", "document.doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave every repeated passage in one document and cut it out of the others."""
    return remove_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = keyed_rows(spark, docs)
    found = find_contamination(rows, read_table(spark, sf_dir, "benchmark"), "row_key", "document.text")
    return rows.join(found.filter("n_hit > 0").select("row_key"), "row_key", "left_anti").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in as few training sequences as possible."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
