"""The text operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.decontamination import find_contamination
from panelkit.llm.language_id import fit_language_model, identify_language
from panelkit.llm.licences import scan_licences
from panelkit.llm.middle_filling import fill_in_middle, restore_texts
from panelkit.llm.packing import pack, token_pieces
from panelkit.llm.passages import repeated_passages
from panelkit.llm.quality_trees import apply_quality_rules, fit_quality_trees
from panelkit.llm.rule_ensemble import fit_rule_ensemble, score_quality
from panelkit.llm.samples import is_held_out
from panelkit.llm.simhash import near_duplicates
from panelkit.llm.toxicity import fit_toxicity, score_toxicity
from panelkit.llm.warc import read_warc, record_table, write_warc
from panelkit.llm.whitening import fit_whitening, usable_vectors, whiten
from panelkit.llm.wrappers import extract_main_text
from panelkit.session import new_scratch_path, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_path() -> str:
    """The tokenizer definition in the folder named by the ``TOKENIZER_DIR`` variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language and confidence of every document."""
    docs = read_table(spark, base_dir, "documents")
    found = identify_language(docs, fit_language_model(docs))
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document from the sparse rule ensemble."""
    docs = read_table(spark, base_dir, "documents")
    scored = score_quality(docs, fit_rule_ensemble(docs, read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")


def quality_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents the base rules and the boosted trees keep, with the counts behind it."""
    docs = read_table(spark, base_dir, "documents")
    return apply_quality_rules(docs, fit_quality_trees(docs, read_table(spark, base_dir, "labels")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The place of every document's token pieces in training sequences."""
    pieces = token_pieces(docs, tokenizer_path())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and list what the archives hold."""
    path = new_scratch_path(spark, "warc")
    write_warc(record_table(read_table(spark, base_dir, "pages")), path, date="2024-01-01T00:00:00Z")
    records = read_warc(spark, path, "record_id string, record_type string, refers_to string, payload_length long, "
                                     "payload_digest string, is_last boolean")
    return records.filter("is_last").select(
        F.col("record_id").cast("long").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences stated in every document."""
    return scan_licences(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(read_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passage_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of documents that nearly repeat a passage of another document."""
    return repeated_passages(read_table(spark, base_dir, "documents"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's place on the four leading components, each scaled to variance one.

    ``deviation`` is null where it exceeds a 64-bit number.
    """
    rows, length = usable_vectors(read_table(spark, base_dir, "embeddings"))
    return whiten(rows, fit_whitening(rows, length)).withColumn("deviation", F.col("deviation").try_cast("long"))


def middle_filling_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-middle training, with proof that it can be restored."""
    moved = fill_in_middle(read_table(spark, base_dir, "documents"))
    return restore_texts(moved).drop("output", "restored")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, base_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted")
