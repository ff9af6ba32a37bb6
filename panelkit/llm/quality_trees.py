"""Quality rules: fixed minimum rules, then boosted trees over text statistics.

The trees are fitted on a bounded labelled sample with monotonic constraints: more
symbols, repeats or repeated lines can never raise a text's score. In the tasks they
score whole batches from flat node arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from panelkit.llm.samples import labelled_sample, sampled_texts
from panelkit.llm.statistics import COUNTS, FEATURES, feature_matrix, text_statistics
from panelkit.llm.trees import Trees, fit_boosted, sigmoid

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Features that may only lower the score as they grow.
FALLING = ("symbols_per_word", "bars_per_word", "bangs_per_word", "repeat_share", "dup_line_share", "same_word_share")
PER_LABEL = 8000


def fit_quality_trees(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", per_label: int = PER_LABEL, n_trees: int = 60,
                      depth: int = 3) -> Trees:
    """Fit the trees on at most ``per_label`` texts of each label, none of them held out."""
    sample = labelled_sample(labels, id_col, label_col, per_label)
    texts = sampled_texts(docs, sample, id_col, text_col).select("id", "text")
    rows = text_statistics(texts, "id").join(F.broadcast(sample), "id").orderBy("id").toPandas()
    x = feature_matrix(rows[list(COUNTS)].to_numpy())
    falling = {FEATURES.index(f): -1 for f in FALLING}
    return fit_boosted(x, rows["label"].to_numpy(dtype=float), rows["weight"].to_numpy(dtype=float),
                       n_trees, depth, monotone=falling)


def score_texts(statistics: DataFrame, trees: Trees, score_col: str = "tree_score") -> DataFrame:
    """Add the trees' probability of good quality to a table of text statistics."""
    schema = StructType([*statistics.schema, StructField(score_col, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
            scores = sigmoid(trees.margins(feature_matrix(counts)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return statistics.mapInArrow(score, schema)


def apply_quality_rules(docs: DataFrame, trees: Trees, threshold: float = 0.5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Decide for every text whether it is kept.

    Returns ``id_col``, the counts behind the rules, ``base_failed`` (under
    ``MIN_WORDS`` words, or over half of the words inside repeated three-word
    windows), ``tree_score`` and ``kept``. Null and empty texts have no words, so
    they fail the base rules. Repeated rows are judged one by one and alike.
    """
    scored = score_texts(text_statistics(docs, id_col, text_col), trees)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return scored.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "tree_score", (~failed & (F.col("tree_score") >= threshold)).alias("kept"))
