"""Language identification in two steps: the language family, then the language.

Both steps use one-versus-one linear support vector machines on character n-gram
frequencies. Closely related languages are only ever compared with each other, so
their machines can spend all weight on what tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from panelkit.llm.samples import labelled_sample, sampled_texts
from panelkit.llm.textbytes import LOWER, text_slices
from panelkit.session import ship_package

UNDETERMINED = "und"
BUCKET_BITS = 12
PER_LANGUAGE = 400

#: Language families by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "co", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "turkic": ("az", "kk", "ky", "tr", "tk", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "sd", "si", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
}


def family_of(language: str) -> str:
    base = language.split("-")[0].lower()
    return next((name for name, members in FAMILIES.items() if base in members), base)


@dataclass(frozen=True)
class Machine:
    """Separates ``first`` (positive margin) from ``second`` by bucket weights and an offset."""

    first: str
    second: str
    weights: np.ndarray
    offset: float


@dataclass(frozen=True)
class LanguageModel:
    """``families`` maps a family to its languages; ``machines`` maps a level to its pairs."""

    families: dict[str, tuple[str, ...]]
    machines: dict[str, tuple[Machine, ...]]


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hashed three-byte window around every byte; beyond a text's ends stands a space."""
    low = LOWER[data].astype(np.uint32)
    before, after = np.full(len(low), 32, np.uint32), np.full(len(low), 32, np.uint32)
    before[1:], after[:-1] = low[:-1], low[1:]
    starts = offsets[:-1][np.diff(offsets) > 0]
    before[starts] = 32
    after[starts[1:] - 1] = 32
    code = (before << np.uint32(16)) | (low << np.uint32(8)) | after
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, _, data, offsets in text_slices(batch.column(1)):
            buckets = ngram_buckets(data, offsets)
            for a, b in zip(offsets[:-1], offsets[1:]):
                share = np.bincount(buckets[a:b], minlength=1 << BUCKET_BITS) / max(b - a, 1)
                rows.append(share.astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["label", "shares"])


def _fit_machine(first: str, second: str, x: np.ndarray, y: np.ndarray, weight: np.ndarray,
                 ridge: float = 1e-4, steps: int = 300) -> Machine:
    """A linear machine with squared hinge loss, by accelerated gradient steps on scaled features."""
    scale = 1.0 / np.sqrt(x.mean(axis=0) + 1e-5)
    a = np.column_stack([x * scale, np.ones(len(x), np.float32)]).astype(np.float32)
    weight = np.where(y > 0, weight / weight[y > 0].sum(), weight / weight[y < 0].sum()).astype(np.float32) / 2
    probe = np.ones(a.shape[1], np.float32)
    for _ in range(12):
        probe = a.T @ (weight * (a @ probe))
        top = float(np.linalg.norm(probe))
        probe /= top
    step = 1.0 / (2.2 * top + ridge)
    beta = ahead = np.zeros(a.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(1 - y * (a @ ahead), 0)
        moved = ahead - step * (ridge * ahead - 2 * (a.T @ (weight * y * slack)))
        ahead = moved + k / (k + 3) * (moved - beta)
        beta = moved
    return Machine(first, second, (beta[:-1] * scale).astype(np.float64), float(beta[-1]))


def _pairs(names: list[str], labels: np.ndarray, x: np.ndarray) -> tuple[Machine, ...]:
    out = []
    for first, second in combinations(names, 2):
        rows = (labels == first) | (labels == second)
        y = np.where(labels[rows] == first, 1.0, -1.0).astype(np.float32)
        out.append(_fit_machine(first, second, x[rows], y, np.ones(int(rows.sum()), np.float32)))
    return tuple(out)


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                       per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``per_language`` labelled texts of each language, none of them held out."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, id_col, label_col, per_language)
    texts = sampled_texts(docs, sample, id_col, text_col).filter(F.length("text") > 0)
    schema = StructType([StructField("label", StringType()), StructField("shares", BinaryType())])
    rows = texts.select(F.col("label").cast("string"), "text").mapInArrow(_frequencies, schema).toPandas()
    rows = rows.sort_values(["label", "shares"])
    labels = rows["label"].to_numpy(dtype=object)
    x = np.frombuffer(b"".join(rows["shares"]), np.float32).reshape(len(rows), 1 << BUCKET_BITS)
    families: dict[str, tuple[str, ...]] = {}
    for language in sorted(set(labels)):
        families[family_of(language)] = (*families.get(family_of(language), ()), language)
    of_family = np.array([family_of(v) for v in labels], dtype=object)
    machines = {"": _pairs(sorted(families), of_family, x)}
    for name, members in families.items():
        machines[name] = _pairs(list(members), labels, x)
    return LanguageModel(families, machines)


def _decide(names: list[str], machines: tuple[Machine, ...], buckets: np.ndarray,
            offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winner of the pairwise votes for each text, and its confidence in its closest pair."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    votes, closest = np.zeros((n, len(names))), np.full((n, len(names)), np.inf)
    for m in machines:
        total = np.zeros(len(buckets) + 1)
        np.cumsum(m.weights[buckets], out=total[1:])
        margin = (total[offsets[1:]] - total[offsets[:-1]]) / size + m.offset
        for name, side in ((m.first, margin), (m.second, -margin)):
            k = names.index(name)
            votes[:, k] += (side > 0) + 1e-3 * np.tanh(side)
            closest[:, k] = np.minimum(closest[:, k], side)
    best = votes.argmax(axis=1) if len(names) > 1 else np.zeros(n, np.int64)
    margin = np.minimum(closest[np.arange(n), best], 20.0)
    return best, 1.0 / (1.0 + np.exp(-3.0 * margin))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: ``id_col``, ``lang_pred`` and ``score``.

    ``score`` (0 to 1) multiplies the confidences of the family and the language
    step. A null text, or one without a letter, is ``und`` with score 0, and so is
    every text when nothing was learned.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    families = sorted(model.families)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(2).to_numpy(zero_copy_only=False) & bool(families)
            labels, scores = np.full(len(known), UNDETERMINED, dtype=object), np.zeros(len(known))
            for first, end, data, offsets in text_slices(batch.column(1)) if families else ():
                buckets = ngram_buckets(data, offsets)
                family, sure = _decide(families, model.machines[""], buckets, offsets)
                for k, name in enumerate(families):
                    members = list(model.families[name])
                    mine = np.flatnonzero((family == k) & known[first:end])
                    if len(mine) == 0:
                        continue
                    language, confidence = _decide(members, model.machines[name], buckets, offsets)
                    labels[first + mine] = np.array(members, dtype=object)[language[mine]]
                    scores[first + mine] = sure[mine] * confidence[mine]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(labels, pa.string()), pa.array(scores)], names=schema.names)

    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)
