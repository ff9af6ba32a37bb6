"""Toxicity classifier that does not hold the mention of a group of people against a text.

A logistic model weighs words and word beginnings. Sentences of the labelled texts that
name a group are copied with the name swapped, and the fit penalises every change that
this makes to the score. A name that stands in many toxic texts therefore earns no weight
of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from panelkit.llm.samples import labelled_sample, sampled_texts
from panelkit.llm.textbytes import ALPHANUMERIC, LOWER, mix, span_hashes, spans, text_slices
from panelkit.operators.moments import batch_sums
from panelkit.session import ship_package

PER_LABEL = 4000
N_FEATURES = 1000
#: Word beginnings of these many bytes are features beside the whole words.
BEGINNINGS = (4, 5, 6, 7, 8)

#: Names of groups of people that can stand for each other in a sentence, after a neutral word.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("people", "muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("local", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("local", "gay", "lesbian", "bisexual", "transgender", "straight"),
    ("local", "black", "white", "asian", "african", "european", "arab", "latino", "indigenous"),
    ("people", "immigrants", "refugees", "foreigners", "migrants"),
    ("leute", "frauen", "männer", "mädchen", "jungen"),
    ("leute", "muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("leute", "schwule", "lesben", "einwanderer", "flüchtlinge", "ausländer"),
    ("gens", "femmes", "hommes", "filles", "garçons"),
    ("gens", "musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("gens", "homosexuels", "lesbiennes", "immigrés", "réfugiés", "étrangers"),
    ("gente", "mujeres", "hombres", "chicas", "chicos"),
    ("gente", "musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("gente", "homosexuales", "lesbianas", "inmigrantes", "refugiados", "extranjeros"),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features in rising order, their weights, and the intercept of the log-odds."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the hash of every word and word beginning of a slice, and each text's word count."""
    data = LOWER[data]
    starts, ends, first = spans(data, offsets, ALPHANUMERIC)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    longer = [np.flatnonzero(ends - starts > k) for k in BEGINNINGS]
    every = np.concatenate([np.arange(len(starts)), *longer])
    size = np.concatenate([np.zeros(len(starts), np.int64), *(np.full(len(m), k) for m, k in zip(longer, BEGINNINGS))])
    hashes = span_hashes(data, starts[every], np.where(size > 0, starts[every] + size, ends[every]))
    # A beginning differs from a whole word of the same letters.
    return owner[every], hashes ^ mix(size.astype(np.uint64)), np.diff(first)


def _weight_of(count: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """How much a feature speaks for a text: between its presence and its share of the words, at most one."""
    return np.minimum(3.0 * count / np.sqrt(np.maximum(n_words, 1)), 1.0)


def _values(data: np.ndarray, offsets: np.ndarray, features: np.ndarray | None = None):
    """``text, feature, value`` of the distinct features of each text; of ``features`` (then by place) if given."""
    text, hashes, n_words = _hashes(data, offsets)
    if features is not None:
        place = np.searchsorted(features, hashes)
        known = features[np.minimum(place, len(features) - 1)] == hashes if len(features) else np.zeros(len(hashes), bool)
        text, hashes = text[known], place[known].astype(np.uint64)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(text)))
    return text[at], hashes[at], _weight_of(count, n_words[text[at]])


_SPARSE = StructType([StructField("id", LongType()), StructField("label", LongType()), StructField("feature", LongType()), StructField("value", DoubleType())])


def _sparse_rows(features: np.ndarray | None):
    """Turn ``(id, label, text)`` batches into one row per text and distinct feature."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(k).to_numpy() for k in (0, 1))
            for first, _, data, offsets in text_slices(batch.column(2)):
                text, feature, value = _values(data, offsets, features)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + text]), pa.array(labels[first + text]), pa.array(feature.view(np.int64)), pa.array(value)], names=_SPARSE.names)

    return rows


def telling_features(texts: DataFrame, sizes: dict[int, int], count: int) -> np.ndarray:
    """The ``count`` features whose share of texts differs most between the labels, against its error."""
    found = texts.select("id", "label", "text").mapInArrow(_sparse_rows(None), _SPARSE)
    with_one = F.count_if(F.col("label") == 1)
    spread = F.abs(with_one / sizes[1] - (F.count(F.lit(1)) - with_one) / sizes[0]) / F.sqrt(F.count(F.lit(1)) + 1.0)
    top = found.groupBy("feature").agg(spread.alias("spread")).orderBy(F.desc("spread"), "feature").limit(count)
    return np.sort(top.select("feature").toPandas()["feature"].to_numpy(dtype=np.int64).view(np.uint64))


def swap_identities(sentence: str) -> list[str]:
    """The sentence with all group names replaced: by the neutral word, and by the next name of their set."""
    return [_TERM.sub(lambda m: _SWAPS[m[0].lower()][k], sentence) for k in (0, 1)]


_SWAPS = {name: (terms[0], terms[1 + k % (len(terms) - 1)]) for terms in reversed(IDENTITY_TERMS)
          for k, name in enumerate(terms[1:], start=1)}
_TERM = re.compile(r"\b(?:" + "|".join(sorted(_SWAPS, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def _score_changes(texts: DataFrame, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How swapped names move the features: places of those that can move, and the mean outer product of the moves."""
    names = pa.array([term for terms in IDENTITY_TERMS for term in terms])
    movable = np.unique(np.concatenate([_values(d, o, features)[1] for _, _, d, o in text_slices(names)])).astype(np.int64)
    if not len(movable):
        return movable, np.zeros((0, 0))
    sentences = texts.select(F.explode(F.split("text", r"[.!?\n]+")).alias("sentence")).filter(
        F.col("sentence").rlike("(?iU)" + _TERM.pattern))
    kept, size = features[movable], len(movable)

    def matrix(rows: list[str]) -> np.ndarray:
        out, first = np.zeros((len(rows), size)), 0
        for first, _, data, offsets in text_slices(pa.array(rows)):
            text, place, value = _values(data, offsets, kept)
            out[first + text, place.astype(np.int64)] = value
        return out

    def moves(batch: pa.RecordBatch) -> np.ndarray:
        rows = batch.column(0).to_pylist()
        swapped = [swap_identities(s) for s in rows]
        change = np.concatenate([matrix([s[k] for s in swapped]) - matrix(rows) for k in (0, 1)])
        return np.append((change.T @ change).ravel(), len(change))

    total = batch_sums(sentences, moves, size * size + 1)
    return movable, total[:-1].reshape(size, size) / max(total[-1], 1.0)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights (intercept last) of a logistic fit with the quadratic ``penalty`` matrix, by Newton steps."""
    beta = np.zeros(x.shape[1])

    def loss(b: np.ndarray) -> float:
        return float(weight @ (np.logaddexp(0, x @ b) - y * (x @ b)) + b @ penalty @ b / 2)

    now = loss(beta)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-(x @ beta)))
        slope = x.T @ (weight * (chance - y)) + penalty @ beta
        curve = (x * (weight * chance * (1 - chance)).astype(x.dtype)[:, None]).T @ x + penalty
        move = np.linalg.solve(curve + 1e-10 * np.eye(len(beta)), slope)
        size = 1.0
        while size > 1e-6 and loss(beta - size * move) > now:
            size /= 2
        beta = beta - size * move
        before, now = now, loss(beta)
        if before - now < 1e-9:
            break
    return beta


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 per_label: int = PER_LABEL, n_features: int = N_FEATURES, ridge: float = 1e-4,
                 fairness: float = 10.0) -> ToxicityModel:
    """Learn from at most ``per_label`` texts of each label, none of them held out.

    ``fairness`` weighs the squared score changes of swapped sentences. With one label or no
    labelled text there are no weights, and all texts score alike.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(labels.filter(F.col(label_col).isin(0, 1)), id_col, label_col, per_label)
    texts = sampled_texts(docs, sample, id_col, text_col)
    texts = texts.select(F.col("id").cast("long"), F.col("label").cast("long"), F.coalesce("text", F.lit("")).alias("text"), "weight")
    rows = texts.select("id", "label", "weight").orderBy("id").toPandas()
    y = rows["label"].to_numpy(dtype=float)
    sizes = {k: int((y == k).sum()) for k in (0, 1)}
    if not all(sizes.values()):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((sizes[1] + 0.5) / (sizes[0] + 1.5))))
    features = telling_features(texts, sizes, n_features)
    cells = texts.select("id", "label", "text").mapInArrow(_sparse_rows(features), _SPARSE).select("id", "feature", "value").toPandas()
    x = np.zeros((len(rows), len(features) + 1), dtype=np.float32)
    x[:, -1] = 1
    x[np.searchsorted(rows["id"], cells["id"]), cells["feature"]] = cells["value"]
    penalty = np.diag(np.append(np.full(len(features), ridge), 0.0))
    movable, changes = _score_changes(texts, features)
    penalty[np.ix_(movable, movable)] += fairness * changes
    weight = rows["weight"].to_numpy(dtype=float)
    for k in (0, 1):
        weight[y == k] /= 2 * weight[y == k].sum()
    beta = fit_logistic(x, y, weight, penalty)
    return ToxicityModel(features, beta[:-1], float(beta[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up).

    Null and empty texts hold no words and score by the intercept alone.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, model.intercept)
            for first, _, data, offsets in text_slices(batch.column(1)):
                text, place, value = _values(data, offsets, model.features)
                np.add.at(total, first + text, model.weights[place.astype(np.int64)] * value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-total)))], names=schema.names)

    scored = rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
