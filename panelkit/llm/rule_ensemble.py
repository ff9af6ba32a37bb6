"""Quality classifier made of a few readable rules.

Boosted trees propose conjunctions of thresholds on text statistics. A lasso
logistic fit keeps the useful ones and weighs them. The result is compiled into one
Spark column expression, so scoring needs no Python beyond the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.samples import labelled_sample, sampled_texts
from panelkit.llm.statistics import COUNTS, FEATURES, feature_matrix, shares, text_statistics
from panelkit.llm.trees import Trees, fit_boosted, sigmoid

PER_LABEL = 8000

#: One condition of a rule: feature index, True for "at most", threshold.
Condition = tuple[int, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules (conjunctions of conditions), their weights and the intercept of the log-odds."""

    rules: tuple[tuple[Condition, ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def describe(self) -> list[str]:
        """The rules as text, heaviest first."""
        ranked = sorted(zip(self.weights, self.rules), key=lambda r: -abs(r[0]))
        return [f"{w:+.3f} if " + " and ".join(f"{FEATURES[f]} {'<=' if low else '>'} {t:.4g}" for f, low, t in rule)
                for w, rule in ranked]


def tree_rules(trees: Trees) -> list[tuple[Condition, ...]]:
    """The distinct conjunctions on the way to every node of the trees, roots excepted."""
    found: dict[tuple[Condition, ...], None] = {}
    for root in trees.roots:
        todo: list[tuple[int, dict[tuple[int, bool], float]]] = [(int(root), {})]
        while todo:
            node, path = todo.pop()
            if path:
                found[tuple(sorted((f, low, t) for (f, low), t in path.items()))] = None
            if trees.left[node] < 0:
                continue
            f, t = int(trees.feature[node]), float(trees.threshold[node])
            for low, child in ((True, trees.left[node]), (False, trees.right[node])):
                tighter = min if low else max
                todo.append((int(child), path | {(f, low): tighter(t, path.get((f, low), t))}))
    return list(found)


def rule_matrix(x: np.ndarray, rules: list[tuple[Condition, ...]]) -> np.ndarray:
    """1.0 where a row of ``x`` meets a rule."""
    out = np.ones((len(x), len(rules)))
    for k, rule in enumerate(rules):
        for f, low, t in rule:
            out[:, k] *= x[:, f] <= t if low else x[:, f] > t
    return out


def lasso_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float,
                   tolerance: float = 1e-6, max_steps: int = 20000) -> tuple[np.ndarray, float]:
    """Weighted logistic regression with an L1 penalty, by accelerated proximal gradient steps.

    Returns coefficients and the unpenalised intercept. Raises if the steps run out
    before the largest change falls under ``tolerance``.
    """
    weight = weight / weight.sum()
    a = np.column_stack([x, np.ones(len(x))])
    step = 4.0 / np.linalg.eigvalsh((a * weight[:, None]).T @ a)[-1]
    beta = ahead = np.zeros(a.shape[1])
    momentum = 1.0
    for _ in range(max_steps):
        moved = ahead - step * (a.T @ (weight * (sigmoid(a @ ahead) - y)))
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * penalty, 0)
        if (ahead - moved) @ (moved - beta) > 0:
            momentum = 1.0
        later = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / later * (moved - beta)
        change, beta, momentum = np.abs(moved - beta).max(), moved, later
        if change < tolerance:
            return beta[:-1], float(beta[-1])
    raise RuntimeError(f"the lasso fit did not settle in {max_steps} steps")


def fit_rule_ensemble(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", per_label: int = PER_LABEL, n_trees: int = 25, depth: int = 3,
                      penalty: float = 1e-3) -> RuleEnsemble:
    """Fit the rules on at most ``per_label`` texts of each label, none of them held out.

    With a single label or no labelled text, the ensemble has no rules and scores
    every text alike.
    """
    sample = labelled_sample(labels, id_col, label_col, per_label)
    texts = sampled_texts(docs, sample, id_col, text_col).select("id", "text")
    rows = text_statistics(texts, "id").join(F.broadcast(sample), "id").orderBy("id").toPandas()
    x = feature_matrix(rows[list(COUNTS)].to_numpy())
    y, weight = rows["label"].to_numpy(dtype=float), rows["weight"].to_numpy(dtype=float)
    trees = fit_boosted(x, y, weight, n_trees, depth)
    rules = tree_rules(trees)
    if not rules:
        return RuleEnsemble((), (), trees.intercept)
    matrix = rule_matrix(x, rules)
    distinct = np.sort(np.unique(matrix, axis=1, return_index=True)[1])
    coefficients, intercept = lasso_logistic(matrix[:, distinct], y, weight, penalty)
    kept = [(rules[k], float(c)) for k, c in zip(distinct, coefficients) if c != 0]
    return RuleEnsemble(tuple(r for r, _ in kept), tuple(c for _, c in kept), intercept)


def ensemble_score(ensemble: RuleEnsemble) -> Column:
    """The ensemble as a column expression over the ``COUNTS`` columns: a probability."""
    columns = shares({c: F.col(c) for c in COUNTS})
    total = F.lit(ensemble.intercept)
    for rule, weight in zip(ensemble.rules, ensemble.weights):
        met = F.lit(True)
        for f, low, t in rule:
            met = met & (columns[FEATURES[f]] <= t if low else columns[FEATURES[f]] > t)
        total = total + F.when(met, F.lit(weight)).otherwise(F.lit(0.0))
    return 1.0 / (1.0 + F.exp(-total))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, threshold: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up).

    Null and empty texts have zero counts and are scored from them like any other.
    """
    scored = text_statistics(docs, id_col, text_col).select(id_col, ensemble_score(ensemble).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
