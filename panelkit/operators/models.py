"""Linear and logistic regression fitted from distributed cross-products.

Each fit reads its rows through aggregates only: one pass for least squares,
one pass per Newton step for the logit (iteratively reweighted least
squares). The driver solves systems whose size is the number of predictors.
Scoring is a plain column expression, so it stays inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelkit.operators.fixed_effects import cross_products, sequential_independent
from panelkit.operators.imputation import FilledCopies
from panelkit.operators.moments import compact, partition_sums

INTERCEPT = "(Intercept)"


class SeparationError(RuntimeError):
    """The classes are (quasi-)separable: no finite maximum-likelihood fit exists.

    Arguments: message, the terms of the fit, and its row count.
    """


@dataclass
class LinearModel:
    """Coefficients of a model with an intercept, on the original scale."""

    terms: list[str]
    coef: np.ndarray | None
    n_obs: int
    dropped: list[str] = field(default_factory=list)
    iterations: int = 0
    status: str = "converged"

    @property
    def has_estimates(self) -> bool:
        return self.coef is not None

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per term; estimates are null when the fit has none (separation)."""
        schema = StructType([StructField("term", StringType()), StructField("estimate", DoubleType()),
                             StructField("n_obs", LongType())])
        coef = self.coef if self.coef is not None else [None] * len(self.terms)
        return spark.createDataFrame(
            [(t, None if b is None else float(b), self.n_obs) for t, b in zip(self.terms, coef)], schema)

    def linear_predictor(self) -> Column:
        """``b0 + sum(b_j x_j)`` over the reported terms; null if any is null.

        A model without estimates scores every row as null.
        """
        if self.coef is None:
            return F.lit(None).cast(DoubleType())
        out = F.lit(0.0)
        for t, b in zip(self.terms, self.coef):
            out = out + (F.lit(float(b)) if t == INTERCEPT else F.lit(float(b)) * F.col(t).cast("double"))
        return out

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))


def design(df: DataFrame, label: str, predictors: Sequence[str]) -> DataFrame:
    """Rows complete in label and predictors, as doubles, with an intercept column."""
    cols = [label, *predictors]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    return rows.withColumn(INTERCEPT, F.lit(1.0))


def _screen(gram: np.ndarray, sums: np.ndarray, n: int) -> list[int]:
    """Independent columns of ``[1, X]`` in declared order (intercept first)."""
    scale = np.diag(gram) - sums ** 2 / max(n, 1)
    scale[0] = n
    return sequential_independent(gram, scale)


def ols(df: DataFrame, label: str, predictors: Sequence[str]) -> LinearModel:
    """Least squares with an intercept; collinear predictors are dropped."""
    predictors = list(predictors)
    rows = design(df, label, predictors)
    cols = [INTERCEPT, *predictors, label]
    gram = cross_products(rows, cols)
    n = int(round(gram[0, 0]))
    if n == 0:
        raise ValueError("no complete rows to fit")
    p = len(cols) - 1
    kept = _screen(gram[:p, :p], gram[0, :p], n)
    xx = gram[np.ix_(kept, kept)]
    beta = np.linalg.solve(xx, gram[kept, p])
    terms = [cols[j] for j in kept]
    return LinearModel(terms, beta, n, [c for c in predictors if c not in terms])


class LogitStep:
    """Per-block Newton statistics of the logit at ``beta``.

    For a block ``[X | y]`` returns ``X'WX`` (flattened), ``X'(W eta + y - mu)``
    and the deviance, with ``W = mu (1 - mu)``.
    """

    def __init__(self, beta: np.ndarray):
        self.beta = np.asarray(beta, dtype=float)

    def __call__(self, block: np.ndarray) -> np.ndarray:
        q = self.beta.shape[0]
        x, y = block[:, :q], block[:, q]
        eta = np.clip(x @ self.beta, -700.0, 700.0)
        mu = 1.0 / (1.0 + np.exp(-eta))
        w = mu * (1.0 - mu)
        xwx = (x * w[:, None]).T @ x
        xwz = x.T @ (w * eta + y - mu)
        with np.errstate(divide="ignore"):
            dev = -2.0 * np.sum(np.where(y > 0.5, np.log(np.maximum(mu, 1e-300)),
                                         np.log(np.maximum(1.0 - mu, 1e-300))))
        return np.concatenate([xwx.ravel(), xwz, [dev]])


def logistic_irls(df: DataFrame, label: str, predictors: Sequence[str], max_iter: int = 100,
                  tol: float = 1e-10, on_separation: str = "report") -> LinearModel:
    """Unpenalised logistic regression by iteratively reweighted least squares.

    Each Newton step is one aggregate of ``X'WX`` and ``X'(W eta + y - mu)``
    over the cached rows; steps that raise the deviance are halved. Convergence
    needs both a settled deviance and a settled coefficient vector. If the
    deviance runs to zero, or has settled while the coefficients keep growing, the classes are separable and no maximum
    exists: with ``on_separation="report"`` the model comes back with status
    ``"separated"`` and no estimates; with ``"raise"`` a ``SeparationError``
    is raised. A fit that is still moving after ``max_iter`` steps raises a ``RuntimeError``.
    """
    try:
        return _logistic_irls(df, label, predictors, max_iter, tol)
    except SeparationError as exc:
        if on_separation == "raise":
            raise
        terms, n = exc.args[1], exc.args[2]
        return LinearModel(terms, None, n, [c for c in predictors if c not in terms],
                           status=f"separated: {exc.args[0]}")


class LogitFit:
    """One logit on its way to the optimum: ``update`` takes the sums at ``beta`` and moves ``beta`` on.

    ``settled`` turns true at the optimum, where ``covariance`` is the inverse information
    matrix. A ``SeparationError`` says that no optimum exists.
    """

    def __init__(self, terms: list[str], n: int, positive_share: float, tol: float = 1e-10):
        if positive_share <= 0.0 or positive_share >= 1.0:
            raise SeparationError("the label takes a single value", terms, n)
        self.terms, self.n, self.tol = terms, n, tol
        self.beta = np.zeros(len(terms))
        self.beta[0] = np.log(positive_share / (1.0 - positive_share))
        self.covariance: np.ndarray | None = None
        self.settled = False
        self._deviance, self._previous, self._growing = None, self.beta, 0

    def update(self, sums: np.ndarray) -> None:
        q, beta, before = len(self.terms), self.beta, self._deviance
        xwx, xwz, dev = sums[: q * q].reshape(q, q), sums[q * q : q * q + q], float(sums[-1])
        if before is not None and not dev <= before * (1 + 1e-9) + 1e-9:
            self.beta = (beta + self._previous) / 2
            return
        if dev < 1e-8 * self.n:
            raise SeparationError("the classes are completely separated", self.terms, self.n)
        try:
            new = np.linalg.solve(xwx, xwz)
        except np.linalg.LinAlgError as exc:
            raise SeparationError("the weighted cross-product matrix became singular", self.terms, self.n) from exc
        settled_dev = before is not None and abs(dev - before) / (abs(dev) + 0.1) < self.tol
        settled_coef = np.max(np.abs(new - beta)) <= 1e-8 * (1.0 + np.max(np.abs(new)))
        self._previous, self.beta, self._deviance = beta, new, dev
        if settled_dev and settled_coef:
            self.settled, self.covariance = True, np.linalg.inv(xwx)
            return
        self._growing = self._growing + 1 if settled_dev else 0
        if self._growing == 8:  # Newton steps settle both together where an optimum exists
            raise SeparationError("some rows are separated: coefficients grow without changing the fit", self.terms, self.n)


def _logistic_irls(df: DataFrame, label: str, predictors: Sequence[str], max_iter: int,
                   tol: float) -> LinearModel:
    predictors = list(predictors)
    cols = [INTERCEPT, *predictors]
    rows = design(df, label, predictors).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = cross_products(rows, cols + [label])
        n = int(round(first[0, 0]))
        if n == 0:
            raise ValueError("no complete rows to fit")
        rows = compact(rows)
        p = len(cols)
        terms = [cols[j] for j in _screen(first[:p, :p], first[0, :p], n)]
        fit, q = LogitFit(terms, n, first[0, p] / n, tol), len(terms)
        for it in range(1, max_iter + 1):
            fit.update(partition_sums(rows, [*terms, label], LogitStep(fit.beta), q * q + q + 1))
            if fit.settled:
                return LinearModel(terms, fit.beta, n, [c for c in predictors if c not in terms], it)
        raise RuntimeError(f"the logit did not converge in {max_iter} Newton steps")
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class PooledLogit:
    """Logit estimates over the filled copies of a table; all are null if any copy's classes are separable."""

    terms: list[str]
    estimates: np.ndarray | None
    within: np.ndarray | None
    between: np.ndarray | None
    std_error: np.ndarray | None


def pooled_logit(filled: FilledCopies, label: str, max_iter: int = 100) -> PooledLogit:
    """Fit the logit of ``label`` on the other columns to every filled copy, and pool the fits.

    Each copy drops its own collinear predictors; terms kept in every copy are reported. ``within`` is
    the mean squared standard error, ``between`` the variance of the estimates over the copies, and the
    pooled variance adds the second, times one plus one over the copies, to the first.
    """
    target = filled.columns.index(label)
    order = [k for k in range(len(filled.columns)) if k != target]
    names, q = [INTERCEPT, *(filled.columns[k] for k in order)], len(order) + 1

    def block(values: np.ndarray) -> np.ndarray:
        """``[1 | X | y]`` of one copy."""
        return np.column_stack([np.ones(len(values)), values[:, order], values[:, target]])

    gram = filled.sums(lambda v: np.stack([(b := block(c)).T @ b for c in v]), (q + 1) ** 2).reshape(-1, q + 1, q + 1)
    kept = [_screen(g[:q, :q], g[0, :q], filled.n_rows) for g in gram]
    shared = [j for j in range(q) if all(j in k for k in kept)]
    terms = [names[j] for j in shared]
    try:
        fits = [LogitFit([names[j] for j in k], filled.n_rows, g[0, q] / g[0, 0]) for g, k in zip(gram, kept)]
        for _ in range(max_iter):
            steps = [None if f.settled else LogitStep(f.beta) for f in fits]
            size = q * q + q + 1

            def newton(values: np.ndarray) -> np.ndarray:
                out = np.zeros((len(values), size))
                for c, step in enumerate(steps):
                    if step is not None:
                        found = step(block(values[c])[:, [*kept[c], q]])
                        out[c, :len(found)] = found
                return out

            for f, step, sums in zip(fits, steps, filled.sums(newton, size)):
                if step is not None:
                    f.update(sums[:len(f.beta) ** 2 + len(f.beta) + 1])
            if all(f.settled for f in fits):
                break
        else:
            raise RuntimeError(f"a copy's logit did not converge in {max_iter} Newton steps")
    except SeparationError:
        return PooledLogit(terms, None, None, None, None)
    places = [[k.index(j) for j in shared] for k in kept]
    found = np.stack([f.beta[p] for f, p in zip(fits, places)])
    within = np.mean([np.diag(f.covariance)[p] for f, p in zip(fits, places)], axis=0)
    between = found.var(axis=0, ddof=1)
    return PooledLogit(terms, found.mean(axis=0), within, between, np.sqrt(within + (1 + 1 / len(fits)) * between))
