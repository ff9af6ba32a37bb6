"""Cross-validated L1-penalised linear and logistic regression.

Both follow the usual lasso conventions: predictors are standardised by
their population standard deviation on each fit's training rows, the
intercept is unpenalised, coefficients are returned on the original scale,
the penalty path has ``n_lambda`` log-spaced values from the smallest
penalty that keeps every slope at zero down to ``ratio`` times it, and
``lambda_min`` is the largest penalty with the lowest cross-validated error.

* Linear: one pass over the rows gives every fold's moments; each training
  problem (all rows minus one fold) and each held-out error follow from them,
  so the whole path for all folds is solved on the driver in one batch of
  ``(p + 1) x (p + 1)`` problems.
* Logistic: proximal Newton. One pass per Newton step evaluates, for every
  fold and every penalty at once, the weighted cross-products on training
  rows and the deviance on training and held-out rows; the driver then
  solves all penalised quadratic steps. Steps that raise the
  objective are halved.

The quadratic problems are solved exactly: coefficients join and leave one at a time, starting
from the solution at the next larger penalty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from panelkit.operators.models import INTERCEPT
from panelkit.operators.moments import compact, partition_sums


@dataclass
class LassoFit:
    """Coefficients at ``lambda_min`` and the cross-validation curve."""

    terms: list[str]
    coef: np.ndarray
    lambdas: np.ndarray
    cv_error: np.ndarray
    lambda_min: float
    n_obs: int
    n_folds: int
    converged: bool
    path: np.ndarray

    @property
    def n_nonzero(self) -> int:
        return int(np.sum(self.coef != 0))

    def table(self, spark: SparkSession) -> DataFrame:
        schema = StructType([
            StructField("term", StringType()), StructField("estimate", DoubleType()),
            StructField("lambda_min", DoubleType()), StructField("cv_error", DoubleType()),
            StructField("n_obs", LongType()), StructField("converged", BooleanType()),
        ])
        best = float(self.cv_error[int(np.argmin(np.abs(self.lambdas - self.lambda_min)))])
        return spark.createDataFrame(
            [(t, float(b), float(self.lambda_min), best, self.n_obs, self.converged)
             for t, b in zip(self.terms, self.coef)], schema)

    def path_table(self, spark: SparkSession) -> DataFrame:
        """Every term's coefficient and the cross-validated error at each penalty, the largest first."""
        schema = StructType([
            StructField("step", IntegerType()), StructField("penalty", DoubleType()),
            StructField("term", StringType()), StructField("estimate", DoubleType()),
            StructField("cv_deviance", DoubleType()), StructField("best", BooleanType()),
        ])
        return spark.createDataFrame(
            [(i + 1, float(lam), t, float(b), float(self.cv_error[i]), bool(lam == self.lambda_min))
             for i, lam in enumerate(self.lambdas) for t, b in zip(self.terms, self.path[i])], schema)

    def linear_predictor(self):
        """``b0 + sum(b_j x_j)`` over every predictor of the fit.

        Predictors whose coefficient is zero still take part, so a row
        missing any predictor scores null, as it does for the unpenalised
        models; both models are then scored on the same rows.
        """
        out = F.lit(0.0)
        for t, b in zip(self.terms, self.coef):
            out = out + (F.lit(float(b)) if t == INTERCEPT else F.lit(float(b)) * F.col(t).cast("double"))
        return out

    def probability(self):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))


class FoldMoments:
    """Per-fold ``n, sum x, x'x`` of the block ``[1, x..., y | fold]``."""

    def __init__(self, q: int, n_folds: int):
        self.q, self.k = q, n_folds

    def __call__(self, block: np.ndarray) -> np.ndarray:
        q, k = self.q, self.k
        z, fold = block[:, :q], block[:, q].astype(int)
        out = np.zeros((k, q, q))
        for f in range(k):
            zf = z[fold == f]
            if zf.shape[0]:
                out[f] = zf.T @ zf
        return out.ravel()


def _standardiser(gram: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, population SD and the map ``A`` to ``[1, (x - m) / s]`` for ``[1, x]``."""
    n = gram[0, 0]
    m = gram[0, 1 : p + 1] / n
    var = np.diag(gram)[1 : p + 1] / n - m ** 2
    s = np.sqrt(np.maximum(var, 0.0))
    s_safe = np.where(s > 0, s, 1.0)
    a = np.zeros((p + 1, p + 1))
    a[0, 0] = 1.0
    a[1:, 0] = -m / s_safe
    a[1:, 1:] = np.diag(1.0 / s_safe)
    return m, s, a


def penalised_minimum(h: np.ndarray, r: np.ndarray, pen: float, start: np.ndarray, active: np.ndarray,
                      max_changes: int = 1000) -> tuple[np.ndarray, bool]:
    """Minimise ``b'H b / 2 - r'b + pen * sum(|b_j|, j >= 1)`` exactly, and tell whether it was reached.

    Coordinate 0 is the unpenalised intercept; coordinates with ``active`` false stay at zero. With the
    signs of the non-zero coefficients fixed the optimum solves a linear system. The search walks
    towards it from ``start`` and drops the first coefficient that reaches zero on the way. Once there, the
    zero coefficient whose slope exceeds the penalty most joins. Every change lowers the
    objective, so no set of signs comes back.
    """
    b = np.where(active, start, 0.0)
    used = b != 0
    used[0] = active[0]
    sign, ridge = np.sign(b), 1e-13 * np.trace(h) / len(r) + 1e-300
    sign[0] = 0.0
    slack = 1e-7 * pen + 1e-10 * np.abs(r).max()
    for _ in range(max_changes):
        at = np.flatnonzero(used)
        if len(at):
            system = h[at[:, None], at]
            system.flat[::len(at) + 1] += ridge
            move = np.linalg.solve(system, r[at] - pen * sign[at]) - b[at]
            crossing = (sign[at] != 0) & ((b[at] + move) * sign[at] < 0)
            reach = np.where(crossing, -b[at] / np.where(crossing, move, 1.0), 1.0)
            first = int(reach.argmin())
            b[at] += reach[first] * move
            if crossing[first]:
                gone = at[first]
                b[gone], sign[gone], used[gone] = 0.0, 0.0, False
                continue
        slope = r - h @ b
        excess = np.where(active & ~used, np.abs(slope) - pen, -np.inf)
        joins = int(excess.argmax())
        if excess[joins] <= slack:
            return b, bool(np.all(np.abs(slope - pen * sign)[used] <= slack))
        used[joins], sign[joins] = True, np.sign(slope[joins])
    return b, False


def penalised_minima(h: np.ndarray, r: np.ndarray, pen: np.ndarray, start: np.ndarray,
                     active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``penalised_minimum`` of many problems, given fit by fit with falling penalties.

    A problem that starts with no coefficient takes over its neighbour's, which differ in few signs.
    """
    out, solved = np.zeros_like(r), np.zeros(len(r), dtype=bool)
    for i in range(len(r)):
        first = start[i]
        if i and pen[i] < pen[i - 1] and not first[1:].any():
            first = out[i - 1]
        out[i], solved[i] = penalised_minimum(h[i], r[i], float(pen[i]), first, active[i])
    return out, solved


def _lambda_path(lmax: float, n_lambda: int, ratio: float) -> np.ndarray:
    if lmax <= 0:
        return np.zeros(1)
    return lmax * np.exp(np.linspace(0.0, np.log(ratio), n_lambda))


def _design_with_folds(df: DataFrame, label: str, predictors: Sequence[str], fold: str) -> DataFrame:
    cols = [label, *predictors]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols], F.col(fold).cast("double").alias("_fold"))
    return rows.dropna(subset=cols).withColumn(INTERCEPT, F.lit(1.0))


def _pick(cvm: np.ndarray) -> int:
    """Index of the largest penalty (penalties decrease) with the lowest error."""
    return int(np.min(np.where(cvm <= np.nanmin(cvm))[0]))


def lasso_linear_cv(df: DataFrame, label: str, predictors: Sequence[str], fold: str,
                    n_folds: int = 10, n_lambda: int = 100, ratio: float = 1e-4) -> LassoFit:
    """Cross-validated lasso for least squares, from one pass of fold moments."""
    predictors = list(predictors)
    p = len(predictors)
    rows = _design_with_folds(df, label, predictors, fold)
    q = p + 2
    raw = partition_sums(rows, [INTERCEPT, *predictors, label, "_fold"], FoldMoments(q, n_folds),
                         n_folds * q * q).reshape(n_folds, q, q)
    total = raw.sum(axis=0)
    n = int(round(total[0, 0]))
    if n == 0:
        raise ValueError("no complete rows to fit")

    # Standardised columns sum to zero, so x~'(y - ybar) = x~'y.
    _m, _s, a_all = _standardiser(total[: p + 1, : p + 1], p)
    r_all = a_all @ total[: p + 1, p + 1]
    lmax = float(np.max(np.abs(r_all[1:])) / n) if p else 0.0
    lambdas = _lambda_path(lmax, n_lambda, ratio)
    nl = len(lambdas)

    # One problem per penalty for the training rows of each fold that has rows, then for all rows.
    held = [fold for fold in raw if 0 < fold[0, 0] < n]
    grams = [total - fold for fold in held] + [total]
    maps = [_standardiser(g[: p + 1, : p + 1], p) for g in grams]
    std, solved = penalised_minima(
        np.repeat([a @ g[: p + 1, : p + 1] @ a.T for g, (_m, _s, a) in zip(grams, maps)], nl, axis=0),
        np.repeat([a @ g[: p + 1, p + 1] for g, (_m, _s, a) in zip(grams, maps)], nl, axis=0),
        np.concatenate([g[0, 0] * lambdas for g in grams]), np.zeros((len(grams) * nl, p + 1)),
        np.repeat([np.concatenate([[True], s > 0]) for _m, s, _a in maps], nl, axis=0))
    paths = [part @ a for part, (_m, _s, a) in zip(std.reshape(len(grams), nl, p + 1), maps)]

    sse = np.zeros(nl)
    for fold, path in zip(held, paths):
        xx, xy, yy = fold[: p + 1, : p + 1], fold[: p + 1, p + 1], fold[p + 1, p + 1]
        sse += yy - 2.0 * path @ xy + np.einsum("li,ij,lj->l", path, xx, path)
    cvm = sse / n
    best = _pick(cvm)
    return LassoFit([INTERCEPT, *predictors], paths[-1][best], lambdas, cvm, float(lambdas[best]), n, n_folds,
                    bool(solved.all()), paths[-1])


class LogitPathStep:
    """For each fit and penalty: training ``X'WX``, ``X'(W eta + y - mu)``,
    training deviance and held-out deviance, from the block ``[X | y | fold]``.

    ``betas`` has shape ``(fits, lambdas, q)``; fit ``f < n_folds`` trains on
    rows outside fold ``f`` and is scored on fold ``f``; the last fit trains
    on all rows.
    """

    def __init__(self, betas: np.ndarray, n_folds: int):
        self.betas = np.asarray(betas, dtype=float)
        self.k = n_folds

    def __call__(self, block: np.ndarray) -> np.ndarray:
        fits, nl, q = self.betas.shape
        x, y, fold = block[:, :q], block[:, q], block[:, q + 1].astype(int)
        out_h = np.zeros((fits, nl, q, q))
        out_g = np.zeros((fits, nl, q))
        out_d = np.zeros((fits, nl))
        out_v = np.zeros((fits, nl))
        for f in range(fits):
            train = fold != f if f < self.k else np.ones(len(y), dtype=bool)
            eta = x @ self.betas[f].T
            eta = np.clip(eta, -700.0, 700.0)
            mu = 1.0 / (1.0 + np.exp(-eta))
            w = mu * (1.0 - mu)
            ll = np.where(y[:, None] > 0.5, np.log(np.maximum(mu, 1e-300)),
                          np.log(np.maximum(1.0 - mu, 1e-300)))
            xt, wt = x[train], w[train]
            out_h[f] = np.einsum("ni,nl,nj->lij", xt, wt, xt, optimize=True)
            out_g[f] = ((wt * eta[train] + y[train, None] - mu[train]).T @ xt)
            out_d[f] = -2.0 * ll[train].sum(axis=0)
            if f < self.k:
                out_v[f] = -2.0 * ll[~train].sum(axis=0)
        return np.concatenate([out_h.ravel(), out_g.ravel(), out_d.ravel(), out_v.ravel()])


def lasso_logistic_cv(df: DataFrame, label: str, predictors: Sequence[str], fold: str,
                      n_folds: int = 10, n_lambda: int = 100, ratio: float = 1e-4,
                      max_steps: int = 100, tol: float = 1e-7) -> LassoFit:
    """Cross-validated lasso logit by proximal Newton over all folds and penalties.

    ``converged`` tells whether every fit settled within ``max_steps`` Newton steps.
    """
    predictors = list(predictors)
    p = len(predictors)
    q = p + 1
    rows = _design_with_folds(df, label, predictors, fold).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        qq = p + 2
        raw = partition_sums(rows, [INTERCEPT, *predictors, label, "_fold"], FoldMoments(qq, n_folds),
                             n_folds * qq * qq).reshape(n_folds, qq, qq)
        total = raw.sum(axis=0)
        n = int(round(total[0, 0]))
        if n == 0:
            raise ValueError("no complete rows to fit")
        fits = n_folds + 1
        rows = compact(rows)
        grams = [total - raw[f] for f in range(n_folds)] + [total]
        n_fit = np.array([g[0, 0] for g in grams])
        stand = [_standardiser(g[:q, :q], p) for g in grams]
        _m, _s, a_all = _standardiser(total[:q, :q], p)
        xy_std = a_all @ total[:q, q]
        lmax = float(np.max(np.abs(xy_std[1:])) / n) if p else 0.0
        lambdas = _lambda_path(lmax, n_lambda, ratio)
        nl = len(lambdas)

        betas = np.zeros((fits, nl, q))
        for f in range(fits):
            yb = np.clip(grams[f][0, q] / max(n_fit[f], 1.0), 1e-6, 1 - 1e-6)
            betas[f, :, 0] = np.log(yb / (1.0 - yb))
        prev_betas = betas.copy()
        prev_obj = np.full((fits, nl), np.inf)
        done = np.zeros((fits, nl), dtype=bool)
        exact = np.zeros((fits, nl), dtype=bool)
        held_dev = np.zeros((fits, nl))
        converged = False
        size = fits * nl * (q * q + q + 2)
        evaluated = betas.copy()
        for _step in range(max_steps):
            evaluated = betas.copy()
            out = partition_sums(rows, [INTERCEPT, *predictors, label, "_fold"],
                                 LogitPathStep(betas, n_folds), size)
            o1 = fits * nl * q * q
            o2 = o1 + fits * nl * q
            o3 = o2 + fits * nl
            hs = out[:o1].reshape(fits, nl, q, q)
            gs = out[o1:o2].reshape(fits, nl, q)
            ds = out[o2:o3].reshape(fits, nl)
            held_dev = out[o3:].reshape(fits, nl)
            new_betas = betas.copy()
            # Every fit's penalised steps are solved in one batch on the driver.
            batch = []
            for f in range(fits):
                _m, s, a = stand[f]
                active = np.concatenate([[True], s > 0])
                a_inv_t = np.linalg.inv(a.T)
                bstd = betas[f] @ a_inv_t.T
                obj = ds[f] / (2.0 * n_fit[f]) + lambdas * np.sum(np.abs(bstd[:, 1:]), axis=1)
                seen = np.isfinite(prev_obj[f])
                worse = seen & (obj > prev_obj[f] + 1e-12)
                done[f] = seen & ~worse & exact[f] & (prev_obj[f] - obj <= tol * (np.abs(obj) + 1e-3))
                new_betas[f, worse] = 0.5 * (betas[f, worse] + prev_betas[f, worse])
                todo = ~worse & ~done[f]
                if todo.any():
                    batch.append((f, todo, a, obj,
                                  np.einsum("ij,ljk,mk->lim", a, hs[f, todo], a),
                                  gs[f, todo] @ a.T, n_fit[f] * lambdas[todo], bstd[todo],
                                  np.tile(active, (int(todo.sum()), 1))))
            if batch:
                steps, solved = penalised_minima(*[np.concatenate([b[part] for b in batch]) for part in range(4, 9)])
                start = 0
                for f, todo, a, obj, *_rest in batch:
                    k = int(todo.sum())
                    prev_betas[f, todo] = betas[f, todo]
                    prev_obj[f, todo] = obj[todo]
                    new_betas[f, todo] = steps[start : start + k] @ a
                    exact[f, todo] = solved[start : start + k]
                    start += k
            if done.all():
                converged = True
                break
            betas = new_betas
        cvm = held_dev[:n_folds].sum(axis=0) / n
        best = _pick(cvm)
        path = evaluated[n_folds]
        path[0, 1:] = 0.0  # the first penalty is the smallest that keeps every slope at zero
        return LassoFit([INTERCEPT, *predictors], path[best], lambdas, cvm, float(lambdas[best]), n, n_folds,
                        converged, path)
    finally:
        rows.unpersist()
