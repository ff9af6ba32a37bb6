"""Cross-validated lasso: optimality conditions at the chosen penalty."""

from __future__ import annotations

import numpy as np

from panelkit.operators.lasso import lasso_linear_cv, lasso_logistic_cv


def _data(n=300, seed=21):
    # Made-up design: 6 predictors, two of them nearly copies, three without effect.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6))
    x[:, 1] = x[:, 0] + 0.1 * rng.normal(size=n)
    x[:, 2] *= 50.0
    eta = 0.5 * x[:, 0] - 0.02 * x[:, 2] + 0.4 * x[:, 3]
    y_lin = eta + rng.normal(size=n)
    y_bin = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    folds = np.arange(n) % 10
    rows = [(float(y_lin[i]), float(y_bin[i]), int(folds[i]), *map(float, x[i])) for i in range(n)]
    return rows, x, y_lin, y_bin


def _standardised(x):
    m, s = x.mean(axis=0), x.std(axis=0)
    return (x - m) / s, m, s


def _check_kkt(fit, x, grad_fn, tol):
    xs, m, s = _standardised(x)
    b = fit.coef[1:] * s
    b0 = fit.coef[0] + np.sum(fit.coef[1:] * m)
    grad = grad_fn(xs, b0, b)
    lam = fit.lambda_min
    for j in range(x.shape[1]):
        if b[j] == 0:
            assert abs(grad[j]) <= lam * (1 + tol)
        else:
            assert abs(grad[j] - lam * np.sign(b[j])) <= lam * tol


def test_linear_lasso_meets_optimality_conditions(spark):
    rows, x, y, _ = _data()
    df = spark.createDataFrame(rows, "y double, z double, fold int, a double, b double, c double, "
                                     "d double, e double, f double")
    fit = lasso_linear_cv(df, "y", list("abcdef"), "fold")
    assert fit.n_obs == len(y) and len(fit.lambdas) == 100
    assert np.argmin(fit.cv_error) == int(np.argmin(np.abs(fit.lambdas - fit.lambda_min)))
    _check_kkt(fit, x, lambda xs, b0, b: xs.T @ (y - b0 - xs @ b) / len(y), 1e-4)


def test_logistic_lasso_meets_optimality_conditions(spark):
    rows, x, _, y = _data()
    df = spark.createDataFrame(rows, "y double, z double, fold int, a double, b double, c double, "
                                     "d double, e double, f double")
    fit = lasso_logistic_cv(df, "z", list("abcdef"), "fold")
    assert fit.n_obs == len(y)

    def grad(xs, b0, b):
        mu = 1 / (1 + np.exp(-(b0 + xs @ b)))
        return xs.T @ (y - mu) / len(y)

    _check_kkt(fit, x, grad, 1e-3)
    assert fit.converged and not fit.path[0, 1:].any()
    m, s = x.mean(axis=0), x.std(axis=0)
    for lam, coef in list(zip(fit.lambdas, fit.path))[::9]:
        slope = grad((x - m) / s, coef[0] + coef[1:] @ m, coef[1:] * s)
        assert np.all(np.abs(slope) <= lam * 1.01 + 1e-6)
        assert np.all(np.abs(slope - lam * np.sign(coef[1:]))[coef[1:] != 0] <= lam * 0.01 + 1e-6)


def test_missing_predictor_scores_null_even_with_zero_coefficient(spark):
    from panelkit.operators.lasso import LassoFit

    fit = LassoFit(["(Intercept)", "a", "b"], np.array([0.5, 1.0, 0.0]), np.array([0.1]),
                   np.array([1.0]), 0.1, 3, 10, True, np.array([[0.5, 1.0, 0.0]]))
    df = spark.createDataFrame([(1.0, 2.0), (1.0, None), (None, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(fit.linear_predictor()).collect()]
    assert got == [1.5, None, None]
