"""Prediction jobs: which eligible city-years obtain subway approval.

The sample is the eligible city-years with last eligible year's investment
added; the label is the approval indicator and the 24 predictors are listed
in ``PREDICTORS``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelkit.operators import lasso as L
from panelkit.operators import roc as R
from panelkit.operators.fixed_effects import cross_products
from panelkit.operators.imputation import fill_missing
from panelkit.operators.models import INTERCEPT, design, logistic_irls, ols, pooled_logit
from panelkit.operators.monotone import monotone_rates
from panelkit.operators.split import exact_split, fold_ids
from panelkit.plans.did import SPECS
from panelkit.plans.study import (
    OUTCOME,
    PREDICTORS,
    TIME,
    TREATMENT,
    UNIT,
    eligible_lagged,
    linked_panel,
)

SPLIT_SEED = 6511
TRAIN_SHARE = 0.7


def prediction_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible city-years with every linked-panel column and the lagged investment."""
    return eligible_lagged(linked_panel(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 70/30 split of eligible city-years, exact in size."""
    linked = linked_panel(spark, base_dir, with_scores=False)
    sample = eligible_lagged(linked).select(UNIT, TIME)
    return exact_split(sample, [UNIT, TIME], SPLIT_SEED, TRAIN_SHARE)


def linear_probability_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares of approval on the 24 predictors, with an intercept."""
    return ols(prediction_sample(spark, base_dir), TREATMENT, PREDICTORS).table(spark)


def logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised logit of approval on the 24 predictors, with an intercept."""
    return logistic_irls(prediction_sample(spark, base_dir), TREATMENT, PREDICTORS).table(spark)


IMPUTED_SCHEMA = StructType([
    StructField("term", StringType()), StructField("estimate", DoubleType()), StructField("within_var", DoubleType()),
    StructField("between_var", DoubleType()), StructField("std_error", DoubleType()), StructField("n_missing", LongType()),
    StructField("n_obs", LongType()),
])


def approval_logit_imputed(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """The approval logit on every labelled eligible city-year, missing predictors filled in twenty copies.

    The fit on complete rows loses most city-years. Here each missing value is drawn from the other
    columns, and the errors grow by what the copies disagree on. Estimates are null if the classes
    of any copy are separable; no rows come back without a labelled city-year.
    """
    sample = prediction_sample(spark, base_dir).filter(F.col(TREATMENT).isNotNull())
    filled = fill_missing(sample, [TREATMENT, *PREDICTORS], [UNIT, TIME], seed=seed)
    try:
        if not filled.n_rows:
            return spark.createDataFrame([], IMPUTED_SCHEMA)
        fit = pooled_logit(filled, TREATMENT)
    finally:
        filled.release()
    parts = [fit.estimates, fit.within, fit.between, fit.std_error]
    rows = [(term, *(None if part is None else float(part[k]) for part in parts), filled.n_missing.get(term, 0), filled.n_rows)
            for k, term in enumerate(fit.terms)]
    return spark.createDataFrame(rows, IMPUTED_SCHEMA)


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    sample = prediction_sample(spark, base_dir)
    model = logistic_irls(sample, TREATMENT, PREDICTORS)
    return sample.select(UNIT, TIME, TREATMENT, model.probability().alias("score"))


def predict_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every eligible city-year with the fitted logit's approval probability."""
    return _scored(spark, base_dir)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the logit's scores at every threshold."""
    return R.roc_curve(_scored(spark, base_dir), TREATMENT, "score")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the logit's ROC curve with its counts."""
    return R.roc_auc(_scored(spark, base_dir), TREATMENT, "score")


def roc_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curves and areas of the linear probability model and the logit."""
    sample = prediction_sample(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    sample.count()
    with ThreadPoolExecutor(max_workers=2) as pool:
        logit_job = pool.submit(logistic_irls, sample, TREATMENT, PREDICTORS)
        linear_job = pool.submit(ols, sample, TREATMENT, PREDICTORS)
        logit, linear = logit_job.result(), linear_job.result()
    scored = sample.select(TREATMENT, logit.probability().alias("logit"),
                           linear.linear_predictor().alias("linear"))
    parts = [R.roc_with_auc(scored, TREATMENT, m).select(F.lit(m).alias("model"), "*")
             for m in ("linear", "logit")]
    sample.unpersist()
    return parts[0].unionByName(parts[1])


def model_sample_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each model uses after dropping rows missing any of its variables.

    The panel models are counted in one pass over the linked panel; the two
    prediction models in one pass over the eligible sample.
    """
    linked = linked_panel(spark, base_dir)

    def complete(cols) -> F.Column:
        cond = F.lit(True)
        for c in dict.fromkeys(cols):
            cond = cond & F.col(c).isNotNull()
        return cond

    panel_models = {}
    for name, spec in SPECS.items():
        cols = [OUTCOME, *spec.regressors, *[c for e in spec.effects for c in e], UNIT]
        panel_models[name] = complete(cols)
    panel_models["event_study_estimates"] = complete([OUTCOME, UNIT, TIME])
    panel_counts = linked.agg(*[F.count_if(c).cast("long").alias(n) for n, c in panel_models.items()])
    pred_cond = complete([TREATMENT, *PREDICTORS])
    sample = eligible_lagged(linked)
    pred_counts = sample.agg(F.count_if(pred_cond).cast("long").alias("linear_probability_model"),
                             F.count_if(pred_cond).cast("long").alias("logistic_regression"))
    a = panel_counts.unpivot([], list(panel_models), "model", "n_obs")
    b = pred_counts.unpivot([], ["linear_probability_model", "logistic_regression"], "model", "n_obs")
    return a.unionByName(b)


SCREEN_SCHEMA = StructType([
    StructField("position", IntegerType()), StructField("term", StringType()),
    StructField("residual_share", DoubleType()), StructField("dropped", BooleanType()),
    StructField("n_obs", LongType()),
])


def collinear_predictor_screen(spark: SparkSession, base_dir: str, tol: float = 1e-10) -> DataFrame:
    """Predictors that are linear combinations of earlier ones, before fitting.

    One cross-product pass over the complete rows of the prediction sample;
    each predictor's residual share is its sum of squares left after
    projection on the intercept and the predictors kept before it, relative
    to its centred sum of squares. A share below ``tol`` drops it.
    """
    rows = design(prediction_sample(spark, base_dir), TREATMENT, PREDICTORS)
    cols = [INTERCEPT, *PREDICTORS]
    gram = cross_products(rows, cols)
    n = int(round(gram[0, 0]))
    out, kept = [], [0]
    for j in range(1, len(cols)):
        s = np.array(kept)
        centred = gram[j, j] - gram[0, j] ** 2 / max(n, 1)
        sol = np.linalg.lstsq(gram[np.ix_(s, s)], gram[s, j], rcond=None)[0]
        resid = gram[j, j] - gram[j, s] @ sol
        share = float(resid / centred) if centred > 0 else 0.0
        dropped = not share > tol
        if not dropped:
            kept.append(j)
        out.append((j, cols[j], share, dropped, n))
    return spark.createDataFrame(out, SCREEN_SCHEMA)



N_FOLDS = 10


def split_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prediction sample with its seeded ``split`` and a fold number for training rows."""
    sample = prediction_sample(spark, base_dir)
    split = exact_split(sample, [UNIT, TIME], SPLIT_SEED, TRAIN_SHARE)
    return split.withColumn("fold", fold_ids([UNIT, TIME], SPLIT_SEED, N_FOLDS))


def _train(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train")


def lasso_linear_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-fold cross-validated lasso of approval on the 24 predictors (training rows)."""
    train = _train(split_sample(spark, base_dir))
    return L.lasso_linear_cv(train, TREATMENT, PREDICTORS, "fold", N_FOLDS).table(spark)


def lasso_logistic_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-fold cross-validated lasso logit (deviance) on the training rows."""
    train = _train(split_sample(spark, base_dir))
    return L.lasso_logistic_cv(train, TREATMENT, PREDICTORS, "fold", N_FOLDS).table(spark)


def selected_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-zero coefficients, intercept included, of the lasso logit at its best penalty."""
    train = _train(split_sample(spark, base_dir))
    fit = L.lasso_logistic_cv(train, TREATMENT, PREDICTORS, "fold", N_FOLDS)
    kept = [t for t, b in zip(fit.terms, fit.coef) if b != 0]
    schema = StructType([
        StructField("n_selected", LongType()), StructField("selected", ArrayType(StringType())),
        StructField("lambda_min", DoubleType()), StructField("n_obs", LongType()),
        StructField("converged", BooleanType()),
    ])
    return spark.createDataFrame([(len(kept), kept, fit.lambda_min, fit.n_obs, fit.converged)], schema)


def lasso_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients and held-out deviance of the lasso logit at every penalty, for a path plot.

    Fitted on all complete rows. Empty if they do not hold both labels.
    """
    sample = prediction_sample(spark, base_dir).dropna(subset=[TREATMENT, *PREDICTORS])
    sample = sample.withColumn("fold", fold_ids([UNIT, TIME], SPLIT_SEED, N_FOLDS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if sample.select(TREATMENT).distinct().count() < 2:
            return spark.createDataFrame([], "step int, penalty double, term string, estimate double, cv_deviance double, best boolean")
        fit = L.lasso_logistic_cv(sample, TREATMENT, PREDICTORS, "fold", N_FOLDS)
    finally:
        sample.unpersist()
    if not fit.converged:
        raise RuntimeError("the lasso path did not converge")
    return fit.path_table(spark)


BACKTEST_SCHEMA = StructType([
    StructField("year", IntegerType()), StructField("n_train", LongType()), StructField("n_test", LongType()),
    StructField("n_pos", LongType()), StructField("auc", DoubleType()),
])


def approval_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the logit forecasts approval: fitted on all earlier years, scored on the next.

    The area is null when the earlier rows allow no fit or the year holds one label only.
    """
    rows, years, forecasts = _forecasts(spark, base_dir)
    try:
        if len(years) < 2:
            return spark.createDataFrame([], BACKTEST_SCHEMA)
        areas = dict(R.auc_by_group(forecasts.select(TIME, TREATMENT, "log_odds"), TIME, TREATMENT, "log_odds").collect())
    finally:
        rows.unpersist()
    found, earlier = [], years[0]["n"]
    for y in years[1:]:
        found.append((int(y[TIME]), earlier, y["n"], y["pos"], areas.get(y[TIME])))
        earlier += y["n"]
    return spark.createDataFrame(found, BACKTEST_SCHEMA)


def _forecasts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list, DataFrame]:
    """The cached complete rows, each year's size, and the rows with the log-odds forecast from all earlier years.

    Log-odds order the rows as probabilities do, without ties where these round to one. They are null in the first
    year and where the earlier rows allow no fit.
    """
    rows = prediction_sample(spark, base_dir).select(UNIT, TIME, TREATMENT, *PREDICTORS).dropna().persist(StorageLevel.MEMORY_AND_DISK)
    years = rows.groupBy(TIME).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(TREATMENT) == 1).alias("pos")).orderBy(TIME).collect()
    tested = [y[TIME] for y in years[1:]]
    with ThreadPoolExecutor(max_workers=4) as pool:
        fits = list(pool.map(lambda year: logistic_irls(rows.filter(F.col(TIME) < year), TREATMENT, PREDICTORS), tested))
    score = F.coalesce(F.lit(None).cast("double"), *[F.when(F.col(TIME) == year, fit.linear_predictor()) for year, fit in zip(tested, fits)])
    return rows, years, rows.select(UNIT, TIME, TREATMENT, score.alias("log_odds"))


def approval_forecast_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether forecast approval probabilities can be trusted: beside each, the approval rate that followed.

    ``observed_rate`` is the never-falling function of the score that fits what happened best, over all forecast
    years. Where it lies above the score, the model forecast too few approvals.
    """
    rows, _years, forecasts = _forecasts(spark, base_dir)
    try:
        scored = forecasts.dropna(subset=["log_odds"]).select(
            UNIT, TIME, TREATMENT, (1.0 / (1.0 + F.exp(-F.col("log_odds")))).alias("score"))
        return monotone_rates(scored, TREATMENT, "score", "observed_rate").checkpoint()
    finally:
        rows.unpersist()


def _paired(spark: SparkSession, base_dir: str):
    split = split_sample(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    split.count()
    train = _train(split)
    # The two fits read the same cached rows and are independent: run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        full_job = pool.submit(logistic_irls, train, TREATMENT, PREDICTORS)
        lasso_job = pool.submit(L.lasso_logistic_cv, train, TREATMENT, PREDICTORS, "fold", N_FOLDS)
        full, lasso = full_job.result(), lasso_job.result()
    test = split.filter(F.col("split") == "test")
    pairs = test.select(UNIT, TIME, TREATMENT, full.probability().alias("score_full"),
                        lasso.probability().alias("score_lasso"))
    return split, full, lasso, pairs


def paired_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and both logits' scores for every held-out row."""
    split, _full, _lasso, pairs = _paired(spark, base_dir)
    try:
        return pairs.checkpoint()
    finally:
        split.unpersist()


def heldout_roc_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curves of the full and the lasso logit on rows that neither was fitted on."""
    split, _full, _lasso, pairs = _paired(spark, base_dir)
    pairs = pairs.checkpoint()  # a few columns of the held-out rows, read several times
    curves = [R.directed_roc(pairs, TREATMENT, f"score_{model}").select(F.lit(model).alias("model"), "*")
              for model in ("full", "lasso")]
    split.unpersist()
    return curves[0].unionByName(curves[1])


def heldout_auc_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test whether the full and the lasso logit differ in ROC area on the rows neither was fitted on."""
    split, _full, _lasso, pairs = _paired(spark, base_dir)
    try:
        found = R.auc_difference(pairs.checkpoint(), TREATMENT, ("score_full", "score_lasso"))
    finally:
        split.unpersist()
    return found.withColumnsRenamed({"auc_first": "auc_full", "auc_second": "auc_lasso"})


REPORT_SCHEMA = StructType([
    StructField("model", StringType()), StructField("auc", DoubleType()),
    StructField("n_obs", LongType()), StructField("n_pos", LongType()),
    StructField("n_neg", LongType()), StructField("n_train", LongType()),
    StructField("n_nonzero", LongType()), StructField("lambda_min", DoubleType()),
    StructField("status", StringType()),
])


def treatment_prediction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split, fit the full and lasso logits on training rows, score test rows, compare AUCs."""
    split, full, lasso, pairs = _paired(spark, base_dir)
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    a = R.roc_auc(pairs, TREATMENT, "score_full").first()
    nz_full = int(np.sum(np.asarray(full.coef) != 0)) if full.has_estimates else None
    rows.append(("full_logit", a["auc"], a["n_obs"], a["n_pos"], a["n_neg"], full.n_obs, nz_full,
                 None, full.status))
    b = R.roc_auc(pairs, TREATMENT, "score_lasso").first()
    rows.append(("lasso_logit", b["auc"], b["n_obs"], b["n_pos"], b["n_neg"], lasso.n_obs,
                 lasso.n_nonzero, lasso.lambda_min, "converged" if lasso.converged else "not converged"))
    pairs.unpersist()
    split.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA)
