"""Difference-in-differences and event-study jobs of the study.

Outcome: mayor promoted within three years. Treatment: subway plan approved.
All fits cluster their errors by city. The model specifications live in
``SPECS`` so that the comparison table, the sample-size report and the single
fits share one definition.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelkit.operators.comparisons import cohort_effects, history_comparisons
from panelkit.operators.fixed_effects import COEFFICIENT_SCHEMA, FEFit, absorb, complete_rows, feols, instrumented
from panelkit.operators.panel import EVENT_FLAGS, event_flags, flag_counts
from panelkit.operators.unit_blocks import leave_one_unit_out, sign_bootstrap
from panelkit.plans.study import (
    CITY_CONTROLS,
    MAYOR_CONTROLS,
    OUTCOME,
    PROVINCE,
    TIME,
    TREATMENT,
    UNIT,
    is_eligible,
    linked_panel,
)


@dataclass(frozen=True)
class Spec:
    """One fixed-effects model: regressors, absorbed effects, annotations."""

    label: str
    regressors: tuple[str, ...]
    effects: tuple[tuple[str, ...], ...]
    city_fe: bool
    mayor_controls: bool
    city_controls: bool
    province_year_fe: bool


_CITY = (UNIT,)
_YEAR = (TIME,)
_PROV_YEAR = (PROVINCE, TIME)

SPECS = {
    "did_two_way": Spec("(1)", (TREATMENT,), (_YEAR, _CITY), True, False, False, False),
    "did_mayor_controls": Spec("(2)", (TREATMENT, *MAYOR_CONTROLS), (_YEAR, _CITY),
                               True, True, False, False),
    "did_city_controls": Spec("(3)", (TREATMENT, *MAYOR_CONTROLS, *CITY_CONTROLS), (_YEAR, _CITY),
                              True, True, True, False),
    "did_province_year": Spec("(4)", (TREATMENT, *MAYOR_CONTROLS, *CITY_CONTROLS),
                              (_PROV_YEAR, _YEAR, _CITY), True, True, True, True),
    "did_walk_score": Spec("(5)", (TREATMENT, *MAYOR_CONTROLS, *CITY_CONTROLS, "ws_mean"),
                           (_PROV_YEAR, _YEAR), False, True, True, True),
}

# Approval two panel rows later, the regressor of the placebo fit.
PLACEBO = "plan_ahead2"

# Event-study regressors in fit order, with their event time (rows since onset).
EVENT_TERMS = [
    ("mpconn1", 0), ("mpconn2", 1), ("mpconn3", 2), ("mpconn4", 3), ("mpconn5", 4),
    ("mpprior5", -5), ("mpprior4", -4), ("mpprior3", -3), ("mpprior2", -2),
]


def fit_spec(linked: DataFrame, spec: Spec) -> FEFit:
    return feols(linked, OUTCOME, list(spec.regressors), [list(e) for e in spec.effects], UNIT)


def _fit(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    spec = SPECS[name]
    linked = linked_panel(spark, base_dir, with_scores="ws_mean" in spec.regressors)
    return fit_spec(linked, spec).coefficient_table(spark)


def did_two_way(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval effect on promotion with city and year effects."""
    return _fit(spark, base_dir, "did_two_way")


def did_mayor_controls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-way fit plus eleven mayor controls."""
    return _fit(spark, base_dir, "did_mayor_controls")


def did_city_controls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mayor controls plus four lagged city controls."""
    return _fit(spark, base_dir, "did_city_controls")


def did_province_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fully controlled fit plus one effect per province and year."""
    return _fit(spark, base_dir, "did_province_year")


def did_walk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """City effects replaced by the plain city walk score."""
    return _fit(spark, base_dir, "did_walk_score")


def did_event_time_placebo(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-way fit with approval moved two panel rows earlier, among rows not yet treated.

    An effect before approval would speak against parallel trends. The row stays, with
    null estimates, when the moved approval is collinear with the effects or no row is left.
    """
    order = Window.partitionBy(UNIT).orderBy(TIME)
    rows = linked_panel(spark, base_dir, with_scores=False).withColumn(PLACEBO, F.lead(TREATMENT, 2).over(order))
    rows = rows.filter(F.col(TREATMENT) == 0).dropna(subset=[OUTCOME, PLACEBO])
    if rows.isEmpty():
        found = (PLACEBO, None, None, None, None, 0, 0)
    else:
        fit = feols(rows, OUTCOME, [PLACEBO], [[TIME], [UNIT]], UNIT)
        estimates = next(iter(fit.coefficient_rows()), (PLACEBO, None, None, None, None))
        found = (*estimates, fit.n_obs, fit.n_clusters)
    return spark.createDataFrame([found], COEFFICIENT_SCHEMA)


def did_covariance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clustered covariance of every pair of terms of the fully controlled fit."""
    fit = fit_spec(linked_panel(spark, base_dir, with_scores=False), SPECS["did_city_controls"])
    return fit.covariance_table(spark)


COMPARISON_SCHEMA = StructType([
    StructField("model", StringType()), StructField("term", StringType()),
    StructField("estimate", DoubleType()), StructField("std_error", DoubleType()),
    StructField("p_value", DoubleType()), StructField("n_obs", LongType()),
    StructField("city_fe", StringType()), StructField("year_fe", StringType()),
    StructField("mayor_controls", StringType()), StructField("city_controls", StringType()),
    StructField("province_year_fe", StringType()),
])


def _mark(on: bool) -> str:
    return "x" if on else ""


def did_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five fits side by side: approval effect, error, N and annotations.

    The linked panel is computed once and cached for the five fits, which
    run concurrently.
    """
    linked = linked_panel(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        linked.count()
        # The fits are independent; each is a chain of small jobs, so they are
        # submitted from threads and share the cluster instead of queueing.
        with ThreadPoolExecutor(max_workers=len(SPECS)) as pool:
            fits = list(pool.map(lambda spec: fit_spec(linked, spec), SPECS.values()))
        rows = []
        for spec, fit in zip(SPECS.values(), fits):
            # Approval may be collinear with the effects; its estimates are null then.
            estimated = {r[0]: r for r in fit.coefficient_rows()}
            _term, est, se, _t, p = estimated.get(TREATMENT, (TREATMENT, None, None, None, None))
            rows.append((spec.label, "Subway approval", est, se, p, fit.n_obs,
                         _mark(spec.city_fe), "x", _mark(spec.mayor_controls),
                         _mark(spec.city_controls), _mark(spec.province_year_fe)))
    finally:
        linked.unpersist()
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def did_model_bootstrap(spark: SparkSession, base_dir: str, draws: int = 1999) -> DataFrame:
    """Bootstrap p-values of the approval effect in all five models, for few approved cities.

    The usual errors need many treated cities. Here the residuals of whole cities change sign at random under
    the assumption of no effect, which shows how large a t statistic chance alone brings. The cached panel is shared by all models.
    """
    linked = linked_panel(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)

    def bootstrap(spec: Spec) -> tuple:
        found = sign_bootstrap(linked, OUTCOME, TREATMENT, spec.regressors[1:], spec.effects, UNIT, draws)
        return spec.label, found.estimate, found.t_stat, found.p_value, found.critical_t, found.n_draws

    try:
        linked.count()
        with ThreadPoolExecutor(max_workers=len(SPECS)) as pool:
            rows = list(pool.map(bootstrap, SPECS.values()))
    finally:
        linked.unpersist()
    return spark.createDataFrame(
        rows, "model string, estimate double, t_stat double, p_value double, critical_t double, n_draws long")


def approval_effect_instrumented(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval effect on promotion through eligibility alone, in three stages.

    Cities may be approved for reasons that also promote their mayors. The eligibility rule moves approval but,
    beside the three quantities it looks at, should not move promotion. Always three rows; estimates are null where
    eligibility is collinear with the rest.
    """
    rows = linked_panel(spark, base_dir, with_scores=False).withColumn("eligible", F.coalesce(is_eligible(), F.lit(False)).cast("int"))
    rule = ["rev", "gdp", "per_pop"]
    stages = ["first_stage", "reduced_form", "effect"]
    if complete_rows(rows, [OUTCOME, TREATMENT, *rule]).isEmpty():
        found = [(stage, None, None, None, None, 0, 0) for stage in stages]
    else:
        fits = instrumented(rows, OUTCOME, TREATMENT, "eligible", rule, [[TIME]], UNIT)
        found = []
        for stage, fit, term in zip(stages, fits, ["eligible", "eligible", "_fitted"]):
            estimates = {r[0]: r[1:] for r in fit.coefficient_rows()} if fit else {}
            found.append((stage, *estimates.get(term, (None,) * 4), fits[0].n_obs, fits[0].n_clusters))
    return spark.createDataFrame(found, "stage string, estimate double, std_error double, t_stat double, p_value double, n_obs long, n_clusters long")


def did_leave_one_city_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-way approval effect without each city, and each city's weight in it."""
    spec = SPECS["did_two_way"]
    return leave_one_unit_out(linked_panel(spark, base_dir, with_scores=False), OUTCOME, TREATMENT, spec.effects, UNIT)


def did_history_comparisons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-way approval effect split into comparisons of cities with different approval histories.

    Covers the cities observed in every year, for which the split is exact.
    """
    linked = linked_panel(spark, base_dir, with_scores=False)
    return history_comparisons(linked, OUTCOME, TREATMENT, UNIT, TIME)


ATTRIBUTION_SCHEMA = StructType([
    StructField("step", IntegerType()), StructField("estimate", DoubleType()),
    StructField("std_error", DoubleType()), StructField("p_value", DoubleType()), StructField("n_obs", LongType()),
])


def approval_effect_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The approval effect on the way from the province-year fit to the walk-score fit.

    Each step changes one thing: the first is the province-year fit, the second keeps only rows with a
    walk score, the third drops the city effects and the fourth adds the walk score as a regressor.
    """
    before, after = SPECS["did_province_year"], SPECS["did_walk_score"]
    linked = linked_panel(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    scored = linked.filter(F.col("ws_mean").isNotNull())
    steps = [(linked, before.regressors, before.effects), (scored, before.regressors, before.effects),
             (scored, before.regressors, after.effects), (scored, after.regressors, after.effects)]

    def estimate(step: tuple) -> tuple:
        rows, regressors, effects = step
        if complete_rows(rows, [OUTCOME, *regressors, PROVINCE, TIME, UNIT]).isEmpty():
            return None, None, None, 0
        fit = feols(rows, OUTCOME, regressors, effects, UNIT)
        found = {term: (est, se, p) for term, est, se, _t, p in fit.coefficient_rows()}
        return *found.get(TREATMENT, (None, None, None)), fit.n_obs

    try:
        linked.count()
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            rows = [(i + 1, *found) for i, found in enumerate(pool.map(estimate, steps))]
    finally:
        linked.unpersist()
    return spark.createDataFrame(rows, ATTRIBUTION_SCHEMA)


def two_way_demean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome and treatment residualised on city and year effects."""
    linked = linked_panel(spark, base_dir, with_scores=False)
    rows = linked.select(UNIT, TIME, OUTCOME, TREATMENT).dropna(subset=[OUTCOME, TREATMENT])
    rows = rows.withColumns({OUTCOME: F.col(OUTCOME).cast("double"),
                             TREATMENT: F.col(TREATMENT).cast("double")})
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    resid = absorb(rows, [OUTCOME, TREATMENT], [[UNIT], [TIME]])
    return resid.select(UNIT, TIME, F.col(OUTCOME).alias("resid_outcome"),
                        F.col(TREATMENT).alias("resid_plan"))


def flagged_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_flags(linked_panel(spark, base_dir, with_scores=False), TREATMENT, UNIT, TIME)


def event_flags_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time indicators around each city's approval spells."""
    return flagged_panel(spark, base_dir).select(UNIT, TIME, TREATMENT, *EVENT_FLAGS)


def event_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows switched on by each event-time indicator."""
    return flag_counts(flagged_panel(spark, base_dir), EVENT_FLAGS)


def event_study_fit(spark: SparkSession, base_dir: str) -> FEFit | None:
    """The event-study fit, or nothing if no row has an outcome."""
    flagged = flagged_panel(spark, base_dir)
    if complete_rows(flagged, [OUTCOME, TIME, UNIT]).isEmpty():
        return None
    return feols(flagged, OUTCOME, [t for t, _ in EVENT_TERMS], [[TIME], [UNIT]], UNIT)


EVENT_SCHEMA = StructType([
    StructField("term", StringType()), StructField("event_time", IntegerType()),
    StructField("estimate", DoubleType()), StructField("std_error", DoubleType()),
    StructField("t_stat", DoubleType()), StructField("p_value", DoubleType()),
    StructField("n_obs", LongType()),
])


def event_study_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion on event-time indicators with city and year effects."""
    fit = event_study_fit(spark, base_dir)
    times = dict(EVENT_TERMS)
    rows = [(term, times[term], est, se, t, p, fit.n_obs)
            for term, est, se, t, p in fit.coefficient_rows()] if fit else []
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def event_study_bands(spark: SparkSession, base_dir: str, multiplier: float = 2.0) -> DataFrame:
    """Event-study estimates with +/- ``multiplier`` standard-error bands."""
    est = event_study_estimates(spark, base_dir)
    return est.select(
        "event_time", "estimate",
        (F.col("estimate") - multiplier * F.col("std_error")).alias("lower"),
        (F.col("estimate") + multiplier * F.col("std_error")).alias("upper"),
    ).orderBy("event_time")


#: Event-study terms before approval; the row just before it belongs to the baseline.
BEFORE_APPROVAL = [term for term, time in EVENT_TERMS if time < 0]


def event_study_joint_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joint test that no event-time effect before approval differs from zero.

    The usual check of parallel trends beside the event-study plot. Always one row.
    """
    fit = event_study_fit(spark, base_dir)
    f, df1, df2, p = fit.joint_test(BEFORE_APPROVAL) if fit else (None, 0, 0, None)
    schema = "f_stat double, df1 long, df2 long, p_value double, n_obs long"
    return spark.createDataFrame([(f, df1, df2, p, fit.n_obs if fit else 0)], schema)


def approval_cohort_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approval effect per cohort of cities and year, against cities not yet approved.

    A city's cohort is its first approved year. Its change in promotion since the year before is compared
    with that of cities approved neither by then nor in that year, so that no city already under treatment
    serves as comparison. ``event_effect`` averages the effects at the same distance from approval.
    """
    return cohort_effects(linked_panel(spark, base_dir, with_scores=False), OUTCOME, TREATMENT, UNIT, TIME)


def singleton_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effect groups with one observation in the two-way sample."""
    rows = linked_panel(spark, base_dir, with_scores=False).dropna(subset=[OUTCOME, TREATMENT])
    out = None
    for effect in (UNIT, TIME):
        sizes = rows.groupBy(effect).agg(F.count(F.lit(1)).alias("n"))
        part = sizes.agg(
            F.count(F.lit(1)).alias("n_groups"),
            F.count_if(F.col("n") == 1).alias("n_singletons"),
        ).select(F.lit(effect).alias("effect"), F.col("n_groups").cast("long"),
                 F.col("n_singletons").cast("long"),
                 F.col("n_singletons").cast("long").alias("n_rows"))
        out = part if out is None else out.unionByName(part)
    return out
