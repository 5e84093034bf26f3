"""Statistical models for case rates, fatality risk and weekly case forecasts."""

from __future__ import annotations

import dataclasses
from datetime import timedelta
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from caseledger.functions.arithmetic import coalesce_zero, safe_rate, sum_columns
from caseledger.operators.calendar import DAYS_PER_WEEK, Calendar
from caseledger.operators.margins import fit_margins
from caseledger.operators.series import build_dense_series
from caseledger.operators.skew import join_dimension
from caseledger.plans.facts import (
    CASE_MEASURES,
    get_dated_reports,
    sum_district_cases,
    population_cells,
    get_weekly_calendar,
    with_counts,
)
from caseledger.sources.database import open_tables
from caseledger.sources.scratch import materialize

# Grid searched for the forecast weights; (0, 0) is the naive forecast that repeats last week.
SMOOTHING_WEIGHTS = (0.0, 0.25, 0.5, 0.75)
TREND_WEIGHTS = (0.0, 0.5, 1.0)
_SMOOTHING_WEEKS = 4


def case_rate_model(
    spark: SparkSession, folder: str, tolerance: float = 1e-11
) -> DataFrame:
    """Compare observed and expected cases for each district and population group.

    Expected cases are population times a district factor times a group factor. The factors are
    Poisson maximum likelihood estimates, so expected and observed totals match for every district
    and every group.
    """
    cells = population_cells(open_tables(spark, folder))
    cells = materialize(cells.withColumn("faelle", greatest("faelle", lit(0))))
    excess_ratio = try_divide("faelle", "expected_faelle")
    return (
        fit_margins(cells, tolerance)
        .drop("anzahl")
        .withColumn("excess_ratio", excess_ratio)
    )


def fatality_risk_model(
    spark: SparkSession, folder: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict the per-case fatality risk of each holdout report, training on the other reports.

    A report is held out if its id is divisible by ``hold_out_every``. The model is a logistic
    regression on age, sex and date. Reports are pre-aggregated on those features, so the training
    set has one weighted row per group and day regardless of the number of reports.
    """
    tables = open_tables(spark, folder)
    measures = ["faelle", "todesfaelle"]
    groups = tables["bev_gruppe"]
    reports = with_counts(get_dated_reports(tables), tables, measures)
    valid_reports = reports.filter("faelle > 0 AND todesfaelle BETWEEN 0 AND faelle")
    is_holdout = col("ref") % hold_out_every == 0
    training_cells = (
        valid_reports.filter(~is_holdout)
        .groupBy("bev", "datum")
        .agg(*sum_columns(*measures))
    )
    risk = _fit_risk_model(materialize(training_cells.join(groups, "bev")))
    holdout_reports = valid_reports.filter(is_holdout).join(groups, "bev")
    return holdout_reports.select("ref", "bev", "datum", *measures, risk.alias("risk"))


def _fit_risk_model(training_cells: DataFrame) -> Column:
    """Fit the model and return its probability as an expression of ``datum`` and group columns."""
    days = Calendar.spanning(training_cells)
    if not len(days):
        return lit(0.5)
    age = coalesce("alter_von", "alter_bis", lit(40)) / 40 - 1
    time = _clamp(days.position() / len(days), 0, 1) * 2 - 1
    sex_indicators = [
        col("geschlecht").eqNullSafe(sex).cast("double") for sex in ("m", "w")
    ]
    features = [age, age * age, time, time * time, *sex_indicators]

    # Additive smoothing keeps the coefficients finite when the fatality rate is exactly 0 or 1.
    fatality_rate = (col("todesfaelle") + 1e-4) / (col("faelle") + 2e-4)
    training_data = training_cells.select(
        array_to_vector(array(*features)).alias("features"),
        fatality_rate.alias("label"),
        "faelle",
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="faelle", regParam=1e-4, tol=1e-4
    )
    model = regression.fit(training_data)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-_clamp(sum(terms, lit(model.intercept)), -20, 20)))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def forecast_district_cases(
    spark: SparkSession, folder: str, backtest_weeks: int = 8
) -> DataFrame:
    """Forecast each district's cases for next week, and backtest the last ``backtest_weeks`` weeks.

    The forecast takes the district's previous week, smooths it towards the district's share of
    national cases over the last four weeks, and applies a damped national growth rate. The
    smoothing and trend weights are selected per target week by minimizing the absolute error over
    earlier weeks, so no data leaks from the target week or later.
    """
    tables = open_tables(spark, folder)
    observed = get_weekly_calendar(tables)
    weeks = (
        dataclasses.replace(observed, last=observed.last + timedelta(DAYS_PER_WEEK))
        if len(observed)
        else observed
    )
    history = materialize(
        _build_weekly_lag_features(
            sum_district_cases(tables, observed), tables["kreis"], weeks
        )
    )
    national_totals = history.groupBy("week_start").agg(
        *sum_columns("last", "before_last", "recent")
    )
    trend = national_totals.select(
        "week_start",
        ((col("last") + 1) / (col("before_last") + 1)).alias("growth"),
        coalesce_zero(safe_rate("last", "recent")).alias("last_share"),
    )
    history = join_dimension(
        history, materialize(trend), ["week_start"], "inner", "krs"
    )

    smoothing = col("model.steadying")
    growth = _clamp(col("growth"), 0.25, 4)
    level = (1 - smoothing) * col("last") + smoothing * col("recent") * col(
        "last_share"
    )
    forecast = level * F.pow(growth, "model.trend")
    param_grid = [
        struct(
            lit(smoothing_weight).alias("steadying"), lit(trend_weight).alias("trend")
        )
        for smoothing_weight, trend_weight in product(SMOOTHING_WEIGHTS, TREND_WEIGHTS)
    ]
    # Integer sums are order-independent, which keeps model selection deterministic on near ties.
    error = (F.abs(forecast - col("faelle")) * 1000).cast("bigint")
    prior_weeks = Window.partitionBy("model").orderBy("week_start")
    prior_weeks = prior_weeks.rowsBetween(Window.unboundedPreceding, -1)
    best_params = (
        history.withColumn("model", explode(array(*param_grid)))
        .groupBy("week_start", "model")
        .agg(coalesce_zero(F.sum(F.sum(error)).over(prior_weeks)).alias("error"))
        .filter(weeks.position() >= len(observed) - backtest_weeks)
        .groupBy("week_start")
        .agg(min_by("model", struct("error", "model")).alias("model"))
    )
    actual = when(col("week_start") <= observed.last, col("faelle"))
    return join_dimension(
        history, materialize(best_params), ["week_start"], "inner", "krs"
    ).select("krs", "week_start", actual.alias("faelle"), forecast.alias("forecast"))


def _build_weekly_lag_features(
    cases: DataFrame, districts: DataFrame, weeks: Calendar
) -> DataFrame:
    """Build lagged and rolling case counts per district-week, dropping the first week."""
    district_window = Window.partitionBy("krs").orderBy("week_start")
    case_count = greatest("faelle", lit(0))
    previous_count = lag(case_count).over(district_window)
    lag_features = {
        "last": previous_count,
        "before_last": coalesce(
            lag(case_count, 2).over(district_window), previous_count
        ),
        "recent": F.sum(case_count).over(
            district_window.rowsBetween(-_SMOOTHING_WEEKS, -1)
        ),
    }
    series = build_dense_series(
        cases, districts.select("krs"), ["krs"], CASE_MEASURES, weeks
    )
    return series.withColumns(lag_features).filter(isnotnull("last"))
