import math
from datetime import date

import pytest

from caseledger.plans import models, models_sql
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sort_rows,
    collect_sorted,
    run_sql,
    sql_rows,
    write_tables,
)


def assert_marginal_totals_match(fitted_df):
    for group_col in ("krs", "bev"):
        totals_df = fitted_df.groupBy(group_col).sum("faelle", "expected_faelle")
        for _, observed, expected in totals_df.collect():
            assert expected == pytest.approx(observed, rel=1e-10, abs=0)


def test_case_rates_match_sql_and_observed_totals(spark, folder):
    fitted_df = models.case_rate_model(spark, folder)
    assert_matches_sql(fitted_df, models_sql.FITTED_CASE_RATES, folder)
    assert_marginal_totals_match(fitted_df)


def test_marginal_totals_match_when_they_force_a_zero_cell(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        kreis=[(1, None, None), (2, None, None)],
        bevoelkerung=[(1, "m", 1000), (1, "w", 1000), (2, "m", 1000)],
        **made_up.make_fact_tables([(1, "w", None, 1000), (2, "m", None, 1000)]),
    )
    assert_marginal_totals_match(models.case_rate_model(spark, folder))


def test_case_rate_model_fits_high_cardinality_groups(spark, tmp_path):
    cells = [
        (krs, f"g{group}", 50 + group % 7 * krs)
        for krs in (1, 2)
        for group in range(11_000)
    ]
    facts = made_up.make_fact_tables(
        [(krs, bev, None, 1 + population % 5) for krs, bev, population in cells]
    )
    districts = [(1, None, None), (2, None, None)]
    folder = write_tables(tmp_path, kreis=districts, bevoelkerung=cells, **facts)
    assert_marginal_totals_match(models.case_rate_model(spark, folder))


def test_every_holdout_report_has_risk_between_zero_and_one(spark, folder):
    reports = sort_rows(sql_rows(models_sql.REPORTS_WITH_OUTCOME, folder))
    scored_rows = collect_sorted(models.fatality_risk_model(spark, folder))
    assert [row[:5] for row in scored_rows] == [
        row for row in reports if row[0] % 5 == 0
    ]
    assert all(0 < row[5] < 1 for row in scored_rows)


def test_risk_model_beats_overall_death_rate_on_holdout_set(spark, sample):
    def log_loss(cases, deaths, risk):
        return -deaths * math.log(risk) - (cases - deaths) * math.log(1 - risk)

    training_rows = [
        row for row in sql_rows(models_sql.REPORTS_WITH_OUTCOME, sample) if row[0] % 5
    ]
    baseline_rate = sum(row[4] for row in training_rows) / sum(
        row[3] for row in training_rows
    )
    scored_rows = collect_sorted(models.fatality_risk_model(spark, sample))
    assert sum(log_loss(*row[3:]) for row in scored_rows) <= 0.9 * sum(
        log_loss(*row[3:5], baseline_rate) for row in scored_rows
    )


def test_holdout_deaths_do_not_leak_into_risk_scores(spark, awkward, tmp_path):
    tables = made_up.make_edge_case_tables()
    tables["todesfall"] = [
        (ref, count) for ref, count in tables["todesfall"] if ref % 5
    ]
    before_df = models.fatality_risk_model(spark, awkward).select("ref", "risk")
    modified_folder = write_tables(tmp_path, **tables)
    after_df = models.fatality_risk_model(spark, modified_folder).select("ref", "risk")
    assert_same_rows(
        collect_sorted(after_df.join(before_df, "ref", "left_semi")),
        collect_sorted(before_df),
    )


@pytest.mark.parametrize("deaths", [0, 2])
def test_risk_stays_between_zero_and_one_for_identical_reports(spark, tmp_path, deaths):
    facts = made_up.make_fact_tables([(1, "m15_34", date(2020, 3, 1), 2, deaths)] * 5)
    folder = write_tables(tmp_path, bev_gruppe=made_up.GROUPS, **facts)
    risk = models.fatality_risk_model(spark, folder).first().risk
    assert 0 < risk < 1 and risk == pytest.approx(deaths / 2, abs=0.01)


def test_forecast_covers_every_district_and_target_week(spark, folder):
    expected_dtypes, baseline_rows = run_sql(models_sql.PREVIOUS_WEEK_FORECAST, folder)
    forecast_df = models.forecast_district_cases(spark, folder)
    rows = collect_sorted(forecast_df)
    assert forecast_df.dtypes == expected_dtypes
    assert [row[:3] for row in rows] == [row[:3] for row in sort_rows(baseline_rows)]
    assert all(0 <= row[3] < math.inf for row in rows)


def test_forecast_beats_previous_week_baseline(spark, sample):
    def total_absolute_error(rows):
        return sum(
            abs(actual - forecast)
            for _, _, actual, forecast in rows
            if actual is not None
        )

    baseline_rows = sql_rows(models_sql.PREVIOUS_WEEK_FORECAST, sample)
    assert total_absolute_error(
        models.forecast_district_cases(spark, sample).collect()
    ) < total_absolute_error(baseline_rows)


def test_future_counts_do_not_leak_into_forecast(spark, awkward, tmp_path):
    tables = made_up.make_edge_case_tables()
    cutoff_date = date(2020, 9, 28)
    future_refs = {
        ref for ref, _, _, day in tables["meldung"] if day and day >= cutoff_date
    }
    tables["fall"] = [
        (ref, 999 if ref in future_refs else count) for ref, count in tables["fall"]
    ]

    def collect_forecasts(folder):
        rows = collect_sorted(
            models.forecast_district_cases(spark, folder).drop("faelle")
        )
        return [row for row in rows if row[1] <= cutoff_date]

    assert (
        collect_forecasts(write_tables(tmp_path, **tables))
        == collect_forecasts(awkward)
        != []
    )
