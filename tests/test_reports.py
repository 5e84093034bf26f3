from datetime import date, datetime

import pytest

from caseledger import Cohort, Level, ReportRequest, case_report, open_tables
from caseledger.plans import reports, reports_sql
from tests import made_up
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    physical_plan,
    write_tables,
)


@parametrize_queries(
    {
        reports.report_state_cumulative: reports_sql.STATE_CUMULATIVE,
        reports.report_state_daily: reports_sql.STATE_DAILY,
        reports.report_state_cohort: reports_sql.STATE_COHORT,
        reports.report_nation_cumulative: reports_sql.NATION_CUMULATIVE,
        reports.report_nation_cohort_daily: reports_sql.NATION_COHORT_DAILY,
        reports.report_district_daily: reports_sql.DISTRICT_DAILY,
        reports.report_district_cohort_cumulative: reports_sql.DISTRICT_COHORT_CUMULATIVE,
    }
)
def test_report_matches_sql_in_order(compare, query, sql):
    compare(query, sql, ordered=True)


@parametrize_queries(
    {
        reports.report_monthly_all_levels: reports_sql.MONTHLY_ALL_LEVELS,
        reports.reports_with_measures: reports_sql.REPORTS_WITH_MEASURES,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


@pytest.mark.parametrize("level", Level)
@pytest.mark.parametrize("daily", [False, True])
@pytest.mark.parametrize("restricted", [False, True])
def test_all_report_variants_are_sorted_across_partitions(
    spread_out, awkward, level, daily, restricted
):
    filter_args, conditions = [], []
    if restricted:
        filter_args = [date(2020, 4, 10), date(2020, 9, 1), Cohort(4, 60, "w")]
        conditions = [
            "alter_von > 4 AND alter_bis < 60 AND geschlecht = 'w'",
            "datum BETWEEN '2020-04-10' AND '2020-09-01'",
        ]
    request = ReportRequest(level, *filter_args, daily=daily)
    sql = reports_sql.case_report(
        getattr(reports_sql, level.name), *conditions, daily=daily
    )
    report_df = case_report(open_tables(spread_out, awkward), request)
    assert_matches_sql(report_df, sql, awkward, ordered=True)


def test_no_shuffle_or_sort_after_date_explode(spread_out, awkward):
    plan = physical_plan(reports.report_district_daily(spread_out, awkward))
    plan_after_explode = plan[: plan.index("Generate explode(sequence")]
    assert "Exchange" not in plan_after_explode and "Sort" not in plan_after_explode


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    facts = made_up.make_fact_tables(
        [
            (1, "m15_34", date(2020, 3, 1), 2, 0, 1),
            (1, "w35_59", date(2020, 3, 1), 3, 1),
            (2, "w80_pl", date(2020, 3, 3), 4, 2),
            (3, "m15_34", date(2020, 3, 3), 100),
            (1, "m15_34", date(2020, 3, 4), 5),
            (None, None, date(2020, 3, 5)),
        ]
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("report"),
        land=[("SH", "North")],
        kreis=[(1, "SH", "One"), (2, "SH", "Two"), (3, "SH", "Uncounted")],
        bev_gruppe=made_up.GROUPS,
        bevoelkerung=[(1, "m15_34", 10), (1, "w35_59", 20), (2, "w80_pl", 400)],
        **facts,
    )
    return open_tables(spark, data_dir)


def national_cases(tables, **kwargs):
    return [
        row.faelle for row in case_report(tables, ReportRequest(**kwargs)).collect()
    ]


def test_calendar_spans_all_reports_but_cases_exclude_districts_without_population(
    tables,
):
    assert national_cases(tables) == [5, 5, 9, 14, 14]
    assert national_cases(tables, daily=True) == [5, 0, 4, 5, 0]


def test_running_totals_include_days_before_date_from(tables):
    assert national_cases(tables, date_from=date(2020, 3, 4)) == [14, 14]
    assert national_cases(tables, date_from=date(2020, 3, 4), daily=True) == [5, 0]


def test_date_bounds_do_not_extend_calendar(tables):
    assert (
        len(
            national_cases(tables, date_from=date(2019, 1, 1), date_to=date(2022, 1, 1))
        )
        == 5
    )
    assert national_cases(tables, date_from=date(2020, 3, 6)) == []
    assert national_cases(tables, date_to=date(2020, 2, 1)) == []


def test_age_bounds_are_exclusive_and_select_whole_bands(tables):
    assert national_cases(tables, cohort=Cohort(14, 80))[-1] == 10
    assert national_cases(tables, cohort=Cohort(15, 80))[-1] == 3
    assert national_cases(tables, cohort=Cohort(older_than=80)) == []


def test_district_without_cohort_is_excluded_from_total_and_target_population(tables):
    last_row = case_report(tables, ReportRequest(cohort=Cohort(sex="m"))).collect()[-1]
    assert (last_row.gesamtpopulation, last_row.zielpopulation) == (30, 10)


@pytest.mark.parametrize(
    "parameters",
    [
        {"level": "Stadt"},
        {"date_from": "2020-04-01"},
        {"date_to": datetime(2020, 4, 1)},
        {"date_from": date(2020, 4, 2), "date_to": date(2020, 4, 1)},
        {"daily": "no"},
    ],
)
def test_rejects_invalid_requests(parameters):
    with pytest.raises(ValueError):
        ReportRequest(**parameters)


@pytest.mark.parametrize(
    "bounds", [{"older_than": "14"}, {"younger_than": -1}, {"sex": "M' OR 1"}]
)
def test_rejects_invalid_cohorts(bounds):
    with pytest.raises(ValueError):
        Cohort(**bounds)


def test_level_accepts_german_and_english_names():
    assert Level("kreis") is Level("District") is ReportRequest("Kreis").level


def test_daily_report_pushes_date_filter_down_to_scan(tables):
    request = ReportRequest(
        date_from=date(2020, 3, 2), date_to=date(2020, 3, 4), daily=True
    )
    assert "GreaterThanOrEqual(datum,2020-03-02)" in physical_plan(
        case_report(tables, request)
    )
