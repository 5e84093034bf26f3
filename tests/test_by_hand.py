"""Edge-case tests for each analysis, using synthetic data and hand-computed expected results."""

import math
from datetime import date, timedelta

import pytest

from caseledger.plans import (
    demographics,
    load_steps,
    outcomes,
    report_steps,
    reporting_habits,
    revisions,
    trends,
)
from tests import made_up
from tests.made_up import make_feed_line
from tests.support import assert_same_rows, collect_sorted, write_tables

YOUNG, OLD = "m15_34", "w60_79"


def day(offset):
    """Return the date ``offset`` days after Monday, 2 March 2020."""
    return date(2020, 3, 2) + timedelta(offset)


def make_daily_reports(cases_by_day):
    return [(1, YOUNG, day(offset), count) for offset, count in cases_by_day.items()]


def make_feed_lines(*daily_counts):
    return [
        make_feed_line(
            line_no,
            str(line_no),
            "1",
            day=f"{day(offset):%Y/%m/%d}",
            counts=(count, 0, 0),
        )
        for line_no, (offset, count) in enumerate(daily_counts, start=1)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, reports=(), districts=1, **tables):
        dimension_tables = {
            "land": [("SH", "North")],
            "kreis": [(krs + 1, "SH", "District") for krs in range(districts)],
            "bev_gruppe": made_up.GROUPS,
        }
        folder = write_tables(
            tmp_path, **dimension_tables, **made_up.make_fact_tables(reports), **tables
        )
        return collect_sorted(query(spark, folder))

    return run_query


def test_gap_requires_seven_days_without_reports(answer):
    assert answer(
        reporting_habits.reporting_gaps,
        make_daily_reports({0: 1, 7: 0, 15: 1}),
        districts=2,
    ) == [
        (1, day(8), day(14), 7, False),
        (2, day(0), day(15), 16, True),
    ]


def test_spike_must_exceed_five_times_28_day_median(answer):
    # The window for day 28 has 14 days without cases and 14 with 8 or more, so the median is 4.
    # Day 0 drops out of the window for day 29.
    history = {**dict.fromkeys(range(13), 8), 27: 500}
    spikes = answer(
        reporting_habits.backlog_spike_days,
        make_daily_reports({**history, 28: 20, 29: 21}),
    )
    assert spikes == [(1, day(29), 21, 4.0)]


def test_spike_requires_at_least_twenty_cases(answer):
    spikes = answer(
        reporting_habits.backlog_spike_days, make_daily_reports({0: 0, 28: 20, 29: 19})
    )
    assert spikes == [(1, day(28), 20, 0.0)]


def test_weekday_profile_counts_every_occurrence_of_a_weekday(answer):
    profile = answer(
        reporting_habits.weekday_reporting_profile,
        make_daily_reports({0: 12, 1: 4, 7: 0}),
    )
    assert profile[:3] == [
        ("SH", 1, 2, 12, 3.0),
        ("SH", 2, 1, 4, 2.0),
        ("SH", 3, 1, 0, 0.0),
    ]


def test_lag_is_measured_from_running_max_date(answer):
    feed = make_feed_lines((5, 1), (2, 1), (4, 1), (9, 1))
    profile = answer(reporting_habits.feed_lateness_profile, case_feed=feed)
    assert profile == [(0, 2, 0.5), (1, 1, 0.75), (3, 1, 1.0)]


def test_growth_requires_full_week_and_cases_in_previous_week(answer):
    growth = answer(
        trends.weekly_growth_district,
        make_daily_reports({0: 0, 13: 2, 14: 8, 27: 8, 28: 99}),
    )
    expected = [
        (1, day(0), 0, None, None, None),
        (1, day(7), 2, 0, None, None),
        (1, day(14), 8, 2, 4.0, 3.5),
        (1, day(21), 8, 8, 1.0, None),
    ]
    assert_same_rows(growth, expected)


def test_reproduction_number_is_null_for_first_ten_days(answer):
    series = answer(
        trends.reproduction_number_state, make_daily_reports({0: 2, 4: 2, 10: 4})
    )
    assert [row[2] for row in series] == [2, 2, 2, 2, 4, 4, 4, 2, 2, 2, 6]
    assert [row[3] for row in series] == [None] * 10 + [1.5]


def test_halfway_threshold_is_inclusive_and_peak_ties_use_earliest_date(answer):
    reports = [
        *make_daily_reports({0: 0, 1: 1, 2: 3, 3: 3}),
        (1, OLD, day(4), 1, 1),
        (1, OLD, None, 50),
    ]
    assert answer(trends.district_milestones, reports, districts=2) == [
        (1, 8, day(1), day(4), day(2), day(2), 3),
        (2, 0, None, None, None, None, None),
    ]


def test_lead_lag_detects_two_day_lag_between_age_bands(answer):
    young_cases = {0: 1, 1: 5, 2: 2}
    old_reports = [
        (1, OLD, day(offset + 2), 2 * count) for offset, count in young_cases.items()
    ]
    by_lag = {
        row[1]: row[2:]
        for row in answer(
            trends.age_band_lead_lag, make_daily_reports(young_cases) + old_reports
        )
    }
    assert by_lag[2] == (3, pytest.approx(1))
    assert by_lag[3] == (2, pytest.approx(-1))
    assert (by_lag[-3], by_lag[4], by_lag[21]) == ((2, None), (1, None), (0, None))


def test_growth_trend_requires_seven_days_in_month(answer):
    # From 25 March, cases + 1 doubles daily. April has only six days of data.
    doubling_cases = {23 + step: 2**step - 1 for step in range(7)}
    ((_, month, days, factor, level),) = answer(
        trends.district_growth_trend, make_daily_reports({**doubling_cases, 35: 1})
    )
    assert (month, days) == (date(2020, 3, 1), 7)
    assert (factor, math.log2(level)) == pytest.approx((2, -24))


def test_month_without_cases_has_null_fatality_rate_but_updates_cumulative_rate(answer):
    reports = [(1, OLD, day(29), 4, 1, 5), (99, OLD, day(30), 0, 1)]
    assert answer(outcomes.case_fatality_by_group_month, reports) == [
        (OLD, date(2020, 3, 1), 4, 1, 5, 0.25, 1.25, 0.25),
        (OLD, date(2020, 4, 1), 0, 1, 0, None, None, 0.5),
    ]


def test_expected_deaths_use_per_group_fatality_rates(answer):
    reports = [(1, OLD, day(0), 10, 3), (2, OLD, day(1), 10, 1), (3, YOUNG, day(0), 50)]
    assert_same_rows(
        answer(outcomes.standardized_fatality_ratio, reports, districts=3),
        [(1, 10, 3, 2.0, 1.5), (2, 10, 1, 2.0, 0.5), (3, 50, 0, 0.0, None)],
    )


HOSPITAL_ROWS = [
    (1, "2018.csv", "2018;3;C;1;70;0"),
    (2, "2019.csv", "2019;1;A;-;5;0"),
    (3, "2019.csv", "2019;1;A;1;20;0"),
    (4, "2019.csv", "2019;1;A;1;90;0"),
    (5, "2019.csv", "2019;2;B;1;0;0"),
]


def test_bed_count_uses_first_complete_line_of_latest_file(answer):
    reports = [(1, OLD, None, 2, 3, 4), (2, OLD, day(0), 7)]
    assert answer(
        outcomes.open_cases_per_bed, reports, districts=3, hospital_lines=HOSPITAL_ROWS
    ) == [
        (1, -5, 20, -0.25),
        (2, 7, 0, None),
        (3, 0, None, None),
    ]


def test_bed_pressure_counts_only_ages_60_plus_in_full_weeks(answer):
    reports = [(1, "m35_59", day(0), 9), (2, OLD, day(6), 5), (1, OLD, day(7), 9)]
    pressure = answer(
        outcomes.weekly_bed_pressure, reports, districts=3, hospital_lines=HOSPITAL_ROWS
    )
    assert pressure == [("SH", day(0), 5, 20, 25.0)]


def test_revisions_are_limited_to_published_date_range(answer):
    stored_reports = make_daily_reports({0: 4, 1: 3, 3: 2})
    feed = make_feed_lines((0, 4), (2, 1), (3, 5), (4, 9))
    assert answer(revisions.snapshot_revisions, stored_reports, case_feed=feed) == [
        (1, day(1), 3, 0, -3),
        (1, day(2), 0, 1, 1),
        (1, day(3), 2, 5, 3),
    ]


def test_nowcast_scales_each_lag_by_historical_revision_factor(answer):
    feed = make_feed_lines((2, 7), (3, 6), (39, 5), (40, 4))
    nowcast = answer(
        revisions.nowcast_recent_days, make_daily_reports({3: 2}), case_feed=feed
    )
    assert nowcast[:2] == [(0, day(40), 4, 3.0, 12.0), (1, day(39), 5, 1.0, 5.0)]
    assert nowcast[27:] == [(27, day(13), 0, 1.0, 0.0)]


def test_cases_of_unknown_sex_are_allocated_proportionally(answer):
    records = [
        ("M", "A80+", 3),
        ("w", "A80+", 1),
        ("unbekannt", "A80+", 4),
        (None, "A00-A04", 2),
    ]
    feed = [
        make_feed_line(line_no, str(line_no), "1", sex, age, counts=(count, 0, 0))
        for line_no, (sex, age, count) in enumerate(records)
    ]
    cells = answer(demographics.allocate_unknown_demographics, case_feed=feed)
    # Men aged 80+ have 5 cases after the first of 20 iterations; each later one halves the gap to 6.
    expected = [
        (1, "m", "A00-A04", 0, 1.0),
        (1, "m", "A80+", 3, 6 - 2**-19),
        (1, "w", "A00-A04", 0, 1.0),
        (1, "w", "A80+", 1, 2 + 2**-19),
    ]
    assert len(cells) == 12
    assert_same_rows([cell for cell in cells if cell[-1]], expected)


@pytest.mark.parametrize(
    ("query", "field", "results"),
    [
        (
            load_steps.line_districts,
            "district",
            {"10999": 10999, "11999": 11000, "12000": 12000},
        ),
        (
            load_steps.line_groups,
            "age",
            {"A60+": "m80_pl", "5-14": "m5_14", "1-2-3": None},
        ),
        (
            load_steps.line_dates,
            "day",
            {"2020/3/2": day(0), "2020/02/30": None, "2020-3-2": None},
        ),
    ],
)
def test_load_step_parses_field(answer, query, field, results):
    feed = [
        make_feed_line(line_no, "1", **{field: raw_value})
        for line_no, raw_value in enumerate(results)
    ]
    assert [row[-1] for row in answer(query, case_feed=feed)] == list(results.values())


def test_trailing_sum_spans_seven_days_and_running_sum_is_unbounded(answer):
    reports = make_daily_reports({0: 1, 6: 10, 7: 100})
    trailing = answer(report_steps.group_trailing_cases, reports)
    assert [row[-1] for row in trailing if YOUNG in row] == [1] * 6 + [11, 110]
    running = answer(report_steps.all_running_cases, reports)
    assert [row[-1] for row in running] == [1] * 6 + [11, 111]
    assert (
        len(answer(report_steps.trailing_period_days, reports))
        == 1 + 2 + 3 + 4 + 5 + 6 + 7 + 7
    )
