"""A mistyped year still parses as a valid date and must not break calendar-based queries."""

from datetime import date

import pytest

from caseledger.jobs import cube, routines
from caseledger.plans import (
    incidence,
    report_steps,
    reporting_habits,
    reports,
    shares,
    trends,
)
from tests import made_up
from tests.support import collect_sorted, write_tables

DIMENSIONS = {
    "land": [("SH", "North")],
    "kreis": [(1001, "SH", "District")],
    "bev_gruppe": [("m15_34", "m", 15, 34)],
    "bevoelkerung": [(1001, "m15_34", 100)],
}


def test_report_includes_feed_line_from_year_202(spark, tmp_path):
    feed = [
        made_up.make_feed_line(1, "1", day="0202/11/03"),
        made_up.make_feed_line(2, "2"),
    ]
    folder = write_tables(tmp_path, case_feed=feed, **DIMENSIONS)
    report = routines.refresh_then_report(spark, folder)
    start_date = date(202, 11, 3)
    end_date = date(2020, 3, 1)
    summary = report.selectExpr("min(datum)", "count(DISTINCT datum)", "max(faelle)")
    assert collect_sorted(summary) == [
        (start_date, (end_date - start_date).days + 1, 2)
    ]


@pytest.mark.parametrize("year", [202, 1582, 9999])
def test_series_cover_exactly_the_reported_date_range(spark, tmp_path, year):
    days = [date(year, 10, day) for day in range(1, 21)]
    facts = made_up.make_fact_tables(
        [(1001, "m15_34", day, 1) for day in (days[0], days[-1])]
    )
    folder = write_tables(tmp_path, **DIMENSIONS, **facts)
    for query in (
        reports.report_state_cumulative,
        shares.share_daily,
        incidence.incidence_7d_district,
        report_steps.district_day_grid,
    ):
        assert collect_sorted(query(spark, folder).select("datum")) == [
            (day,) for day in days
        ]
    assert collect_sorted(reporting_habits.reporting_gaps(spark, folder))[0][1:3] == (
        days[1],
        days[-2],
    )
    assert collect_sorted(trends.district_growth_trend(spark, folder))[0][1:3] == (
        days[0],
        20,
    )
    assert cube.publish_daily_cube(spark, folder).count() == 2
