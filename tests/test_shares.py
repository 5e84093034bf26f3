from datetime import date

import pytest

from caseledger import case_shares, open_tables
from caseledger.plans import shares, shares_sql
from tests import made_up
from tests.support import parametrize_queries, collect_sorted, write_tables


@parametrize_queries(
    {
        shares.share_cumulative: shares_sql.CUMULATIVE_SHARES,
        shares.share_trailing_7d: shares_sql.TRAILING_SHARES,
        shares.share_daily: shares_sql.DAILY_SHARES,
    }
)
def test_shares_match_sql_in_order(compare, query, sql):
    compare(query, sql, ordered=True)


@parametrize_queries(
    {
        shares.share_series_by_group: shares_sql.DAILY_SHARE_SERIES,
        shares.trailing_share_series: shares_sql.TRAILING_SHARE_SERIES,
        shares.month_markers: shares_sql.MONTH_MARKERS,
        shares.share_by_state_week: shares_sql.SHARES_BY_STATE_WEEK,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


def test_only_trailing_window_shares_add_one_to_denominator(spark, tmp_path):
    facts = made_up.make_fact_tables(
        [
            (1, "m15_34", date(2020, 3, 1)),
            (1, "m15_34", date(2020, 3, 2), 2),
            (None, None, date(2020, 3, 2), 3),
            (1, "m15_34", date(2020, 3, 4), 4),
        ]
    )
    data_dir = write_tables(
        tmp_path, bev_gruppe=made_up.GROUPS, bevoelkerung=[(1, "m15_34", 10)], **facts
    )

    def collect_shares(days):
        return [
            row.caseshare
            for row in case_shares(open_tables(spark, data_dir), days).collect()
        ]

    assert collect_shares(None) == [None, 2 / 5, 2 / 5, 6 / 9]
    assert collect_shares(1) == [0, 2 / 6, 0, 4 / 5]
    assert collect_shares(2) == [0, 2 / 6, 2 / 6, 4 / 5]
    with pytest.raises(ValueError):
        collect_shares(0)


def test_month_markers_distinguish_same_month_across_years(spark, tmp_path):
    reports = [(1, 1, "m15_34", date(2020, 1, 30)), (2, 1, "m15_34", date(2021, 1, 1))]
    markers = collect_sorted(
        shares.month_markers(spark, write_tables(tmp_path, meldung=reports))
    )
    assert len(markers) == 13
    assert markers[:2] == [
        (date(2020, 1, 1), "January", 0),
        (date(2020, 2, 1), "February", 2),
    ]
    assert markers[-1] == (date(2021, 1, 1), "January", 337)
