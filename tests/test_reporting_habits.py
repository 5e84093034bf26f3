from caseledger.plans import reporting_habits, reporting_habits_sql
from tests.support import parametrize_queries


@parametrize_queries(
    {
        reporting_habits.reporting_gaps: reporting_habits_sql.REPORTING_GAPS,
        reporting_habits.backlog_spike_days: reporting_habits_sql.SPIKE_DAYS,
        reporting_habits.weekday_reporting_profile: reporting_habits_sql.WEEKDAY_PROFILE,
        reporting_habits.feed_lateness_profile: reporting_habits_sql.REPORTING_LAG_PROFILE,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)
