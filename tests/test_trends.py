from caseledger.plans import trends, trends_sql
from tests.support import parametrize_queries


@parametrize_queries(
    {
        trends.weekly_growth_district: trends_sql.WEEKLY_GROWTH,
        trends.reproduction_number_state: trends_sql.REPRODUCTION_NUMBERS,
        trends.district_milestones: trends_sql.MILESTONES,
        trends.age_band_lead_lag: trends_sql.LEAD_LAG_CORRELATIONS,
        trends.district_growth_trend: trends_sql.MONTHLY_TRENDS,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)
