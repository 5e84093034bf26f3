from caseledger.plans import outcomes, outcomes_sql
from tests.support import parametrize_queries


@parametrize_queries(
    {
        outcomes.case_fatality_by_group_month: outcomes_sql.FATALITY_BY_GROUP_MONTH,
        outcomes.standardized_fatality_ratio: outcomes_sql.STANDARDIZED_FATALITY,
        outcomes.open_cases_per_bed: outcomes_sql.OPEN_CASES_PER_BED,
        outcomes.weekly_bed_pressure: outcomes_sql.WEEKLY_BED_PRESSURE,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)
