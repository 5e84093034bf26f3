from caseledger import Cohort, ReportRequest, case_report, open_tables
from caseledger.plans import (
    all_cohorts,
    all_cohorts_sql,
    demographics,
    demographics_sql,
)
from tests.support import assert_matches_sql, parametrize_queries, collect_sorted


@parametrize_queries(
    {
        demographics.district_age_structure: demographics_sql.AGE_STRUCTURE,
        demographics.allocate_unknown_demographics: demographics_sql.ALLOCATED_CASES,
        all_cohorts.report_all_cohorts: all_cohorts_sql.ALL_COHORTS,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


def test_ranks_are_correct_when_state_spans_multiple_partitions(spread_out, awkward):
    ranked_df = demographics.district_age_structure(spread_out, awkward)
    assert_matches_sql(ranked_df, demographics_sql.AGE_STRUCTURE, awkward)


def test_precomputed_cohort_matches_on_demand_report(spark, awkward):
    columns = ["datum", "faelle", "gesamtpopulation", "zielpopulation"]
    cohort_filter = "older_than = '4' AND younger_than = '35' AND sex = 'w'"
    precomputed_df = all_cohorts.report_all_cohorts(spark, awkward).filter(
        cohort_filter
    )
    on_demand_df = case_report(
        open_tables(spark, awkward), ReportRequest(cohort=Cohort(4, 35, "w"))
    )
    assert collect_sorted(precomputed_df.select(columns)) == collect_sorted(
        on_demand_df.select(columns)
    )
