from caseledger.plans import load_steps, load_steps_sql, report_steps, report_steps_sql
from caseledger.plans.dimensions_sql import UNPIVOTED_POPULATION
from caseledger.plans.shares_sql import POPULATION_SHARES
from tests.support import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        load_steps.feed_with_named_id: load_steps_sql.FEED_WITH_NAMED_ID,
        load_steps.age_label_numbers: load_steps_sql.AGE_LABEL_NUMBERS,
        load_steps.line_groups: load_steps_sql.LINE_GROUPS,
        load_steps.line_dates: load_steps_sql.LINE_DATES,
        load_steps.line_districts: load_steps_sql.LINE_DISTRICTS,
        load_steps.line_numbers: load_steps_sql.LINE_NUMBERS,
        load_steps.line_reports: load_steps_sql.LINE_REPORTS,
        load_steps.positive_counts: load_steps_sql.POSITIVE_COUNTS,
        load_steps.first_line_per_id: load_steps_sql.FIRST_LINE_PER_ID,
        load_steps.loaded_counts: load_steps_sql.LOADED_COUNTS,
        load_steps.district_fields: load_steps_sql.DISTRICT_FIELDS,
        load_steps.district_descriptions: load_steps_sql.DISTRICT_DESCRIPTIONS,
        load_steps.typed_district_offers: load_steps_sql.TYPED_DISTRICT_RECORDS,
        load_steps.population_file_cells: UNPIVOTED_POPULATION,
        load_steps.checked_population_cells: load_steps_sql.VALIDATED_POPULATION_CELLS,
        load_steps.population_load_outcomes: load_steps_sql.POPULATION_LOAD_OUTCOMES,
        load_steps.hospital_lines_to_load: load_steps_sql.HOSPITAL_LINES_TO_LOAD,
        report_steps.report_date_bounds: report_steps_sql.DATE_BOUNDS,
        report_steps.calendar_days: report_steps_sql.CALENDAR_DAYS,
        report_steps.trailing_period_days: report_steps_sql.TRAILING_PERIOD_DAYS,
        report_steps.district_day_grid: report_steps_sql.DISTRICT_DAY_GRID,
        report_steps.reports_between: report_steps_sql.REPORTS_IN_DATE_RANGE,
        report_steps.cohort_reports: report_steps_sql.COHORT_REPORTS,
        report_steps.located_reports: report_steps_sql.LOCATED_REPORTS,
        report_steps.reports_with_cases: report_steps_sql.REPORTS_WITH_CASES,
        report_steps.zero_filled_reports: report_steps_sql.ZERO_FILLED_REPORTS,
        report_steps.fact_table_overlap: report_steps_sql.FACT_TABLE_OVERLAP,
        report_steps.district_day_sums: report_steps_sql.DISTRICT_DAY_SUMS,
        report_steps.state_day_sums: report_steps_sql.STATE_DAY_SUMS,
        report_steps.district_running_totals: report_steps_sql.DISTRICT_RUNNING_TOTALS,
        report_steps.group_cases: report_steps_sql.GROUP_CASES,
        report_steps.group_running_cases: report_steps_sql.GROUP_RUNNING_CASES,
        report_steps.group_trailing_cases: report_steps_sql.GROUP_TRAILING_CASES,
        report_steps.all_running_cases: report_steps_sql.TOTAL_RUNNING_CASES,
        report_steps.group_day_ratios: report_steps_sql.GROUP_DAY_RATIOS,
        report_steps.stored_district_populations: report_steps_sql.STORED_DISTRICT_POPULATIONS,
        report_steps.district_population_shares: report_steps_sql.DISTRICT_POPULATION_SHARES,
        report_steps.group_population_shares: POPULATION_SHARES,
        report_steps.cohort_cells: report_steps_sql.COHORT_CELLS,
        report_steps.cohort_populations: report_steps_sql.COHORT_POPULATIONS,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


def test_sums_with_null_district_or_date_sort_last(spark, folder):
    sums_df = report_steps.sorted_district_day_sums(spark, folder)
    assert_matches_sql(
        sums_df, report_steps_sql.SORTED_DISTRICT_DAY_SUMS, folder, ordered=True
    )
