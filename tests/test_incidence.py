import random
from datetime import date
from itertools import combinations

import pytest

from caseledger.plans import incidence, incidence_sql
from tests import made_up
from tests.support import parametrize_queries, write_tables


@parametrize_queries(
    {
        incidence.incidence_7d_district: incidence_sql.SEVEN_DAY_INCIDENCE,
        incidence.high_incidence_episodes: incidence_sql.HIGH_INCIDENCE_EPISODES,
        incidence.incidence_by_age_week: incidence_sql.INCIDENCE_BY_AGE_WEEK,
        incidence.age_standardized_incidence: incidence_sql.AGE_STANDARDIZED_INCIDENCE,
        incidence.weekly_hotspots: incidence_sql.WEEKLY_HOTSPOTS,
        incidence.case_concentration_weekly: incidence_sql.WEEKLY_CONCENTRATION,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


def compute_single_week_gini(spark, folder, districts):
    reports = [
        (krs, "m15_34", date(2020, 3, 2), cases)
        for krs, (cases, _) in enumerate(districts)
    ]
    write_tables(
        folder,
        kreis=[(krs, None, None) for krs in range(len(districts))],
        bevoelkerung=[
            (krs, "m15_34", population) for krs, (_, population) in enumerate(districts)
        ],
        **made_up.make_fact_tables([*reports, (None, None, date(2020, 3, 8))]),
    )
    return incidence.case_concentration_weekly(spark, str(folder)).first().gini


def test_gini_matches_pairwise_formula(spread_out, tmp_path):
    rng = random.Random(1)
    districts = [
        (rng.randint(-2, 6), rng.choice([10, 20, 30, 10**12])) for _ in range(80)
    ]
    pairwise_diff_sum = sum(
        abs(c1 * p2 - c2 * p1) for (c1, p1), (c2, p2) in combinations(districts, 2)
    )
    total_cases, total_population = map(sum, zip(*districts))
    gini = compute_single_week_gini(spread_out, tmp_path, districts)
    assert gini == pytest.approx(
        pairwise_diff_sum / total_cases / total_population, rel=1e-12
    )


def test_gini_is_exactly_zero_for_uniform_incidence(spark, tmp_path):
    assert (
        compute_single_week_gini(
            spark, tmp_path, [(3 * n, 7001 * n) for n in range(1, 30)]
        )
        == 0
    )
