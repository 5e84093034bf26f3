"""Test load and report steps on a small synthetic dataset against hand-computed results."""

from datetime import date
from itertools import product

import pytest

from caseledger.plans import load_steps, report_steps
from caseledger.schema import MEASURES
from tests.made_up import GROUPS, make_feed_line, make_postcode_line, make_fact_tables
from tests.support import assert_same_rows, sort_rows, collect_sorted, write_tables

CHILD, YOUNG, OLD = STORED_GROUPS = "m05_14", "m15_34", "w80_pl"
FIRST, SILENT, LAST = DAYS = date(2020, 3, 31), date(2020, 4, 1), date(2020, 4, 2)
MEASURE_COLUMNS = " ".join(MEASURES)
CELL_GROUPS = [group[0] for group in GROUPS]


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory):
    """Write a small dataset with referential gaps and return its directory.

    District 2 has no population rows, district 9 is missing from `kreis`, and the `fall` row
    with ref 6 has no matching report.
    """
    facts = make_fact_tables(
        [
            (1, YOUNG, FIRST, 2, 1),
            (1, CHILD, FIRST, 1, 0, 4),
            (2, YOUNG, LAST, 5),
            (3, OLD, LAST, 0),
            (1, YOUNG, None, 7),
        ]
    )
    facts["fall"].append((6, 100))
    return write_tables(
        tmp_path_factory.mktemp("few_rows"),
        land=[("SH", "North"), ("BE", "Capital")],
        kreis=[(1, "SH", "One"), (2, "SH", "Two"), (3, "BE", "Three")],
        bev_gruppe=[group for group in GROUPS if group[0] in STORED_GROUPS],
        bevoelkerung=[(1, CHILD, 10), (1, YOUNG, 20), (3, OLD, 50), (9, YOUNG, 20)],
        case_feed=[
            make_feed_line(1, "7", "1", counts=(2, 0, -1)),
            make_feed_line(2, " 07", "3", "W", "A80+", counts=(5, 1, 0)),
            make_feed_line(3, "x", "1", age="unbekannt", counts=("3.0", 0, 0)),
            make_feed_line(4, "8", "9", counts=(4, 0, 0)),
        ],
        postcode_file=[
            make_postcode_line(i, 100 + i, krs)
            for i, krs in enumerate(["01", "01", "1", "one"])
        ],
        population_wide=[(i, krs, *map(str, range(12))) for i, krs in enumerate("119")],
        hospital_lines=[
            (1, "beds.csv", '2019;01;"North; coast";2;300'),
            (2, "beds.csv", "2019;02;South;-;-"),
            (3, "beds.csv", "2019;03;East;1;-"),
        ],
        **facts,
    )


def by_day(series):
    return [
        (key, day, value)
        for key, values in series.items()
        for day, value in zip(DAYS, values)
    ]


LOAD_STEP_CASES = [
    (load_steps.feed_with_named_id, "objectid", ["7", " 07", "x", "8"]),
    (
        load_steps.age_label_numbers,
        "line_no run_count first_run second_run",
        [
            (1, 2, "15", "34"),
            (2, 1, "80", None),
            (3, 0, None, None),
            (4, 2, "15", "34"),
        ],
    ),
    (
        load_steps.line_numbers,
        f"ref {MEASURE_COLUMNS}",
        [(7, 2, 0, -1), (7, 5, 1, 0), (None, None, 0, 0), (8, 4, 0, 0)],
    ),
    (
        load_steps.line_reports,
        "ref krs bev",
        [(7, 1, YOUNG), (7, 3, OLD), (None, 1, None), (8, 9, YOUNG)],
    ),
    (load_steps.positive_counts, "line_no anzahl", [(1, 2), (2, 5), (2, 1), (4, 4)]),
    (load_steps.first_line_per_id, "ref line_no krs", [(7, 1, 1), (8, 4, 9)]),
    (
        load_steps.loaded_counts,
        "table_name ref anzahl",
        [("fall", 7, 2), ("todesfall", 7, 1)],
    ),
    (load_steps.district_fields, "community_code", ["01", "01", "1", "one"]),
    (load_steps.district_descriptions, "community_code", ["01", "1", "one"]),
    (
        load_steps.typed_district_offers,
        "krs reason",
        [(1, None)] * 3 + [(None, "non_integer_krs")],
    ),
    (
        load_steps.population_file_cells,
        "krs bev anzahl",
        [(krs, bev, str(i)) for krs in "119" for i, bev in enumerate(CELL_GROUPS)],
    ),
    (
        load_steps.checked_population_cells,
        "krs reason",
        [(1, None)] * 6 + [(1, "unknown_bev")] * 18 + [(9, "unknown_krs")] * 12,
    ),
    (
        load_steps.population_load_outcomes,
        "outcome cells",
        [
            ("accepted", 3),
            ("duplicate_key", 3),
            ("unknown_bev", 18),
            ("unknown_krs", 12),
        ],
    ),
    (
        load_steps.hospital_lines_to_load,
        "krs anzahl betten",
        [("01", "2", "300"), ("03", "1", "-")],
    ),
]

REPORT_STEP_CASES = [
    (report_steps.report_date_bounds, "first_day last_day", [(FIRST, LAST)]),
    (report_steps.calendar_days, "datum", DAYS),
    (report_steps.district_day_grid, "krs datum", list(product((1, 2, 3), DAYS))),
    (report_steps.reports_between, "ref", [3, 4]),
    (report_steps.cohort_reports, "ref", [1, 3, 5]),
    (
        report_steps.located_reports,
        "ref land gesamtpopulation",
        [(1, "SH", 30), (2, "SH", 30), (4, "BE", 50), (5, "SH", 30)],
    ),
    (report_steps.reports_with_cases, "ref anzahl", [(1, 2), (2, 1), (3, 5), (5, 7)]),
    (
        report_steps.zero_filled_reports,
        f"ref {MEASURE_COLUMNS}",
        [(1, 2, 1, 0), (2, 1, 0, 4), (3, 5, 0, 0), (4, 0, 0, 0), (5, 7, 0, 0)],
    ),
    (
        report_steps.fact_table_overlap,
        "in_meldung in_fall in_todesfall in_genesen refs",
        [
            (0, 1, 0, 0, 1),
            (1, 0, 0, 0, 1),
            (1, 1, 0, 0, 2),
            (1, 1, 0, 1, 1),
            (1, 1, 1, 0, 1),
        ],
    ),
    (
        report_steps.district_day_sums,
        f"krs datum {MEASURE_COLUMNS}",
        [
            (1, FIRST, 3, 1, 4),
            (1, None, 7, 0, 0),
            (2, LAST, 5, 0, 0),
            (3, LAST, 0, 0, 0),
        ],
    ),
    (
        report_steps.state_day_sums,
        "land datum faelle",
        [("BE", LAST, 0), ("SH", FIRST, 3), ("SH", LAST, 5)],
    ),
    (
        report_steps.district_running_totals,
        "krs datum faelle",
        by_day({1: (3, 3, 3), 2: (0, 0, 5), 3: (0, 0, 0)}),
    ),
    (
        report_steps.group_cases,
        "bev datum faelle",
        by_day({CHILD: (1, 0, 0), YOUNG: (2, 0, 5), OLD: (0, 0, 0)}),
    ),
    (
        report_steps.group_running_cases,
        "bev datum faelle",
        by_day({CHILD: (1, 1, 1), YOUNG: (2, 2, 7), OLD: (0, 0, 0)}),
    ),
    (
        report_steps.group_day_ratios,
        "bev datum plain_ratio",
        by_day(
            {
                CHILD: (1 / 3, None, 0.0),
                YOUNG: (2 / 3, None, 1.0),
                OLD: (0.0, None, 0.0),
            }
        ),
    ),
    (
        report_steps.group_day_ratios,
        "bev datum damped_ratio",
        by_day(
            {CHILD: (1 / 4, 0.0, 0.0), YOUNG: (2 / 4, 0.0, 5 / 6), OLD: (0.0, 0.0, 0.0)}
        ),
    ),
    (report_steps.stored_district_populations, "krs population", [(1, 30), (3, 50)]),
    (
        report_steps.district_population_shares,
        "krs popshare",
        [(1, 0.3), (3, 0.5), (9, 0.2)],
    ),
    (
        report_steps.group_population_shares,
        "bev popshare",
        [(CHILD, 0.1), (YOUNG, 0.4), (OLD, 0.5)],
    ),
    (report_steps.cohort_cells, "krs bev anzahl", [(1, YOUNG, 20), (9, YOUNG, 20)]),
    (report_steps.cohort_populations, "krs zielpopulation", [(1, 20)]),
]


@pytest.mark.parametrize(
    ("view", "columns", "answer"), LOAD_STEP_CASES + REPORT_STEP_CASES
)
def test_step_returns_expected_rows(spark, few_rows, view, columns, answer):
    expected = sort_rows(row if isinstance(row, tuple) else (row,) for row in answer)
    assert_same_rows(
        collect_sorted(view(spark, few_rows).select(columns.split())), expected
    )


def test_both_date_bounds_are_inclusive(spark, few_rows):
    reports_df = report_steps.reports_between(spark, few_rows, FIRST, FIRST)
    assert collect_sorted(reports_df.select("ref")) == [(1,), (2,)]


def test_sums_with_null_date_sort_last_within_district(spark, few_rows):
    rows = report_steps.sorted_district_day_sums(spark, few_rows).collect()
    assert [(row.krs, row.datum) for row in rows] == [
        (1, FIRST),
        (1, None),
        (2, LAST),
        (3, LAST),
    ]
