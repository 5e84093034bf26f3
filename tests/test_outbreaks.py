import math
import random
from datetime import date, timedelta

import numpy as np

from caseledger.plans import outbreaks, outbreaks_sql
from caseledger.plans.facts_sql import DISTRICT_DAYS
from tests import made_up
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    collect_sorted,
    sql_rows,
    write_tables,
)

MONDAY = date(2020, 3, 2)


@parametrize_queries(
    {
        outbreaks.outbreak_clusters_space_time: outbreaks_sql.OUTBREAK_CLUSTERS,
        outbreaks.space_time_scan: outbreaks_sql.SIGNIFICANT_EXCESSES,
    }
)
def test_matches_sql(compare, query, sql):
    compare(query, sql)


def reference_waves(days, cases):
    windows = [cases[max(i - 10, 0) : i + 11] for i in range(len(cases))]
    levels = [sum(window) * 21 / len(window) for window in windows]
    wave_starts = []
    rising = False
    extremum = 0
    extremum_idx = 0
    for i, level in enumerate(levels):
        low, high = sorted([level, extremum])
        if level > extremum if rising else level <= extremum:
            extremum, extremum_idx = level, i
        elif high >= 2 * low and math.sqrt(high) - math.sqrt(low) >= 2.5:
            wave_starts += [] if rising else [extremum_idx]
            rising = not rising
            extremum = level
            extremum_idx = i

    boundaries = [0, *wave_starts[1:], len(days)] if wave_starts else []
    for wave, (start, end) in enumerate(zip(boundaries, boundaries[1:]), start=1):
        if nonzero_indices := [i for i in range(start, end) if cases[i]]:
            peak_idx = max(nonzero_indices, key=levels.__getitem__)
            dates = days[nonzero_indices[0]], days[peak_idx], days[nonzero_indices[-1]]
            ongoing = rising and end == len(days)
            yield wave, *dates, sum(cases[start:end]), levels[peak_idx] / 21, ongoing


def test_waves_match_reference_implementation(spark, folder):
    sql = f"""
        WITH {DISTRICT_DAYS}
        SELECT krs, list(datum ORDER BY datum), list(greatest(faelle, 0) ORDER BY datum)
        FROM district_days GROUP BY krs ORDER BY krs"""
    expected = [
        (krs, *wave)
        for krs, *series in sql_rows(sql, folder)
        for wave in reference_waves(*series)
    ]
    assert_same_rows(
        collect_sorted(outbreaks.detect_epidemic_waves(spark, folder)), expected
    )


def test_detects_synthetic_waves_and_ignores_noise(spark, tmp_path):
    rng = np.random.default_rng(0)
    peaks = {60: 30, 180: 80, 300: 50}
    reports = [(2, None, MONDAY + timedelta(day), 1) for day in range(0, 290, 30)]
    for day in range(290):
        mean = 1 + sum(
            height * math.exp(-(((day - peak_day) / 20) ** 2))
            for peak_day, height in peaks.items()
        )
        weekday_factor = 0.3 if day % 7 > 4 else 1.2
        reports.append(
            (1, None, MONDAY + timedelta(day), int(rng.poisson(mean * weekday_factor)))
        )
    districts = [(1, None, None), (2, None, None)]
    folder = write_tables(
        tmp_path, kreis=districts, **made_up.make_fact_tables(reports)
    )

    waves = (
        outbreaks.detect_epidemic_waves(spark, folder).orderBy("krs", "wave").collect()
    )
    assert [(wave.krs, wave.ongoing) for wave in waves] == [
        (1, False),
        (1, False),
        (1, True),
    ]
    assert abs((waves[0].peak_day - MONDAY).days - 60) <= 5
    assert abs((waves[1].peak_day - MONDAY).days - 180) <= 5
    assert sum(wave.faelle for wave in waves) == sum(
        row[3] for row in reports if row[0] == 1
    )


def test_scan_detects_injected_outbreak_and_ignores_national_wave(spark, tmp_path):
    rng = np.random.default_rng(0)
    populations = {
        krs: random.Random(krs).choice([5_000, 20_000, 80_000]) for krs in range(200)
    }
    reports = [(None, None, MONDAY + timedelta(weeks=20))]
    for krs, population in populations.items():
        for week in range(20):
            risk = (1 + week % 10) * (
                2 if krs in (49, 50, 51) and week in (12, 13) else 1
            )
            cases = int(rng.poisson(population * risk / 2000))
            reports.append((krs, None, MONDAY + timedelta(weeks=week), cases))
    single_case_reports = [
        (*report[:3], 1) for report in reports[1:] for _ in range(report[3])
    ]
    chain_links = [(plz, krs) for plz in range(199) for krs in (plz, plz + 1)]
    folder = write_tables(
        tmp_path,
        kreis=[(krs, None, None) for krs in populations],
        bevoelkerung=[
            (krs, "m15_34", population) for krs, population in populations.items()
        ],
        postcode_file=[
            made_up.make_postcode_line(i, *link) for i, link in enumerate(chain_links)
        ],
        **made_up.make_fact_tables(reports[:1] + single_case_reports),
    )
    (cluster,) = outbreaks.space_time_scan(spark, folder).collect()
    assert cluster[:4] == (
        50,
        3,
        MONDAY + timedelta(weeks=12),
        MONDAY + timedelta(weeks=13),
    )
    assert 1.7 < cluster.relative_risk < 2.3
