"""National case report for all selectable cohorts, computed in one pass over the reports.

Joining reports to their cohorts would replicate each row about thirty times. Instead, cohort
membership is encoded as bitmasks, with one mask per sex option and one bit per pair of age bounds.
A report counts towards the cohorts that include its group and have population in its district.
There are few distinct masks, so cases are aggregated by mask before being exploded to cohorts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bit_get, bit_or, col, expr, get, inline, when

from caseledger.functions.arithmetic import total, sum_columns
from caseledger.operators.series import build_dense_series
from caseledger.plans.facts import CASE_MEASURES, sum_district_cases, get_daily_calendar
from caseledger.sources.database import open_tables
from caseledger.sources.scratch import materialize

# Filter options of the report: the age band boundaries, the sexes, and ANY for no filter.
ANY = "any"
OLDER_THAN_OPTIONS = (ANY, "4", "14", "34", "59", "79")
YOUNGER_THAN_OPTIONS = (ANY, "5", "15", "35", "60", "80")
SEX_OPTIONS = (ANY, "m", "w")

_AGE_BOUNDS = list(product(OLDER_THAN_OPTIONS, YOUNGER_THAN_OPTIONS))
_COHORT_COLUMNS = ("older_than", "younger_than", "sex")
_MASK_COLUMNS = [f"cohorts_{sex}" for sex in SEX_OPTIONS]


def report_all_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return national cumulative cases and populations per day for every age and sex filter."""
    tables = open_tables(spark, folder)
    days = get_daily_calendar(tables)
    group_masks = _build_group_masks(tables["bev_gruppe"])

    def with_masks(df: DataFrame) -> DataFrame:
        """Add cohort bitmasks. Null or unknown groups match only the first, unfiltered cohort."""
        default_masks = {mask: int(mask == _MASK_COLUMNS[0]) for mask in _MASK_COLUMNS}
        return df.join(group_masks, "bev", "left").fillna(default_masks)

    districts_with_state = tables["kreis"].join(tables["land"], "land").select("krs")
    group_populations = with_masks(
        tables["bevoelkerung"].join(districts_with_state, "krs")
    )
    districts = materialize(
        group_populations.groupBy("krs").agg(
            total("anzahl").alias("gesamtpopulation"),
            *[bit_or(mask).alias(mask) for mask in _MASK_COLUMNS],
        )
    )
    target_populations = group_populations.select(
        *_MASK_COLUMNS, col("anzahl").alias("zielpopulation")
    )
    populations = _sum_by_cohort(
        districts.unionByName(target_populations, allowMissingColumns=True),
        [],
        ["gesamtpopulation", "zielpopulation"],
    )

    cases = with_masks(sum_district_cases(tables, days, "bev"))
    intersected_masks = [
        cases[mask].bitwiseAND(districts[mask]).alias(mask) for mask in _MASK_COLUMNS
    ]
    masked_cases = cases.join(districts, "krs").select(
        "datum", "faelle", *intersected_masks
    )
    daily_cases = _sum_by_cohort(masked_cases, ["datum"], CASE_MEASURES)
    series = build_dense_series(
        daily_cases, populations, _COHORT_COLUMNS, CASE_MEASURES, days, periods=None
    )
    return series.select(
        *_COHORT_COLUMNS, "datum", "faelle", "gesamtpopulation", "zielpopulation"
    )


def _explode_cohorts() -> Column:
    """Return a generator expression with one row per cohort, including its mask and bit index."""
    cohorts = ", ".join(
        f"({mask_index}, {bit_index}, '{older_than}', '{younger_than}', '{sex}')"
        for mask_index, sex in enumerate(SEX_OPTIONS)
        for bit_index, (older_than, younger_than) in enumerate(_AGE_BOUNDS)
    )
    return inline(expr(f"array({cohorts})")).alias("mask", "bit", *_COHORT_COLUMNS)


def _build_group_masks(groups: DataFrame) -> DataFrame:
    older_than, younger_than, sex = map(col, _COHORT_COLUMNS)
    in_cohort = (
        ((older_than == ANY) | (col("alter_von") > older_than.try_cast("int")))
        & ((younger_than == ANY) | (col("alter_bis") < younger_than.try_cast("int")))
        & ((sex == ANY) | (col("geschlecht") == sex))
    )
    masks = [
        bit_or(when(col("mask") == mask_index, expr("shiftleft(1L, bit)"))).alias(mask)
        for mask_index, mask in enumerate(_MASK_COLUMNS)
    ]
    return (
        groups.select("*", _explode_cohorts())
        .filter(in_cohort)
        .groupBy("bev")
        .agg(*masks)
    )


def _sum_by_cohort(
    df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return (
        df.groupBy(*_MASK_COLUMNS, *group_by)
        .agg(*sum_columns(*measures))
        .select("*", _explode_cohorts())
        .filter(bit_get(get(array(*_MASK_COLUMNS), "mask"), "bit") == 1)
        .groupBy(*_COHORT_COLUMNS, *group_by)
        .agg(*sum_columns(*measures))
    )
