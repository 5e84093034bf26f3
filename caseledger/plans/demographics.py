"""District demographics and imputation of cases with unknown age or sex."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    inline,
    lit,
    lower,
    map_from_entries,
    struct,
    transform,
    try_divide,
    when,
)

from caseledger.functions.arithmetic import coalesce_zero, safe_rate, total
from caseledger.functions.codes import normalize_district_id
from caseledger.functions.parsing import parse_integer
from caseledger.functions.vectors import array_sum
from caseledger.operators.constraints import deduplicate_by_key
from caseledger.operators.skew import (
    flag_key_exists,
    with_group_aggregates,
    with_preceding_sums,
)
from caseledger.plans.cohorts import AGED_60_PLUS, CHILDREN, WOMEN
from caseledger.schema import AGE_LABELS, SEXES
from caseledger.sources.database import Tables, open_tables


def district_age_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's shares of children, elderly and women.

    Districts are also ranked by elderly share within their state. Ties get the same rank, and
    districts with a null state are ranked as one group.
    """
    tables = open_tables(spark, folder)
    cohorts = {"young_share": CHILDREN, "old_share": AGED_60_PLUS, "women_share": WOMEN}
    count = col("anzahl")
    cohort_totals = [
        total(when(cohort.holds(), count)).alias(name)
        for name, cohort in cohorts.items()
    ]
    districts = (
        tables["bevoelkerung"]
        .join(tables["bev_gruppe"], "bev", "left")
        .groupBy("krs")
        .agg(total("anzahl").alias("population"), *cohort_totals)
        .filter("population > 0")
        .join(tables["kreis"], "krs")
        .select(
            "krs",
            "land",
            "population",
            *[safe_rate(n, "population").alias(n) for n in cohorts],
        )
    )
    indexed = with_preceding_sums(
        districts, ["land"], [desc("old_share"), "krs"], ahead=lit(1)
    )
    ranked = with_group_aggregates(
        indexed, ["land", "old_share"], "krs", old_rank=(F.min, col("ahead") + 1)
    )
    return ranked.drop("ahead")


def allocate_unknown_demographics(
    spark: SparkSession, folder: str, iterations: int = 20
) -> DataFrame:
    """Allocate the feed's cases of unknown age or sex to the twelve groups of their district.

    Uses expectation maximisation: each line's cases are split among the groups that match its
    known attributes, in proportion to their current estimates. Cases are pre-aggregated into one
    small sex-by-age matrix per district, so all iterations run within a single row.
    """
    sex_indices = range(len(SEXES) + 1)
    age_indices = range(len(AGE_LABELS) + 1)
    cases_by_sex_age = map_from_entries(
        collect_list(struct(array("sex", "age"), "faelle"))
    )
    case_matrix = transform(
        lit(list(sex_indices)),
        lambda sex: transform(
            lit(list(age_indices)),
            lambda age: coalesce_zero(col("cases")[array(sex, age)]),
        ),
    )
    initial_estimates = array_repeat(
        array_repeat(lit(1.0), len(AGE_LABELS)), len(SEXES)
    )
    estimates = aggregate(
        array_repeat(lit(0), iterations),
        initial_estimates.cast("array<array<double>>"),
        lambda acc, _: _reallocate(col("cases"), acc),
    )
    group_structs = [
        struct(
            lit(SEXES[sex - 1]).alias("geschlecht"),
            lit(AGE_LABELS[age - 1]).alias("altersgruppe"),
            expr(f"cases[{sex}][{age}] AS known_faelle"),
            expr(f"estimates[{sex - 1}][{age - 1}] AS estimated_faelle"),
        )
        for sex, age in product(sex_indices[1:], age_indices[1:])
    ]
    return (
        _sum_cases_by_sex_and_age(open_tables(spark, folder))
        .groupBy("krs")
        .agg(cases_by_sex_age.alias("cases"))
        .withColumn("cases", case_matrix)
        .withColumn("estimates", estimates)
        .select("krs", inline(array(*group_structs)))
    )


def _sum_cases_by_sex_and_age(tables: Tables) -> DataFrame:
    """Return ``(krs, sex, age, faelle)``, with sex and age as 1-based indices and 0 for unknown."""

    def encode_category(value: Column, categories: tuple[str, ...]) -> Column:
        return coalesce_zero(array_position(lit(list(categories)), value)).cast("int")

    lines = tables["case_feed"].select(
        "line_no",
        parse_integer(col("fid")).alias("ref"),
        normalize_district_id(parse_integer(col("idlandkreis"))).alias("krs"),
        encode_category(lower("geschlecht"), SEXES).alias("sex"),
        encode_category(col("altersgruppe"), AGE_LABELS).alias("age"),
        parse_integer(col("anzahlfall")).alias("faelle"),
    )
    # Null out line_no on invalid lines, since a filter would evaluate the parsing a second time.
    valid_line_no = when(
        expr("known AND ref IS NOT NULL AND faelle > 0"), col("line_no")
    )
    lines = flag_key_exists(lines, tables["kreis"], "krs", "known", "line_no")
    deduplicated = deduplicate_by_key(
        lines.withColumn("line_no", valid_line_no), ["ref"]
    ).dropna(subset="line_no")
    return deduplicated.groupBy("krs", "sex", "age").agg(
        F.sum("faelle").alias("faelle")
    )


def _reallocate(cases: Column, estimates: Column) -> Column:
    """Run one EM iteration. In ``cases``, row 0 is unknown sex and column 0 is unknown age."""

    def update_estimate(sex: Column, age: Column) -> Column:
        age_total = array_sum(transform(estimates, lambda row: row[age]))
        allocation_rate = (
            coalesce_zero(try_divide(cases[sex + 1][0], array_sum(estimates[sex])))
            + coalesce_zero(try_divide(cases[0][age + 1], age_total))
            + coalesce_zero(try_divide(cases[0][0], array_sum(flatten(estimates))))
        )
        return cases[sex + 1][age + 1] + estimates[sex][age] * allocation_rate

    return transform(
        estimates,
        lambda row, sex: transform(row, lambda _, age: update_estimate(sex, age)),
    )
