"""Cohort definitions that filter demographic groups by age bounds and sex."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from caseledger.sources.database import Tables

COHORT_SEXES = ("m", "w", "d")


@dataclass(frozen=True)
class Cohort:
    """A filter on demographic groups by exclusive age bounds and sex.

    Bounds select whole age bands: older than 14 and younger than 80 matches the bands from 15 to
    79, while older than 15 excludes the 15-34 band. None means no restriction.
    """

    older_than: int | None = None
    younger_than: int | None = None
    sex: str | None = None

    def __post_init__(self) -> None:
        for age in (self.older_than, self.younger_than):
            if age is not None and (type(age) is not int or age < 0):
                raise ValueError(
                    f"An age bound must be a whole number of years, not {age!r}."
                )
        if self.sex is not None and self.sex not in COHORT_SEXES:
            raise ValueError(
                f"Sex must be one of {', '.join(COHORT_SEXES)}, not {self.sex!r}."
            )

    @property
    def restricts(self) -> bool:
        return self != EVERYONE

    def holds(self) -> Column:
        """Return the cohort's membership predicate over the ``bev_gruppe`` columns."""
        condition = lit(True)
        if self.older_than is not None:
            condition &= col("alter_von") > self.older_than
        if self.younger_than is not None:
            condition &= col("alter_bis") < self.younger_than
        if self.sex is not None:
            condition &= col("geschlecht") == self.sex
        return condition

    def members(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Keep rows whose ``bev`` is in the cohort. ``EVERYONE`` keeps null and unknown groups."""
        if not self.restricts:
            return df
        return df.join(tables["bev_gruppe"].filter(self.holds()), "bev", "left_semi")


EVERYONE = Cohort()
CHILDREN = Cohort(younger_than=15)
YOUNG_ADULTS = Cohort(older_than=14, younger_than=35)
AGED_15_TO_79 = Cohort(older_than=14, younger_than=80)
AGED_60_PLUS = Cohort(older_than=59)
AGED_80_PLUS = Cohort(older_than=79)
WOMEN = Cohort(sex="w")
