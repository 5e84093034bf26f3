"""Date spines: the consecutive days, weeks or months that a time series covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    lit,
    make_interval,
    sequence,
    trunc,
)

DAYS_PER_WEEK = 7


def date_literal(day: date) -> Column:
    """Return a date literal that, unlike ``F.lit``, is also correct before years 1000 and 1582."""
    return date_from_unix_date(lit((day - date(1970, 1, 1)).days))


def get_date_range(df: DataFrame) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` of ``datum``, null if it has none."""
    return df.agg(F.min("datum").alias("first_day"), F.max("datum").alias("last_day"))


def generate_date_spine(df: DataFrame) -> DataFrame:
    """Return one ``datum`` row for every day in the range given by ``get_date_range``."""
    return get_date_range(df).select(
        explode(sequence("first_day", "last_day")).alias("datum")
    )


def truncate_to_month(day: Column | str = "datum") -> Column:
    return trunc(day, "month").alias("month_start")


def month_starts_between(first_day: Column, last_day: Column) -> Column:
    """Return an array of the start dates of all months that overlap the inclusive date range."""
    return sequence(trunc(first_day, "month"), last_day, expr("INTERVAL 1 MONTH"))


def count_days_inclusive(first_day: Column | str, last_day: Column | str) -> Column:
    """Return the number of days from ``first_day`` to ``last_day``, inclusive."""
    return datediff(last_day, first_day) + 1


@dataclass(frozen=True)
class Calendar:
    """Consecutive periods of ``step`` days, identified by start dates from ``first`` to ``last``.

    The calendar is empty if ``last`` is before ``first``. It stores two dates rather than a table,
    so rows can be exploded into periods without a join.
    """

    first: date
    last: date
    step: int = 1

    @classmethod
    def spanning(cls, df: DataFrame) -> Calendar:
        """Build a daily calendar from the earliest to the latest ``datum`` in ``df``."""
        first, last = get_date_range(df).first()
        return cls(first, last) if first else cls._empty()

    @classmethod
    def _empty(cls, step: int = 1) -> Calendar:
        return cls(date(1970, 1, 1) + timedelta(step), date(1970, 1, 1), step)

    def __len__(self) -> int:
        return max((self.last - self.first).days // self.step + 1, 0)

    @property
    def start(self) -> Column:
        return date_literal(self.first)

    @property
    def end(self) -> Column:
        return date_literal(self.last)

    @property
    def column(self) -> str:
        """The name of the column that holds a period's start date."""
        return "week_start" if self.step == DAYS_PER_WEEK else "datum"

    def within(self, earliest: date | None, latest: date | None) -> Calendar:
        """Return a daily calendar clipped to optional inclusive bounds, which never extend it."""
        return Calendar(
            max(self.first, earliest or date.min), min(self.last, latest or date.max)
        )

    def whole_weeks(self) -> Calendar:
        """Return a calendar of the complete Monday-to-Sunday weeks within this daily calendar."""
        days_to_monday = -self.first.weekday() % DAYS_PER_WEEK
        num_weeks = (len(self) - days_to_monday) // DAYS_PER_WEEK
        if num_weeks < 1:
            return self._empty(DAYS_PER_WEEK)
        first_monday = self.first + timedelta(days_to_monday)
        return Calendar(
            first_monday, first_monday + timedelta(weeks=num_weeks - 1), DAYS_PER_WEEK
        )

    def period_of(self, date_col: str = "datum") -> Column:
        """Truncate ``date_col`` to the start of its period, aliased as ``self.column``."""
        return (
            trunc(date_col, "week") if self.step == DAYS_PER_WEEK else col(date_col)
        ).alias(self.column)

    def covers(self, date_col: str = "datum") -> Column:
        return col(date_col).between(self.start, date_add(self.end, self.step - 1))

    def position(self) -> Column:
        """Return the zero-based index of the period in ``self.column``."""
        return (datediff(self.column, self.start) / self.step).cast("int")

    def each_period(self) -> Column:
        """Explode each row into one row per period, aliased as ``self.column``."""
        period_starts = sequence(self.start, self.end, self.interval)
        return self._explode(period_starts).alias(self.column)

    def each_month(self) -> Column:
        """Explode each row into one row per overlapping month, aliased as ``month_start``."""
        month_starts = month_starts_between(self.start, self.end)
        return self._explode(month_starts).alias("month_start")

    @property
    def interval(self) -> Column:
        return make_interval(days=lit(self.step))

    def _explode(self, dates: Column) -> Column:
        return explode(dates if len(self) else array().cast("array<date>"))
