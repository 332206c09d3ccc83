"""YYYYMM month codes: strings in the travel tables, integers in the energy series (month 13 is the annual total)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dayofmonth, last_day, lit, make_date, when

from milewatt.assumptions import STUDY, STUDY_MONTH_LENGTHS, Assumptions

ANNUAL_TOTAL = 13


def is_study_month(tdaydate: Column, assumptions: Assumptions = STUDY) -> Column:
    """Check whether the string exactly matches a study month's YYYYMM code. Supports Parquet predicate pushdown."""
    return tdaydate.isin([str(month) for month in assumptions.months])


def month_number(tdaydate: Column) -> Column:
    """Cast a month string to an integer, returning null if the cast fails."""
    return tdaydate.try_cast("int")


def year_of(month: Column) -> Column:
    """Extract the year from a YYYYMM code."""
    return (month / 100).cast("int")


def month_of_year(month: Column) -> Column:
    """Extract the month from a YYYYMM code."""
    return month % 100


def is_annual_total(month: Column) -> Column:
    """Check whether the code denotes an annual total (month 13)."""
    return F.abs(month_of_year(month)) == ANNUAL_TOTAL


def is_calendar_month(month: Column) -> Column:
    """Check whether the code has six digits and ends in 01 to 12."""
    return month.between(100000, 999999) & month_of_year(month).between(1, 12)


def in_year(month: Column, year: int) -> Column:
    """Check whether the code is in ``year``, including its annual total. Supports Parquet predicate pushdown."""
    return month.between(year * 100, year * 100 + 99)


def month_index(month: Column) -> Column:
    """Convert a YYYYMM code to a sequential month index for arithmetic across year boundaries."""
    return year_of(month) * 12 + month_of_year(month) - 1


def month_from_index(index: Column) -> Column:
    """Convert a ``month_index`` value back to a YYYYMM code."""
    return (index / 12).cast("int") * 100 + index % 12 + 1


def calendar_days(month: Column) -> Column:
    """Return the actual number of days in a calendar month."""
    return dayofmonth(last_day(make_date(year_of(month), month_of_year(month), lit(1))))


def study_days(month: Column) -> Column:
    """Return the number of days in a month, applying the ``STUDY_MONTH_LENGTHS`` overrides."""
    overrides = [
        when(month == code, days) for code, days in STUDY_MONTH_LENGTHS.items()
    ]
    return coalesce(*overrides, calendar_days(month))
