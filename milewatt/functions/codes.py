"""Helpers for survey response codes, where missing values are usually negative codes rather than nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, lpad, substring, when

# Survey response codes.
YES = "01"
HOME = "01"
WORK = "11"
URBAN = "01"
RURAL = "02"
MISSING_CODES = {"not_asked": -1, "refused": -7, "not_known": -8, "not_recorded": -9}

# Group labels for missing codes and for the total across all codes.
UNKNOWN = "unknown"
ALL = "ALL"

MINUTES_PER_DAY = 1440


def positive_or_null(measure: Column) -> Column:
    """Return the measure if positive, otherwise null, so that aggregates ignore missing-value codes."""
    return when(measure > 0, measure)


def is_usable_weight(weight: Column) -> Column:
    """Check whether a sampling weight is finite and positive. Spark sorts NaN above infinity, so NaN fails too."""
    return (weight > 0) & (weight < float("inf"))


def is_all_digits(code: Column) -> Column:
    """Check whether the code consists of one or more ASCII digits."""
    return code.rlike(r"^[0-9]+\z")


def digits_or_null(code: Column) -> Column:
    """Return the code if it is all digits, otherwise null."""
    return when(is_all_digits(code), code)


def is_answered(code: Column) -> Column:
    """Check whether a string code is neither empty nor a missing-value code."""
    return (code != "") & ~code.startswith("-")


def is_household_vehicle(vehid: Column) -> Column:
    """Check whether a vehicle code represents a positive integer."""
    return vehid.rlike(r"^ *\+?0*[1-9][0-9]* *\z")


def or_unknown(code: Column) -> Column:
    """Replace null with ``UNKNOWN``, leaving other codes unchanged."""
    return coalesce(code, lit(UNKNOWN))


def answer_or_unknown(code: Column) -> Column:
    """Replace nulls, empty strings and missing-value codes with ``UNKNOWN``."""
    return when(is_answered(code), code).otherwise(UNKNOWN)


def or_false(condition: Column) -> Column:
    """Replace null with false."""
    return coalesce(condition, lit(False))


def or_zero(measure: Column) -> Column:
    """Replace null with zero."""
    return coalesce(measure, lit(0))


def minute_of_day(clock: Column) -> Column:
    """Convert an HHMM string to minutes since midnight; null unless it is a valid time from 0000 to 2359."""
    minutes = substring(clock, 1, 2).try_cast("int") * 60 + substring(
        clock, 3, 2
    ).try_cast("int")
    return when(clock.rlike(r"^(?:[01][0-9]|2[0-3])[0-5][0-9]\z"), minutes)


def clock_text(minute: Column) -> Column:
    """Format minutes since midnight as an HHMM string."""
    return lpad((floor(minute / 60) * 100 + minute % 60).cast("string"), 4, "0")
