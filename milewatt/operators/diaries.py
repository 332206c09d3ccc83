"""Travel diaries: each person's trips, ordered lexicographically by trip number. Diary length is unbounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from milewatt.functions import codes
from milewatt.operators.ordered import OrderedGroups
from milewatt.operators.travel import PERSON_KEY
from milewatt.sources.schemas import TRIPS

# A backward time jump of more than this many minutes is a midnight rollover rather than an overlap.
MAX_OVERLAP_MINUTES = 720


def group_trips_by_person(trips: DataFrame) -> OrderedGroups:
    """Group trips by person, ordered by trip number."""
    return OrderedGroups(trips, PERSON_KEY, ["tdtrpnum"])


def is_consecutive_trip_number(previous: Column, current: Column) -> Column:
    """Return whether trip number ``current`` directly follows ``previous``, or null unless both are all digits."""
    diff = current.try_cast("decimal(38,0)") - previous.try_cast("decimal(38,0)")
    return when(codes.is_all_digits(previous) & codes.is_all_digits(current), diff == 1)


def overlaps(previous_end: Column, current_start: Column) -> Column:
    """Return whether a trip starts before the previous one ends. Both times are minutes of the day."""
    return (previous_end - current_start).between(1, MAX_OVERLAP_MINUTES)


def home_tours(trips: DataFrame) -> DataFrame:
    """Sessionize each person's trips into tours, giving the distance between home charges.

    A tour ends on arrival home or at the end of the diary.
    """
    arrives_home = codes.or_false(col("whyto") == codes.HOME)
    diaries = group_trips_by_person(trips.select(*TRIPS.key, "whyto", "trpmiles"))
    numbered = diaries.with_totals(arrives_home.cast("int"), before="tours_ended")
    return numbered.groupBy(*PERSON_KEY, (col("tours_ended") + 1).alias("tour_no")).agg(
        F.min("tdtrpnum").alias("first_trip"),
        count("*").alias("trips"),
        F.sum(codes.positive_or_null(col("trpmiles"))).alias("miles"),
        bool_or(arrives_home).alias("ends_home"),
        bool_or(codes.or_false(col("whyto") == codes.WORK)).alias("has_work"),
    )


def find_sequence_breaks(trips: DataFrame) -> DataFrame:
    """Return trips with a numbering gap, time overlap or location mismatch relative to the previous trip."""
    parsed_trips = trips.select(
        *TRIPS.key,
        codes.minute_of_day(col("strttime")).alias("start"),
        codes.minute_of_day(col("endtime")).alias("end"),
        codes.digits_or_null(col("whyfrom")).alias("origin"),
        codes.digits_or_null(col("whyto")).alias("destination"),
    )
    previous = col("previous")
    flagged = (
        group_trips_by_person(parsed_trips)
        .with_neighbours(["tdtrpnum", "end", "destination"], {"previous": -1})
        .select(
            *TRIPS.key,
            previous["tdtrpnum"].alias("previous_trip"),
            codes.or_false(
                ~is_consecutive_trip_number(previous["tdtrpnum"], col("tdtrpnum"))
            ).alias("number_gap"),
            codes.or_false(overlaps(previous["end"], col("start"))).alias(
                "time_reversed"
            ),
            codes.or_false(previous["destination"] != col("origin")).alias(
                "place_break"
            ),
        )
    )
    return flagged.filter(col("number_gap") | col("time_reversed") | col("place_break"))
