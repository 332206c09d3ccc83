"""Repair travel diaries so that times, locations, distances and shared rides are consistent before summing miles.

Values are imputed in order of precedence from the trip's own fields, adjacent trips in the diary, other occupants of
the same vehicle, and finally the typical speed for the travel mode. No trips are added or dropped, every change is
recorded, and unresolved issues are flagged rather than guessed.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    regexp_replace,
    struct,
    when,
)

from milewatt.assumptions import STUDY, Assumptions
from milewatt.functions import codes, energy
from milewatt.functions.codes import MINUTES_PER_DAY, or_false, positive_or_null
from milewatt.operators.diaries import (
    MAX_OVERLAP_MINUTES,
    group_trips_by_person,
    is_consecutive_trip_number,
    overlaps,
)
from milewatt.operators.emissions import sort_by_month, monthly_baseline
from milewatt.operators.joins import broadcast_or_salted_join, salted_join, sparse_join
from milewatt.operators.rides import find_shared_rides
from milewatt.operators.travel import PERSON_KEY
from milewatt.operators.vehicle_days import VEHICLE_KEY
from milewatt.sources.schemas import TRIPS
from milewatt.workspace import materialize, tasks_sized_for

# Maximum plausible average speeds in mph: for road travel, and by mode code for train, plane, bicycle and walking.
TOP_ROAD_SPEED = 100
TOP_SPEEDS = {"17": 200, "21": 650, "22": 40, "23": 15}

_MILES = TRIPS.field("trpmiles").data_type
_REPORTED = ("vehid", "strttime", "endtime", "whyfrom", "whyto", "trpmiles")


def _wrap_minute_of_day(minute: Column) -> Column:
    return pmod(minute, lit(MINUTES_PER_DAY))


def _concat_flag_names(conditions: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def _max_plausible_miles(minutes: Column) -> Column:
    """Return the maximum plausible distance for a duration rounded to whole minutes.

    Household vehicles use the road limit. Other trips with an unknown mode use the highest limit (air travel).
    """
    mode = col("mode")
    speed = when(codes.is_household_vehicle(col("vehid")), TOP_ROAD_SPEED)
    for code, max_speed in {
        **TOP_SPEEDS,
        codes.UNKNOWN: max(TOP_SPEEDS.values()),
    }.items():
        speed = speed.when(mode == code, max_speed)
    return speed.otherwise(TOP_ROAD_SPEED) * (minutes + 0.5) / 60


def _exceeds_plausible_miles(miles: Column) -> Column:
    return or_false(miles > col("farthest"))


def _repair_from_trip_fields(trips: DataFrame) -> DataFrame:
    """Derive an invalid start or end time from the other and the duration, and fall back to ``vmt_mile`` for miles.

    Distances that are implausible for both the reported duration and the elapsed time are treated as null.
    """
    reported_minutes = coalesce(
        positive_or_null(col("trvlcmin")), positive_or_null(col("trvl_min"))
    )
    entries = trips.select(
        *TRIPS.key,
        "tdaydate",
        "vehid",
        struct(*_REPORTED).alias("reported"),
        codes.answer_or_unknown(col("trptrans")).alias("mode"),
        or_false(col("drvr_flg") == codes.YES).alias("drove"),
        codes.digits_or_null(col("whodrove")).alias("whodrove"),
        codes.minute_of_day(col("strttime")).alias("start"),
        codes.minute_of_day(col("endtime")).alias("end"),
        when(
            reported_minutes < MINUTES_PER_DAY, F.round(reported_minutes).cast("int")
        ).alias("minutes"),
        when(col("dweltime") >= 0, col("dweltime").cast("int")).alias("stay"),
        codes.digits_or_null(col("whyfrom")).alias("origin"),
        codes.digits_or_null(col("whyto")).alias("destination"),
        "trpmiles",
        "vmt_mile",
    )
    start = col("start")
    end = col("end")
    minutes = col("minutes")
    valid_miles = [
        when(~_exceeds_plausible_miles(col(name)), positive_or_null(col(name)))
        for name in ("trpmiles", "vmt_mile")
    ]
    with_max_miles = entries.withColumn(
        "farthest",
        _max_plausible_miles(
            positive_or_null(greatest(minutes, _wrap_minute_of_day(end - start)))
        ),
    )
    return with_max_miles.withColumns(
        {
            "miles": coalesce(*valid_miles),
            "start": coalesce(start, _wrap_minute_of_day(end - minutes)),
            "end": coalesce(end, _wrap_minute_of_day(start + minutes)),
            "minutes": positive_or_null(
                coalesce(minutes, _wrap_minute_of_day(end - start))
            ),
        }
    ).drop("trpmiles", "vmt_mile")


def _are_consecutive_trips(earlier: Column, later: Column) -> Column:
    """Return whether two entries are consecutive trips on the same day. Nothing can be inferred across a gap."""
    same_day = earlier["tdaydate"].eqNullSafe(later["tdaydate"])
    return is_consecutive_trip_number(earlier["tdtrpnum"], later["tdtrpnum"]) & same_day


def _start_delay_hours(earlier: Column, later: Column) -> Column:
    """Return the delay in whole hours (0-23) from the end of the earlier trip's dwell time to the later one's start."""
    hours = F.round((later["start"] - earlier["end"] - earlier["stay"]) / 60).cast(
        "int"
    )
    return when(_are_consecutive_trips(earlier, later), pmod(hours, lit(24)))


def _clock_offset_minutes(
    second_before: Column, before: Column, after: Column, second_after: Column
) -> Column:
    """Return the minutes to subtract from a trip's times, given ``_start_delay_hours`` at two stops on each side.

    A trip recorded with the wrong hour, or with AM and PM swapped, has the same offset relative to both adjacent trips.
    If it has only one neighbour, it is corrected only when that neighbour is consistent with the trip beyond it.
    """
    hours = (
        when((before + after) % 24 == 0, before)
        .when(after.isNull() & (second_before == 0), before)
        .when(before.isNull() & (second_after == 0), -after)
    )
    return 60 * codes.or_zero(hours)


def _repair_from_adjacent_trips(entries: DataFrame) -> DataFrame:
    """Correct hour offsets, set each origin to the previous destination, and add each trip's available time window.

    If an adjacent trip covers the same route in reverse, its distance is added as the fallback ``miles_back``.
    """
    neighbour_cols = [
        "tdtrpnum",
        "tdaydate",
        "start",
        "end",
        "stay",
        "origin",
        "destination",
        "miles",
    ]
    offsets = {
        "second_previous": -2,
        "previous": -1,
        "own": 0,
        "next": 1,
        "second_next": 2,
    }
    window_trips = [col(name) for name in offsets]
    _, previous, current, following, _ = window_trips
    delay_cols = {
        f"stop_{i}": _start_delay_hours(*pair)
        for i, pair in enumerate(pairwise(window_trips))
    }
    delays = [col(name) for name in delay_cols]
    adjacent = {
        "previous": when(_are_consecutive_trips(previous, current), previous),
        "next": when(_are_consecutive_trips(current, following), following),
    }
    times = {
        "start": _wrap_minute_of_day(col("start") - _clock_offset_minutes(*delays)),
        "end": _wrap_minute_of_day(col("end") - _clock_offset_minutes(*delays)),
        "free_from": _wrap_minute_of_day(
            previous["end"] - _clock_offset_minutes(lit(None), *delays[:3])
        ),
        "free_until": _wrap_minute_of_day(
            following["start"] - _clock_offset_minutes(*delays[1:], lit(None))
        ),
    }

    def get_return_leg_miles(other: Column) -> Column:
        is_reverse = (other["origin"] == current["destination"]) & (
            other["destination"] == current["origin"]
        )
        is_usable = (
            current["origin"] != current["destination"]
        ) & ~_exceeds_plausible_miles(other["miles"])
        return when(is_reverse & is_usable, other["miles"])

    updates = {
        "origin": coalesce(previous["destination"], "origin"),
        "destination": coalesce("destination", following["origin"]),
        "miles_back": when(
            current["origin"] == codes.HOME, get_return_leg_miles(following)
        ).otherwise(get_return_leg_miles(previous)),
    }
    diaries = group_trips_by_person(entries).with_neighbours(neighbour_cols, offsets)
    return (
        diaries.withColumns(delay_cols | adjacent)
        .withColumns(times)
        .withColumns(updates)
        .drop(*offsets, *delay_cols)
    )


def _repair_from_household(
    entries: DataFrame, trips: DataFrame, persons: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Add the traveller's ``licensed`` and vehicle's ``is_listed`` flags, and restore leading zeros in ``vehid``."""
    vehid = col("vehid")
    vehid_variant = explode(array(vehid, regexp_replace(vehid, "^0(?=[1-9])", "")))
    id_variants = vehicles.select(
        "houseid", vehid.alias("listed_as"), vehid_variant.alias("vehid")
    )
    # If a household lists both '1' and '01', max() picks the exact match.
    vehicle_lookup = id_variants.groupBy(*VEHICLE_KEY).agg(
        F.max("listed_as").alias("listed_as")
    )
    licences = persons.select(
        *PERSON_KEY, (col("driver") == codes.YES).alias("licensed")
    )
    enriched = salted_join(
        entries, licences, PERSON_KEY, TRIPS.key, "left", probe=trips
    )
    enriched = salted_join(
        enriched, vehicle_lookup, VEHICLE_KEY, TRIPS.key, "left", probe=trips
    )
    updates = {
        "vehid": coalesce("listed_as", vehid),
        "is_listed": col("listed_as").isNotNull(),
        "licensed": or_false(col("licensed")),
    }
    return enriched.withColumns(updates).drop("listed_as")


def _repair_from_shared_rides(entries: DataFrame) -> DataFrame:
    """Apply each shared ``ride``'s vehicle, times and miles to its reports, and fill in their missing locations.

    After this step, ``free_from`` is non-null only if an occupant's previous trip overlaps the start time.
    """
    ride = col("ride")
    shared_cols = ("vehid", "start", "end", "miles", "miles_back", "miles_by_speed")
    overlap_end = when(overlaps(col("free_from"), col("start")), col("free_from"))
    updates = {
        "own_miles": col("miles"),
        "free_from": when(ride.isNull(), overlap_end).otherwise(ride["free_from"]),
        **{name: coalesce(ride[name], name) for name in shared_cols},
        **{name: coalesce(name, ride[name]) for name in ("origin", "destination")},
    }
    return sparse_join(
        entries, find_shared_rides(entries), TRIPS.key, "left"
    ).withColumns(updates)


def _with_miles_by_speed(entries: DataFrame, known: DataFrame) -> DataFrame:
    """Estimate each trip's miles from its duration and the geometric mean speed of ``known`` trips of the same mode."""
    speed = exp(avg(log(col("miles").cast("double") / col("minutes"))))
    speeds = materialize(known.groupBy("mode").agg(speed.alias("speed")))
    miles = positive_or_null(F.round(col("speed") * col("minutes"), 1).try_cast(_MILES))
    return (
        broadcast_or_salted_join(entries, speeds, ["mode"], TRIPS.key)
        .withColumn("miles_by_speed", miles)
        .drop("speed")
    )


def repair_diaries(
    trips: DataFrame, persons: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return one row per trip with its vehicle, times, locations and miles repaired, or null where still unknown.

    Output columns, in addition to the trip key, ``tdaydate`` and the repaired columns:
        ride_reports: Number of trips that report this ride, including this one.
        vehicle_miles: Miles on the one representative report of each household vehicle ride, otherwise null.
            Summing this column counts each ride once.
        miles_source: 'reported', 'vmt_mile', 'companion', 'return_leg' or 'duration'.
        changed: Comma-separated names of the columns that received a new value.
        unresolved: Comma-separated remaining issues: 'time', 'place' or 'miles' (missing value), 'overlap' (overlaps
            the previous trip), 'speed' (implausible) and 'ride_place' (conflicts with the ride's lead report).
    """
    cleaned = _repair_from_trip_fields(trips)
    with tasks_sized_for(trips):
        enriched = _repair_from_household(
            _repair_from_adjacent_trips(cleaned), trips, persons, vehicles
        )
        entries = materialize(_with_miles_by_speed(enriched, cleaned))
        with_rides = _repair_from_shared_rides(entries)
    start = col("start")
    end = col("end")
    free_from = col("free_from")
    ride = col("ride")
    # Delay the start to the previous trip's end only if the remaining duration is positive.
    can_delay = (free_from - start < _wrap_minute_of_day(end - start)) & (
        _wrap_minute_of_day(end - start) <= MAX_OVERLAP_MINUTES
    )
    miles_source = (
        when(col("miles") == col("reported.trpmiles"), "reported")
        .when(col("miles") == col("own_miles"), "vmt_mile")
        .when(col("miles").isNotNull(), "companion")
        .when(col("miles_back").isNotNull(), "return_leg")
        .when(col("miles_by_speed").isNotNull(), "duration")
    )
    repaired = with_rides.withColumns(
        {
            "strttime": codes.clock_text(when(can_delay, free_from).otherwise(start)),
            "endtime": codes.clock_text(end),
            "whyfrom": col("origin"),
            "whyto": col("destination"),
            "trpmiles": coalesce("miles", "miles_back", "miles_by_speed"),
        }
    )
    is_lead = (ride["lead"]["personid"] == col("personid")) & (
        ride["lead"]["tdtrpnum"] == col("tdtrpnum")
    )
    changed = {
        name: col(name).isNotNull() & ~col(name).eqNullSafe(col("reported")[name])
        for name in _REPORTED
    }
    unresolved = {
        "time": start.isNull() | end.isNull(),
        "overlap": free_from.isNotNull() & ~or_false(can_delay),
        "place": col("whyfrom").isNull() | col("whyto").isNull(),
        "ride_place": (col("whyfrom") != ride["origin"])
        | (col("whyto") != ride["destination"]),
        "miles": col("trpmiles").isNull(),
        "speed": _exceeds_plausible_miles(col("trpmiles")),
    }
    return repaired.select(
        *TRIPS.key,
        "tdaydate",
        *_REPORTED,
        coalesce(ride["reports"], lit(1)).alias("ride_reports"),
        when(coalesce(is_lead, "is_listed"), col("trpmiles")).alias("vehicle_miles"),
        miles_source.alias("miles_source"),
        _concat_flag_names(changed).alias("changed"),
        _concat_flag_names(unresolved).alias("unresolved"),
    )


def repaired_baseline(
    trips: DataFrame,
    persons: DataFrame,
    vehicles: DataFrame,
    households: DataFrame,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Return monthly emissions before (``baseline_mt``) and after (``repaired_mt``) repair, with ``change_pct``."""
    rides = repair_diaries(trips, persons, vehicles).withColumn(
        "trpmiles", col("vehicle_miles")
    )
    repaired = monthly_baseline(rides, vehicles, households, assumptions).select(
        "month", "baseline_mt"
    )
    reported = monthly_baseline(trips, vehicles, households, assumptions).select(
        "month", "baseline_mt"
    )
    change_pct = energy.percent(
        col("repaired_mt") - col("baseline_mt"), col("baseline_mt")
    )
    joined = reported.join(repaired.toDF("month", "repaired_mt"), "month", "full")
    with tasks_sized_for(trips):
        return sort_by_month(materialize(joined.withColumn("change_pct", change_pct)))
