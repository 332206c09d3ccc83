"""Vehicle parking windows and estimated grid demand from charging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from milewatt.assumptions import PLUGIN_RANGES, STUDY, Assumptions
from milewatt.functions import codes, energy
from milewatt.functions.codes import MINUTES_PER_DAY
from milewatt.operators.emissions import filter_study_months
from milewatt.operators.vehicle_days import (
    VEHICLE_KEY,
    VEHICLE_DAY_KEY,
    filter_known_distance,
    filter_known_mpg,
)
from milewatt.workspace import nested_literal, literal_table

HOURS_PER_DAY = 24
CHARGER_KW = 3.3
# Destinations with a charger in each scenario. None means all destinations, including unknown ones.
CHARGING_PLACES = {
    "none": [],
    "home": [codes.HOME],
    "home_work": [codes.HOME, codes.WORK],
    "anywhere": None,
}

_NEGLIGIBLE_MILES = 1e-6


def _cumulative_time_in_hour(hour: int | Column, end_time: Column) -> Column:
    """Return the time, in hours, that falls in clock hour ``hour`` on any day from the first midnight to ``end_time``."""
    last_day_overlap = least(
        greatest(end_time % HOURS_PER_DAY - hour, lit(0.0)), lit(1.0)
    )
    return floor(end_time / HOURS_PER_DAY) + last_day_overlap


def _energy_drawn_in_hour(duration: Column) -> Column:
    """Return the kWh drawn in the row's ``hour`` when the session's ``need`` is spread evenly over ``duration`` hours."""
    hour = col("hour")
    start = col("plugged_in") / 60
    return (
        (
            _cumulative_time_in_hour(hour, start + duration)
            - _cumulative_time_in_hour(hour, start)
        )
        * col("need")
        / duration
    )


def _build_charging_sessions(
    trips: DataFrame,
    vehicles: DataFrame,
    range_miles: int,
    assumptions: Assumptions,
    *extra_aggs: Column,
) -> DataFrame:
    """Build each vehicle's charging session, exploded to one row per clock ``hour``.

    Rows include the required kWh (``need``), the plug-in minute (``plugged_in``) and any ``extra_aggs`` over its trips.
    """
    days = trips.groupBy(*VEHICLE_DAY_KEY).agg(
        F.sum(codes.positive_or_null(col("trpmiles"))).alias("mpd"),
        _last_home_arrival().alias("plugged_in"),
        *extra_aggs,
    )
    displaced_gallons = energy.fuel_gallons(
        least("mpd", lit(range_miles)), col("epatmpg")
    )
    return (
        filter_study_months(
            days.dropna(subset=["mpd", "plugged_in"]).join(
                filter_known_mpg(vehicles), VEHICLE_DAY_KEY
            ),
            assumptions,
        )
        .withColumn("need", energy.electric_kwh(displaced_gallons, assumptions))
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
    )


def _last_home_arrival() -> Column:
    return F.max(when(col("whyto") == codes.HOME, codes.minute_of_day(col("endtime"))))


def charging_demand_by_hour(
    trips: DataFrame,
    vehicles: DataFrame,
    range_miles: int = 40,
    charger_kw: float = CHARGER_KW,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Estimate the energy drawn per study month and clock hour if every vehicle were a plug-in hybrid.

    A vehicle plugs in at its last arrival home and charges at constant power until the day's electric miles are
    recharged, continuing past midnight if needed. Vehicles that never arrive home are excluded.
    """
    kwh = F.sum(_energy_drawn_in_hour(col("need") / charger_kw))
    sessions = _build_charging_sessions(trips, vehicles, range_miles, assumptions)
    return sessions.groupBy("month", "hour").agg(
        count("*").alias("vehicles"), kwh.alias("kwh")
    )


def managed_charging_by_hour(
    trips: DataFrame,
    vehicles: DataFrame,
    range_miles: int = 40,
    charger_kw: float = CHARGER_KW,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Compare ``charging_demand_by_hour`` (``arrival_kwh``) with charging spread over each vehicle's parked time.

    The travel day is assumed to repeat, so a vehicle stays parked until the next start time of any of its trips.
    Vehicles that can't fully recharge by then count as ``short_vehicles`` and charge at full power from arrival.
    """
    starts = collect_set(codes.minute_of_day(col("strttime")))
    gaps = transform(
        starts,
        lambda start: pmod(start - _last_home_arrival() - 1, lit(MINUTES_PER_DAY)) + 1,
    )
    parked_hours = (coalesce(array_min(gaps), lit(MINUTES_PER_DAY)) / 60).alias(
        "parked"
    )
    min_charge_hours = col("need") / charger_kw
    return (
        _build_charging_sessions(
            trips, vehicles, range_miles, assumptions, parked_hours
        )
        .groupBy("month", "hour")
        .agg(
            count("*").alias("vehicles"),
            count_if(min_charge_hours > col("parked")).alias("short_vehicles"),
            F.sum(_energy_drawn_in_hour(min_charge_hours)).alias("arrival_kwh"),
            F.sum(_energy_drawn_in_hour(greatest(min_charge_hours, "parked"))).alias(
                "managed_kwh"
            ),
        )
    )


def _collect_daily_rides(trips: DataFrame) -> DataFrame:
    """Collect each vehicle-day's sorted ``rides``, with their ``start``, ``end``, ``miles`` and destination ``place``.

    Rides with the same start time are merged, since there is no time to charge between them. This bounds the array
    to one ride per minute of the day, regardless of the vehicle's trip count.
    """
    start, end = col("start"), col("end")
    return (
        filter_known_distance(trips)
        .withColumns(
            {
                "start": codes.minute_of_day(col("strttime")),
                "end": codes.minute_of_day(col("endtime")),
            }
        )
        .withColumn("end", start + pmod(end - start, lit(MINUTES_PER_DAY)))
        .groupBy(*VEHICLE_DAY_KEY, "start", "end")
        .agg(
            F.max("trpmiles").alias("miles"),
            F.min(codes.digits_or_null(col("whyto"))).alias("place"),
        )
        .filter(end.isNotNull())
        .groupBy(*VEHICLE_DAY_KEY, "start")
        .agg(
            F.max(struct("end", "place")).alias("last"),
            F.sum("miles").cast("double").alias("miles"),
        )
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            sort_array(
                collect_list(struct("start", "last.end", "last.place", "miles"))
            ).alias("rides")
        )
    )


def daytime_charging(
    trips: DataFrame,
    vehicles: DataFrame,
    ranges: Sequence[int] = PLUGIN_RANGES,
    charger_kw: float = CHARGER_KW,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Simulate daily energy use per range and ``CHARGING_PLACES`` scenario if every vehicle were a plug-in hybrid.

    Batteries start full. A ride uses charge first and then gasoline, and the battery recharges until the next ride if
    the destination has a charger. Trip reports with the same vehicle and times are deduplicated into one ride.
    """
    scenarios = [
        {"range_miles": range_miles, "charging": name, "places": places}
        for range_miles in ranges
        for name, places in CHARGING_PLACES.items()
    ]
    scenario_schema = "range_miles int, charging string, places array<string>"
    capacity = col("range_miles").cast("double")
    miles_per_kwh = col("epatmpg") * assumptions.gallons_per_kwh

    def build_state(
        charge: Column,
        charging_since: Column,
        electric_miles: Column,
        gas_miles: Column,
    ) -> Column:
        fields = {
            "charge": charge,
            "charging_since": charging_since,
            "electric": electric_miles,
            "fuelled": gas_miles,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def apply_ride(acc: Column, ride: Column) -> Column:
        charging_minutes = greatest(ride["start"] - acc["charging_since"], lit(0))
        charge = least(
            acc["charge"] + charging_minutes / 60 * charger_kw * miles_per_kwh, capacity
        )
        charge_used = least(charge, ride["miles"])
        has_charger = isnull("places") | array_contains("places", ride["place"])
        gas_miles = acc["fuelled"] + (ride["miles"] - charge_used)
        return build_state(
            charge - charge_used,
            when(has_charger, ride["end"]),
            acc["electric"] + charge_used,
            gas_miles,
        )

    initial_state = build_state(capacity, lit(None).cast("int"), lit(0.0), lit(0.0))
    totals = (
        _collect_daily_rides(trips)
        .join(filter_known_mpg(vehicles), VEHICLE_DAY_KEY)
        .select(
            "rides",
            "epatmpg",
            inline(nested_literal(scenarios, f"array<struct<{scenario_schema}>>")),
        )
        .withColumn("day", aggregate("rides", initial_state, apply_ride))
        .groupBy("range_miles", "charging")
        .agg(
            count("*").alias("vehicles"),
            count_if(col("day.fuelled") < _NEGLIGIBLE_MILES).alias("gasoline_free"),
            F.sum("day.electric").alias("electric_miles"),
            F.sum(col("day.electric") / miles_per_kwh).alias("kwh"),
            F.sum(energy.fuel_gallons(col("day.fuelled"), col("epatmpg"))).alias(
                "gallons"
            ),
        )
    )
    scenarios_df = literal_table(trips.sparkSession, scenarios, scenario_schema).drop(
        "places"
    )
    return scenarios_df.join(totals, ["range_miles", "charging"], "left").fillna(0)


def parking_windows(
    trips: DataFrame, vehicles: DataFrame, min_minutes: int = 60
) -> DataFrame:
    """Return each vehicle's idle intervals of at least ``min_minutes``, as minutes of the day (end exclusive).

    A trip that crosses midnight occupies the rest of the day. No window fits between two trips that start less than
    ``min_minutes`` apart, so trips are grouped into start-time buckets of that length and merged by a plain aggregation.
    This bounds each vehicle to one span per bucket, 24 by default, regardless of its trip count.
    """
    if min_minutes < 1:
        raise ValueError("A parking window lasts at least one minute")
    start, end = col("start"), col("end")
    occupied_until = when(end > start, end).when(end < start, MINUTES_PER_DAY)
    spans = (
        trips.select(
            *VEHICLE_DAY_KEY,
            codes.minute_of_day(col("strttime")).alias("start"),
            codes.minute_of_day(col("endtime")).alias("end"),
        )
        .groupBy(*VEHICLE_DAY_KEY, floor(start / min_minutes))
        .agg(
            F.min(when(end != start, start)).alias("start"),
            F.max(occupied_until).alias("end"),
        )
        .filter(start.isNotNull())
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(sort_array(collect_list(struct(start, end))).alias("spans"))
    )
    end_sentinel = array(
        struct(lit(MINUTES_PER_DAY).alias("start"), lit(MINUTES_PER_DAY).alias("end"))
    )

    def get_preceding_gap(span: Column, index: Column) -> Column:
        gap_start = codes.or_zero(array_max(F.slice("spans.end", 1, index)))
        return struct(gap_start.alias("from_minute"), span["start"].alias("to_minute"))

    return (
        vehicles.join(spans, VEHICLE_DAY_KEY, "left")
        .withColumn("spans", coalesce(concat("spans", end_sentinel), end_sentinel))
        .select(*VEHICLE_KEY, inline(transform("spans", get_preceding_gap)))
        .filter(col("to_minute") - col("from_minute") >= min_minutes)
    )
