"""Trips joined to their vehicles and households: the base tables for most analyses.

Trips are aggregated per vehicle before the join with the vehicle table. Spark does not push aggregates below joins
itself, and pre-aggregating means that each task shuffles one row per vehicle, regardless of its trip count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from milewatt.assumptions import STUDY, Assumptions
from milewatt.functions import energy
from milewatt.functions.codes import or_zero, positive_or_null
from milewatt.operators.joins import salted_join
from milewatt.sources.schemas import TRIPS

VEHICLE_KEY = ["houseid", "vehid"]
VEHICLE_DAY_KEY = [*VEHICLE_KEY, "tdaydate"]


def filter_known_distance(trips: DataFrame) -> DataFrame:
    """Keep the trips with a known (positive) distance."""
    return trips.filter(col("trpmiles") > 0)


def filter_known_mpg(vehicles: DataFrame) -> DataFrame:
    """Keep the vehicles with a known (positive) fuel economy."""
    return vehicles.filter(col("epatmpg") > 0)


def vehicle_daily_miles(trips: DataFrame) -> DataFrame:
    """Aggregate ``trips``, ``mpd`` (reported miles per day) and ``measured_mpd`` per vehicle key and month.

    Negative missing-value codes reduce ``mpd``, while ``measured_mpd`` sums only positive distances.
    """
    miles = col("trpmiles")
    return trips.groupBy(*VEHICLE_DAY_KEY).agg(
        count("*").alias("trips"),
        F.sum(miles).alias("mpd"),
        F.sum(positive_or_null(miles)).alias("measured_mpd"),
    )


def with_vehicles(
    daily_miles: DataFrame, vehicles: DataFrame, keep_idle: bool = False
) -> DataFrame:
    """Join vehicles to their ``vehicle_daily_miles`` and derive ``gallons`` from ``mpd``.

    Vehicles with no trips are dropped, or kept with null totals if ``keep_idle``.
    """
    days = vehicles.join(daily_miles, VEHICLE_DAY_KEY, "left" if keep_idle else "inner")
    return days.withColumn("gallons", energy.fuel_gallons(col("mpd"), col("epatmpg")))


def vehicle_days(
    trips: DataFrame, vehicles: DataFrame, keep_idle: bool = False
) -> DataFrame:
    """Aggregate trips using ``vehicle_daily_miles`` and join the result to vehicles using ``with_vehicles``."""
    return with_vehicles(vehicle_daily_miles(trips), vehicles, keep_idle)


def fuelled_days(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute ``vehicle_days`` from only the trips with known distance and the vehicles with known fuel economy."""
    return vehicle_days(filter_known_distance(trips), filter_known_mpg(vehicles))


def vehicle_day_energy(
    trips: DataFrame, vehicles: DataFrame, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Compute reported miles and the equivalent gasoline, CO2 and electricity for each vehicle with trips."""
    return vehicle_days(trips, vehicles).select(
        *VEHICLE_DAY_KEY,
        "epatmpg",
        "trips",
        "mpd",
        "gallons",
        energy.gasoline_co2_kg(col("gallons"), assumptions).alias("co2_kg"),
        energy.electric_kwh(col("gallons"), assumptions).alias("kwh"),
    )


def trips_with_mpg(
    trips: DataFrame, vehicles: DataFrame, same_month: bool = True
) -> DataFrame:
    """Join each household-vehicle trip to its vehicle's ``epatmpg``. By default the join key includes the month."""
    keys = VEHICLE_DAY_KEY if same_month else VEHICLE_KEY
    pruned = trips.select(*TRIPS.key, "vehid", "tdaydate", "trpmiles")
    return salted_join(
        pruned, vehicles.select(*keys, "epatmpg"), keys, TRIPS.key
    ).select(*pruned.columns, "epatmpg")


def trip_co2(
    trips: DataFrame, vehicles: DataFrame, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Compute gasoline and CO2 for each trip with known distance and fuel economy.

    Shared trips are not split between occupants: each occupant's record gets the full amount.
    """
    gallons = energy.fuel_gallons(col("trpmiles"), col("epatmpg"))
    return trips_with_mpg(
        filter_known_distance(trips), filter_known_mpg(vehicles)
    ).withColumns(
        {"gallons": gallons, "co2_kg": energy.gasoline_co2_kg(gallons, assumptions)}
    )


def household_days(
    households: DataFrame, trips: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Add ``trips``, ``vehicles_used``, ``miles`` and ``gallons`` totals to each household, defaulting to 0."""
    totals = (
        fuelled_days(trips, vehicles)
        .groupBy("houseid")
        .agg(
            F.sum("trips").alias("trips"),
            count("*").alias("vehicles_used"),
            F.sum("mpd").cast("decimal(24,5)").alias("miles"),
            F.sum("gallons").alias("gallons"),
        )
    )
    zero_filled = {name: or_zero(col(name)) for name in totals.columns[1:]}
    return households.join(totals, "houseid", "left").withColumns(zero_filled)
