"""Match trip reports that describe the same ride in a household vehicle, and reconcile their values.

Reports with the same vehicle and times form one ride. Passenger reports that are a few minutes off are matched to the
driver's ride. Reports are first deduplicated to distinct time intervals, which are then joined on time buckets. This
avoids comparing reports pairwise, so the cost per vehicle depends only on its number of distinct intervals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
)

from milewatt.functions.codes import MINUTES_PER_DAY
from milewatt.operators.diaries import overlaps
from milewatt.operators.joins import broadcast_or_salted_join
from milewatt.operators.vehicle_days import VEHICLE_DAY_KEY
from milewatt.sources.schemas import TRIPS
from milewatt.workspace import materialize

TOLERANCE_MINUTES = 10

_NO_VEHICLE = "-1"
_SLOT = [*VEHICLE_DAY_KEY, "start", "end"]
_BUCKET_MINUTES = 2 * TOLERANCE_MINUTES


def _impute_vehicle_from_companions(reports: DataFrame) -> DataFrame:
    """Return reports in a listed vehicle, imputing an invalid ``vehid`` from reports with the same times and driver."""
    ride_key = ["houseid", "tdaydate", "whodrove", "start", "end"]
    listed_vehid = when(col("is_listed"), col("vehid"))
    companion_vehid = when(bool_or(~col("is_listed")), F.min(listed_vehid)).alias(
        "their_vehid"
    )
    vehicle_lookup = materialize(
        reports.dropna(subset=ride_key).groupBy(*ride_key).agg(companion_vehid).dropna()
    )
    joined = broadcast_or_salted_join(
        reports, vehicle_lookup, ride_key, TRIPS.key, "left"
    )
    return joined.withColumn("vehid", coalesce(listed_vehid, "their_vehid")).filter(
        isnotnull("vehid")
    )


def _time_bucket(minute: Column) -> Column:
    return floor(pmod(minute, lit(MINUTES_PER_DAY)) / _BUCKET_MINUTES)


def _minutes_after(later: Column, earlier: Column) -> Column:
    return pmod(later - earlier, lit(MINUTES_PER_DAY))


def _match_passenger_times(reports: DataFrame) -> DataFrame:
    """Match passenger-only time intervals to the nearest driver interval within tolerance, returned as ``adopted``."""
    intervals = reports.groupBy(*_SLOT).agg(
        F.min(when(col("drove"), col("personid"))).alias("driver"),
        F.min("whodrove").alias("named_driver"),
        F.min("personid").alias("passenger"),
    )
    start, end = col("start"), col("end")

    def explode_buckets(minute: Column) -> Column:
        return explode(
            array(
                _time_bucket(minute - TOLERANCE_MINUTES),
                _time_bucket(minute + TOLERANCE_MINUTES),
            )
        )

    def score_candidate(drive: Column) -> Column:
        gaps = [
            least(
                _minutes_after(drive[name], col(name)),
                _minutes_after(col(name), drive[name]),
            )
            for name in ("start", "end")
        ]
        starts_during_drive = _minutes_after(start, drive["start"]) < _minutes_after(
            drive["end"], drive["start"]
        )
        spans_drive_start = _minutes_after(drive["start"], start) < _minutes_after(
            end, start
        )
        same_driver = coalesce(
            drive["driver"] == col("named_driver"), drive["driver"] != col("passenger")
        )
        is_match = (
            (greatest(*gaps) <= TOLERANCE_MINUTES)
            & (starts_during_drive | spans_drive_start)
            & same_driver
        )
        return when(
            is_match,
            struct(
                sum(gaps).alias("gap"),
                drive["start"].alias("start"),
                drive["end"].alias("end"),
            ),
        )

    driver_intervals = (
        intervals.filter(isnotnull("driver"))
        .withColumn("start_bucket", explode_buckets(start))
        .withColumn("end_bucket", explode_buckets(end))
        .groupBy(*VEHICLE_DAY_KEY, "start_bucket", "end_bucket")
        .agg(collect_list(struct("start", "end", "driver")).alias("drives"))
    )
    return (
        intervals.filter(isnull("driver"))
        .withColumns(
            {"start_bucket": _time_bucket(start), "end_bucket": _time_bucket(end)}
        )
        .join(driver_intervals, [*VEHICLE_DAY_KEY, "start_bucket", "end_bucket"])
        .select(
            *_SLOT, array_min(transform("drives", score_candidate)).alias("adopted")
        )
        .filter(isnotnull("adopted"))
    )


def find_shared_rides(entries: DataFrame) -> DataFrame:
    """Return the trip key and ``ride`` struct for every trip in a shared ride. The result is materialized.

    The lead report is the driver's, falling back to a licensed occupant's. Miles and locations take the first non-null
    value in that priority order. The end time is truncated if a matched passenger's next trip starts before it.

    Args:
        entries: A stored table of trips, with ``start`` and ``end`` as minutes of the day and the columns added by
            the earlier ``repair`` steps.
    """
    in_vehicle = col("is_listed") | ~col("vehid").eqNullSafe(_NO_VEHICLE)
    reports = _impute_vehicle_from_companions(
        entries.filter(in_vehicle).dropna(subset=["tdaydate", "start", "end"])
    )
    times = {name: coalesce(col("adopted")[name], name) for name in ("start", "end")}
    # A next trip that starts before this report's original end time is itself in error, so it can't truncate the ride.
    times["free_until"] = when(
        ~overlaps(col("end"), col("free_until")), col("free_until")
    )
    time_matches = materialize(_match_passenger_times(reports))
    aligned = broadcast_or_salted_join(
        reports, time_matches, _SLOT, TRIPS.key, "left"
    ).withColumns(times)
    priority = [~col("drove"), ~col("licensed"), col("personid"), col("tdtrpnum")]
    aggregations = {
        "reports": count("*"),
        "lead": F.min(struct(*priority)),
        **{
            name: F.min(when(isnotnull(name), struct(*priority, name)))[name]
            for name in ("miles", "origin", "destination")
        },
        "miles_back": F.max("miles_back"),
        "miles_by_speed": F.max("miles_by_speed"),
        "free_from": F.max(
            when(overlaps(col("free_from"), col("start")), col("free_from"))
        ),
        "free_until": F.min(
            when(overlaps(col("end"), col("free_until")), col("free_until"))
        ),
    }
    rides = aligned.groupBy(*_SLOT).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    shared_rides = materialize(rides.filter(col("reports") > 1))
    members = broadcast_or_salted_join(
        aligned.select("personid", "tdtrpnum", *_SLOT), shared_rides, _SLOT, TRIPS.key
    )
    end = coalesce("free_until", "end").alias("end")
    return materialize(
        members.select(
            *TRIPS.key, struct("vehid", "start", end, *aggregations).alias("ride")
        )
    )
