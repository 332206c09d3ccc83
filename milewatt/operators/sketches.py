"""Approximate statistics from fixed-size sketches built per partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from milewatt.assumptions import STUDY, Assumptions
from milewatt.functions import codes
from milewatt.operators.emissions import filter_study_months
from milewatt.operators.travel import PERSON_KEY
from milewatt.operators.vehicle_days import filter_known_distance

# A HyperLogLog sketch of 2^14 registers has a standard error of about 0.8%.
_REGISTER_BITS = 14
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

PERCENTILES = (25, 50, 75, 90, 99)


def traveller_sketches(trips: DataFrame, assumptions: Assumptions = STUDY) -> DataFrame:
    """Count trips and build mergeable HyperLogLog sketches of travellers and households per study month and mode."""
    mode = codes.or_unknown(col("trptrans")).alias("mode")
    # Hash first to reduce the composite key to one value and to count empty strings, which the sketch would ignore.
    return (
        filter_study_months(trips, assumptions)
        .groupBy("month", mode)
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64(*PERSON_KEY), _REGISTER_BITS).alias("travellers"),
            hll_sketch_agg(xxhash64("houseid"), _REGISTER_BITS).alias("households"),
        )
    )


def traveller_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from ``traveller_sketches`` per month and mode.

    Includes totals over all modes (mode 'ALL') and all months (month 0).
    """
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("travellers", "households")
    ]
    totals = sketches.cube("month", "mode").agg(
        F.sum("trips").alias("trips"), *estimates
    )
    return totals.fillna({"month": 0, "mode": codes.ALL})


def trip_length_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of known trip lengths per metro area. Each result is an observed length."""
    fractions = [percentile / 100 for percentile in percentiles]
    metro_stats = (
        filter_known_distance(trips)
        .groupBy(codes.or_unknown(col("hh_cbsa")).alias("metro"))
        .agg(
            count("*").alias("trips"),
            percentile_approx("trpmiles", fractions, _RANK_ACCURACY).alias("lengths"),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(percentiles)), "lengths")).alias(
        "percentile", "miles"
    )
    return metro_stats.select("metro", "trips", quantiles).select(
        "metro", "percentile", "trips", "miles"
    )
