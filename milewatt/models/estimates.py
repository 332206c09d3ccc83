"""Survey estimates and their uncertainty. Each is computed from sums aggregated in a single pass over households."""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    covar_samp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    percentile,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    var_samp,
    when,
    xxhash64,
)

from milewatt.assumptions import PLUGIN_RANGES
from milewatt.functions import codes, energy
from milewatt.operators.sweeps import normalize_thresholds
from milewatt.operators.vehicle_days import filter_known_distance, vehicle_days
from milewatt.workspace import literal_table

_HOUSEHOLD_COUNTS = ("hhsize", "wrkcount", "hhvehcnt")
TERMS = ("intercept", *_HOUSEHOLD_COUNTS, "rural")

# A Poisson(1) draw exceeds this with a probability of about 1e-11.
_MAX_POISSON_COUNT = 13
# Miles have five decimal places. Scaled to whole numbers, they sum exactly as doubles, in any order, up to 9e10 miles.
_UNITS_PER_MILE = 100_000


def estimate_fuel_standard_error(household_days: DataFrame) -> DataFrame:
    """Estimate weighted mean daily gallons per household by income class, with its stratified standard error.

    Uses the linearized ratio estimator. Within a stratum, the variance of w * (gallons - mean) is derived from the
    variances and covariance of w * gallons and w, so the mean does not need to be computed first.
    """
    weight = col("wthhfin")
    weighted_gallons = weight * col("gallons")
    strata = (
        household_days.filter(codes.is_usable_weight(weight))
        .groupBy(codes.answer_or_unknown(col("hhfaminc")).alias("income"), "varstrat")
        .agg(
            F.count("*").alias("households"),
            F.sum(weight).alias("weight"),
            F.sum(weighted_gallons).alias("fuel"),
            var_samp(weighted_gallons).alias("fuel_variance"),
            var_samp(weight).alias("weight_variance"),
            covar_samp(weighted_gallons, weight).alias("covariance"),
        )
    )
    income_window = Window.partitionBy("income")
    mean = col("mean")
    variance = (
        col("fuel_variance")
        - 2 * mean * col("covariance")
        + mean * mean * col("weight_variance")
    )
    return (
        strata.withColumn(
            "mean",
            F.sum("fuel").over(income_window) / F.sum("weight").over(income_window),
        )
        .groupBy("income")
        .agg(
            F.sum("households").alias("households"),
            F.max(mean).alias("mean_gallons"),
            (
                sqrt(F.sum(col("households") * greatest(variance, lit(0.0))))
                / F.sum("weight")
            ).alias("standard_error"),
        )
    )


def _poisson_draw(random_bits: Column) -> Column:
    """Convert 64 random bits to a Poisson(1) draw by inverse transform sampling."""
    cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    cutoffs = [int(probability * 2**64) - 2**63 for probability in cdf]
    return coalesce(
        *[when(random_bits < cutoff, count) for count, cutoff in enumerate(cutoffs)],
        lit(_MAX_POISSON_COUNT),
    )


def electric_share_bootstrap(
    trips: DataFrame,
    vehicles: DataFrame,
    ranges: Sequence[int] = PLUGIN_RANGES,
    num_resamples: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Estimate the share of miles plug-in hybrids could drive electrically, with a standard error and 95% interval.

    Uses a household-level Poisson bootstrap: a hash of the seed, household ID and resample index determines how
    often a household is drawn. Each task partially aggregates its households into all resamples, so only the
    per-resample totals are shuffled, and draws are deterministic across task retries.
    """
    ranges = normalize_thresholds(ranges)
    electric_cols = {
        f"electric_{range_miles}": least("mpd", lit(range_miles))
        for range_miles in ranges
    }
    mileage_cols = {"miles": col("mpd"), **electric_cols}
    households = (
        vehicle_days(filter_known_distance(trips), vehicles)
        .groupBy("houseid")
        .agg(
            *[
                (F.sum(miles) * _UNITS_PER_MILE).cast("double").alias(name)
                for name, miles in mileage_cols.items()
            ]
        )
        .withColumn("lot", xxhash64(lit(seed), "houseid"))
    )
    # Resample 0 is the original sample.
    is_original = col("resample") == 0
    totals = (
        households.withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn(
            "copies",
            when(is_original, 1).otherwise(_poisson_draw(xxhash64("lot", "resample"))),
        )
        .groupBy("resample")
        .agg(
            F.sum("copies").alias("drawn"),
            *[F.sum(col("copies") * col(name)).alias(name) for name in mileage_cols],
        )
    )
    share_structs = [
        struct(
            lit(range_miles).alias("range_miles"),
            energy.ratio(col(name), col("miles")).alias("share"),
        )
        for range_miles, name in zip(ranges, electric_cols)
    ]
    resampled_share = when(~is_original, col("share"))
    # Sort the few hundred resamples in one partition so the floating-point standard deviation is exactly reproducible.
    shares = (
        totals.repartition(1)
        .sortWithinPartitions("resample")
        .select("*", inline(array(*share_structs)))
    )
    return shares.groupBy("range_miles").agg(
        F.max(when(is_original, col("drawn"))).alias("households"),
        F.max(when(is_original, col("share"))).alias("electric_share"),
        stddev_samp(resampled_share).alias("standard_error"),
        percentile(resampled_share, 0.025).alias("low"),
        percentile(resampled_share, 0.975).alias("high"),
    )


def _has_full_rank(gram: Sequence[Sequence[int]]) -> bool:
    """Check whether an integer Gram matrix is invertible, using Gaussian elimination in exact arithmetic."""
    rows = [[Fraction(entry) for entry in row] for row in gram]
    while rows:
        (pivot, *pivot_row), *rest = rows
        if not pivot:
            return False
        rows = [
            [
                entry - lead * pivot_entry / pivot
                for entry, pivot_entry in zip(row, pivot_row)
            ]
            for lead, *row in rest
        ]
    return True


def fit_fuel_regression(household_days: DataFrame) -> DataFrame:
    """Regress ln(1 + gallons) on ``TERMS`` by weighted least squares. Coefficients are null if the fit isn't unique.

    Spark aggregates the five normal equations, and only those are collected to the driver. The terms are integers and
    the weights are positive, so the unweighted Gram matrix gives an exact rank check with no numerical tolerance.
    """
    weight = col("wthhfin")
    sample = household_days.filter(
        codes.is_usable_weight(weight) & col("urbrur").isin(codes.URBAN, codes.RURAL)
    )
    for name in _HOUSEHOLD_COUNTS:
        sample = sample.filter(col(name) >= 0)
    terms = [lit(1), *[col(name).cast("bigint") for name in _HOUSEHOLD_COUNTS]]
    terms.append((col("urbrur") == codes.RURAL).cast("bigint"))

    def sum_cross_products(factor: Column) -> Column:
        return array(*[F.sum(factor * term) for term in terms])

    sums = sample.agg(
        F.count("*").alias("households"),
        array(*[sum_cross_products(term) for term in terms]).alias("gram"),
        array(*[sum_cross_products(weight * term) for term in terms]).alias(
            "weighted_gram"
        ),
        sum_cross_products(weight * log1p("gallons")).alias("moments"),
    ).first()
    coefficients = [None] * len(TERMS)
    if sums.households and _has_full_rank(sums.gram):
        coefficients = np.linalg.solve(sums.weighted_gram, sums.moments).tolist()
    rows = [
        {"term": term, "coefficient": coefficient, "households": sums.households}
        for term, coefficient in zip(TERMS, coefficients)
    ]
    return literal_table(
        household_days.sparkSession,
        rows,
        "term string, coefficient double, households bigint",
    )
