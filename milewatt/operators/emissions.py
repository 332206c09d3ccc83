"""National CO2 emissions from household gasoline vehicles, extrapolated from the sampled travel days.

Every table that is broadcast here has at most one row per study month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, call_function, col, count, lit, when

from milewatt.assumptions import STUDY, TRANSPORT_CO2, Assumptions
from milewatt.functions import codes, energy, months
from milewatt.operators.series import monthly_totals
from milewatt.operators.vehicle_days import (
    VEHICLE_DAY_KEY,
    fuelled_days,
    household_days,
    filter_known_distance,
    filter_known_mpg,
)


def filter_study_months(df: DataFrame, assumptions: Assumptions = STUDY) -> DataFrame:
    """Keep rows whose ``tdaydate`` is a study month, and add it as the integer column ``month``."""
    tdaydate = col("tdaydate")
    return df.filter(months.is_study_month(tdaydate, assumptions)).withColumn(
        "month", months.month_number(tdaydate)
    )


def sort_by_month(monthly_df: DataFrame) -> DataFrame:
    """Sort a table of one row per month in a single partition. It is too small to justify ``orderBy``'s sampling pass."""
    return monthly_df.repartition(1).sortWithinPartitions("month")


def households_per_month(
    households: DataFrame, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Count the sampled households in each study month."""
    return (
        filter_study_months(households, assumptions)
        .groupBy("month")
        .agg(count("*").alias("households"))
    )


def expansion_factors(
    households: DataFrame, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Compute each study month's ``multiplier`` from one sampled day to a national month, along with its components."""
    national_households = lit(assumptions.national_households)
    factor_col = "exact_factor" if assumptions.exact_factor else "factor"
    days_col = "calendar_days" if assumptions.calendar_days else "study_days"
    components = {
        "exact_factor": national_households / col("households"),
        "factor": call_function("div", national_households, col("households")),
        "calendar_days": months.calendar_days(col("month")),
        "study_days": months.study_days(col("month")),
    }
    sample_sizes = households_per_month(households, assumptions)
    return sample_sizes.withColumns(components).withColumn(
        "multiplier", col(factor_col) * col(days_col)
    )


def scale_to_national_month(daily_value: Column) -> Column:
    """Scale a one-day sample value to a national monthly total using the row's ``multiplier``."""
    return daily_value * col("multiplier")


def monthly_fuel(daily_fuel: DataFrame, assumptions: Assumptions = STUDY) -> DataFrame:
    """Sum the ``trips`` and ``gallons`` from ``fuelled_days`` per study month."""
    days = filter_study_months(daily_fuel, assumptions)
    return days.groupBy("month").agg(
        F.sum("trips").alias("trips"), F.sum("gallons").alias("gallons")
    )


def with_baseline(
    monthly_df: DataFrame, factors: DataFrame, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Join ``expansion_factors`` to monthly ``gallons`` and add their national CO2 as ``baseline_mt``."""
    baseline = scale_to_national_month(
        energy.gasoline_co2_mt(col("gallons"), assumptions)
    )
    return monthly_df.join(broadcast(factors), "month").withColumn(
        "baseline_mt", baseline
    )


def monthly_baseline(
    trips: DataFrame,
    vehicles: DataFrame,
    households: DataFrame,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Return ``monthly_fuel``, ``expansion_factors`` and ``baseline_mt`` for months with fuel and household data."""
    factors = expansion_factors(households, assumptions)
    return with_baseline(
        monthly_fuel(fuelled_days(trips, vehicles), assumptions), factors, assumptions
    )


def with_transport_share(
    baseline: DataFrame, transport_co2: DataFrame, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Add total transport CO2 as ``transport_mt``, and the baseline's percentage of it as ``share_pct``."""
    study_co2 = transport_co2.filter(col("yyyymm").isin(assumptions.months))
    transport_totals = monthly_totals({"transport_mt": (study_co2, [TRANSPORT_CO2])})
    share = energy.percent(col("baseline_mt"), col("transport_mt"))
    return baseline.join(broadcast(transport_totals), "month").withColumn(
        "share_pct", share
    )


def transport_co2_share(
    baseline: DataFrame, transport_co2: DataFrame, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Return household vehicles' percentage of total transport CO2, sorted by month."""
    share = with_transport_share(baseline, transport_co2, assumptions)
    return sort_by_month(
        share.select("month", "baseline_mt", "transport_mt", "share_pct")
    )


def weighted_baseline(
    households: DataFrame,
    trips: DataFrame,
    vehicles: DataFrame,
    assumptions: Assumptions = STUDY,
) -> DataFrame:
    """Estimate national monthly CO2 with both household sampling weights and uniform weights."""
    weight = col("wthhfin")
    household_days_per_month = months.calendar_days(col("month")) * float(
        assumptions.national_households
    )

    def to_national_co2_mt(mean_gallons: Column) -> Column:
        return (
            energy.gasoline_co2_mt(mean_gallons, assumptions) * household_days_per_month
        )

    sample = filter_study_months(
        households.filter(codes.is_usable_weight(weight)), assumptions
    )
    return (
        household_days(sample, trips, vehicles)
        .groupBy("month")
        .agg(
            count("*").alias("households"),
            to_national_co2_mt(F.sum(weight * col("gallons")) / F.sum(weight)).alias(
                "weighted_mt"
            ),
            to_national_co2_mt(avg("gallons")).alias("uniform_mt"),
        )
    )


def shared_ride_overcount(
    trips: DataFrame, vehicles: DataFrame, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Compute monthly fuel from all reports, deduplicated rides and driver reports, plus the overcount factor.

    Reports with the same vehicle and valid start and end times are deduplicated into one ride. Reports without valid
    times each count as a separate ride; they share the vehicle's null time slot and are summed without deduplication.
    """
    start = codes.minute_of_day(col("strttime"))
    end = codes.minute_of_day(col("endtime"))
    slots = (
        filter_known_distance(trips)
        .groupBy(*VEHICLE_DAY_KEY, (start * codes.MINUTES_PER_DAY + end).alias("slot"))
        .agg(
            count("*").alias("reports"),
            F.sum("trpmiles").alias("reported_miles"),
            F.max("trpmiles").alias("longest_miles"),
            F.sum(when(col("drvr_flg") == codes.YES, col("trpmiles"))).alias(
                "driven_miles"
            ),
        )
    )
    has_valid_times = col("slot").isNotNull()
    days = slots.groupBy(*VEHICLE_DAY_KEY).agg(
        F.sum("reports").alias("reports"),
        F.sum(when(has_valid_times, 1).otherwise(col("reports"))).alias("rides"),
        F.sum("reported_miles").alias("reported"),
        F.sum(
            when(has_valid_times, col("longest_miles")).otherwise(col("reported_miles"))
        ).alias("ride"),
        codes.or_zero(F.sum("driven_miles")).alias("driver"),
    )
    fuel_aggs = [
        F.sum(energy.fuel_gallons(col(miles_col), col("epatmpg"))).alias(
            f"{miles_col}_gallons"
        )
        for miles_col in ("reported", "ride", "driver")
    ]
    monthly_df = (
        filter_study_months(
            days.join(filter_known_mpg(vehicles), VEHICLE_DAY_KEY), assumptions
        )
        .groupBy("month")
        .agg(
            F.sum("reports").alias("reports"), F.sum("rides").alias("rides"), *fuel_aggs
        )
    )
    return monthly_df.withColumn(
        "overcount_factor", col("reported_gallons") / col("ride_gallons")
    )
