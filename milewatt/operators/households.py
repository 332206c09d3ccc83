"""Distribution of vehicle CO2 by household and geography. Every function takes the output of ``household_days``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, row_number

from milewatt.assumptions import STUDY, Assumptions
from milewatt.functions import codes, energy
from milewatt.operators.ordered import OrderedGroups
from milewatt.workspace import materialize

_ROLLUP_LEVELS = {"region": "census_r", "state": "hhstate", "area": "urbrur"}


def household_footprints(
    days: DataFrame, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Return each household's daily miles, gasoline and CO2, plus CO2 per member where household size is known."""
    co2_kg = energy.gasoline_co2_kg(col("gallons"), assumptions)
    return days.select(
        "houseid",
        "trips",
        "vehicles_used",
        "miles",
        "gallons",
        co2_kg.alias("co2_kg"),
        energy.ratio(co2_kg, codes.positive_or_null(col("hhsize"))).alias(
            "co2_kg_per_member"
        ),
    )


def regional_rollup(days: DataFrame, assumptions: Assumptions = STUDY) -> DataFrame:
    """Roll up household counts and CO2 by region, state and urban or rural area, labelling subtotal levels 'ALL'."""
    # A rollup duplicates each input row once per level, so pre-aggregate households to the finest level first.
    area_totals = days.groupBy(
        *[
            codes.or_unknown(col(name)).alias(level)
            for level, name in _ROLLUP_LEVELS.items()
        ]
    ).agg(
        count("*").alias("households"),
        energy.gasoline_co2_kg(F.sum("gallons"), assumptions).alias("co2_kg"),
    )
    totals = area_totals.rollup(*_ROLLUP_LEVELS).agg(
        F.sum("households").alias("households"), F.sum("co2_kg").alias("co2_kg")
    )
    return totals.fillna(codes.ALL).withColumn(
        "co2_kg_per_household", col("co2_kg") / col("households")
    )


def top_emitters_by_metro(
    days: DataFrame, top_n: int = 10, assumptions: Assumptions = STUDY
) -> DataFrame:
    """Return the ``top_n`` highest-emitting households in each metro area, with their shares of the area's total.

    The window is used only for ranking, which lets Spark keep just each task's top rows before the shuffle. The
    totals come from a separate aggregation, so no task processes an entire metro area.
    """
    emitters = materialize(
        days.filter((col("gallons") > 0) & codes.is_answered(col("hh_cbsa"))).select(
            "hh_cbsa", "houseid", "gallons"
        )
    )
    rank_window = Window.partitionBy("hh_cbsa").orderBy(
        F.round("gallons", 6).desc(), "houseid"
    )
    top_emitters = emitters.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = emitters.groupBy("hh_cbsa").agg(F.sum("gallons").alias("metro_gallons"))
    return top_emitters.join(totals, "hh_cbsa").select(
        "hh_cbsa",
        "place",
        "houseid",
        energy.gasoline_co2_kg(col("gallons"), assumptions).alias("co2_kg"),
        (col("gallons") / col("metro_gallons")).alias("metro_share"),
    )


def emission_deciles(days: DataFrame, assumptions: Assumptions = STUDY) -> DataFrame:
    """Split households into deciles by ascending CO2 and compute each decile's share of the total."""
    fuel = materialize(days.select("gallons", "houseid"))
    ranking = OrderedGroups(fuel, keys=[], order=["gallons", "houseid"])
    decile = (
        call_function("div", 10 * col("position"), col("group_size")).cast("int") + 1
    )
    deciles = (
        ranking.with_position("position")
        .groupBy(decile.alias("decile"))
        .agg(
            count("*").alias("households"),
            F.max("gallons").alias("max_gallons"),
            energy.gasoline_co2_kg(F.sum("gallons"), assumptions).alias("co2_kg"),
        )
    )
    # Unpartitioned windows are safe here because there are at most ten rows.
    cumulative_window = Window.orderBy("decile")
    total = F.sum("co2_kg").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return deciles.select(
        "*",
        energy.ratio(col("co2_kg"), total).alias("co2_share"),
        energy.ratio(F.sum("co2_kg").over(cumulative_window), total).alias(
            "cumulative_share"
        ),
    )
