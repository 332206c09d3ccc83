"""Fit a Weibull distribution to each state's daily vehicle miles by maximum likelihood.

The ``depth`` column is a normalized log ratio: ln(maximum daily miles / this day's miles), divided by its state mean.
The likelihood is maximized where the sum over all days of exp(-t * depth) * (t * (1 - depth) - 1) is zero, and the
shape is t divided by the mean log ratio. The root t lies between 1 and 1 + ln(days). Newton's method solves for all
states at once, with one aggregation over their distinct distances per iteration, and falls back to bisection when a
step would leave the bracket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, when

from milewatt.assumptions import BATTERY_RANGES
from milewatt.functions.codes import or_unknown
from milewatt.operators.joins import broadcast_or_salted_join
from milewatt.operators.vehicle_days import filter_known_distance, vehicle_days
from milewatt.workspace import materialize

_TOLERANCE = 1e-9


def _newton_step(distances: DataFrame, states: DataFrame) -> DataFrame:
    """Run one Newton or bisection iteration per state, updating ``guess`` and its bracket.

    The previous guess is stored as ``root``, and the sum of weights at that value as ``mass``.
    """
    guess = col("guess")
    norm_log_ratio = col("depth")
    weight = col("count") * exp(-guess * norm_log_ratio)
    moments = (
        broadcast_or_salted_join(distances, states, ["state"], ["mpd"])
        .withColumn("depth", log(col("longest") / col("mpd")) / col("mean_log_ratio"))
        .groupBy(
            "state", "vehicles", "longest", "mean_log_ratio", "guess", "low", "high"
        )
        .agg(
            F.sum(weight).alias("mass"),
            (F.sum(weight * norm_log_ratio) / F.sum(weight)).alias("mean"),
            (F.sum(weight * norm_log_ratio * norm_log_ratio) / F.sum(weight)).alias(
                "square"
            ),
        )
    )
    slope = 1 / guess - 1 + col("mean")
    low = when(slope > 0, guess).otherwise(col("low"))
    high = when(slope > 0, col("high")).otherwise(guess)
    newton = guess + slope / (1 / guess**2 + col("square") - col("mean") ** 2)
    candidate = when(
        ((newton > low) & (newton < high)) | (newton == guess), newton
    ).otherwise((low + high) / 2)
    next_guess = when(F.abs(candidate / guess - 1) > _TOLERANCE, candidate).otherwise(
        guess
    )
    return moments.withColumns(
        {"root": guess, "guess": next_guess, "low": low, "high": high}
    )


def fit_daily_miles(
    trips: DataFrame,
    vehicles: DataFrame,
    range_miles: int = BATTERY_RANGES[0],
    min_distinct_distances: int = 10,
) -> DataFrame:
    """Return each state's Weibull ``shape``, ``scale_miles`` and fitted share of days exceeding ``range_miles``.

    States with too few distinct distances are excluded.
    """
    days = vehicle_days(filter_known_distance(trips), vehicles)
    distances = materialize(
        days.groupBy(
            or_unknown(col("hhstate")).alias("state"),
            col("mpd").cast("double").alias("mpd"),
        ).count()
    )
    states = distances.groupBy("state").agg(
        count("*").alias("distances"),
        F.sum("count").alias("vehicles"),
        F.max("mpd").alias("longest"),
        (log(F.max("mpd")) - F.sum(col("count") * log("mpd")) / F.sum("count")).alias(
            "mean_log_ratio"
        ),
    )
    bracket = {"low": lit(1.0), "guess": lit(1.5), "high": 1 + log("vehicles")}
    states = materialize(
        states.filter(col("distances") >= max(min_distinct_distances, 2)).withColumns(
            bracket
        )
    )
    while True:
        states = materialize(_newton_step(distances, states))
        if states.filter(col("guess") != col("root")).isEmpty():
            break
    shape = col("root") / col("mean_log_ratio")
    scale = col("longest") * (col("mass") / col("vehicles")) ** (1 / shape)
    share = exp(-((range_miles / scale) ** shape)).alias(f"share_over_{range_miles}")
    return states.select(
        "state", "vehicles", shape.alias("shape"), scale.alias("scale_miles"), share
    )
