"""Classifiers for trip mode and for the risk that a vehicle's daily mileage exceeds a battery's range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    log2,
    when,
)

from milewatt.assumptions import BATTERY_RANGES
from milewatt.functions import codes
from milewatt.functions.text import integer_or_null
from milewatt.models.learning import FeatureSpec, clip, predict_class
from milewatt.operators.vehicle_days import (
    VEHICLE_KEY,
    filter_known_distance,
    vehicle_days,
)
from milewatt.sources.schemas import TRIPS
from milewatt.workspace import materialize

# Transport mode codes for private vehicles and for active travel (cycling and walking).
MODE_GROUPS = {"private": ("01", "02", "03", "04", "07"), "active": ("22", "23")}
MODES = (*MODE_GROUPS, "other")

# Age bucket boundaries: school age, driving age, adulthood and retirement.
_LIFE_STAGES = (5, 16, 21, 65)


def _capped_count(count: Column, max_count: int) -> Column:
    """Cap a reported count at ``max_count`` to group rare large values. Missing-value codes become null."""
    return when(count >= 0, clip(count, 0, max_count))


def predict_trip_modes(trips: DataFrame) -> DataFrame:
    """Return each trip's ``split``, ``observed_mode`` and predicted probability for each of the ``MODES``."""
    mode_code = col("trptrans")
    mode_cases = [
        when(mode_code.isin(*modes), group) for group, modes in MODE_GROUPS.items()
    ]
    labelled = trips.withColumn(
        "observed_mode",
        coalesce(*mode_cases, when(codes.is_all_digits(mode_code), "other")),
    )
    features = FeatureSpec(
        traits={
            "distance": floor(
                log2(clip(codes.positive_or_null(col("trpmiles")), 0.25, 512))
            ),
            "purpose": when(col("whyto") == codes.HOME, col("whyfrom")).otherwise(
                col("whyto")
            ),
            "density": col("hbppopdn"),
            "has_vehicle": _capped_count(col("hhvehcnt"), 1),
            "life_stage": sum(
                (col("r_age") >= age).cast("int") for age in _LIFE_STAGES
            ),
            "licence": col("driver"),
        }
    )
    label = array_position(lit(list(MODES)), col("observed_mode")) - 1
    scored = predict_class(
        labelled,
        [*TRIPS.key, "observed_mode"],
        label,
        len(MODES),
        features,
        penalty=1.0,
    )
    probability_cols = [
        col("chances")[index].alias(f"p_{mode}") for index, mode in enumerate(MODES)
    ]
    return scored.select(*TRIPS.key, "split", "observed_mode", *probability_cols)


def predict_over_range(
    trips: DataFrame, vehicles: DataFrame, range_miles: int = BATTERY_RANGES[0]
) -> DataFrame:
    """Return each vehicle's ``split``, observed ``over_range`` flag and predicted ``risk`` of exceeding the range.

    A single day per vehicle is noisy, so the model is heavily regularized and treats ordinal responses as numeric.
    """
    categorical_cols = ("urbrur", "hbppopdn", "travday", "vehtype")
    count_cols = ("hhsize", "drvrcnt", "wrkcount", "hhvehcnt")
    days = vehicle_days(
        filter_known_distance(trips), vehicles, keep_idle=True
    ).withColumn("over_range", col("mpd") > range_miles)
    labelled = materialize(
        days.select(
            *VEHICLE_KEY, "over_range", "hhfaminc", *categorical_cols, *count_cols
        )
    )
    features = FeatureSpec(
        traits={
            **{name: col(name) for name in categorical_cols},
            "income": ceil(
                codes.positive_or_null(integer_or_null(col("hhfaminc"))) / 6
            ),
        },
        measures={
            f"log_{name}": log1p(_capped_count(col(name), 6)) for name in count_cols
        },
    )
    scored = predict_class(
        labelled,
        [*VEHICLE_KEY, "over_range"],
        col("over_range").cast("int"),
        2,
        features,
        penalty=10.0,
    )
    return scored.select(
        *VEHICLE_KEY, "split", "over_range", col("chances")[1].alias("risk")
    )
