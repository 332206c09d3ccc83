"""Model-based imputation of missing fuel economy and trip distance responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, floor, log, when

from milewatt.functions.codes import positive_or_null
from milewatt.models.classifiers import MODE_GROUPS
from milewatt.models.learning import MISSING, FeatureSpec, clip, predict_amount
from milewatt.sources.schemas import TRIPS, VEHICLES


def predict_mpg(vehicles: DataFrame) -> DataFrame:
    """Add ``split`` and ``predicted_mpg`` to each vehicle, predicting from type, powertrain, make, model and year."""
    year = positive_or_null(col("vehyear"))
    age = when(col("vehage") >= 0, col("vehage"))
    categorical_cols = {
        name: col(name) for name in ("vehtype", "hybrid", "fueltype", "makecode")
    }
    features = FeatureSpec(
        traits={
            **categorical_cols,
            "model": concat_ws("/", "makecode", "modlcode"),
            "dated_by": when(year.isNotNull(), "year").when(age.isNotNull(), "age"),
        },
        measures={
            "decades_after_2000": clip(year - 2000, -50, 50) / 10,
            "decades_old": when(year.isNull(), clip(age, 0, 50) / 10),
        },
    )
    predictions = predict_amount(
        vehicles,
        vehicles.columns,
        positive_or_null(col("epatmpg")),
        features,
        typical=22.0,
    )
    return predictions.withColumnRenamed("predicted", "predicted_mpg")


def impute_mpg(predictions: DataFrame) -> DataFrame:
    """Impute missing ``epatmpg`` values in the output of ``predict_mpg`` and flag them with ``epatmpg_imputed``."""
    is_missing = col("split") == MISSING
    imputed_mpg = col("predicted_mpg").try_cast(VEHICLES.field("epatmpg").data_type)
    return predictions.withColumns(
        {
            "epatmpg": when(is_missing, imputed_mpg).otherwise(col("epatmpg")),
            "epatmpg_imputed": is_missing,
        }
    )


def predict_trip_miles(trips: DataFrame) -> DataFrame:
    """Return each trip's ``split``, ``observed_miles`` and ``predicted_miles``, using duration, mode, purpose and area.

    Distance is modelled as a power of duration, with an exponent per mode group since cars go faster on longer trips.
    """
    minutes = coalesce(
        positive_or_null(col("trvlcmin")), positive_or_null(col("trvl_min"))
    )
    log_minutes = log(clip(F.round(minutes), 1, 1440))
    mode_interactions = {
        f"log_minutes_{group}": when(col("trptrans").isin(*modes), log_minutes)
        for group, modes in MODE_GROUPS.items()
    }
    categorical_cols = {name: col(name) for name in ("whyto", "urbrur")}
    features = FeatureSpec(
        traits={
            **categorical_cols,
            "mode": concat_ws("/", "trptrans", when(minutes.isNull(), "untimed")),
            "duration": floor(2 * log_minutes),
        },
        measures={"log_minutes": log_minutes, **mode_interactions},
    )
    labelled = trips.withColumn("observed_miles", positive_or_null(col("trpmiles")))
    predictions = predict_amount(
        labelled,
        [*TRIPS.key, "observed_miles"],
        col("observed_miles"),
        features,
        typical=4.0,
    )
    return predictions.select(
        *TRIPS.key, "split", "observed_miles", col("predicted").alias("predicted_miles")
    )


def filled_trip_miles(predictions: DataFrame) -> DataFrame:
    """Return the key and imputed ``trpmiles`` of each trip missing a distance in the ``predict_trip_miles`` output."""
    imputed_miles = col("predicted_miles").try_cast(TRIPS.field("trpmiles").data_type)
    return predictions.filter(col("observed_miles").isNull()).select(
        *TRIPS.key, imputed_miles.alias("trpmiles")
    )
