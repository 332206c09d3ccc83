"""Jobs that fit statistical and machine learning models to the travel tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from milewatt.models import (
    classifiers,
    estimates,
    imputation,
    raking,
    segments,
    weibull,
)
from milewatt.sources.schemas import VEHICLES
from milewatt.sources.store import publish_tables
from milewatt.sources.tables import Tables
from milewatt.workspace import literal_table, materialize, resolve_output_folder


def electric_share_bootstrap(
    spark: SparkSession, location: str, seed: int = 0
) -> DataFrame:
    """Estimate plug-in hybrids' potential electric share of miles, with a bootstrap error and confidence interval."""
    tables = Tables(spark, location)
    return estimates.electric_share_bootstrap(
        tables["trips"], tables["vehicles"], seed=seed
    )


def rake_household_weights(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Rake household weights to the national control totals and write the convergence status to ``raking_report``."""
    tables = Tables(spark, location)
    result = raking.rake(tables["households"], tables["control_totals"])
    metrics = {"passes": result.passes, "totals_met": result.totals_met}
    report = literal_table(spark, [metrics], "passes int, totals_met boolean")
    publish_tables(
        {"raking_report": report}, resolve_output_folder(spark, target, "raking")
    )
    return result.weights


def daily_miles_weibull_fit(spark: SparkSession, location: str) -> DataFrame:
    """Fit a Weibull distribution to daily vehicle miles by state and estimate the probability of exceeding 84 miles."""
    tables = Tables(spark, location)
    return weibull.fit_daily_miles(tables["trips"], tables["vehicles"])


def mpg_imputation(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write the vehicles with missing fuel economy imputed, and return their observed and predicted MPG."""
    imputed_vehicles = imputation.impute_mpg(
        imputation.predict_mpg(Tables(spark, location)["vehicles"])
    )
    store = publish_tables(
        {"filled_vehicles": imputed_vehicles},
        resolve_output_folder(spark, target, "mpg_imputation"),
    )
    observed_mpg = when(~col("epatmpg_imputed"), col("epatmpg")).alias("observed_mpg")
    return store.read("filled_vehicles").select(
        *VEHICLES.key, "split", observed_mpg, "predicted_mpg"
    )


def trip_miles_imputation(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Impute and write missing trip miles, and return every trip's observed and predicted miles."""
    predictions = materialize(
        imputation.predict_trip_miles(Tables(spark, location)["trips"])
    )
    imputed_miles = imputation.filled_trip_miles(predictions)
    publish_tables(
        {"filled_trip_miles": imputed_miles},
        resolve_output_folder(spark, target, "trip_miles_imputation"),
    )
    return predictions


def trip_mode_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Predict each trip's travel mode probabilities: private vehicle, walking or cycling, and other."""
    return classifiers.predict_trip_modes(Tables(spark, location)["trips"])


def over_range_risk(spark: SparkSession, location: str) -> DataFrame:
    """Predict each vehicle's probability of exceeding an 84-mile range in a day from vehicle and household features."""
    tables = Tables(spark, location)
    return classifiers.predict_over_range(tables["trips"], tables["vehicles"])


def household_travel_segments(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Cluster households into six segments by size, vehicles and travel, and write a segment summary."""
    tables = Tables(spark, location)
    segmented = segments.segment_households(tables["households"], tables["trips"])
    publish_tables(
        {"segments": segments.segment_summary(segmented)},
        resolve_output_folder(spark, target, "segments"),
    )
    return segmented.select("houseid", "trips", "miles", "segment")
