"""K-means clustering of households by size, vehicle count and travel."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from milewatt.functions.codes import or_zero, positive_or_null
from milewatt.workspace import materialize, run_concurrently

FEATURES = ("trips", "miles", "hhsize", "hhvehcnt")

_KMEANS_RUNS = 4


def _log_feature(name: str) -> Column:
    return log1p(greatest(col(name).cast("double"), lit(0.0)))


def _standardize_features(profiles: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed feature, or 0 for a constant feature."""
    logs = [_log_feature(name) for name in FEATURES]
    moments = profiles.agg(*[struct(avg(log), stddev_pop(log)) for log in logs]).first()
    return [
        (log - mean) / stddev if stddev else lit(0.0)
        for log, (mean, stddev) in zip(logs, moments)
    ]


def _fit_centroids(
    profiles: DataFrame, features: list[Column], num_segments: int, seed: int
) -> list[list[float]]:
    """Return the sorted centroids of the lowest-cost k-means run on distinct points, weighted by household count."""
    point_counts = profiles.groupBy(array(*features).alias("point")).agg(
        count("*").alias("weight")
    )
    points = materialize(
        point_counts.select(array_to_vector("point").alias("features"), "weight")
    )
    if points.isEmpty():
        return [[0.0] * len(features)]
    estimators = [
        KMeans(k=num_segments, weightCol="weight", seed=seed + run, tol=1e-2)
        for run in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def segment_households(
    households: DataFrame, trips: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each household's ``FEATURES`` and ``segment``, numbered from 0 in order of fewest to most trips."""
    trip_totals = trips.groupBy("houseid").agg(
        count("*").alias("trips"),
        F.sum(positive_or_null(col("trpmiles"))).alias("miles"),
    )
    joined = households.join(trip_totals, "houseid", "left")
    profiles = materialize(
        joined.select("houseid", *[or_zero(col(name)).alias(name) for name in FEATURES])
    )
    scaled_features = _standardize_features(profiles)
    scaled_df = profiles.withColumns(
        {f"scaled_{name}": feature for name, feature in zip(FEATURES, scaled_features)}
    )
    distances = array(
        *[
            sum(
                (col(f"scaled_{name}") - coordinate) ** 2
                for name, coordinate in zip(FEATURES, centroid)
            )
            for centroid in _fit_centroids(
                profiles, scaled_features, num_segments, seed
            )
        ]
    )
    nearest = array_position("distances", array_min("distances")).cast("int") - 1
    return scaled_df.withColumn("distances", distances).select(
        "houseid", *FEATURES, nearest.alias("segment")
    )


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Return each segment's household count and feature means, on both the original and ln(1 + x) scales."""
    return segmented.groupBy("segment").agg(
        count("*").alias("households"),
        *[
            avg(greatest(col(name).cast("double"), lit(0.0))).alias(f"mean_{name}")
            for name in FEATURES
        ],
        *[avg(_log_feature(name)).alias(f"mean_log_{name}") for name in FEATURES],
    )
