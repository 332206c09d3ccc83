"""Tests for the ML models, evaluated on held-out households."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when

from milewatt import Tables
from milewatt.models import classifiers, forecast, imputation, learning
from milewatt.plans import energy, modelling
from milewatt.plans.catalog import JOBS, get_job_sql
from milewatt.sources.store import Store
from tests.support import assert_same_rows, make_records, table


def split_train_test(pdf):
    is_held_out = pdf.houseid.str.endswith("0")
    assert (
        not is_held_out[pdf.split == "train"].any()
        and is_held_out[pdf.split == "test"].all()
    )
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def overwrite_test_rows(df, column, value):
    return df.withColumn(
        column, when(col("houseid").endswith("0"), value).otherwise(col(column))
    )


def test_mpg_imputation_beats_mean_baseline_and_fills_missing_values(
    spark, sample, target
):
    predictions = (
        modelling.mpg_imputation(spark, sample, target)
        .toPandas()
        .astype({"observed_mpg": float})
    )
    train, test = split_train_test(predictions)
    assert (
        np.isfinite(predictions.predicted_mpg).all()
        and (predictions.predicted_mpg > 0).all()
    )
    mae = (test.predicted_mpg - test.observed_mpg).abs().mean()
    assert mae <= 0.6 * (train.observed_mpg.mean() - test.observed_mpg).abs().mean()

    vehicles = Tables(spark, sample)["vehicles"]
    imputed = Store(spark, target).read("filled_vehicles")
    assert imputed.where("epatmpg > 0").count() == vehicles.count() == len(predictions)
    assert_same_rows(
        imputed.where("NOT epatmpg_imputed").select(vehicles.columns),
        vehicles.where("epatmpg > 0"),
    )


def test_predict_mpg_handles_high_cardinality_vehicle_models(spark, empty):
    vehicle_model_id = col("id") % 4001
    vehicles = spark.range(60_000).select(
        col("id").cast("string").alias("houseid"),
        (vehicle_model_id % 80).cast("string").alias("makecode"),
        floor(vehicle_model_id / 80).cast("string").alias("modlcode"),
        (12 + pmod(F.hash(vehicle_model_id), lit(30)))
        .cast("decimal(14,5)")
        .alias("epatmpg"),
    )
    predictions = imputation.predict_mpg(
        Tables(spark, empty)["vehicles"].unionByName(vehicles, allowMissingColumns=True)
    )
    predictions_pdf = predictions.selectExpr(
        "houseid", "split", "double(epatmpg)", "predicted_mpg"
    ).toPandas()
    train, test = split_train_test(predictions_pdf)
    assert (test.predicted_mpg - test.epatmpg).abs().mean() <= 0.1 * (
        train.epatmpg.mean() - test.epatmpg
    ).abs().mean()


@pytest.mark.parametrize("job", ["trip_mode_classifier", "over_range_risk"])
def test_classifiers_converge(spark, sample, job, caplog):
    with caplog.at_level(logging.INFO, learning.__name__):
        JOBS[job](spark, sample)
    assert "The fit converged" in caplog.text


def test_non_convergence_is_logged(spark, awkward, caplog, monkeypatch):
    monkeypatch.setattr(learning, "GIVE_UP_AFTER", 2)
    modelling.trip_mode_classifier(spark, awkward)
    assert "had not converged" in caplog.text


def test_trip_miles_imputation_beats_mean_baseline_and_fills_missing_values(
    spark, sample, target
):
    predictions = (
        modelling.trip_miles_imputation(spark, sample, target)
        .toPandas()
        .astype({"observed_miles": float})
    )
    train, test = split_train_test(predictions)
    assert (
        np.isfinite(predictions.predicted_miles).all()
        and (predictions.predicted_miles > 0).all()
    )
    log_mae = np.log(test.predicted_miles / test.observed_miles).abs().mean()
    assert (
        log_mae
        <= 0.6
        * (np.log(train.observed_miles).mean() - np.log(test.observed_miles))
        .abs()
        .mean()
    )
    imputed = Store(spark, target).read("filled_trip_miles")
    assert (
        imputed.where("trpmiles > 0").count()
        == (predictions.split == "missing").sum()
        > 0
    )


def test_trip_mode_classifier_beats_class_prior_log_loss(spark, sample):
    predictions = modelling.trip_mode_classifier(spark, sample).toPandas()
    train, test = split_train_test(predictions)
    assert np.allclose(
        predictions.p_private + predictions.p_active + predictions.p_other, 1
    )
    true_class_prob = test.apply(
        lambda trip: trip[f"p_{trip.observed_mode}"], axis=1
    ).clip(lower=1e-6)
    class_prior = test.observed_mode.map(
        train.observed_mode.value_counts(normalize=True)
    )
    assert -np.log(true_class_prob).mean() <= 0.85 * -np.log(class_prior).mean()


def test_over_range_risk_meets_auc_threshold_and_is_calibrated(spark, data_root):
    _, test = split_train_test(
        modelling.over_range_risk(spark, str(data_root / "sf0.1")).toPandas()
    )
    is_over_range = test.over_range.astype(bool)
    auc = (test.risk.rank()[is_over_range].mean() - (is_over_range.sum() + 1) / 2) / (
        ~is_over_range
    ).sum()
    assert auc >= 0.58
    assert test.risk.mean() == pytest.approx(is_over_range.mean(), abs=0.04)


def test_held_out_labels_do_not_leak_into_mpg_predictions(spark, awkward):
    vehicles = Tables(spark, awkward)["vehicles"]
    baseline, perturbed = (
        imputation.predict_mpg(df)
        .orderBy("houseid", "vehid")
        .select("predicted_mpg")
        .toPandas()
        .predicted_mpg
        for df in (vehicles, overwrite_test_rows(vehicles, "epatmpg", 999))
    )
    assert (baseline > 0).all() and np.allclose(baseline, perturbed, rtol=1e-9, atol=0)


def test_held_out_labels_do_not_leak_into_trip_mode_predictions(spark, awkward):
    trips = Tables(spark, awkward)["trips"]
    baseline, perturbed = (
        classifiers.predict_trip_modes(df)
        .orderBy("houseid", "personid", "tdtrpnum")
        .toPandas()
        .p_active
        for df in (trips, overwrite_test_rows(trips, "trptrans", "23"))
    )
    assert np.allclose(baseline, perturbed, rtol=1e-9, atol=0)


def test_classifier_handles_single_class(spark):
    rows = make_records(
        "houseid personid tdtrpnum trptrans",
        ("1", "01", "01", "23"),
        ("1", "01", "02", None),
    )
    for trip in classifiers.predict_trip_modes(table(spark, "trips", rows)).collect():
        assert (
            trip.p_active > 0.5
            and trip.p_private + trip.p_active + trip.p_other == pytest.approx(1)
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_are_compact_and_non_empty(spark, data_root, target, scale):
    households = modelling.household_travel_segments(
        spark, str(data_root / scale), target
    ).toPandas()
    households = households.merge(
        pd.read_parquet(data_root / scale / "households.parquet"),
        how="outer",
        validate="1:1",
    )
    log_features = np.log1p(
        households[["trips", "miles", "hhsize", "hhvehcnt"]]
        .astype(float)
        .fillna(0)
        .clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(households.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        squared_distances[np.arange(len(households)), households.segment].sum()
        <= 0.4 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == households.segment).mean() >= 0.9
    segment_sizes = (
        Store(spark, target).read("segments").select("segment", "households")
    )
    assert_same_rows(segment_sizes, households.segment.value_counts().items())


def test_forecasts_beat_previous_year_mean_baseline(spark, sample):
    forecasts = (
        energy.energy_series_forecast(spark, sample)
        .toPandas()
        .astype({"actual": float})
    )
    assert (
        np.isfinite(forecasts.forecast).all()
        and (forecasts.groupby(["dataset", "msn"]).size() == 12).all()
    )
    errors = []
    for (dataset, msn), series_pdf in forecasts.dropna().groupby(["dataset", "msn"]):
        history = pd.read_parquet(
            f"{sample}/{dataset}.parquet", filters=[("msn", "=", msn)]
        ).astype({"value": float})
        previous_year_mean = (
            history[history.yyyymm.between(201301, 201312)]
            .groupby("yyyymm")
            .value.max()
            .mean()
        )
        if total_abs_actual := series_pdf.actual.abs().sum():
            errors.append(
                [
                    (predicted - series_pdf.actual).abs().sum() / total_abs_actual
                    for predicted in (series_pdf.forecast, previous_year_mean)
                ]
            )
    forecast_error, baseline_error = np.median(errors, axis=0)
    assert forecast_error <= 0.8 * baseline_error


def test_forecast_captures_seasonality_and_trend_and_ignores_future_values(spark):
    rows = [
        ("SINKING", year * 100 + month, -month * 1.5 ** (year - 2010))
        for year in range(2010, 2014)
        for month in range(1, 13)
        if (year + month) % 5
    ]
    rows += [
        ("SINKING", 201313, 1e6),
        ("SINKING", 201403, 1e6),
        ("ONCE", 201307, 0),
        ("ENDED", 201212, 5),
    ]
    forecasts = forecast.forecast_year(
        {
            "generation": table(
                spark, "generation", make_records("msn yyyymm value", *rows)
            )
        }
    )
    levels = {"SINKING": -(1.5**4), "ONCE": 0}
    expected = [
        (msn, 201400 + month, month * level)
        for msn, level in levels.items()
        for month in range(1, 13)
    ]
    assert_same_rows(forecasts.select("msn", "month", "forecast"), expected)


def test_forecast_uses_full_history(spark):
    rows = [("OLD", 201300 + month, 10) for month in range(1, 12)] + [
        ("OLD", 197512, 70)
    ]
    forecasts = forecast.forecast_year(
        {
            "generation": table(
                spark, "generation", make_records("msn yyyymm value", *rows)
            )
        }
    )
    assert_same_rows(
        forecasts.where("month > 201410").select("month", "forecast"),
        [(201411, 10.0), (201412, 70.0)],
    )


@pytest.mark.parametrize("job", [name for name in JOBS if not get_job_sql(name)])
def test_jobs_without_sql_run_on_empty_tables(spark, empty, job):
    rows = JOBS[job](spark, empty).collect()
    assert [row[1:] for row in rows] == (
        [(None, 0)] * 5 if job == "household_fuel_regression" else []
    )
