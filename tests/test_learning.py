"""Tests for model accuracy on held-out trips and for leakage of held-out targets into training."""

from __future__ import annotations

from datetime import timedelta
from math import inf, nan
from random import Random

import numpy as np
import pandas as pd
import pytest

from flagfall.learning import (
    anomalies,
    clusters,
    duration,
    fare,
    forecast,
    high_value,
    queries,
)
from flagfall.plans.inputs import staged_trips
from flagfall.plans.trips import stg_taxi_trips
from tests.samples import Trip, at, row_multiset, records, make_trip, write_tables


@pytest.fixture(scope="module")
def known(spark, medium_tables) -> pd.DataFrame:
    """Return staged trips with the targets and filter flags needed to evaluate models independently."""
    trips = (
        staged_trips(spark, medium_tables, "trip_distance")
        .toArrow()
        .to_pandas()
        .set_index("trip_id")
    )
    pickup = trips.pickup_datetime
    dropoff = trips.dropoff_datetime
    return trips.assign(
        fare=trips.fare_usd.astype(float),
        seconds=(dropoff - pickup).dt.total_seconds(),
        minutes=(dropoff.dt.floor("min") - pickup.dt.floor("min")).dt.total_seconds()
        / 60,
        is_measured=trips.trip_distance.between(0, 100, "neither"),
        is_later=pickup >= queries.CUTOFF,
    )


def relative_mae(
    predicted: pd.Series, valid_trips: pd.DataFrame, target_col: str
) -> float:
    """Return the model's holdout MAE divided by that of a baseline predicting the training median."""
    actual = valid_trips[target_col][valid_trips.is_later]
    assert (
        sorted(predicted.index) == sorted(actual.index) and np.isfinite(predicted).all()
    )
    return (predicted - actual).abs().mean() / (
        valid_trips[target_col][~valid_trips.is_later].median() - actual
    ).abs().mean()


def to_pandas_by_trip_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("trip_id")


def test_fare_model_outperforms_median_baseline(spark, medium_tables, known):
    valid_trips = known[
        known.is_measured
        & known.fare.between(0, 500, "neither")
        & known.seconds.between(60, 10800)
    ]
    assert (
        relative_mae(
            to_pandas_by_trip_id(
                queries.fare_model(spark, medium_tables)
            ).predicted_fare,
            valid_trips,
            "fare",
        )
        < 0.4
    )


def test_duration_model_outperforms_median_baseline(spark, medium_tables, known):
    valid_trips = known[known.is_measured & known.minutes.between(1, 180)]
    assert (
        relative_mae(
            to_pandas_by_trip_id(
                queries.duration_model(spark, medium_tables)
            ).predicted_minutes,
            valid_trips,
            "minutes",
        )
        < 0.6
    )


def test_high_value_classifier_exceeds_auc_threshold(spark, medium_tables, known):
    scored = to_pandas_by_trip_id(queries.high_value_classifier(spark, medium_tables))
    assert (
        sorted(scored.index) == sorted(known.index[known.is_later])
        and scored.probability.between(0, 1).all()
    )
    positives = scored.is_high_value.sum()
    negatives = (~scored.is_high_value).sum()
    auc = (
        scored.probability.rank()[scored.is_high_value].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc > 0.75


def test_forecast_outperforms_four_week_mean_baseline(spark, medium_tables, known):
    week = queries.demand_forecast(spark, medium_tables).toArrow().to_pandas()
    counts = known.groupby(
        ["pickup_location_id", known.pickup_datetime.dt.floor("h")]
    ).size()

    def get_lagged_counts(weeks: int) -> np.ndarray:
        lagged_index = pd.MultiIndex.from_arrays(
            [week.pickup_location_id, week.hour_start - timedelta(weeks=weeks)]
        )
        return counts.reindex(lagged_index, fill_value=0).to_numpy()

    assert (
        len(week)
        == 168
        * known.pickup_location_id[
            known.pickup_datetime < queries.FORECAST_START
        ].nunique()
    )
    assert (week.actual_trips == get_lagged_counts(0)).all()
    assert (week.baseline_trips == sum(map(get_lagged_counts, (1, 2, 3, 4))) / 4).all()
    errors = (
        week[["forecast_trips", "baseline_trips"]]
        .sub(week.actual_trips, axis=0)
        .pow(2)
        .sum(skipna=False)
    )
    assert (
        week.forecast_trips >= 0
    ).all() and errors.forecast_trips < errors.baseline_trips


def make_metered_trips(count: int = 900) -> list[Trip]:
    """Generate trips on both sides of the cutoff with a linear tariff and a flat fare from the airport."""
    rng, trips = Random(1), []
    for i in range(count):
        origin = rng.choice([1, 2, 4])
        miles = round(rng.uniform(2, 6), 2)
        minutes = miles * rng.uniform(3, 4)
        price = 70.0 if origin == 4 else round(3 + 2 * miles + 0.5 * minutes, 2)
        pickup = queries.CUTOFF + timedelta(hours=i - count * 2 // 3)
        trips.append(
            make_trip(
                pickup,
                seconds=round(minutes * 60),
                origin=origin,
                fare=price,
                tip=price / 5,
                miles=miles,
            )
        )
    return trips


EDGE_CASE_TRIPS = [
    make_trip(None),
    make_trip("2023-12-30 00:01", miles=nan, fare=nan, tip=inf),
    make_trip("2023-12-30 00:02", seconds=-60, origin=None, fare=-8.0, payment=None),
    make_trip("2024-01-02 00:01", vendor=None, origin=None, destination=None),
    make_trip("2041-01-02 00:01", origin=999, miles=0.001),
]


def make_staged_df(spark, trips):
    extra_cols = ("trip_distance", "payment_type")
    return stg_taxi_trips(records(spark, trips, *extra_cols), extra=extra_cols)


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (fare, "predicted_fare"),
        (duration, "predicted_minutes"),
        (high_value, "probability"),
    ],
)
def test_holdout_targets_do_not_leak_into_saved_model(
    spark, tmp_path, model, prediction
):
    original = [*make_metered_trips(), *EDGE_CASE_TRIPS]
    holdout = [row for row in original if row.pickup and row.pickup >= queries.CUTOFF]
    altered = [
        row._replace(fare=99.0, dropoff=row.dropoff + timedelta(hours=1))
        for row in holdout
    ]
    scores = []
    for name, trips in {
        "honest": original,
        "altered": [*set(original).difference(holdout), *altered],
    }.items():
        model.fit(make_staged_df(spark, trips), queries.CUTOFF, str(tmp_path / name))
        scores.append(
            to_pandas_by_trip_id(
                model.score(make_staged_df(spark, holdout), str(tmp_path / name))
            )[prediction].sort_index()
        )
    assert len(scores[0]) == len(holdout) and np.isfinite(scores[0]).all()
    np.testing.assert_allclose(*scores, rtol=1e-6)


def test_models_learn_tariff_and_speed_despite_edge_case_rows(spark, tmp_path):
    trips = make_metered_trips()
    data_dir = write_tables(
        tmp_path, {"yellow_taxi_trips": [*trips, *trips[::7], *EDGE_CASE_TRIPS]}
    )
    holdout_ids = to_pandas_by_trip_id(
        make_staged_df(spark, [row for row in trips if row.pickup >= queries.CUTOFF])
    ).index

    fares = to_pandas_by_trip_id(queries.fare_model(spark, data_dir)).loc[holdout_ids]
    np.testing.assert_allclose(
        fares.predicted_fare, fares.fare_usd.astype(float), atol=0.25
    )
    durations = to_pandas_by_trip_id(queries.duration_model(spark, data_dir)).loc[
        holdout_ids
    ]
    assert (
        durations.predicted_minutes / durations.duration_minutes - 1
    ).abs().mean() < 0.1
    classified = to_pandas_by_trip_id(
        queries.high_value_classifier(spark, data_dir)
    ).loc[holdout_ids]
    assert ((classified.probability > 0.5) == classified.is_high_value).all()


def test_fare_model_is_robust_to_overcharges(spark, tmp_path):
    trips = make_metered_trips()
    with_outliers = [
        row._replace(fare=row.fare * 6) if i % 20 == 0 else row
        for i, row in enumerate(trips)
    ]
    fare.fit(make_staged_df(spark, with_outliers), queries.CUTOFF, str(tmp_path))
    scored = to_pandas_by_trip_id(
        fare.score(make_staged_df(spark, trips[:600]), str(tmp_path))
    )
    np.testing.assert_allclose(
        scored.predicted_fare, scored.fare_usd.astype(float), atol=0.25
    )


def test_score_requires_saved_model_and_fit_requires_valid_trips(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        fare.score(make_staged_df(spark, EDGE_CASE_TRIPS), str(tmp_path))
    with pytest.raises(ValueError, match="no usable trips"):
        fare.fit(make_staged_df(spark, EDGE_CASE_TRIPS), queries.CUTOFF, str(tmp_path))


def test_holdout_week_does_not_leak_into_forecast(spark):
    trips = [*make_metered_trips(), *EDGE_CASE_TRIPS]
    train_trips = [row for row in trips if row.pickup and row.pickup < queries.CUTOFF]
    forecasts = [
        forecast.forecast_week(make_staged_df(spark, rows), queries.CUTOFF).toArrow()
        for rows in (trips, train_trips)
    ]
    sort_keys = [("pickup_location_id", "ascending"), ("hour_start", "ascending")]
    assert forecasts[0].num_rows == 3 * 168
    np.testing.assert_allclose(
        *[week.sort_by(sort_keys)["forecast_trips"] for week in forecasts]
    )


def test_forecast_uses_history_from_two_years_earlier(spark):
    old_trips = [
        make_trip(queries.CUTOFF - timedelta(weeks=weeks, minutes=-1))
        for weeks in range(104, 130)
    ]
    first_hour_filter = (
        f"pickup_location_id = 1 AND hour_start = TIMESTAMP_NTZ '{queries.CUTOFF}'"
    )
    without_old, with_old = (
        forecast.forecast_week(
            make_staged_df(spark, make_metered_trips() + extra_trips), queries.CUTOFF
        )
        .where(first_hour_filter)
        .first()
        for extra_trips in ([], old_trips)
    )
    assert with_old.forecast_trips > without_old.forecast_trips


def test_fare_model_tracks_multi_year_tariff_increases(spark, tmp_path):
    trips = [
        make_trip(
            row.pickup - timedelta(days=365 * years_ago),
            fare=round(20 - years_ago + 2 * row.miles, 2),
            miles=row.miles,
        )
        for years_ago in range(12)
        for row in make_metered_trips()[:50]
    ]
    fare.fit(make_staged_df(spark, trips), queries.CUTOFF, str(tmp_path))
    scored = to_pandas_by_trip_id(
        fare.score(make_staged_df(spark, trips), str(tmp_path))
    )
    np.testing.assert_allclose(
        scored.predicted_fare, scored.fare_usd.astype(float), atol=0.25
    )


def test_route_prediction_and_anomaly_baseline_approach_flat_fare_with_more_trips(
    spark, tmp_path
):
    flat_fare_trips = [
        make_trip(
            f"2023-11-{day + 1:02}",
            vendor=count,
            seconds=840,
            miles=4.0,
            fare=60.0,
            tip=12.0,
            destination=10 + count,
        )
        for count in range(1, 13)
        for day in range(count)
    ]
    metered_trips = [
        row._replace(vendor=vendor)
        for row in make_metered_trips()
        if row.origin != 4
        for vendor in range(8)
    ]
    trips_df = make_staged_df(spark, metered_trips + flat_fare_trips)
    fare.fit(trips_df, queries.CUTOFF, str(tmp_path))
    scored = to_pandas_by_trip_id(
        fare.score(make_staged_df(spark, flat_fare_trips), str(tmp_path))
    ).join(to_pandas_by_trip_id(anomalies.score_anomalies(trips_df)))
    route_means = scored.groupby("dropoff_location_id")[
        ["predicted_fare", "fare_deviation"]
    ].mean()
    assert (
        np.diff(route_means.predicted_fare) > 0
    ).all() and route_means.predicted_fare.iloc[-1] == pytest.approx(60, 0.01)
    assert (np.diff(route_means.fare_deviation) < 0).all()


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(
        clusters, "_member_means", lambda profiles, centroids: [centroids[0][::-1]]
    )
    with pytest.raises(ArithmeticError, match="do not converge"):
        clusters.cluster_by_demand(
            make_staged_df(spark, [make_trip("2024-01-01 08:00")]), clusters=1
        )


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    defaults = {"seconds": 840, "miles": 4.0, "fare": 18.0, "tip": 3.6}
    injected = {
        "fare": make_trip("2024-02-01", **defaults | {"fare": 90.0, "tip": 18.0}),
        "tip": make_trip("2024-02-02", **defaults | {"tip": 150.0}),
        "duration": make_trip("2024-02-03", **defaults | {"seconds": 86400}),
        "distance": make_trip("2024-02-04", **defaults | {"miles": 400.0}),
    }
    trips_df = make_staged_df(
        spark, [*make_metered_trips(), *EDGE_CASE_TRIPS, *injected.values()]
    )
    scores = (
        to_pandas_by_trip_id(anomalies.score_anomalies(trips_df))
        .join(to_pandas_by_trip_id(trips_df), how="outer")
        .set_index("pickup_datetime")
    )
    assert np.isfinite(scores.anomaly_score).all() and scores.is_anomaly.mean() < 0.011
    for reason, row in injected.items():
        assert (scores.main_reason[row.pickup], scores.is_anomaly[row.pickup]) == (
            reason,
            True,
        )
    assert not scores.is_anomaly[scores.pickup_location_id == 4].any()


def test_clustering_recovers_hourly_demand_profiles_regardless_of_partitioning(spark):
    rng, peak_hours = Random(2), [2, 8, 13, 19]
    hours = {
        location: [
            peak_hours[location % 4] + rng.choice([-1, 0, 0, 1])
            for _ in range(10 + location)
        ]
        for location in range(20)
    }
    trips = [
        make_trip(
            at("2024-01-01") + timedelta(days=day, hours=hour),
            vendor=location,
            origin=location,
        )
        for location in hours
        for day, hour in enumerate(hours[location])
    ]
    trips_df = make_staged_df(
        spark,
        [*trips, make_trip(None), make_trip("2024-01-01", vendor=None, origin=None)],
    )
    actual = sorted(clusters.cluster_by_demand(trips_df).collect())
    labels = np.array([row.cluster for row in actual])
    assert (
        sorted(labels[:4]) == [0, 1, 2, 3]
        and (labels.reshape(5, 4) == labels[:4]).all()
    )

    profiles = np.array(
        [
            np.bincount(hours[location], minlength=24) / len(hours[location])
            for location in hours
        ]
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    np.testing.assert_allclose(
        [row.centre_distance for row in actual],
        np.linalg.norm(profiles - centroids, axis=1),
    )
    assert [row.peak_hour for row in actual] == list(profiles.argmax(axis=1))
    assert row_multiset(
        clusters.cluster_by_demand(trips_df.repartition(5))
    ) == row_multiset(actual)


def test_identical_demand_profiles_form_one_cluster(spark):
    trips = [
        make_trip("2024-01-01 08:00", vendor=location, origin=location)
        for location in range(5)
    ]
    assert row_multiset(
        clusters.cluster_by_demand(make_staged_df(spark, trips)),
        "cluster",
        "centre_distance",
    ) == {(0, 0.0): 5}
