"""Evaluate the machine learning queries on holdout data."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pedalpulse.bikeshare import forecast, models
from pedalpulse.bikeshare.trips import typed_trips
from pedalpulse.functions.times import midnight
from pedalpulse.operators.learning import assign_clusters, fit_linear
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.plans import insights
from pedalpulse.plans.defaults import TRAINING_CUTOFF
from pedalpulse.plans.shared_sql import (
    UNAMBIGUOUS_STATIONS,
    TYPED_TRIPS,
    join_stations_sql,
)
from pedalpulse.schemas import RAW_STATION, TRIP
from pedalpulse.sources.tables import read_tables
from tests.support.compare import assert_rows, connect_duckdb, collect_rows

SCALE_FACTORS = ["sf0.001", "sf0.01"]
HOLDOUT_FILTER = "start_date >= '2014-09-01'"
VALID_DURATION_FILTER = "duration BETWEEN 1 AND 86400"


def fetch_sql_rows(data_dir, sql):
    with connect_duckdb(data_dir) as db:
        return db.sql(sql).fetchall()


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def test_aggregating_duplicate_examples_preserves_least_squares_fit(spark):
    rng = random.Random(3)
    points = [
        (x := rng.choice([0, 0, 0, 1, 2, 5]), 2 * x + rng.gauss(1, 1))
        for _ in range(500)
    ]
    df = create_local_dataframe(spark, points, "x int, y double")
    model = fit_linear(df, {"x": F.col("x")}, F.col("y"), "gaussian")
    slope, intercept = np.polyfit(*zip(*points), deg=1)
    assert (model.weights["x"], model.intercept) == pytest.approx(
        (slope, intercept), abs=1e-3
    )


@pytest.mark.parametrize("family", ["gaussian", "binomial"])
@pytest.mark.parametrize("examples", [[(1, 0)], [(1, 1), (2, 1)], [(1, 0), (2, 1)]])
def test_degenerate_examples_give_finite_scores(spark, family, examples):
    df = create_local_dataframe(spark, examples, "x int, y int")
    features = {"x": F.col("x"), "twin": F.col("x"), "never": F.lit(False)}
    model = fit_linear(df, features, F.col("y"), family)
    assert np.isfinite(collect_rows(df.select(model.score(features)))).all()


@pytest.mark.parametrize("data_set", [*SCALE_FACTORS, "awkward", "empty"])
def test_duration_model(spark, data_sets, data_set):
    data_dir = data_sets[data_set]
    result_df = insights.trip_duration_model(spark, data_dir)
    expected = fetch_sql_rows(
        data_dir,
        f"SELECT id, duration FROM {TYPED_TRIPS} WHERE {VALID_DURATION_FILTER} AND {HOLDOUT_FILTER}",
    )
    assert_rows(result_df.select("id", "duration"), expected)
    pdf = to_pandas(result_df)
    assert pdf.predicted_duration.between(1, 86400).all()
    if data_set in SCALE_FACTORS:
        [(median,)] = fetch_sql_rows(
            data_dir,
            f"SELECT median(duration) FROM {TYPED_TRIPS} WHERE {VALID_DURATION_FILTER} AND NOT {HOLDOUT_FILTER}",
        )
        error = np.abs(np.log(pdf.predicted_duration / pdf.duration)).mean()
        assert error <= 0.8 * np.abs(np.log(median / pdf.duration)).mean()


@pytest.mark.parametrize("data_set", [*SCALE_FACTORS, "awkward", "empty"])
def test_rider_type_model(spark, data_sets, data_set):
    data_dir = data_sets[data_set]
    result_df = insights.rider_type_model(spark, data_dir)
    expected = fetch_sql_rows(
        data_dir,
        f"SELECT id, subscriber_type FROM {TYPED_TRIPS} WHERE {HOLDOUT_FILTER}",
    )
    assert_rows(result_df.select("id", "subscriber_type"), expected)
    pdf = to_pandas(result_df)
    assert pdf.customer_score.between(0, 1).all()
    if data_set in SCALE_FACTORS:
        customer_scores, subscriber_scores = (
            pdf.customer_score[pdf.subscriber_type == rider_type].to_numpy()
            for rider_type in ("Customer", "Subscriber")
        )
        assert (
            np.sign(customer_scores[:, None] - subscriber_scores).mean() + 1
        ) / 2 >= 0.75


@pytest.mark.parametrize(
    ("predict", "answer", "wrong_answer"),
    [
        (models.predict_durations, "duration", 7),
        (models.score_customers, "subscriber_type", "?"),
    ],
)
def test_predictions_have_no_label_leakage(
    spark, data_sets, predict, answer, wrong_answer
):
    trips_df, stations_df = read_tables(
        spark, data_sets["sf0.001"], "trips", "stations"
    )
    trips_df = typed_trips(trips_df).where(VALID_DURATION_FILTER)
    is_holdout = F.col("start_date") >= midnight(TRAINING_CUTOFF)
    mislabeled_df = trips_df.withColumn(
        answer, F.when(is_holdout, wrong_answer).otherwise(F.col(answer))
    )
    expected_df, actual_df = (
        predict(df, stations_df, TRAINING_CUTOFF) for df in (trips_df, mislabeled_df)
    )
    columns = ["id", expected_df.columns[-1]]
    assert_rows(actual_df.select(columns), collect_rows(expected_df.select(columns)))


@pytest.mark.parametrize("data_set", [*SCALE_FACTORS, "awkward", "empty"])
def test_usage_clusters(spark, data_sets, data_set):
    result_df = insights.station_usage_clusters(spark, data_sets[data_set])
    departures_sql = f"SELECT start_terminal, hour(start_date) FROM {TYPED_TRIPS}"
    departures = pd.DataFrame(
        [
            row
            for row in fetch_sql_rows(data_sets[data_set], departures_sql)
            if None not in row
        ],
        columns=["terminal", "hour"],
    )
    assert_rows(
        result_df.drop("cluster_id"), departures.terminal.value_counts().items()
    )
    if data_set != "empty":
        profiles = pd.crosstab(departures.terminal, departures.hour, normalize="index")
        cluster_ids = (
            to_pandas(result_df).set_index("start_terminal").cluster_id[profiles.index]
        )
        assert set(cluster_ids) == {0, 1, 2}
        centroids = profiles.groupby(cluster_ids).mean().to_numpy()
        distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
        assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95


@pytest.mark.parametrize(
    "points",
    [
        [[1.0, 0.0]] * 5,
        [[0.1, 0.9]] * 7 + [[0.3, 0.7]],
        [[0.0, 1.0]] * 999 + [[1e-6, 1.0], [1.0, 0.0]],
    ],
    ids=["one", "two", "three, two of them close"],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, points):
    df = create_local_dataframe(
        spark, [(point,) for point in points], "point array<double>"
    )
    assignments = {
        (tuple(point), n) for point, n in collect_rows(assign_clusters(df, "point", 3))
    }
    assert sorted(n for _, n in assignments) == list(
        range(len(set(map(tuple, points))))
    )


@pytest.mark.parametrize("data_set", [*SCALE_FACTORS, "awkward", "empty"])
def test_demand_forecast(spark, data_sets, data_set):
    cutoff = dt.datetime(2014, 9, 1)
    hour = dt.timedelta(hours=1)
    counts_sql = f"""
        SELECT start_landmark, date_trunc('hour', start_date), count(*)
        FROM {join_stations_sql(TYPED_TRIPS, UNAMBIGUOUS_STATIONS)}
        WHERE start_landmark IS NOT NULL AND start_date >= '2014-08-04' GROUP BY ALL"""
    counts = {
        (landmark, start): n
        for landmark, start, n in fetch_sql_rows(data_sets[data_set], counts_sql)
    }
    hourly_means = {}
    for (landmark, start), n in counts.items():
        if start < cutoff:
            hourly_means[landmark] = hourly_means.get(landmark, 0) + n / 672
    forecast_keys = [
        (landmark, cutoff + n * hour) for landmark in hourly_means for n in range(168)
    ]

    result_df = insights.landmark_demand_forecast(spark, data_sets[data_set])

    assert_rows(
        result_df.drop("predicted_trips"),
        [(*key, counts.get(key, 0)) for key in forecast_keys],
    )
    pdf = to_pandas(result_df)
    assert pdf.predicted_trips.between(0, 1e9).all()
    if data_set in SCALE_FACTORS:
        max_error_ratio = 0.6 if pdf.actual_trips.sum() >= 3000 else 1.2
        baseline_error = (
            (pdf.landmark.map(hourly_means) - pdf.actual_trips) ** 2
        ).sum()
        assert (
            (pdf.predicted_trips - pdf.actual_trips) ** 2
        ).sum() <= max_error_ratio * baseline_error


def test_forecast_ignores_outliers_and_post_cutoff_data(spark):
    def make_trips(day, hour, count):
        start = dt.datetime(2014, 8, 4, hour) + dt.timedelta(days=day)
        return [(1, 60, start, None, 1, None, None, None, None, None, None)] * count

    regular_trips = []
    for day in range(28):
        regular_trips += (
            make_trips(day, 8, 4) if day % 7 < 5 else make_trips(day, 13, 2)
        )
    trips_df = create_local_dataframe(
        spark, regular_trips + make_trips(27, 20, 500) + make_trips(29, 3, 500), TRIP
    )
    stations_df = create_local_dataframe(
        spark, [(1, "Pier", 0.0, 0.0, 9, "Town", None)], RAW_STATION
    )

    forecast_df = forecast.forecast_departures(trips_df, stations_df, TRAINING_CUTOFF)

    expected = [(dt.datetime(2014, 9, day, 8), 4.0) for day in range(1, 6)]
    expected += [(dt.datetime(2014, 9, day, 13), 2.0) for day in (6, 7)]
    nonzero_df = forecast_df.where("predicted_trips > 0")
    assert_rows(nonzero_df.select("hour_start", "predicted_trips"), expected)
