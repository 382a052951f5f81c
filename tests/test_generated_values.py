"""Test generated timestamps, random distributions and seeded reproducibility."""

import datetime as dt
import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pedalpulse.plans import records, sensors
from pedalpulse.sensors.synthetic import synthetic_readings
from pedalpulse.sources.tables import read_table
from tests.support.awkward import write_tables
from tests.support.compare import assert_rows, collect_rows
from tests.support.plans import settings


def assert_distributed(values, probabilities):
    """Assert that only listed values occur, each within about six sigma of its expected count."""
    counts = Counter(values)
    assert set(counts) <= set(probabilities)
    for value, probability in probabilities.items():
        expected = counts.total() * probability
        assert abs(counts[value] - expected) <= 6 * math.sqrt(expected) + 2, value


def utc_now():
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def test_random_columns_are_independent_even_for_duplicate_rows(spark, tmp_path):
    ids = [-11] * 30_000 + list(range(-100, 30_000))
    data_dir = write_tables(tmp_path, {"people": [(n, "Ada", 30, 170.0) for n in ids]})
    rows = collect_rows(records.random_columns(spark, data_dir))

    person_ids, samples, departments, ages, keys = zip(*rows)
    assert sorted(person_ids) == sorted(ids)
    assert all(
        key in (None, math.fmod(person_id, 8))
        for person_id, key in zip(person_ids, keys)
    )
    pairs = itertools.product(range(3), range(20, 60))
    assert_distributed(zip(departments, ages), dict.fromkeys(pairs, 1 / 120))
    assert_distributed(
        ((int(sample * 10), key is None) for sample, key in zip(samples, keys)),
        {
            (decile, is_null): 0.005 if is_null else 0.095
            for decile in range(10)
            for is_null in (True, False)
        },
    )


def test_random_columns_depend_only_on_seed(spark, data_sets):
    data_dir = data_sets["awkward"]
    baseline = collect_rows(records.random_columns(spark, data_dir, seed=5))
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf_overrides):
        assert_rows(records.random_columns(spark, data_dir, seed=5), baseline)
    assert not set(collect_rows(records.random_columns(spark, data_dir, seed=6))) & set(
        baseline
    )


@pytest.mark.parametrize("data_set", ["sf0.01", "empty"])
def test_synthetic_readings_match_source_row_count(spark, data_sets, data_set):
    start_time = utc_now()
    rows = collect_rows(sensors.synthetic_readings(spark, data_sets[data_set]))
    row_count = read_table(spark, data_sets[data_set], "sensor_readings").count()

    assert sorted(row[0] for row in rows) == list(range(1, row_count + 1))
    assert all(start_time <= row[3] == rows[0][3] <= utc_now() for row in rows)
    probabilities = {("door", "String", "open"): 0.5, ("door", "String", "close"): 0.5}
    probabilities |= {
        ("temp", "Double", str(n)): 0.1 if n == 100 else 0.009 for n in range(101)
    }
    assert_distributed(
        ((sensor, kind, tag, value) for _, sensor, kind, _, tag, value in rows),
        {
            (sensor, *value): p / 4
            for sensor in (123, 456)
            for value, p in probabilities.items()
        },
    )


def test_synthetic_reading_depends_only_on_id_and_seed(spark):
    def generate_readings(start, end, seed=1):
        return synthetic_readings(
            spark, start, end, seed=seed, time=F.timestamp_seconds("id")
        )

    baseline = collect_rows(generate_readings(0, 300))
    assert_rows(generate_readings(0, 77).union(generate_readings(77, 300)), baseline)
    assert collect_rows(generate_readings(0, 300, seed=2)) != baseline


def test_all_readings_get_same_current_timestamp(spark, data_sets):
    start_time = utc_now()
    stamped_df = sensors.stamp_readings(spark, data_sets["awkward"])
    (timestamp,) = {row[-1] for row in collect_rows(stamped_df)}
    assert start_time <= timestamp <= utc_now()
    readings_df = read_table(spark, data_sets["awkward"], "sensor_readings")
    assert_rows(
        stamped_df.drop("stamped_at"),
        collect_rows(readings_df.select("id", "sensor", "ev_ts")),
    )
