"""Test door alerts across micro-batches, late data and crash recovery, using synthetic readings."""

import datetime as dt
import random

from pedalpulse.jobs.door_alerts import start_door_alerts
from pedalpulse.plans.sensors_sql import DOOR_LEFT_OPEN_ALERTS
from pedalpulse.streaming.options import StreamOptions
from tests.support.awkward import write_tables
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.feeds import (
    SINGLE_FILE_OPTIONS,
    action_time,
    deliver_rows,
    remove_last_commit,
)


def make_door_reading(sensor, minute, value, reading_id=1):
    micros = (action_time(minute) - dt.datetime(1970, 1, 1)) // dt.timedelta(
        microseconds=1
    )
    return reading_id, sensor, "door", str(micros), "String", value


def test_alert_is_raised_closed_corrected_and_retracted(spark, feed, output, capsys):
    steps = [
        (
            [make_door_reading(1, 10, "Open"), make_door_reading(2, 40, "close")],
            [],
            False,
        ),
        (
            [make_door_reading(2, 41, "close")],
            [(1, action_time(10), None, 1_860)],
            True,
        ),
        (
            [make_door_reading(2, 999, "ajar")],
            [(1, action_time(10), None, 1_860)],
            False,
        ),
        (
            [make_door_reading(1, 200, "close")],
            [(1, action_time(10), action_time(200), 11_400)],
            False,
        ),
        (
            [make_door_reading(1, 5, "open")],
            [(1, action_time(5), action_time(200), 11_700)],
            True,
        ),
        ([make_door_reading(1, 35, "close")], [], False),
    ]
    options = StreamOptions(interval="0 seconds")
    with start_door_alerts(spark, str(feed), str(output), options) as job:
        for index, (readings, expected_alerts, should_print) in enumerate(steps):
            deliver_rows(feed / str(index), "sensor_readings", *readings)
            job.catch_up()
            assert_rows(job.result(), expected_alerts)
            assert ("\n|1 " in capsys.readouterr().out) == should_print


def test_stream_matches_batch_result_after_late_data_and_crash(
    spark, feed, output, tmp_path
):
    rng = random.Random(6)
    batches = [[] for _ in range(4)]
    for _ in range(900):
        minute = rng.randrange(0, 400, 5)
        value = rng.choice(["open", "open", "close"])
        arrival_batch = minute // 100 if rng.random() < 0.9 else rng.randrange(4)
        batches[arrival_batch].append(
            make_door_reading(
                rng.randrange(40), minute, value, rng.choice([None, 1, 2])
            )
        )
    for index, readings in enumerate(batches):
        deliver_rows(feed / str(index), "sensor_readings", *readings)
        if index == 1:
            start_door_alerts(spark, str(feed), str(output), SINGLE_FILE_OPTIONS).wait()
            remove_last_commit(output)

    alerts_df = (
        start_door_alerts(spark, str(feed), str(output), SINGLE_FILE_OPTIONS)
        .wait()
        .result()
    )

    tables = {
        "sensor_readings": [
            (*reading, 1) for readings in batches for reading in readings
        ]
    }
    assert not alerts_df.isEmpty()
    assert_matches_sql(alerts_df, write_tables(tmp_path, tables), DOOR_LEFT_OPEN_ALERTS)
