"""Tests for sensor rules and for sensor streaming jobs across batches, restarts and crashes.

The malformed lines are synthetic.
"""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pedalpulse.jobs import sensors as jobs
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.schemas import RAW_READING, READING
from pedalpulse.sensors import audit, states
from pedalpulse.sensors.synthetic import synthetic_readings
from pedalpulse.streaming.dedup import (
    deduplicate_stream,
    deduplicate_within_arrow_batches,
)
from pedalpulse.streaming.sinks import get_ingest_table
from tests.support.compare import assert_rows
from tests.support.feeds import (
    SINGLE_FILE_OPTIONS,
    POLLING_OPTIONS,
    get_batch_sizes,
    deliver_lines,
    deliver_rows,
    remove_last_commit,
)


def from_epoch_seconds(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def make_reading(reading_id, sensor_type, epoch_seconds, value, sensor_id=1):
    return reading_id, sensor_id, sensor_type, str(epoch_seconds * 10**6), None, value


@pytest.fixture
def run(spark, feed, output):
    def run_to_completion(job, pattern="", **kwargs):
        return job(
            spark, str(feed / pattern), str(output), SINGLE_FILE_OPTIONS, **kwargs
        ).wait()

    return run_to_completion


def test_sensor_nodes_accept_custom_rules(spark):
    values_by_type = {"temp": "101", "humidity": "80", "door": "open"}
    rows = [
        make_reading(n, sensor_type, 0, value)
        for n, (sensor_type, value) in enumerate(values_by_type.items(), 1)
    ]
    rules = {
        "temp": lambda value: F.when(states.parse_temperature(value) >= 100, "melting"),
        "humidity": lambda value: value.try_cast("int") > 70,
    }
    nodes_df = states.to_sensor_nodes(
        create_local_dataframe(spark, rows, RAW_READING), rules
    )
    assert_rows(
        nodes_df.select("id", "state.s_value"), [(1, "melting"), (2, "true"), (3, None)]
    )


@pytest.mark.parametrize("kind", ["Door", None])
def test_strict_mode_fails_on_sensor_type_without_rule(spark, kind):
    known_type_rows = [make_reading(1, "temp", 0, "hot")]
    assert states.to_sensor_nodes(
        create_local_dataframe(spark, known_type_rows, RAW_READING), strict=True
    ).toArrow()
    unknown_type_df = create_local_dataframe(
        spark, [make_reading(1, kind, 0, "open")], RAW_READING
    )
    with pytest.raises(Exception, match=f"no rule for sensor type {kind or 'null'}"):
        states.to_sensor_nodes(unknown_type_df, strict=True).collect()


def test_tag_audit_returns_one_row_per_expected_tag(spark):
    readings = [(1, 1, "door", "0", tag, "open") for tag in ("String", "String", None)]
    expected_tags = [
        ("door", "String"),
        ("door", "String"),
        ("door", None),
        (None, "String"),
    ]
    tag_counts_df = audit.count_expected_tags(
        create_local_dataframe(spark, readings, RAW_READING),
        create_local_dataframe(
            spark, expected_tags, "s_type string, value_type string"
        ),
    )
    expected_counts = [(3, 2), (3, 2), (3, 0), (0, 0)]
    assert_rows(
        tag_counts_df,
        [row + counts for row, counts in zip(expected_tags, expected_counts)],
    )


def test_window_counts_include_matching_folders_across_restart(run, feed):
    deliver_lines(feed / "a.csv" / "1", "1,1,temp,4999999,Double,100.0", "1,Bob,23")
    deliver_lines(feed / "a.csv" / "2", "2,1,Door,5000000,String,open")
    deliver_lines(feed / "unrelated" / "1", "3,1,temp,0,Double,100")
    assert get_batch_sizes(run(jobs.start_window_counts, "*.csv")) == [2, 1]
    deliver_lines(feed / "b.csv" / "1", "4,1,temp,0,Double,1e2")
    assert_rows(
        run(jobs.start_window_counts, "*.csv").result(),
        [
            (from_epoch_seconds(0), from_epoch_seconds(5), "temp", "melting", 2),
            (from_epoch_seconds(5), from_epoch_seconds(10), "Door", None, 1),
        ],
    )


def test_states_are_emitted_exactly_once_after_crash(run, feed, output):
    deliver_lines(feed / "a.csv" / "1", '1,1,door,1000999,String,"stuck, half open"')
    run(jobs.start_states, "*.csv")
    remove_last_commit(output)
    deliver_lines(feed / "b.csv" / "1", "2,1,temp,0,Double,101")
    assert_rows(
        run(jobs.start_states, "*.csv").result(),
        [
            ("vending", "door", "stuck, half open", from_epoch_seconds(1)),
            ("vending", "temp", "ok", from_epoch_seconds(0)),
        ],
    )


def test_lenient_restart_after_strict_ingest_failure_loses_no_data(
    spark, run, feed, output
):
    deliver_lines(feed / "a.csv" / "1", "1,1,door,0,String, open ", "1,Bob,23")
    with pytest.raises(
        StreamingQueryException, match="wrong_field_count in .*a.csv/1: 1,Bob,23"
    ):
        run(jobs.start_ingest, "*.csv", strict=True)

    ingested_df = run(jobs.start_ingest, "*.csv").result()

    assert_rows(
        ingested_df, [(1, 1, "door", from_epoch_seconds(0), "String", " open ")]
    )
    assert_rows(
        get_ingest_table(spark, str(output), READING).rejects().select("line"),
        [("1,Bob,23",)],
    )


def test_window_and_slide_durations_are_independent(run, feed):
    deliver_rows(feed / "1", "sensor_readings", make_reading(1, "door", 7, "open"))
    deliver_rows(feed / "2", "sensor_readings", make_reading(2, "door", 0, "open"))
    counts_df = run(
        jobs.start_sliding_counts, window="7 seconds", slide="3 seconds"
    ).result()
    assert_rows(
        counts_df.select("window_start", "window_end", "reading_count"),
        [
            (from_epoch_seconds(start), from_epoch_seconds(start + 7), 1)
            for start in (-6, -3, 0, 3, 6)
        ],
    )


def test_deduplicates_across_restart(run, feed, output):
    original_row = make_reading(1, "door", 0, None)
    all_null_row = (None,) * 6
    deliver_rows(
        feed / "1", "sensor_readings", original_row, original_row, all_null_row
    )
    assert_rows(run(jobs.start_dedup).result(), [original_row, all_null_row])

    remove_last_commit(output)
    distinct_row = make_reading(1, "door", 0, "")
    deliver_rows(
        feed / "2", "sensor_readings", all_null_row, distinct_row, original_row
    )
    assert_rows(
        run(jobs.start_dedup).result(), [original_row, all_null_row, distinct_row]
    )


def test_duplicates_are_reduced_before_shuffle(spark):
    duplicates_df = spark.range(100_000, numPartitions=4).select(
        F.when(F.col("id") == 7, "once")
    )
    assert deduplicate_within_arrow_batches(duplicates_df).count() < 20
    assert_rows(deduplicate_stream(duplicates_df), [("once",), (None,)])


def test_older_reading_does_not_overwrite_newer_state(run, feed, output):
    door_reading = make_reading(5, "door", 9, "open")
    temp_reading = make_reading(5, "temp", 9, "20")
    deliver_rows(feed / "1", "sensor_readings", door_reading, temp_reading)
    run(jobs.start_latest_states)
    remove_last_commit(output)
    deliver_rows(
        feed / "2",
        "sensor_readings",
        make_reading(9, "door", 8, "older"),
        make_reading(None, "door", 9, "without an id"),
        make_reading(6, "temp", 9, "100"),
        make_reading(7, "temp", 10, "unreadable"),
    )
    latest_df = run(jobs.start_latest_states).result()
    assert_rows(
        latest_df.select("s_name", "s_value"), [("door", "open"), ("temp", "melting")]
    )


def test_streaming_count_picks_up_newly_published_folders(spark, feed, output):
    manual_df = create_local_dataframe(
        spark, [make_reading(1, "door", 0, 'two\n"lines"')], RAW_READING
    )
    generated_df = synthetic_readings(
        spark, 0, 500, time=F.timestamp_seconds(F.lit(60))
    )
    with jobs.start_published_counts(
        spark, f"{feed}/*", str(output), POLLING_OPTIONS
    ) as job:
        jobs.publish_readings(manual_df, f"{feed}/first.csv")
        job.catch_up()
        assert_rows(
            job.result(),
            [(from_epoch_seconds(0), from_epoch_seconds(5), "door", 'two\n"lines"', 1)],
        )
        jobs.publish_readings(generated_df, f"{feed}/second.csv")
        job.catch_up()
        assert_rows(job.result().agg(F.sum("reading_count")), [(501,)])


@pytest.mark.parametrize("pattern", ["*", "*.csv", ""])
@pytest.mark.parametrize("job", [jobs.start_published_counts, jobs.start_window_counts])
def test_partially_published_folder_is_not_read(spark, run, feed, job, pattern):
    def interrupt_before_rename(*_):
        assert_rows(run(job, pattern).result(), [])
        raise InterruptedError

    readings_df = create_local_dataframe(
        spark, [make_reading(1, "door", 0, "open")], RAW_READING
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("pedalpulse.storage.Location.move_to", interrupt_before_rename)
        jobs.publish_readings(readings_df, f"{feed}/first.csv")
    jobs.publish_readings(readings_df, f"{feed}/first.csv")
    assert run(job, pattern).result().count() == 1
