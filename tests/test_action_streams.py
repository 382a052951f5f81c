"""Tests for the action feed streaming jobs: micro-batches, late data, restarts and failures.

The malformed lines are synthetic.
"""

import datetime as dt
import re

import pytest
from pyspark.errors import StreamingQueryException

from pedalpulse.jobs import actions as jobs
from pedalpulse.plans.actions import action_counts_bounded_state
from pedalpulse.plans.shared_sql import window_columns_sql
from pedalpulse.schemas import ACTION
from pedalpulse.streaming.options import StreamOptions
from pedalpulse.streaming.sinks import ROCKSDB_STATE_SETTINGS, get_ingest_table
from tests.support.compare import assert_rows, connect_duckdb, collect_rows
from tests.support.feeds import (
    SINGLE_BATCH_OPTIONS,
    SINGLE_FILE_OPTIONS,
    POLLING_OPTIONS,
    make_action_line,
    action_time,
    get_batch_sizes,
    deliver_lines,
    deliver_rows,
    remove_last_commit,
)
from tests.support.plans import settings

MINUTES_PER_YEAR = 365 * 24 * 60


def get_state_row_counts(job):
    return [
        progress.stateOperators[0].numRowsTotal
        for progress in job.queries[0].recentProgress
    ]


@pytest.fixture
def start(spark, feed, output):
    def start_job(job, options=SINGLE_FILE_OPTIONS, **kwargs):
        return job(spark, str(feed), str(output), options, **kwargs)

    return start_job


def test_report_reads_one_file_per_batch_and_prints_sorted_rows(
    spark, start, feed, capsys
):
    long_action = "fault " * 20
    deliver_lines(
        feed / "1.json",
        make_action_line(action_time(3), "open"),
        make_action_line(action_time(2, 59), "open"),
        "{",
    )
    deliver_lines(
        feed / "2.json",
        make_action_line(action_time(1), long_action),
        make_action_line(action_time(1), None),
    )

    job = start(jobs.start_window_report, StreamOptions(once=True)).wait()

    assert get_batch_sizes(job) == [3, 2]
    _, first_report, second_report = capsys.readouterr().out.split(
        "action_counts after batch"
    )
    assert first_report.count("|open") == 2
    printed_actions = [
        line.split("|")[1].strip()
        for line in second_report.splitlines()
        if line.startswith("|")
    ]
    assert printed_actions == ["action", "NULL", long_action.strip(), "open", "open"]
    window_totals_df = spark.sql(
        "SELECT window_end, sum(event_count) FROM action_counts GROUP BY 1"
    )
    assert_rows(window_totals_df, [(action_time(3), 3), (action_time(6), 1)])


def test_report_limits_printed_rows(start, feed, capsys):
    deliver_lines(
        feed / "1.json",
        *(make_action_line(action_time(3 * n), "open") for n in range(1_005)),
    )
    job = start(jobs.start_window_report, StreamOptions(once=True)).wait()
    assert capsys.readouterr().out.count("|open") == 1_000
    assert job.result().count() == 1_005


@pytest.mark.parametrize(
    "job", [jobs.start_window_report, jobs.start_close_counts, jobs.start_fanout]
)
def test_late_file_updates_its_window_after_restart(start, feed, job):
    deliver_lines(
        feed / "1.json",
        make_action_line(action_time(1), "close"),
        make_action_line(action_time(9_000), "close"),
    )
    start(job).wait()
    deliver_lines(feed / "2.json", make_action_line(action_time(2), "close"))
    counts_df = start(job, SINGLE_BATCH_OPTIONS).wait().result()
    assert_rows(
        counts_df.select("window_end", "event_count"),
        [(action_time(3), 2), (action_time(9_003), 1)],
    )


@pytest.mark.parametrize("job", [jobs.start_close_counts, jobs.start_fanout])
def test_close_filter_matches_parsed_action_not_raw_text(start, feed, job):
    escaped = '"action":"cl\\u006fse"'
    other_field = '"action":"jam","before":"close"'
    deliver_lines(
        feed / "1.json",
        *(f'{{"time":0,{fields}}}' for fields in (escaped, other_field)),
    )
    assert_rows(
        start(job).wait().result().select("action", "event_count"), [("close", 1)]
    )


def test_report_tolerates_extreme_timestamps(start, feed):
    epoch_seconds = [9 * 10**12, -9 * 10**12, 10**18, 10**30]
    deliver_lines(
        feed / "1.json", *(f'{{"time":{timestamp}}}' for timestamp in epoch_seconds)
    )
    counts_df = (
        start(jobs.start_window_report, StreamOptions(once=True)).wait().result()
    )
    assert_rows(
        counts_df.selectExpr("unix_seconds(window_end) - 180"), zip(epoch_seconds[:2])
    )


def test_fanout_runs_both_branches_concurrently(spark, start, feed):
    with start(jobs.start_fanout, POLLING_OPTIONS) as job:
        assert {query.name for query in spark.streams.active} == {
            "branch_close",
            "branch_open",
        }
        deliver_lines(
            feed / "1.json",
            *(make_action_line(action_time(1), a) for a in ("open", "close", "Close")),
        )
        job.catch_up()
        for action in ("open", "close"):
            assert_rows(
                spark.table(f"branch_{action}"),
                [(action, action_time(0), action_time(3), 1)],
            )
    assert not spark.streams.active


@pytest.mark.parametrize("failing", ["close", "open"])
def test_branch_failure_propagates_and_stops_other_branch(
    spark, start, feed, output, failing
):
    job = start(jobs.start_fanout, POLLING_OPTIONS)
    (output / failing / "table").write_text("a file where the table should go")
    deliver_lines(feed / "1.json", make_action_line(action_time(1), failing))
    with pytest.raises(StreamingQueryException):
        job.wait()
    assert not spark.streams.active


def test_fanout_accepts_any_action_with_unique_view_name(spark, start, feed):
    deliver_lines(feed / "1.json", make_action_line(action_time(1), "force-open"))
    start(jobs.start_fanout, actions=["force-open"]).wait()
    assert spark.table("`branch_force-open`").count() == 1
    with pytest.raises(ValueError, match="letter case"):
        start(jobs.start_fanout, actions=["close", "Close"])


def test_branch_startup_failure_stops_other_branch(spark, start):
    with pytest.raises(Exception, match="already active"):
        start(jobs.start_fanout, POLLING_OPTIONS, actions=["open", "open"])
    assert not spark.streams.active


def test_ingest_writes_each_line_exactly_once_after_crash(spark, start, feed, output):
    line = make_action_line(action_time(1), "open")
    first_path = deliver_lines(feed / "1.json", line, line, "", "connection reset")
    start(jobs.start_ingest).wait()
    remove_last_commit(output)
    second_path = deliver_lines(feed / "2.json", '{"action":"open"}', line)

    assert_rows(
        start(jobs.start_ingest).wait().result(), [(action_time(1), "open")] * 3
    )
    assert_rows(
        get_ingest_table(spark, str(output), ACTION).rejects(),
        [
            (f"file:{first_path}", "not_an_object", "connection reset"),
            (f"file:{second_path}", "bad_time", '{"action":"open"}'),
        ],
    )


def test_totals_can_be_queried_while_the_stream_runs(spark, start, feed):
    with start(jobs.start_close_totals, POLLING_OPTIONS, name="totals") as job:
        assert_rows(spark.table("totals"), [])
        for count in (1, 2):
            deliver_rows(
                feed / f"{count}", "actions", (None, "Close"), (action_time(1), "open")
            )
            job.catch_up()
            assert_rows(spark.sql("SELECT * FROM totals"), [("Close", count)])


def test_stored_counts_are_idempotent_on_batch_replay(start, feed, output):
    deliver_rows(
        feed / "1",
        "actions",
        (action_time(1), None),
        (action_time(4), "open"),
        (None, "open"),
    )
    deliver_rows(feed / "2", "actions", (action_time(2), None))
    expected = [
        (None, action_time(0), action_time(3), 2),
        ("open", action_time(3), action_time(6), 1),
    ]
    assert_rows(start(jobs.start_stored_counts).wait().result(), expected)

    remove_last_commit(output)
    restarted_job = start(jobs.start_stored_counts).wait()
    assert get_batch_sizes(restarted_job) == [1]
    assert_rows(restarted_job.result(), expected)


def test_stored_counts_with_rocksdb_and_many_shuffle_partitions(
    spark, start, feed, output
):
    event_times = [action_time(3 * n) for n in range(500)]
    with settings(
        spark, {**ROCKSDB_STATE_SETTINGS, "spark.sql.shuffle.partitions": "80"}
    ):
        for delivery in ("1", "2"):
            deliver_rows(
                feed / delivery,
                "actions",
                *((event_time, "open") for event_time in event_times),
            )
            job = start(jobs.start_stored_counts).wait()
    assert_rows(
        job.result().select("window_start", "event_count"),
        [(ts, 2) for ts in event_times],
    )
    assert len(list((output / "table" / "merges-000002-000002").glob("part-*"))) <= 64


def test_expired_windows_are_evicted_from_state_but_remain_in_table(start, feed):
    deliver_rows(
        feed / "1",
        "actions",
        (action_time(1), "open"),
        (action_time(2), "open"),
        (None, "open"),
    )
    for hour in range(1, 5):
        deliver_rows(feed / f"hour-{hour}", "actions", (action_time(60 * hour), "open"))
    start(jobs.start_recent_counts).wait()
    late_row = (action_time(1), "open")
    on_time_row = (action_time(230, 1), "open")
    deliver_rows(feed / "last", "actions", *[late_row] * 5, on_time_row)

    job = start(jobs.start_recent_counts).wait()

    counts_df = job.result().select("window_start", "event_count")
    assert_rows(
        counts_df,
        [
            (action_time(0), 2),
            *((action_time(minute), 1) for minute in (60, 120, 180, 228, 240)),
        ],
    )
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 2


def test_far_future_events_are_counted_without_making_other_rows_late(start, feed):
    event_times = [action_time(3), action_time(3_000 * MINUTES_PER_YEAR)]
    for delivery in range(4):
        deliver_rows(
            feed / str(delivery),
            "actions",
            *((event_time, "open") for event_time in event_times),
        )
    counts_df = start(jobs.start_recent_counts).wait().result()
    assert_rows(
        counts_df.select("window_start", "event_count"),
        [(event_time, 4) for event_time in event_times],
    )


def test_pre_epoch_events_are_counted_until_evicted_by_watermark(start, feed):
    before_1970 = action_time(-60 * MINUTES_PER_YEAR)
    for delivery, event_time in enumerate(
        [before_1970] * 3 + [action_time(0), action_time(1)]
    ):
        deliver_rows(feed / str(delivery), "actions", (event_time, "open"))
    job = start(jobs.start_recent_counts).wait()
    assert_rows(
        job.result().select("window_start", "event_count"),
        [(before_1970, 3), (action_time(0), 2)],
    )
    assert get_state_row_counts(job)[-1] == 1


def test_counts_do_not_depend_on_processing_time(start, feed, output):
    next_week = dt.datetime.now(dt.UTC) + dt.timedelta(days=7)
    deliver_rows(feed / "1", "actions", *[(next_week, "open")] * 3)
    start(jobs.start_recent_counts).wait()
    # Replay the batch as if it were next week: Spark reads the batch timestamp from the offset log.
    remove_last_commit(output)
    offsets_dir = output / "checkpoint" / "offsets"
    new_timestamp_field = f'"batchTimestampMs":{next_week.timestamp() * 1000:.0f}'
    offset_log = (offsets_dir / "0").read_text()
    (offsets_dir / "0").write_text(
        re.sub(r'"batchTimestampMs":\d+', new_timestamp_field, offset_log)
    )
    (offsets_dir / ".0.crc").unlink()
    deliver_rows(feed / "2", "actions", *[(next_week, "open")] * 2)
    assert_rows(
        start(jobs.start_recent_counts).wait().result().select("event_count"), [(5,)]
    )


def test_state_size_stays_bounded_as_input_grows_tenfold(start, feed):
    for hour in range(20):
        deliver_rows(
            feed / str(hour),
            "actions",
            *((action_time(60 * hour + n), "open") for n in range(60)),
        )
    job = start(jobs.start_recent_counts).wait()
    assert max(get_state_row_counts(job)) == max(get_state_row_counts(job)[:2]) < 30
    assert_rows(job.result().groupBy("event_count").count(), [(3, 400)])


@pytest.mark.parametrize("data_set", ["sf0.01", "awkward", "empty"])
def test_bounded_state_counts_all_on_time_rows(spark, data_sets, data_set):
    with connect_duckdb(data_sets[data_set]) as db:
        bounds = db.sql(f"""
            WITH timed AS (
                SELECT file_id, action, event_time::TIMESTAMP AS time
                FROM actions WHERE event_time IS NOT NULL),
            judged AS (
                SELECT *, (SELECT max(time) FROM timed WHERE file_id < own.file_id)
                    >= time + INTERVAL 10 MINUTE AS late
                FROM timed own)
            SELECT action, {window_columns_sql("time", "3 minutes")},
                count(*) FILTER (late IS NOT TRUE), count(*)
            FROM judged GROUP BY ALL""").fetchall()
    rows = collect_rows(action_counts_bounded_state(spark, data_sets[data_set]))
    counts_by_key = {row[:3]: row[3] for row in rows}
    assert len(counts_by_key) == len(rows)
    for *group_key, on_time_count, total_count in bounds:
        assert (
            on_time_count <= counts_by_key.pop(tuple(group_key), 0) <= total_count
        ), group_key
    assert not counts_by_key
