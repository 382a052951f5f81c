"""Tests for replaying stored deliveries to a streaming job."""

from pathlib import Path

import pytest

from pedalpulse.jobs.actions import start_close_totals, start_stored_counts
from pedalpulse.operators.partitioning import build_range_predicates
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.sources.tables import TABLES
from pedalpulse.streaming.replay import (
    BATCH_BYTES_SETTING,
    REPLAY_OPTIONS,
    Replay,
    run_over_table,
)
from pedalpulse.streaming.sinks import append_to_table
from pedalpulse.streaming.watch import read_lines_stream
from tests.support.compare import assert_rows, collect_rows
from tests.support.feeds import action_time, get_batch_sizes, deliver_rows
from tests.support.plans import settings


@pytest.mark.parametrize(
    "numbers",
    [[5], [1, 2], [100, 200, 300, 1200], [-(2**63), 0, 2**63 - 1], [-(2**63)], []],
)
def test_range_predicates_cover_each_value_once_in_order(spark, numbers):
    df = create_local_dataframe(spark, zip(numbers), "n long")
    matched_rows = [
        row
        for predicate in build_range_predicates(df, "n", 3)
        for row in collect_rows(df.where(predicate))
    ]
    assert matched_rows == list(zip(numbers))


def test_replays_complete_deliveries_in_order_and_cleans_up(spark, output):
    line_counts = {30: 150, 10: 100, 20: 130}
    lines = [
        (file_id, f"from {file_id}")
        for file_id, count in line_counts.items()
        for _ in range(count)
    ]
    deliveries_df = create_local_dataframe(
        spark, lines, "file_id long, line string"
    ).repartition(4)
    replay = Replay(deliveries_df, "text", waves=3)

    def start_job():
        stream_df = read_lines_stream(spark, replay.source, REPLAY_OPTIONS)
        return append_to_table(stream_df, str(output), REPLAY_OPTIONS, name="copy")

    assert_rows(replay.feed(start_job(), waves=1).select("line"), [("from 10",)] * 100)
    restarted_job = start_job()
    copied_df = replay.feed(restarted_job)

    assert get_batch_sizes(restarted_job) == [130, 150]
    assert_rows(copied_df.select("line"), [(line,) for _, line in lines])
    assert copied_df.where("line = 'from 20'").select("origin").distinct().count() == 4
    assert copied_df.where("origin NOT LIKE '%.snappy'").isEmpty()
    assert not Path(replay.source).parent.exists()


@pytest.mark.parametrize(("batch_bytes", "batches"), [(10**9, 2), (2_400, 5)])
def test_batch_size_does_not_change_result(spark, output, batch_bytes, batches):
    rows = [(action_time(n % 6), "open", n * n) for n in range(600)]
    with settings(spark, {BATCH_BYTES_SETTING: str(batch_bytes)}):
        replay = Replay(
            create_local_dataframe(spark, rows, TABLES["actions"]), "parquet"
        )
    job = start_stored_counts(spark, replay.source, str(output), REPLAY_OPTIONS)
    counts_df = replay.feed(job).select("window_start", "event_count")
    assert_rows(counts_df, [(action_time(0), 300), (action_time(3), 300)])
    assert get_batch_sizes(job) == pytest.approx([600 / batches] * batches, abs=5)


def test_run_over_table_respects_batch_size_limit(spark, feed):
    for name in "abc":
        deliver_rows(feed / name, "actions", (action_time(1), "close"))
    jobs = []

    def start_job(*args):
        jobs.append(start_close_totals(*args))
        return jobs[0]

    with settings(spark, {BATCH_BYTES_SETTING: str(2 * (feed / "a").stat().st_size)}):
        assert_rows(run_over_table(spark, str(feed), start_job), [("close", 3)])
    assert get_batch_sizes(jobs[0]) == [2, 1]
