"""Tests for per-batch console reports and the number of table reads they require."""

import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.types import LongType

from pedalpulse.jobs import actions, sensors
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.operators.selection import Condition, Selection, SortKey
from pedalpulse.schemas import record
from pedalpulse.sources.keyed_table import KeyedTable
from pedalpulse.streaming.options import StreamOptions
from pedalpulse.streaming.reports import TopRowsReport
from tests.support.compare import assert_rows
from tests.support.feeds import (
    make_action_line,
    action_time,
    deliver_lines,
    remove_last_commit,
)

COUNT_SCHEMA = record(key=LongType(), count=LongType())
CONSOLE_OUTPUT_OPTIONS = StreamOptions(once=True)


def check_reports_and_count_reads(
    spark, tmp_path, selection, get_expected_rows, num_batches
):
    """Verify the report after each random batch and return the number of table reads."""
    rng = random.Random(5)
    totals = Counter()
    report = TopRowsReport(selection)
    table = KeyedTable(spark, str(tmp_path), COUNT_SCHEMA, ["key"], ["count"])
    with patch.object(table, "read") as mock_read:
        mock_read.side_effect = lambda: create_local_dataframe(
            spark, totals.items(), COUNT_SCHEMA
        )
        for batch_id in range(num_batches):
            keys = rng.choices(range(6 + batch_id), k=4)
            totals.update(keys)
            updates_df = create_local_dataframe(
                spark, [(key, totals[key]) for key in set(keys)], COUNT_SCHEMA
            )
            assert_rows(
                report(updates_df, table, 3),
                get_expected_rows(totals.items())[:3],
                ordered=True,
            )
    return mock_read.call_count


def test_report_reads_table_once_across_batches(spark, tmp_path):
    assert (
        check_reports_and_count_reads(
            spark, tmp_path, Selection(order_by=["key"]), sorted, 50
        )
        == 1
    )


def test_ranking_by_monotonically_increasing_totals_reads_table_once(spark, tmp_path):
    def rank_highest_counts(rows):
        return sorted(
            (row for row in rows if row[1] >= 2), key=lambda row: (-row[1], row[0])
        )

    selection = Selection(
        where=[Condition("count", ">=", 2)], order_by=[SortKey("count", True)]
    )
    assert (
        check_reports_and_count_reads(
            spark, tmp_path, selection, rank_highest_counts, 10
        )
        == 1
    )


def test_report_rereads_table_when_rows_lose_rank_or_fail_filter(spark, tmp_path):
    def rank_lowest_counts(rows):
        return sorted(
            (row for row in rows if row[1] < 4), key=lambda row: (row[1], row[0])
        )

    selection = Selection(where=[Condition("count", "<", 4)], order_by=["count"])
    assert (
        check_reports_and_count_reads(
            spark, tmp_path, selection, rank_lowest_counts, 10
        )
        > 1
    )


def test_report_is_complete_after_crash(spark, feed, output, capsys):
    deliver_lines(feed / "1", make_action_line(action_time(4), "jam"))
    deliver_lines(feed / "2", make_action_line(action_time(1), "lock"))
    actions.start_window_report(
        spark, str(feed), str(output), CONSOLE_OUTPUT_OPTIONS
    ).wait()
    remove_last_commit(output)
    deliver_lines(
        feed / "3",
        make_action_line(action_time(2), "lock"),
        make_action_line(action_time(9), "open"),
    )
    actions.start_window_report(
        spark, str(feed), str(output), CONSOLE_OUTPUT_OPTIONS
    ).wait()

    last_report = capsys.readouterr().out.split("after batch 2")[1]
    rows = [
        line.replace(" ", "").split("|")
        for line in last_report.splitlines()
        if line.startswith("|")
    ]
    assert [(row[1], row[3]) for row in rows[1:]] == [
        ("lock", "2"),
        ("jam", "1"),
        ("open", "1"),
    ]


@pytest.mark.parametrize(
    ("start", "line"),
    [
        (
            actions.start_close_counts,
            lambda n, action: make_action_line(action_time(3 * n), action),
        ),
        (
            sensors.start_window_counts,
            lambda n, value: f"1,1,door,{5 * n}000000,String,{value}",
        ),
    ],
    ids=["closes", "sensors"],
)
def test_report_shows_new_window_when_older_windows_exceed_row_limit(
    spark, feed, output, capsys, start, line
):
    deliver_lines(
        feed / "1", *(line(n, "close") for n in range(1_004)), line(1_004, "Close")
    )
    deliver_lines(feed / "2", line(2_000, "CLOSE"))
    start(spark, str(feed), str(output), CONSOLE_OUTPUT_OPTIONS).wait()
    _, first_report, second_report = capsys.readouterr().out.split("after batch")
    assert (first_report.count("|close"), first_report.count("|Close")) == (999, 1)
    assert (second_report.count("|close"), second_report.count("|CLOSE")) == (0, 1)
