"""Test ordered group scans against plain Python, with one hot key large enough to be split."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pedalpulse.operators import ordered
from pedalpulse.operators.aggregates import weighted_median
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.operators.sequences import as_of_join, number_duplicates, collapse_runs
from tests.support.compare import assert_rows, collect_rows
from tests.support.plans import settings

HOT_KEY_ROWS = 2 * ordered.MIN_HOT_ROWS
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def nulls_first(row):
    return [(value is not None, value) for value in row]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in sorted(rows, key=nulls_first):
        groups[key].append(tuple(rest))
    return groups.items()


@pytest.fixture(scope="module", params=["hot", None], ids=["hot key", "hot null key"])
def events(request):
    """Return (key, time, value) rows in which the hot key has long runs and many duplicates."""
    rng = random.Random(1)
    hot_key = request.param
    rows = [
        (hot_key, time // 3, time // 7_000 % 2) for time in range(HOT_KEY_ROWS // 2)
    ]
    rows += [(hot_key, 2_500, 1)] * (HOT_KEY_ROWS // 2)
    keys = [hot_key, "a", "b", "", None]
    values = [None, 0, 1, 5]
    rows += [
        (rng.choice(keys), rng.randrange(7_000), rng.choice(values)) for _ in range(400)
    ]
    rng.shuffle(rows)
    return rows


@pytest.fixture
def table(spark, events):
    """Return the events repartitioned to mimic a file scan; a local DataFrame has one partition."""
    return create_local_dataframe(
        spark, events, "key string, time long, value long"
    ).repartition(16)


def test_only_hot_key_is_detected_as_skewed(table):
    (estimated_size,) = ordered.find_skewed_groups(table, ["key"]).values()
    assert estimated_size == pytest.approx(HOT_KEY_ROWS, rel=0.2)
    assert ordered.find_skewed_groups(table.limit(1_000), ["key"]) == {}


def test_skewed_group_is_spread_across_partitions(table):
    def scan_with_partition_id(df, scan):
        counted_df = scan(df, n=ordered.running_sum(F.lit(1)))
        return counted_df.withColumn("task", F.spark_partition_id())

    result = ordered.scan_groups(
        table, ["key"], ["time", "value"], scan_with_partition_id
    ).toArrow()
    assert max(Counter(result["task"].to_pylist()).values()) < HOT_KEY_ROWS / 4


def test_overestimated_skew_does_not_change_results(table):
    small_df = table.where("key = 'a'")
    expected = collect_rows(
        collapse_runs(small_df, ["key"], time="time", value="value")
    )
    assert_rows(
        collapse_runs(small_df, ["key"], time="time", value="value", sized_like=table),
        expected,
    )


def test_scan_aggregates_match_python_reference(table, events):
    value_col = F.col("value")
    aggregates = {
        "running": ordered.running_sum(value_col),
        "total": ordered.group_sum(value_col),
        "record": ordered.max_before(value_col),
        "known": ordered.last_non_null(F.when(value_col == 5, F.col("time"))),
        "before": ordered.previous_row("time", "value"),
        "after": ordered.next_row("time", "value"),
    }
    expected = []
    for key, rows in group_by_key(events):
        total, running_sum, prev_max, last_match_time = (
            sum(row[1] or 0 for row in rows),
            0,
            None,
            None,
        )
        for prev_row, (time, value), next_row in zip(
            [None, *rows], rows, [*rows[1:], None]
        ):
            running_sum += value or 0
            last_match_time = time if value == 5 else last_match_time
            expected.append(
                (
                    key,
                    time,
                    value,
                    running_sum,
                    total,
                    prev_max,
                    last_match_time,
                    prev_row,
                    next_row,
                )
            )
            prev_max = max(
                (v for v in (prev_max, value) if v is not None), default=None
            )
    result_df = ordered.scan_groups(
        table, ["key"], ["time", "value"], lambda df, scan: scan(df, **aggregates)
    )
    assert_rows(result_df, expected)


def test_scan_table_computes_global_running_sum(spark):
    df = spark.range(1_000).repartition(5)
    with settings(spark, NO_PARTITION_COALESCING):
        result_df = ordered.scan_table(
            df, [F.desc("id")], total=ordered.running_sum(F.col("id"))
        )
    assert_rows(result_df, [(n, sum(range(n, 1_000))) for n in range(1_000)])


def test_row_numbers_are_consecutive_and_ordered(table, events):
    numbered_df = ordered.add_row_numbers(table, ["key", "time", "value"])
    expected = [
        (row_num, *row)
        for row_num, row in enumerate(sorted(events, key=nulls_first), 1)
    ]
    assert_rows(numbered_df, expected, ordered=True)
    max_partition_rows = (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < len(events) / 4


def test_collapse_runs_merges_across_slices(table, events):
    expected = []
    for key, rows in group_by_key(events):
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        for run_num, (run, end) in enumerate(zip(runs, end_times), 1):
            expected.append(
                (key, run_num, run[0][1], run[0][0], end, len(run), runs[-1][-1][0])
            )
    assert_rows(collapse_runs(table, ["key"], time="time", value="value"), expected)


def test_as_of_join_matches_across_slices(spark, table, events):
    updates = [
        *(("hot", 10, "first"), ("hot", 2_500, "tie"), ("hot", 2_500, "tie won")),
        *(
            ("hot", 2_500, None),
            ("hot", None, "no time"),
            (None, 0, "no key"),
            ("a", 3_000, None),
        ),
    ]

    def get_latest_update(key, time):
        candidates = [
            (t, note) for k, t, note in updates if k and k == key and t and t <= time
        ]
        return max(candidates, key=nulls_first, default=None)

    updates_df = create_local_dataframe(
        spark, updates, "key string, time long, note string"
    )
    joined_df = as_of_join(table, updates_df, ["key"], time="time", name="latest")
    assert_rows(
        joined_df,
        [
            (key, time, value, get_latest_update(key, time))
            for key, time, value in events
        ],
    )


def test_duplicates_are_numbered(spark):
    rows = [(7, None)] * HOT_KEY_ROWS + [(7, "a"), (None, None), (7, "a")]
    numbered_df = number_duplicates(
        create_local_dataframe(spark, rows, "id long, name string")
    )
    expected = [
        (*row, n + 1) for row, count in Counter(rows).items() for n in range(count)
    ]
    assert_rows(numbered_df, expected)


def test_weighted_median_returns_lower_median(spark):
    histogram = [("hot", value * 3, 1 + value % 4) for value in range(HOT_KEY_ROWS)]
    histogram += [("even", 1, 2), ("even", 9, 2), ("even", None, 50)]
    histogram += [("none", None, 1), (None, 4, 1)]
    hot_key_median = statistics.median_low(
        v for key, v, n in histogram if key == "hot" for _ in range(n)
    )
    df = create_local_dataframe(spark, histogram, "key string, value int, n long")
    medians_df = weighted_median(df, ["key"], "value", "n")
    assert_rows(medians_df, [("hot", hot_key_median), ("even", 1), (None, 4)])
