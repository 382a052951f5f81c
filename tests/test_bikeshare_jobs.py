"""Tests for the station and trip jobs, run against CSV files on disk.

All input files, including the malformed lines, are synthetic.
"""

import datetime as dt

import pytest

from pedalpulse.bikeshare import demand, routes
from pedalpulse.bikeshare.trips import find_same_station_trips, typed_trips
from pedalpulse.jobs import bikeshare as jobs
from pedalpulse.jobs.current_trips import CurrentTrips
from pedalpulse.operators.records import create_local_dataframe
from pedalpulse.plans import usage, usage_sql
from pedalpulse.plans.defaults import FESTIVAL_DAY, MAIN_LANDMARK
from pedalpulse.plans.trips_sql import ROUND_TRIPS
from pedalpulse.schemas import ARCHIVED_LINE, DELIVERED_TRIP
from pedalpulse.sources.keyed_table import KeyedTable
from pedalpulse.sources.tables import open_table, read_table, read_tables, table_path
from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.feeds import (
    SINGLE_FILE_OPTIONS,
    STATION_FILE,
    deliver_lines,
    deliver_rows,
    remove_last_commit,
    trip_line,
)
from tests.support.plans import (
    get_physical_plan,
    plans_written,
    settings,
    get_shuffled_columns,
)

SMALL_SPLITS_AND_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.files.openCostInBytes": "1",
}


def test_station_ingest_with_custom_separator(spark, feed, output):
    path = deliver_lines(
        feed / "a.csv", "any;header", '1;" a;b ";1.5;;3;;8/6/2013', "", "x;y"
    )
    table = jobs.ingest_stations(spark, str(feed), str(output), separator=";")
    assert_rows(
        table.records(), [(1, " a;b ", 1.5, None, 3, None, dt.date(2013, 8, 6))]
    )
    assert_rows(table.rejects(), [(f"file:{path}", "wrong_field_count", "x;y")])


def test_strict_ingest_fails_on_malformed_line_and_can_be_retried(spark, feed, output):
    deliver_lines(feed / "a.csv", "header", trip_line(1), "")
    assert (
        jobs.ingest_trips(spark, str(feed), f"{output}/1", strict=True)
        .records()
        .count()
        == 1
    )
    deliver_lines(feed / "b.csv", "header", trip_line(2, start="2/30/2014 1:00"))
    with pytest.raises(Exception, match="bad_start_date in .*b.csv"):
        jobs.ingest_trips(spark, str(feed), f"{output}/2", strict=True)
    assert jobs.ingest_trips(spark, str(feed), f"{output}/2").rejects().count() == 1


def test_top_routes_breaks_ties_and_counts_malformed_lines_across_all_days(spark, feed):
    trip_routes = [(2, 1), (1, 2), (2, 2), (2, 2), (1, 3), (1, 9)]
    report_day_lines = [trip_line(1, route=route) for route in trip_routes]
    other_day_lines = [
        trip_line(1, start="8/30/2014 23:59"),
        trip_line("x", start="8/1/2014 1:00"),
    ]
    trips_path = deliver_lines(
        feed / "trips.csv", "header", *report_day_lines, *other_day_lines
    )
    stations_path = deliver_lines(feed / "stations.csv", *STATION_FILE)
    report = jobs.top_routes_report(
        spark, trips_path, stations_path, day=FESTIVAL_DAY, landmark="Town", count=2
    )
    assert_rows(report.rows, [(1, 2, 2, 2), (2, 1, 2, 1)], ordered=True)
    assert report.bad_lines == {"trips": 1, "stations": 1}


def test_distance_report_registers_views_and_function_and_overwrites_export(
    spark, feed, output
):
    trips_path = deliver_lines(
        feed / "trips.csv", "header", trip_line(1), trip_line(2, route=(1, 9))
    )
    stations_path = deliver_lines(feed / "stations.csv", *STATION_FILE)
    for _ in range(2):
        report = jobs.distance_report(spark, trips_path, stations_path, str(output))

    assert_rows(
        report.rows.selectExpr("id", "round(distance_m)"), [(1, 111_195.0), (2, None)]
    )
    assert spark.read.json(str(output)).count() == 2
    views = ("typed_stations", "typed_trips", "paired_trips")
    assert [spark.table(view).count() for view in views] == [3, 2, 2]
    assert_rows(spark.sql("SELECT distance(1, 2, 1, 2)"), [(0.0,)])


@pytest.mark.parametrize("applied", [["9", "10"], ["10", "9", "9"], ["*"]])
def test_upsert_result_is_independent_of_delivery_order_and_batching(
    spark, feed, output, applied
):
    initial_lines = [
        trip_line(1, seconds=10),
        trip_line(2, seconds=20),
        trip_line(2, seconds=21),
        "torn",
    ]
    deliver_lines(feed / "9", "header", *initial_lines, "torn")
    deliver_lines(
        feed / "10", "header", trip_line(1, seconds=""), trip_line(""), trip_line(3)
    )
    for name in applied:
        CurrentTrips(spark, str(output)).apply(str(feed / name))

    table = CurrentTrips(spark, str(output))
    assert_rows(table.trips().select("id", "duration"), [(1, None), (2, 21), (3, 600)])
    rejects_df = table.rejects().select("problem", "copies")
    assert_rows(rejects_df, [("wrong_field_count", 2), ("bad_id", 1)])


def test_redelivered_old_file_does_not_overwrite_correction(spark, feed, output):
    table = CurrentTrips(spark, str(output))
    for name, seconds in [
        ("001.csv", 10),
        ("002.csv", 99),
        ("001.csv", 10),
        ("copy/001.csv", 10),
    ]:
        table.apply(deliver_lines(feed / name, "header", trip_line(1, seconds=seconds)))
    assert_rows(table.trips().select("duration"), [(99,)])
    table.apply(
        deliver_lines(feed / "fix.csv", "header", trip_line(1, seconds=5)), delivery=3
    )
    assert_rows(table.trips().select("duration"), [(5,)])


def test_backfill_parses_and_shuffles_each_trip_once(spark, data_sets, output):
    table = CurrentTrips(spark, str(output))
    with plans_written() as plans:
        table.backfill(read_table(spark, data_sets["sf0.001"], "trip_lines"), steps=2)
    parse_plans = [plan for plan in plans if "from_csv" in plan]
    assert [plan.count("trip_lines.parquet") for plan in parse_plans] == [1, 1]
    assert get_shuffled_columns("".join(parse_plans)) == []

    read_plan = get_physical_plan(table.trips())
    assert get_shuffled_columns(read_plan) == [set(DELIVERED_TRIP.names)]
    # Hot keys are partially deduplicated before the shuffle.
    assert "row_number(), 1, Partial" in read_plan


@pytest.mark.parametrize(
    ("lines", "trips", "rejects"),
    [
        ([""], [], []),
        (
            ["torn", "torn", trip_line("")],
            [],
            [("wrong_field_count", 4), ("bad_id", 2)],
        ),
        (
            [trip_line(1), trip_line(2), trip_line(1, seconds="")],
            [(1, None), (2, 600)],
            [],
        ),
        ([trip_line(1), trip_line(1, seconds="x")], [(1, 600)], [("bad_duration", 2)]),
    ],
    ids=["empty", "only bad lines", "repeated id", "bad correction"],
)
def test_redelivery_and_compaction_do_not_change_results(
    spark, output, lines, trips, rejects
):
    rows = [(1, *line) for line in enumerate(["header", *lines], 1)]
    archive_df = create_local_dataframe(
        spark, [*rows, *rows, (1, 9, None)], ARCHIVED_LINE
    ).repartition(3)
    table = CurrentTrips(spark, str(output))

    def backfill():
        table.backfill(archive_df)

    def compact():
        KeyedTable.find(spark, str(output)).compact()

    for step in (backfill, compact, backfill):
        step()
        assert_rows(table.trips().select("id", "duration"), trips)
        assert_rows(open_table(spark, str(output)).select("id", "duration"), trips)
        assert_rows(table.rejects().select("problem", "copies"), rejects)


def test_csv_files_and_archive_produce_same_records_and_rejects(spark, feed, output):
    files = {
        1: ["", trip_line(1), "   ", trip_line(2)],
        2: ["  ", "header", "\t", *map(trip_line, range(3, 200))],
        3: [trip_line(999)],
    }
    for file_id, lines in files.items():
        deliver_lines(feed / f"{file_id}.csv", *lines)
    rows = [
        (file_id, *line)
        for file_id, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    create_local_dataframe(spark, rows, ARCHIVED_LINE).write.parquet(
        f"{output}/archive.parquet"
    )

    for name, source in {
        "files": str(feed),
        "archive": f"{output}/archive.parquet",
    }.items():
        with settings(spark, SMALL_SPLITS_AND_BATCHES):
            table = jobs.ingest_trips(spark, source, f"{output}/{name}")
        assert_rows(table.records().select("id"), zip(range(1, 200)))
        assert_rows(table.rejects().select("line"), [("   ",), ("header",), ("\t",)])


def test_landmark_demand_is_correct_across_batches_and_crashes(
    spark, data_sets, feed, output
):
    data_dir = data_sets["awkward"]
    trip_rows = collect_rows(read_table(spark, data_dir, "trips").drop("file_id"))
    stations_path = table_path(data_dir, "stations")

    def run_job():
        paths = str(feed), str(output)
        return jobs.start_landmark_demand(
            spark, *paths, SINGLE_FILE_OPTIONS, stations=stations_path
        ).wait()

    for batch_index in range(3):
        deliver_rows(feed / str(batch_index), "trips", *trip_rows[batch_index::3])
        run_job()
        remove_last_commit(output)
    assert_matches_sql(run_job().result(), data_dir, usage_sql.LANDMARK_DEMAND_STREAM)


def test_aggregations_on_typed_trips_match_reference_sql(spark, data_sets):
    data_dir = data_sets["awkward"]
    raw_trips_df, stations_df = read_tables(spark, data_dir, "trips", "stations")
    typed_trips_df = typed_trips(raw_trips_df)
    assert_matches_sql(
        demand.count_trips_per_minute(typed_trips_df),
        data_dir,
        usage_sql.TRIPS_PER_MINUTE,
    )
    route_counts_df = routes.count_trips_per_route(
        typed_trips_df, stations_df, FESTIVAL_DAY, MAIN_LANDMARK
    )
    assert_matches_sql(route_counts_df, data_dir, usage_sql.ROUTE_COUNTS)


@pytest.mark.parametrize("station", ['"Depot"', ""])
def test_filters_round_trips_by_station(spark, data_sets, station):
    round_trips_df = find_same_station_trips(
        read_table(spark, data_sets["awkward"], "trips"), station
    )
    assert not round_trips_df.isEmpty()
    assert_matches_sql(
        round_trips_df,
        data_sets["awkward"],
        f"{ROUND_TRIPS} AND end_station = '{station}'",
    )


def test_stage_counts_unpersist_cached_dataframes(spark, data_sets):
    counts_df = usage.trip_stage_counts(spark, data_sets["awkward"], hold_pieces=2)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert_matches_sql(counts_df, data_sets["awkward"], usage_sql.TRIP_STAGE_COUNTS)
