"""End-to-end tests for every CLI command, using synthetic inputs."""

import pytest

from pedalpulse.cli import build_parser, main
from pedalpulse.sources.tables import read_table, table_path
from tests.support.feeds import (
    STATION_FILE,
    make_action_line,
    action_time,
    deliver_lines,
    trip_line,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def table(data_sets):
    return lambda name: table_path(data_sets["sf0.001"], name)


@pytest.fixture
def stations(feed):
    return deliver_lines(feed / "stations.csv", *STATION_FILE)


@pytest.fixture
def trips(feed):
    return deliver_lines(
        feed / "trips.csv", "header", trip_line(1), trip_line(1, seconds=5)
    )


def cells(stdout):
    """Return the rows of the printed tables, which all have the same header."""
    lines = (
        line.split("|")[1:-1] for line in stdout.splitlines() if line.startswith("|")
    )
    header, *rows = ([cell.strip() for cell in line] for line in lines)
    return [row for row in rows if row != header]


def test_ingest_commands(run, stations, trips, output):
    assert (
        run("ingest-stations", stations, output / "1")
        == "3 records, 1 bad lines set aside\n"
    )
    assert run("ingest-trips", trips, output / "2", "--strict").startswith(
        "2 records, 0 bad"
    )
    run("upsert-trips", trips, output / "3")
    assert cells(run("select", output / "3", "--columns", "id", "duration")) == [
        ["1", "5"]
    ]


def test_report_commands(run, stations, trips, output):
    stdout = run("landmark-report", stations)
    assert sorted(cells(stdout)) == [
        ["Town", "30", "0.0", "0.5"],
        ["Village", "30", "5.0", "5.0"],
    ]
    assert "stations: 1 bad lines left out" in stdout
    stdout = run(
        "top-routes", trips, stations, "--day", "2014-08-31", "--landmark", "Town"
    )
    assert cells(stdout) == [["1", "1", "2", "2"]]
    assert "111194.9" in run("trip-distances", trips, stations, output)


def test_export_commands(spark, run, table, data_sets, output):
    commands = {"trips": "export-trips", "sensor_readings": "publish-readings"}
    for name, command in commands.items():
        run(command, table(name), output / name)
        expected_count = read_table(spark, data_sets["sf0.001"], name).count()
        assert spark.read.text(str(output / name)).count() == expected_count
    run("export-people", table("people"), output / "people", "--key", "age")
    assert list((output / "people").glob("age=*/*.csv"))


@pytest.mark.parametrize(
    "command", ["action-report", "close-counts", "open-close-counts"]
)
def test_action_reports(run, feed, output, command):
    deliver_lines(
        feed / "1.json",
        make_action_line(action_time(1), "close"),
        make_action_line(action_time(59), "close"),
    )
    (row,) = cells(run(command, feed, output, "--once", "--window", "1 hour"))
    assert (row[0], row[-1]) == ("close", "2")


def test_action_report_applies_select_options(run, feed, output):
    actions = ["jam", "open", "open", "close", "close", "close", "lock", "lock"]
    deliver_lines(
        feed / "1.json",
        *(make_action_line(action_time(1), action) for action in actions),
    )
    where_args = ["--where", "total", ">=", "2", "--where", "action", "!=", "open"]
    select_args = [
        "--columns",
        "event_count:total",
        "action",
        *where_args,
        "--order-by",
        "total:desc",
    ]
    stdout = run("action-report", feed, output, "--once", *select_args)
    assert "|total|action|" in stdout and cells(stdout) == [
        ["3", "close"],
        ["2", "lock"],
    ]
    with pytest.raises(SystemExit, match="unknown columns"):
        run("action-report", feed, output, "--once", "--columns", "nothing")


def test_sensor_states_prints_new_rows_per_batch(run, feed, output):
    deliver_lines(feed / "1", "1,1,door,0,String,open")
    deliver_lines(feed / "2", *["2,1,temp,0,Double,100"] * 3)
    stdout = run("sensor-states", feed, output, "--once", "--rows", 2)
    _, first_batch, second_batch = stdout.split("after batch")
    assert [row[2] for row in cells(first_batch)] == ["open"]
    assert [row[2] for row in cells(second_batch)] == ["melting"] * 2


def test_synthetic_readings_can_be_counted(run, feed, output):
    run("publish-synthetic", feed / "load.csv", "--end", 101)
    stdout = run(
        "sensor-counts", feed / "*.csv", output, "--once", "--files-per-batch", 0
    )
    assert sum(int(row[-1]) for row in cells(stdout)) == 100


@pytest.mark.parametrize(
    ("command", "source", "flags"),
    [
        ("ingest-actions", "json", ["--strict"]),
        ("ingest-readings", "csv", []),
        ("sensor-states", "csv", []),
        ("published-sensor-counts", "csv", []),
        ("close-totals", "actions", []),
        ("stored-action-counts", "actions", []),
        ("recent-action-counts", "actions", ["--lateness", "1 hour"]),
        ("sliding-sensor-counts", "sensor_readings", ["--slide", "10 seconds"]),
        ("dedup-readings", "sensor_readings", []),
        ("latest-sensor-states", "sensor_readings", []),
        ("door-alerts", "sensor_readings", ["--limit-minutes", "5"]),
        ("landmark-demand", "trips", ["--stations"]),
        ("overlong-rides", "trips", ["--history"]),
    ],
)
def test_streaming_commands_write_rows(
    run, table, feed, output, command, source, flags
):
    deliver_lines(feed / "json" / "1", make_action_line(action_time(1), "close"))
    deliver_lines(feed / "csv" / "1", "1,1,door,0,String,open")
    source_path = feed / source if (feed / source).exists() else table(source)
    table_by_flag = {"--stations": "stations", "--history": "trips"}
    flag_values = [
        table(table_by_flag[flag]) for flag in flags if flag in table_by_flag
    ]
    run(command, source_path, output, "--once", *flags, *flag_values)
    assert cells(run("preview", output / "table"))


def test_jobs_read_upstream_output_tables(run, feed, output):
    ingested_dir = output / "ingested"
    latest_dir = output / "latest"
    for index, value in enumerate(["open", "close"]):
        deliver_lines(
            feed / str(index), f"1,7,door,{index}000000,String,{value}", "1,Bob,23"
        )
        run("ingest-readings", feed, ingested_dir, "--once")
        run("latest-sensor-states", ingested_dir / "table", latest_dir, "--once")

    def read_latest_states():
        return cells(
            run("select", latest_dir / "table", "--columns", "sensor", "s_value")
        )

    assert read_latest_states() == [["7", "close"]]
    assert "merges-000001-000001" in run("compact", latest_dir / "table")
    assert read_latest_states() == [["7", "close"]]

    run("publish-readings", ingested_dir / "table", output / "again.csv")
    lines = "".join(
        part.read_text() for part in (output / "again.csv").glob("part-*")
    ).split()
    assert sorted(lines) == ["1,7,door,0,String,open", "1,7,door,1000000,String,close"]


def test_query_preview_and_select_commands(spark, run, table, data_sets, output):
    assert (
        len(
            cells(
                run("query", "landmark_dock_stats", data_sets["sf0.001"], "--rows", 3)
            )
        )
        == 3
    )
    assert cells(
        run("query", "route_counts", data_sets["sf0.001"], "--day", "2014-08-05")
    )
    assert not cells(
        run("query", "route_counts", data_sets["sf0.001"], "--landmark", "Nowhere")
    )
    run("query", "trip_quality_report", data_sets["sf0.001"], "--output", output)
    assert spark.read.parquet(str(output)).count() == 8
    assert len(cells(run("preview", table("trips"), "--rows", 2, "--whole"))) == 2

    where_args = [
        "--where",
        "duration",
        "<",
        "600",
        "--where",
        "subscriber_type",
        "=",
        "Customer",
    ]
    select_args = ["--columns", "duration", *where_args, "--order-by", "duration:desc"]
    durations = [
        int(row[0]) for row in cells(run("select", table("trips"), *select_args))
    ]
    assert durations == sorted(durations, reverse=True) and 0 < durations[0] < 600


@pytest.mark.parametrize(
    ("command", "missing"),
    [("landmark-demand", "--stations"), ("top-routes", "--day, --landmark")],
)
def test_missing_argument_is_reported_before_spark_starts(capsys, command, missing):
    with pytest.raises(SystemExit):
        build_parser().parse_args([command, "one location", "another"])
    assert f"required: {missing}" in capsys.readouterr().err


def test_invalid_paths_exit_with_readable_error(run, stations, feed, output):
    with pytest.raises(SystemExit, match="ingest-stations: .* already exists"):
        run("ingest-stations", stations, feed)
    with pytest.raises(SystemExit, match="ingest-stations: .* does not exist"):
        run("ingest-stations", feed / "nowhere", output)


def test_rejects_unsupported_streaming_sources(run, table, trips, output, tmp_path):
    run("upsert-trips", trips, output / "current")
    with pytest.raises(SystemExit, match="cannot be watched"):
        run(
            "landmark-demand",
            output / "current",
            output / "1",
            "--stations",
            table("stations"),
        )
    (tmp_path / "silent").mkdir()
    run("ingest-readings", tmp_path / "silent", output / "ingested", "--once")
    with pytest.raises(SystemExit, match="first row"):
        run("dedup-readings", output / "ingested" / "table", output / "2", "--once")


def test_header_only_trip_file_produces_empty_table(run, feed, output):
    run("ingest-trips", deliver_lines(feed / "trips.csv", "header"), output)
    assert cells(run("preview", output)) == []


def test_select_parses_threshold_as_number(run, table):
    def select_ages_above(threshold):
        return run(
            "select",
            table("people"),
            "--columns",
            "age",
            "--where",
            "age",
            ">",
            threshold,
        )

    assert select_ages_above("59.5") == select_ages_above("59")
    with pytest.raises(SystemExit, match="sixty"):
        select_ages_above("sixty")
