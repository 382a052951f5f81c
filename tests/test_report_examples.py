"""Report tests on small synthetic inputs with hand-computed expected results."""

import datetime as dt
import math

import pytest

from pedalpulse.plans.catalog import QUERIES
from tests.support.awkward import write_tables
from tests.support.compare import assert_rows
from tests.support.feeds import action_time, trip_line

PIER, MILL, FARM, UNLISTED = 1, 2, 3, 9
DAY = dt.date(2014, 8, 4)

# The stations lie on the equator, one degree apart.
METERS_PER_DEGREE = 6_371_000 * math.pi / 180
STATIONS = [
    (PIER, "Pier", 0.0, 0.0, 10, "Town", None),
    (MILL, "Mill", 0.0, 1.0, 10, "Town", None),
    (FARM, "Farm", 0.0, 2.0, 10, "Village", None),
]
NAMES = {station[0]: station[1] for station in STATIONS}


def make_trip(
    origin,
    destination,
    start="8/4/2014 8:00",
    end="8/4/2014 9:00",
    *,
    number=1,
    seconds=60,
):
    endpoint_fields = (
        start,
        NAMES.get(origin),
        origin,
        end,
        NAMES.get(destination),
        destination,
    )
    return number, seconds, *endpoint_fields, 70, None, None, 1


def make_door_reading(sensor_id, event_time, value):
    epoch_micros = (event_time - dt.datetime(1970, 1, 1)) // dt.timedelta(
        microseconds=1
    )
    return 1, sensor_id, "door", str(epoch_micros), "String", value, 1


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, {"stations": STATIONS, **tables})
        )

    return run_query


def test_busy_slots_require_three_starts_per_minute_and_landmark(query):
    town_trips = [make_trip(PIER, FARM)] * 4 + [make_trip(MILL, PIER)] * 2
    below_threshold_trips = [make_trip(PIER, MILL, "8/4/2014 8:01")] * 2 + [
        make_trip(FARM, PIER)
    ] * 2
    multi_day_trips = [make_trip(FARM, PIER, end="8/9/2014 8:00")] * 9
    trips = (
        town_trips
        + [make_trip(UNLISTED, PIER)] * 3
        + below_threshold_trips
        + multi_day_trips
    )
    assert_rows(query("busy_slot_stats", trips=trips), [(6, 3, 4.5)])


def test_quality_report_counts_failures_per_check(query):
    trips = [
        *[make_trip(PIER, MILL)] * 3,
        make_trip(UNLISTED, None, "2/30/2014 8:00", number=None),
        make_trip(PIER, UNLISTED, end=None, number=2),
        make_trip(PIER, MILL, end="8/4/2014 7:59", number=3),
        make_trip(PIER, MILL, end="8/7/2014 0:00", number=4),
        make_trip(PIER, MILL, end="8/6/2014 23:59", number=5),
    ]
    single_failure_checks = [
        "missing_id",
        "no_start_time",
        "no_end_time",
        "ends_before_start",
        "over_two_days",
    ]
    failures = {
        **dict.fromkeys(single_failure_checks, 1),
        "unknown_start": 1,
        "unknown_end": 2,
        "repeated_id": 2,
    }
    assert_rows(
        query("trip_quality_report", trips=trips),
        [(*row, 8) for row in failures.items()],
    )


def test_audit_distinguishes_unknown_terminals_from_name_mismatches(query):
    renamed_stations = [(MILL, "Old Mill", *STATIONS[1][2:]), STATIONS[0]]
    trips = [make_trip(MILL, MILL), make_trip(PIER, MILL), make_trip(PIER, UNLISTED)]
    assert_rows(
        query("station_reference_audit", trips=trips, stations=renamed_stations),
        [(MILL, "Mill", "name_differs", 3), (UNLISTED, None, "unknown_terminal", 1)],
    )


def test_mileage_deduplicates_trips(query):
    trips = [make_trip(PIER, FARM)] * 2 + [
        make_trip(FARM, MILL, seconds=-5),
        make_trip(MILL, UNLISTED, seconds=7),
    ]
    assert_rows(
        query("bike_mileage", trips=trips), [(70, 3, 67, 2, 3 * METERS_PER_DEGREE)]
    )


def test_average_flow_distance_is_weighted_by_trip_count(query):
    trips = [make_trip(PIER, FARM)] * 3 + [
        make_trip(MILL, FARM),
        make_trip(FARM, UNLISTED),
    ]
    assert_rows(
        query("landmark_flows", trips=trips),
        [
            ("Town", "Village", 4, 4, 1.75 * METERS_PER_DEGREE),
            ("Village", None, 1, 0, None),
        ],
    )


def test_routes_are_ranked_per_day_and_landmark(query):
    trips = [make_trip(MILL, MILL)] * 2 + [
        make_trip(MILL, PIER),
        make_trip(PIER, MILL),
        make_trip(FARM, FARM),
    ]
    trips += [make_trip(PIER, FARM)] * 5 + [make_trip(MILL, PIER, "8/3/2014 23:59")]
    assert_rows(
        query("daily_top_routes", trips=trips),
        [
            (DAY, "Town", 1, MILL, MILL, 2),
            (DAY, "Town", 2, PIER, MILL, 1),
            (DAY, "Town", 3, MILL, PIER, 1),
            (DAY, "Village", 1, FARM, FARM, 1),
            (dt.date(2014, 8, 3), "Town", 1, MILL, PIER, 1),
        ],
    )


def test_distance_requires_finite_coordinates(query):
    invalid_lats = {4: None, 5: math.nan, 6: math.inf}
    stations = STATIONS + [
        (station_id, None, lat, 0.0, 1, None, None)
        for station_id, lat in invalid_lats.items()
    ]
    trips = [make_trip(PIER, end, number=end) for end in (PIER, MILL, *invalid_lats)]
    distances_df = query("custom_function_distance", trips=trips, stations=stations)
    assert_rows(
        distances_df,
        [(PIER, 0.0), (MILL, METERS_PER_DEGREE), (4, None), (5, None), (6, None)],
    )


def test_corrections_are_compared_with_previous_version(query):
    first_lines = ["header", trip_line(1), trip_line(2), trip_line(2)]
    second_lines = [
        "header",
        trip_line(1, seconds=5),
        trip_line(1, seconds=6, route=(1, 3)),
        "torn",
    ]
    files = {20: second_lines, 10: first_lines}
    lines = [
        (file_id, *line)
        for file_id, file_lines in files.items()
        for line in enumerate(file_lines, 1)
    ]
    expected = [("", 1), ("duration", 1), ("duration,end_terminal", 1)]
    assert_rows(query("trip_corrections", trip_lines=lines), expected)


def test_parse_errors_are_counted_per_feed_and_file(query):
    trip_lines = ["header", trip_line(1), trip_line(2), "", trip_line("x"), "torn"]
    assert_rows(
        query(
            "delivery_problem_report",
            trip_lines=[(5, *line) for line in enumerate(trip_lines, 1)],
            action_lines=[(6, 1, "{"), (7, 1, '{"action":"open"}')],
            sensor_lines=[(8, 1, "1,Bob,23")],
        ),
        [
            ("trips", "5", None, 2),
            ("trips", "5", "bad_id", 1),
            ("trips", "5", "wrong_field_count", 1),
            ("actions", "6", "not_an_object", 1),
            ("actions", "7", "bad_time", 1),
            ("sensors", "8", "wrong_field_count", 1),
        ],
    )


def test_outages_distinguish_clock_reset_from_year_long_gap(query):
    reset_time = dt.datetime(1970, 1, 1)
    next_year = action_time(525_610)
    actions = [
        (event_time, "open", 1)
        for event_time in (
            reset_time,
            action_time(0, 1),
            action_time(5),
            action_time(10),
            next_year,
            None,
        )
    ]
    assert_rows(
        query("action_feed_outages", actions=actions),
        [
            (reset_time, action_time(0, 1), "clock_fault", None),
            (action_time(5), action_time(10), "silence", 300.0),
            (action_time(10), next_year, "silence", 365 * 86_400.0),
        ],
    )


def test_lateness_is_measured_against_earlier_files_only(query):
    files = {
        1: [action_time(0), action_time(60)],
        5: [
            action_time(50),
            action_time(50, 1),
            action_time(20),
            None,
            action_time(90),
        ],
        9: [action_time(79, 30)],
    }
    actions = [
        (event_time, "open", file_id)
        for file_id, event_times in files.items()
        for event_time in event_times
    ]
    expected = [(1, 2, 0, 0, None), (5, 5, 1, 2, 2_400), (9, 1, 0, 1, 630)]
    assert_rows(query("action_lateness_report", actions=actions), expected)


def test_open_close_balance_carries_over_empty_windows(query):
    events = [
        (0, "open"),
        (1, "OPEN"),
        (2, "close"),
        (4, "jam"),
        (9, "Close"),
        (9, "close"),
    ]
    actions = [(action_time(minute), action, 1) for minute, action in events]
    assert_rows(
        query("open_close_balance", actions=actions),
        [(action_time(0), 2, 1, 1), (action_time(9), 0, 2, -1)],
    )


def test_time_in_state_includes_ongoing_episodes(query):
    always_open_readings = [
        make_door_reading(1, action_time(60 * hour), "open") for hour in range(7)
    ]
    alternating_readings = [
        make_door_reading(2, action_time(minute), value)
        for minute, value in zip([0, 1, 5, 8], ["open", "close"] * 2)
    ]
    clock_reset_readings = [
        make_door_reading(3, dt.datetime(1970, 1, 1), "open"),
        make_door_reading(3, action_time(0), "close"),
    ]
    assert_rows(
        query(
            "sensor_time_in_state",
            sensor_readings=always_open_readings
            + alternating_readings
            + clock_reset_readings,
        ),
        [
            (1, "door", "open", 1, 21_600.0, 21_600.0, True, 0),
            (2, "door", "open", 2, 240.0, 180.0, False, 0),
            (2, "door", "close", 2, 240.0, 240.0, True, 0),
            (3, "door", "open", 1, 0.0, 0.0, False, 1),
            (3, "door", "close", 1, 0.0, 0.0, True, 0),
        ],
    )


def test_burst_spans_midnight_and_ends_at_empty_window(query):
    first_day = {0: 1, 3: 1, 6: 5, 1_437: 6}
    second_day = {1_440: 12, 1_446: 11, 1_500: 10, 1_503: 2, 1_506: 2, 1_509: 1}
    counts = first_day | second_day
    actions = [
        (action_time(minute), None, 1)
        for minute, count in counts.items()
        for _ in range(count)
    ]
    expected = [
        (action_time(1_437), action_time(1_443), 18, 12),
        (action_time(1_446), action_time(1_449), 11, 11),
    ]
    assert_rows(query("action_bursts", actions=actions), expected)


def test_overlong_ride_alerts_use_route_baseline_with_global_fallback(query):
    historical_trips = [
        make_trip(PIER, MILL, seconds=seconds)
        for seconds in (10, 20, 30, 40, 50, 60, 0)
    ]
    historical_trips += [make_trip(MILL, PIER, seconds=900)] * 4
    rides = [(MILL, 150), (MILL, 151), (None, 250), (FARM, 2**31 - 1)]
    new_trips = [
        make_trip(PIER, end, "9/1/2014 0:00", seconds=seconds) for end, seconds in rides
    ]
    new_trips.append(make_trip(MILL, PIER, "9/1/2014 0:00", seconds=251))
    alerts_df = query("overlong_ride_alerts", trips=historical_trips + new_trips).drop(
        "id", "started_at"
    )
    assert_rows(
        alerts_df,
        [(PIER, MILL, 151, 30), (PIER, FARM, 2**31 - 1, 50), (MILL, PIER, 251, 50)],
    )


def test_terminal_recovery_requires_unambiguous_name(query):
    station_names = [
        (1, "Café Straße 2"),
        (1, "cafe strasse 2"),
        (2, "Mill"),
        (3, "MILL!"),
        (4, "---"),
    ]
    station_names += [(None, "Café Straße 2"), (None, "Farm")]
    stations = [(*id_and_name, *[None] * 5) for id_and_name in station_names]
    cases = [
        (None, "ＣＡＦＥ\u0301-STRASSE ²", 1, "recovered"),
        (UNLISTED, "cafestrasse2", 1, "recovered"),
        (2, "Café Straße 2", 2, "listed"),
        (UNLISTED, "mill", UNLISTED, "unresolved"),
        (UNLISTED, "Farm", UNLISTED, "unresolved"),
        (None, "***", None, "unresolved"),
        (None, None, None, "unresolved"),
    ]
    pairs = list(zip(cases, reversed(cases))) * 2
    trips = [
        (7, 60, None, start[1], start[0], None, end[1], end[0], 70, None, None, 1)
        for start, end in pairs
    ]
    recovered_df = query("trip_terminal_recovery", trips=trips, stations=stations)
    assert_rows(recovered_df, [(7, *start[2:], *end[2:]) for start, end in pairs])
