"""Shared DuckDB SQL fragments: expressions and subqueries for ``FROM`` clauses."""

from collections.abc import Callable, Mapping, Sequence

from pedalpulse.schemas import STATION, TRIP

TRIP_COLUMNS = ", ".join(TRIP.names)
READING_COLUMNS = "id, sensor, s_type, ev_ts, ev_value_type, ev_value"


def day(text: str) -> str:
    """Return SQL that parses ``text`` as an M/D/YYYY date, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}')
        THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


def minute(text: str) -> str:
    """Return SQL that parses ``text`` as an M/D/YYYY H:MM timestamp, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
        THEN try_strptime({text}, '%m/%d/%Y %H:%M') END"""


def reading_time(text: str) -> str:
    """Return SQL that parses ``text`` as epoch microseconds, truncated to milliseconds."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{1,17}}')
        THEN epoch_ms({text}::BIGINT // 1000) END"""


def bigint(text: str) -> str:
    """Return SQL that parses ``text`` as a 64-bit integer, or null if invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS BIGINT) END"


def integer(text: str) -> str:
    """Return SQL that parses ``text`` as a 32-bit integer, or null if invalid."""
    return f"try_cast({bigint(text)} AS INTEGER)"


def decimal(text: str) -> str:
    """Return SQL that parses ``text`` as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def window_start(timestamp: str, duration: str) -> str:
    """Return SQL for the start of the epoch-aligned window containing ``timestamp``."""
    return f"time_bucket(INTERVAL '{duration}', {timestamp}, TIMESTAMP '1970-01-01')"


def window_columns_sql(timestamp: str, duration: str) -> str:
    """Return SQL for ``window_start`` and ``window_end`` of the window containing ``timestamp``."""
    start = window_start(timestamp, duration)
    return f"{start} AS window_start, {start} + INTERVAL '{duration}' AS window_end"


def parse_csv_sql(
    table: str,
    fields: Sequence[str],
    parsers: Mapping[str, Callable[[str], str]],
    *,
    first_line: int,
    required: Sequence[str] = (),
) -> str:
    """Return SQL that parses non-empty CSV lines, with each line's first error in ``problem``."""
    field_regex = '("(?:[^"]|"")*"|[^",]*),'
    exprs = {name: f"texts[{index}]" for index, name in enumerate(fields, 1)}
    columns = ", ".join(
        f"{parsers.get(name, str)(expr)} AS {name}" for name, expr in exprs.items()
    )
    checks = " ".join(
        f"WHEN {name} IS NULL AND ({expr} IS NOT NULL OR {name in required}) THEN 'bad_{name}'"
        for name, expr in exprs.items()
    )
    return f"""(
        SELECT file_id, line_no, {columns},
            CASE WHEN NOT regexp_full_match(line || ',', '(?:{field_regex})*') THEN 'bad_quoting'
                 WHEN len(texts) <> {len(fields)} THEN 'wrong_field_count' {checks} END AS problem
        FROM (
            SELECT *, [
                nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(line || ',', '{field_regex}', 1)
            ] AS texts
            FROM {table} WHERE line_no >= {first_line} AND line <> ''))"""


def valid_lines_sql(parsed_lines: str) -> str:
    """Return SQL that selects the ``parsed_lines`` with no parse error."""
    return f"(SELECT * FROM {parsed_lines} WHERE problem IS NULL)"


def filter_day_span_sql(trips: str) -> str:
    """Return SQL that selects typed ``trips`` ending at most two calendar days after they start."""
    return f"(SELECT * FROM {trips} WHERE end_date::DATE - start_date::DATE <= 2)"


def station_columns_sql(alias: str, prefix: str) -> str:
    """Return a select list of the station columns from ``alias``, renamed with ``prefix``."""
    return ", ".join(f"{alias}.{name} AS {prefix}_{name}" for name in STATION.names)


def join_stations_sql(trips: str, stations: str) -> str:
    """Return SQL that left joins trips to start and end stations; duplicate station ids fan out."""
    return f"""(
        SELECT t.*, {station_columns_sql("s", "start")}, {station_columns_sql("e", "end")}
        FROM {trips} t
        LEFT JOIN {stations} s ON s.id = t.start_terminal
        LEFT JOIN {stations} e ON e.id = t.end_terminal)"""


def sensor_states_sql(readings: str) -> str:
    """Return SQL that derives machine states from typed ``readings``."""
    degrees = decimal("trim(ev_value, ' ')")
    return f"""(
        SELECT id, sensor, s_type AS s_name, ev_ts AS s_timestamp,
            CASE WHEN s_type = 'temp' THEN {degrees} END AS degrees,
            CASE WHEN s_type = 'door' THEN ev_value
                 WHEN degrees = 100 THEN 'melting' WHEN degrees <> 100 THEN 'ok' END AS s_value
        FROM {readings})"""


TYPED_STATIONS = (
    f"(SELECT * REPLACE ({day('installation')} AS installation) FROM stations)"
)

UNAMBIGUOUS_STATIONS = """(
    SELECT * FROM (SELECT DISTINCT * FROM stations) QUALIFY count(*) OVER (PARTITION BY id) = 1)"""

TYPED_TRIPS = f"""(
    SELECT * EXCLUDE (file_id)
        REPLACE ({minute("start_date")} AS start_date, {minute("end_date")} AS end_date)
    FROM trips)"""

KEPT_TRIPS = filter_day_span_sql(TYPED_TRIPS)

TYPED_READINGS = (
    f"(SELECT * REPLACE ({reading_time('ev_ts')} AS ev_ts) FROM sensor_readings)"
)

STATION_LINES = parse_csv_sql(
    "station_lines",
    STATION.names,
    {
        "id": bigint,
        "lat": decimal,
        "lon": decimal,
        "dockcount": integer,
        "installation": day,
    },
    first_line=2,
)

TRIP_LINES = parse_csv_sql(
    "trip_lines",
    TRIP.names,
    dict.fromkeys(("id", "start_terminal", "end_terminal", "bike_num"), bigint)
    | {"duration": integer, "start_date": minute, "end_date": minute},
    first_line=2,
)

SENSOR_LINES = parse_csv_sql(
    "sensor_lines",
    READING_COLUMNS.split(", "),
    {"id": bigint, "sensor": bigint, "ev_ts": reading_time},
    first_line=1,
    required=["ev_ts"],
)

ACTION_LINES = r"""(
    SELECT file_id, object ->> 'action' AS action,
        CASE WHEN json_type(object, '$.time') IN ('BIGINT', 'UBIGINT')
             THEN epoch_ms((object ->> 'time')::BIGINT * 1000)
             WHEN regexp_full_match(object ->> 'time', '[\d-]{10}T[\d:.]+(Z|[+-]\d\d:\d\d)')
             THEN try_cast(object ->> 'time' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
        CASE WHEN object IS NULL THEN 'not_an_object'
             WHEN event_time IS NULL THEN 'bad_time' END AS problem
    FROM (
        SELECT file_id, CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END AS object
        FROM action_lines WHERE line <> ''))"""

# Haversine distance in metres between a trip's joined start and end stations.
DISTANCE = """CASE WHEN isfinite(start_lat + start_lon + end_lat + end_lon)
    THEN 2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(end_lat - start_lat) / 2), 2)
        + cos(radians(start_lat)) * cos(radians(end_lat))
          * pow(sin(radians(end_lon - start_lon) / 2), 2)))) END"""

ON_FESTIVAL_DAY = "start_date::DATE = DATE '2014-08-31'"
IN_MAIN_LANDMARK = "start_landmark = 'San Francisco' AND end_landmark = 'San Francisco'"
