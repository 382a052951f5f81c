"""DuckDB reference SQL for the queries on source files."""

from pedalpulse.plans.shared_sql import (
    ACTION_LINES,
    DISTANCE,
    IN_MAIN_LANDMARK,
    ON_FESTIVAL_DAY,
    SENSOR_LINES,
    STATION_LINES,
    TRIP_COLUMNS,
    TRIP_LINES,
    TYPED_TRIPS,
    valid_lines_sql,
    join_stations_sql,
    filter_day_span_sql,
)
from pedalpulse.schemas import TRIP

_STATIONS = valid_lines_sql(STATION_LINES)
_TRIPS = valid_lines_sql(TRIP_LINES)

STATION_CSV_INGEST = f"SELECT * EXCLUDE (file_id, line_no, problem) FROM {_STATIONS}"

TRIP_CSV_INGEST = f"SELECT {TRIP_COLUMNS} FROM {_TRIPS}"

TRIP_DELIVERY_UPSERT = f"""
    SELECT DISTINCT ON (id) {TRIP_COLUMNS}
    FROM {_TRIPS} WHERE id IS NOT NULL ORDER BY file_id DESC, line_no DESC"""

_CHANGES = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER versions, '{name}', NULL)"
    for name in TRIP.names
)

TRIP_CORRECTIONS = f"""
    SELECT changed_fields, count(*) AS resend_count
    FROM (
        SELECT concat_ws(',', {_CHANGES}) AS changed_fields FROM {_TRIPS} WHERE id IS NOT NULL
        WINDOW versions AS (PARTITION BY id ORDER BY file_id, line_no)
        QUALIFY row_number() OVER versions > 1)
    GROUP BY 1"""

DELIVERY_PROBLEM_REPORT = f"""
    SELECT feed, file_id::VARCHAR AS origin, problem, count(*) AS line_count
    FROM (
        SELECT 'stations' AS feed, file_id, problem FROM {STATION_LINES}
        UNION ALL SELECT 'trips', file_id, problem FROM {TRIP_LINES}
        UNION ALL SELECT 'sensors', file_id, problem FROM {SENSOR_LINES}
        UNION ALL SELECT 'actions', file_id, problem FROM {ACTION_LINES})
    GROUP BY ALL"""

STATION_LANDMARK_REPORT = f"""
    SELECT landmark, sum(dockcount)::BIGINT AS total_docks,
        avg(lat) AS mean_lat, avg(lon) AS mean_lon
    FROM {_STATIONS} GROUP BY 1"""

TRIP_DISTANCE_REPORT = f"""
    SELECT id, start_terminal, end_terminal, {DISTANCE} AS distance_m
    FROM {join_stations_sql(_TRIPS, _STATIONS)}"""

TOP_ROUTES_REPORT = f"""
    SELECT (row_number() OVER (ORDER BY count(*) DESC, start_terminal, end_terminal))::INT AS place,
        start_terminal, end_terminal, count(*) AS trip_count
    FROM {join_stations_sql(filter_day_span_sql(_TRIPS), _STATIONS)}
    WHERE {ON_FESTIVAL_DAY} AND {IN_MAIN_LANDMARK}
    GROUP BY start_terminal, end_terminal ORDER BY place LIMIT 10"""

TRIP_JSON_EXPORT = f"SELECT * FROM {TYPED_TRIPS}"

EXPORTED_TRIPS_ON_DATE = f"SELECT * FROM {TYPED_TRIPS} WHERE {ON_FESTIVAL_DAY}"
