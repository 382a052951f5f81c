"""DuckDB reference SQL for the queries on individual trips."""

from pedalpulse.plans.shared_sql import (
    DISTANCE,
    KEPT_TRIPS,
    TRIP_COLUMNS,
    TYPED_STATIONS,
    TYPED_TRIPS,
    join_stations_sql,
    station_columns_sql,
)

ENRICH_TRIPS = f"SELECT * FROM {join_stations_sql(TYPED_TRIPS, TYPED_STATIONS)}"

TRIPS_BY_STATION_NAME = f"""
    SELECT t.*, {station_columns_sql("s", "start")}, {station_columns_sql("e", "end")}
    FROM {TYPED_TRIPS} t
    JOIN {TYPED_STATIONS} s ON s.name = t.start_station
    JOIN {TYPED_STATIONS} e ON e.name = t.end_station"""

TRIPS_WITHIN_DAY_SPAN = f"""
    SELECT id, start_date, end_date, start_date::DATE AS start_day,
        hour(start_date)::INT AS start_hour, (end_date::DATE - start_date::DATE)::INT AS day_span
    FROM {KEPT_TRIPS}"""

ROUND_TRIPS = f"SELECT * FROM {TYPED_TRIPS} WHERE start_station = end_station"

TRIP_QUALITY_REPORT = f"""
    WITH counts AS (
        SELECT count(*) AS total_rows,
            count(*) - count(id) AS missing_id,
            count(id) - count(DISTINCT id) AS repeated_id,
            count(*) - count(start_date) AS no_start_time,
            count(*) - count(end_date) AS no_end_time,
            count(*) FILTER (end_date < start_date) AS ends_before_start,
            count(*) FILTER (end_date::DATE - start_date::DATE > 2) AS over_two_days,
            count(*) FILTER (NOT EXISTS (FROM stations WHERE id = start_terminal)) AS unknown_start,
            count(*) FILTER (NOT EXISTS (FROM stations WHERE id = end_terminal)) AS unknown_end
        FROM {TYPED_TRIPS})
    SELECT check_name, failed_rows, total_rows
    FROM (
        UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)"""

STATION_REFERENCE_AUDIT = """
    WITH mentions (terminal, station_name) AS (
        SELECT start_terminal, start_station FROM trips
        UNION ALL SELECT end_terminal, end_station FROM trips)
    SELECT terminal, station_name,
        if(terminal IN (SELECT id FROM stations), 'name_differs', 'unknown_terminal') AS problem,
        count(*) AS reference_count
    FROM mentions WHERE NOT EXISTS (FROM stations WHERE id = terminal AND name = station_name)
    GROUP BY terminal, station_name"""

OVERLAPPING_BIKE_RIDES = f"""
    SELECT *, max(end_date) OVER (
        PARTITION BY bike_num ORDER BY start_date, end_date, id NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM (SELECT DISTINCT bike_num, id, start_date, end_date FROM {TYPED_TRIPS})
    WHERE bike_num IS NOT NULL AND end_date > start_date
    QUALIFY start_date < busy_until"""

OVERLONG_RIDE_ALERTS = f"""
    WITH rides AS (
        SELECT id, start_date AS started_at, start_terminal, end_terminal, duration
        FROM {TYPED_TRIPS} WHERE duration > 0),
    history AS (FROM rides WHERE started_at < DATE '2014-09-01'),
    routes AS (
        SELECT start_terminal, end_terminal, quantile_disc(duration, 0.5) AS usual
        FROM history GROUP BY ALL HAVING count(*) >= 5),
    compared AS (
        SELECT rides.*,
            coalesce(usual, (SELECT quantile_disc(duration, 0.5) FROM history)) AS usual_duration
        FROM rides LEFT JOIN routes USING (start_terminal, end_terminal))
    FROM compared WHERE started_at >= DATE '2014-09-01' AND duration > 5 * usual_duration::BIGINT"""

DISTINCT_STATION_NAMES = "SELECT DISTINCT start_station FROM trips"

TRIP_DISTINCT_COUNTS = f"""
    SELECT (SELECT count(*) FROM (SELECT DISTINCT id FROM trips)) AS id_count,
        (SELECT count(*) FROM (SELECT DISTINCT start_station FROM trips)) AS station_count,
        (SELECT count(*) FROM (SELECT DISTINCT bike_num FROM trips)) AS bike_count,
        (SELECT count(*) FROM (SELECT DISTINCT zipcode FROM trips)) AS zipcode_count,
        (SELECT count(*) FROM (SELECT DISTINCT {TRIP_COLUMNS} FROM trips)) AS trip_count"""

PARAMETERIZED_SELECT = """
    SELECT id, duration, zipcode FROM trips
    WHERE zipcode = 'won''t say' AND duration >= 600 ORDER BY duration, id NULLS FIRST"""

TRIPS_SORTED = """
    SELECT row_number() OVER (
            ORDER BY start_terminal NULLS FIRST, duration DESC NULLS LAST, id NULLS FIRST
        ) AS row_no,
        start_terminal, duration, id
    FROM trips ORDER BY row_no"""

FILL_TRIP_TEXT = """
    SELECT * EXCLUDE (file_id) REPLACE (
        coalesce(start_date, 'UNKNOWN') AS start_date,
        coalesce(start_station, 'UNKNOWN') AS start_station,
        coalesce(end_date, 'UNKNOWN') AS end_date,
        coalesce(end_station, 'UNKNOWN') AS end_station,
        coalesce(subscriber_type, 'UNKNOWN') AS subscriber_type,
        coalesce(zipcode, 'UNKNOWN') AS zipcode)
    FROM trips"""

CUSTOM_FUNCTION_DISTANCE = (
    f"SELECT id, {DISTANCE} AS distance_m FROM {join_stations_sql('trips', 'stations')}"
)

NAMED_FUNCTION_SQUARE = """
    SELECT id, duration, duration::BIGINT * duration AS duration_squared FROM trips"""
