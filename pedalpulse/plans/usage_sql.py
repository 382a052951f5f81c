"""DuckDB reference SQL for the network usage queries."""

from pedalpulse.plans.shared_sql import (
    DISTANCE,
    IN_MAIN_LANDMARK,
    KEPT_TRIPS,
    UNAMBIGUOUS_STATIONS,
    ON_FESTIVAL_DAY,
    TRIP_COLUMNS,
    TYPED_TRIPS,
    join_stations_sql,
)

_PAIRINGS = join_stations_sql(KEPT_TRIPS, "stations")

TRIPS_PER_MINUTE = f"""
    SELECT start_date AS start_minute, count(*) AS trip_count FROM {KEPT_TRIPS} GROUP BY 1"""

MINUTE_COUNT_SUMMARY = f"""
    SELECT count(*) AS minute_count, avg(trip_count) AS mean_trips,
        stddev_samp(trip_count) AS stddev_trips,
        min(trip_count) AS min_trips, max(trip_count) AS max_trips
    FROM ({TRIPS_PER_MINUTE})"""

BUSY_SLOT_STATS = f"""
    SELECT max(n) AS max_trips, min(n) AS min_trips, avg(n) AS mean_trips
    FROM (SELECT count(*) AS n FROM {_PAIRINGS} GROUP BY start_landmark, start_date) WHERE n >= 3"""

STATION_HOUR_COUNTS = f"""
    SELECT start_station, hour(start_date)::INT AS start_hour, count(*) AS trip_count
    FROM {KEPT_TRIPS} GROUP BY ALL
    ORDER BY trip_count DESC, start_station NULLS FIRST, start_hour"""

RIDER_TYPE_PROFILE = f"""
    SELECT subscriber_type, isodow(start_date) > 5 AS is_weekend,
        hour(start_date)::INT AS start_hour, count(*) AS trip_count,
        count(*) FILTER (start_terminal = end_terminal) AS round_trip_count,
        quantile_disc(duration, 0.5) FILTER (duration > 0) AS median_duration
    FROM {KEPT_TRIPS} GROUP BY ALL"""

LANDMARK_DEMAND_STREAM = f"""
    SELECT start_landmark, date_trunc('hour', start_date) AS hour_start, count(*) AS trip_count
    FROM {join_stations_sql(KEPT_TRIPS, UNAMBIGUOUS_STATIONS)} GROUP BY ALL"""

HOURLY_TRIPS = f"""
    SELECT hour(start_date)::INT AS start_hour, count(*) AS trip_count
    FROM {_PAIRINGS} WHERE {ON_FESTIVAL_DAY} AND {IN_MAIN_LANDMARK} GROUP BY 1 ORDER BY 1 DESC"""

ROUTE_COUNTS = f"""
    SELECT start_terminal, end_terminal, count(*) AS trip_count
    FROM {_PAIRINGS} WHERE {ON_FESTIVAL_DAY} AND {IN_MAIN_LANDMARK} GROUP BY ALL"""

TRIP_STAGE_COUNTS = f"""
    SELECT (SELECT count(*) FROM trips) AS all_trips,
        (SELECT count(*) FROM {KEPT_TRIPS}) AS kept_trips,
        count(*) AS paired_rows,
        count(*) FILTER ({ON_FESTIVAL_DAY}) AS day_rows,
        count(*) FILTER ({ON_FESTIVAL_DAY} AND {IN_MAIN_LANDMARK}) AS landmark_rows
    FROM {_PAIRINGS}"""

DAILY_TOP_ROUTES = f"""
    SELECT start_day, landmark,
        (row_number() OVER (
            PARTITION BY start_day, landmark ORDER BY trip_count DESC, start_terminal, end_terminal
        ))::INT AS place,
        start_terminal, end_terminal, trip_count
    FROM (
        SELECT start_date::DATE AS start_day, start_landmark AS landmark,
            start_terminal, end_terminal, count(*) AS trip_count
        FROM {join_stations_sql(KEPT_TRIPS, UNAMBIGUOUS_STATIONS)} WHERE start_landmark = end_landmark GROUP BY ALL)
    QUALIFY place <= 10"""

LANDMARK_FLOWS = f"""
    SELECT start_landmark, end_landmark, count(*) AS trip_count,
        count({DISTANCE}) AS measured_trips, avg({DISTANCE}) AS mean_distance_m
    FROM {join_stations_sql("trips", UNAMBIGUOUS_STATIONS)} GROUP BY ALL"""

_DOCK_EVENTS = f"""(
    SELECT * FROM (
        SELECT start_terminal AS terminal, start_date AS time, -1 AS gain FROM {TYPED_TRIPS}
        UNION ALL SELECT end_terminal, end_date, 1 FROM {TYPED_TRIPS})
    WHERE terminal IS NOT NULL AND time IS NOT NULL)"""

STATION_DAILY_BALANCE = f"""
    SELECT terminal, time::DATE AS trip_day,
        count(*) FILTER (gain < 0) AS departures, count(*) FILTER (gain > 0) AS arrivals,
        sum(gain)::BIGINT AS net_bikes,
        CASE WHEN dockcount > 0 THEN count(*) / dockcount END AS uses_per_dock
    FROM {_DOCK_EVENTS} LEFT JOIN {UNAMBIGUOUS_STATIONS} ON id = terminal
    GROUP BY terminal, trip_day, dockcount"""

_DISTINCT_TRIPS = f"(SELECT DISTINCT {TRIP_COLUMNS} FROM trips)"

BIKE_MILEAGE = f"""
    SELECT bike_num, count(*) AS trip_count,
        coalesce(sum(duration) FILTER (duration > 0), 0)::BIGINT AS ride_seconds,
        count({DISTANCE}) AS measured_trips, coalesce(sum({DISTANCE}), 0) AS distance_m
    FROM {join_stations_sql(_DISTINCT_TRIPS, UNAMBIGUOUS_STATIONS)} WHERE bike_num IS NOT NULL GROUP BY 1"""

BIKE_RELOCATIONS = f"""
    WITH entries AS (
        SELECT DISTINCT bike_num, start_date, id, start_terminal, end_terminal FROM {TYPED_TRIPS}),
    steps AS (
        SELECT bike_num, start_terminal AS to_terminal,
            lag(end_terminal) OVER (
                PARTITION BY bike_num ORDER BY start_date, id, start_terminal, end_terminal
            ) AS from_terminal
        FROM entries WHERE COLUMNS(*) IS NOT NULL)
    SELECT from_terminal, to_terminal,
        count(*) AS move_count, count(DISTINCT bike_num) AS bike_count
    FROM steps WHERE from_terminal <> to_terminal GROUP BY ALL"""

_RIDES = f"""(
    SELECT *, (id, bike_num, if(id IS NULL, trip::VARCHAR, NULL)) AS ride
    FROM {TYPED_TRIPS} trip)"""

_BIKE_MOVES = f"""(
    SELECT * FROM (
        SELECT ride, start_terminal AS terminal, start_date AS time, -1 AS gain FROM {_RIDES}
        UNION SELECT ride, end_terminal, end_date, 1 FROM {_RIDES})
    WHERE terminal IS NOT NULL AND time IS NOT NULL)"""

STATION_DOCK_NEEDS = f"""
    SELECT terminal, time::DATE AS trip_day, greatest(-min(level), 0) AS bikes_needed,
        bikes_needed + greatest(max(level), 0) AS docks_needed,
        docks_needed > dockcount AS needs_van
    FROM (
        SELECT *,
            (sum(gain) OVER (PARTITION BY terminal, time::DATE ORDER BY time))::BIGINT AS level
        FROM {_BIKE_MOVES})
    LEFT JOIN {UNAMBIGUOUS_STATIONS} ON id = terminal
    GROUP BY terminal, trip_day, dockcount"""

PEAK_RIDES_PER_HOUR = f"""
    SELECT date_trunc('hour', moment) AS hour_start, max(rides) AS peak_rides
    FROM (
        SELECT moment, count(*) AS rides
        FROM (
            SELECT unnest(range(start_date, end_date, INTERVAL 1 MINUTE)) AS moment
            FROM (SELECT DISTINCT ride, start_date, end_date FROM {_RIDES}))
        GROUP BY 1)
    GROUP BY 1"""
