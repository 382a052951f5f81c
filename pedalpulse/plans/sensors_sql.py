"""DuckDB reference SQL for the queries on the sensor feed."""

from pedalpulse.plans.shared_sql import (
    READING_COLUMNS,
    SENSOR_LINES,
    TYPED_READINGS,
    decimal,
    valid_lines_sql,
    sensor_states_sql,
    window_columns_sql,
    window_start,
)

_STORED = sensor_states_sql(TYPED_READINGS)
_STREAMED = sensor_states_sql(valid_lines_sql(SENSOR_LINES))
_DUE_TAG = "CASE WHEN lower(s_type) = 'door' THEN 'String' ELSE 'Double' END"
_DEGREES = decimal("trim(ev_value, ' ')")


def _window_counts(sensor_states: str) -> str:
    return f"""
        SELECT {window_columns_sql("s_timestamp", "5 seconds")}, s_name, s_value, count(*) AS reading_count
        FROM {sensor_states} WHERE s_timestamp IS NOT NULL GROUP BY ALL"""


SENSOR_WINDOW_COUNTS = _window_counts(_STREAMED)

SENSOR_STATE_STREAM = f"""
    SELECT 'vending' AS node_type, s_name, s_value, s_timestamp FROM {_STREAMED}"""

SENSOR_STREAM_INGEST = f"SELECT {READING_COLUMNS} FROM {valid_lines_sql(SENSOR_LINES)}"

SENSOR_SLIDING_COUNTS = f"""
    SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, s_name, s_value,
        count(*) AS reading_count
    FROM (
        SELECT *, {window_start("s_timestamp", "5 seconds")}
            - to_seconds(unnest(range(0, 30, 5))) AS window_start
        FROM {_STORED} WHERE s_timestamp IS NOT NULL)
    GROUP BY ALL"""

SENSOR_STREAM_DEDUP = f"SELECT DISTINCT {READING_COLUMNS} FROM sensor_readings"

_DEFINITE = f"""(
    SELECT * FROM {_STORED}
    WHERE sensor IS NOT NULL AND s_timestamp IS NOT NULL AND s_value IS NOT NULL)"""

SENSOR_LATEST_STATE = f"""
    SELECT DISTINCT ON (sensor, s_name) sensor, s_name, s_value, s_timestamp
    FROM {_DEFINITE} ORDER BY s_timestamp DESC, id DESC NULLS LAST, s_value DESC"""

SENSOR_CSV_PUBLISH = f"SELECT {READING_COLUMNS} FROM sensor_readings"

_PUBLISHED = f"""(
    SELECT * REPLACE (nullif(s_type, '') AS s_type, nullif(ev_value, '') AS ev_value)
    FROM {TYPED_READINGS})"""

SENSOR_PUBLISH_AND_COUNT = _window_counts(sensor_states_sql(_PUBLISHED))

SENSOR_NODES = f"""
    SELECT id, sensor, 'vending' AS node_type,
        struct_pack(s_name, s_value, s_value_type := 'String', s_timestamp) AS state
    FROM {_STORED}"""

SENSOR_FEED_AUDIT = f"""
    SELECT sensor, count(*) AS reading_count, count(*) - count(ev_ts) AS bad_times,
        count(*) FILTER (coalesce(s_type, '') NOT IN ('door', 'temp')) AS unknown_types,
        count(*) FILTER (s_type = 'temp' AND {_DEGREES} IS NULL) AS unreadable_temps,
        count(*) FILTER (ev_value_type IS DISTINCT FROM {_DUE_TAG}) AS wrong_tags
    FROM {TYPED_READINGS} GROUP BY 1"""

SENSOR_TEMPERATURE_STATS = f"""
    SELECT sensor, date_trunc('hour', s_timestamp) AS hour_start, count(*) AS reading_count,
        avg(degrees) AS mean_temp, min(degrees) AS min_temp, max(degrees) AS max_temp,
        count(*) FILTER (degrees = 100) AS melting_count
    FROM {_STORED} WHERE degrees IS NOT NULL AND s_timestamp IS NOT NULL GROUP BY ALL"""

SENSOR_STATE_EPISODES = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER history AS place,
            s_value IS DISTINCT FROM lag(s_value) OVER history AS changed
        FROM {_DEFINITE}
        WINDOW history AS (
            PARTITION BY sensor, s_name ORDER BY s_timestamp, id NULLS FIRST, s_value)),
    numbered AS (
        SELECT *, count(*) FILTER (changed)
            OVER (PARTITION BY sensor, s_name ORDER BY place) AS episode_no
        FROM ordered)
    SELECT sensor, s_name, episode_no, s_value, min(s_timestamp) AS started_at,
        lead(min(s_timestamp)) OVER (PARTITION BY sensor, s_name ORDER BY episode_no) AS ended_at,
        count(*) AS reading_count
    FROM numbered GROUP BY sensor, s_name, episode_no, s_value"""

SENSOR_TIME_IN_STATE = f"""
    WITH last_readings AS (
        SELECT sensor, s_name, max(s_timestamp) AS seen FROM {_DEFINITE} GROUP BY ALL),
    measured AS (
        SELECT *, year(started_at) < 2000 AS faulty,
            if(faulty, 0, epoch(coalesce(ended_at, seen) - started_at)) AS seconds
        FROM ({SENSOR_STATE_EPISODES}) JOIN last_readings USING (sensor, s_name))
    SELECT sensor, s_name, s_value, count(*) AS episode_count,
        sum(seconds) AS total_seconds, max(seconds) AS longest_seconds,
        count(ended_at) < count(*) AS ongoing, count(*) FILTER (faulty) AS clock_faults
    FROM measured GROUP BY ALL"""

DOOR_LEFT_OPEN_ALERTS = f"""
    WITH doors AS (
        SELECT sensor, ev_ts, id, lower(ev_value) = 'open' AS is_open FROM {TYPED_READINGS}
        WHERE sensor IS NOT NULL AND year(ev_ts) >= 2000 AND s_type = 'door'
            AND lower(ev_value) IN ('open', 'close')),
    changes AS (
        SELECT *, row_number() OVER history AS place FROM doors
        WINDOW history AS (PARTITION BY sensor ORDER BY ev_ts, id NULLS FIRST, is_open)
        QUALIFY is_open IS DISTINCT FROM lag(is_open) OVER history),
    spells AS (
        SELECT sensor, ev_ts AS opened_at,
            lead(ev_ts) OVER (PARTITION BY sensor ORDER BY place) AS closed_at
        FROM changes QUALIFY is_open),
    measured AS (
        SELECT *, epoch_ms(coalesce(closed_at, (SELECT max(ev_ts) FROM doors)))
            - epoch_ms(opened_at) AS millis
        FROM spells)
    SELECT sensor, opened_at, closed_at, millis // 1000 AS open_seconds
    FROM measured WHERE millis > 1800000"""

MELTING_DOOR_STATE = f"""
    WITH doors AS (
        SELECT DISTINCT ON (sensor, s_timestamp) *
        FROM {_DEFINITE} WHERE s_name = 'door' ORDER BY id DESC NULLS LAST, s_value DESC)
    SELECT m.id, m.sensor, m.s_timestamp AS melted_at,
        d.s_value AS door_value, d.s_timestamp AS door_at
    FROM (SELECT * FROM {_DEFINITE} WHERE degrees = 100) m
    ASOF LEFT JOIN doors d ON m.sensor = d.sensor AND m.s_timestamp >= d.s_timestamp"""

LITERAL_TYPE_LOOKUP = """
    SELECT s_type, value_type, count(file_id) AS reading_count,
        count(*) FILTER (ev_value_type = value_type) AS tagged_count
    FROM (VALUES ('door', 'String'), ('temp', 'Double')) given (s_type, value_type)
    LEFT JOIN sensor_readings USING (s_type) GROUP BY ALL"""

SQL_FUNCTION_VALUE_TAGS = (
    f"SELECT id, s_type, {_DUE_TAG} AS value_type FROM sensor_readings"
)
