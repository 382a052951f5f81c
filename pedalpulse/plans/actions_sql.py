"""DuckDB reference SQL for the action feed queries."""

from pedalpulse.plans.shared_sql import (
    ACTION_LINES,
    valid_lines_sql,
    window_columns_sql,
    window_start,
)

_STORED = "(SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM actions)"
_STREAMED = valid_lines_sql(ACTION_LINES)


def _build_window_counts_sql(actions: str, condition: str = "true") -> str:
    return f"""
        SELECT action, {window_columns_sql("event_time", "3 minutes")}, count(*) AS event_count
        FROM {actions} WHERE event_time IS NOT NULL AND {condition} GROUP BY ALL"""


ACTION_WINDOW_COUNTS = _build_window_counts_sql(_STORED)

ACTION_COUNTS_UPSERT = ACTION_WINDOW_COUNTS

ACTION_WINDOW_REPORT = f"""
    SELECT action, window_end, event_count FROM ({_build_window_counts_sql(_STREAMED)})
    ORDER BY window_end, action NULLS FIRST"""

ACTION_COUNTS_LIVE_SELECT = f"""
    SELECT window_end AS time, action, event_count AS total FROM ({_build_window_counts_sql(_STREAMED)})
    WHERE action <> 'close' AND total >= 2 ORDER BY total DESC, time, action"""

CLOSE_WINDOW_COUNTS = _build_window_counts_sql(_STREAMED, "lower(action) = 'close'")

OPEN_CLOSE_FANOUT = _build_window_counts_sql(_STREAMED, "action IN ('close', 'open')")

ACTION_STREAM_INGEST = f"SELECT event_time, action FROM {_STREAMED}"

RUNNING_CLOSE_COUNTS = """
    SELECT action, count(*) AS event_count FROM actions WHERE lower(action) = 'close' GROUP BY 1"""

OPEN_CLOSE_BALANCE = f"""
    SELECT *, (sum(open_count - close_count) OVER (ORDER BY window_start))::BIGINT AS open_balance
    FROM (
        SELECT {window_start("event_time", "3 minutes")} AS window_start,
            count(*) FILTER (lower(action) = 'open') AS open_count,
            count(*) FILTER (lower(action) = 'close') AS close_count
        FROM {_STORED}
        WHERE event_time IS NOT NULL AND lower(action) IN ('open', 'close') GROUP BY 1)"""

ACTION_LATENESS_REPORT = """
    WITH files AS (SELECT file_id, max(epoch_us(event_time)) AS latest FROM actions GROUP BY 1),
    delays AS (
        SELECT *, (SELECT max(latest) FROM files WHERE files.file_id < actions.file_id)
            - epoch_us(event_time) AS delay
        FROM actions)
    SELECT file_id, count(*) AS event_count, count(*) - count(event_time) AS untimed_count,
        count(*) FILTER (delay >= 600000000) AS late_count,
        max(delay // 1000000) FILTER (delay >= 600000000) AS max_delay_seconds
    FROM delays GROUP BY 1"""

ACTION_FEED_OUTAGES = f"""
    SELECT event_time AS gap_start, lead(event_time) OVER (ORDER BY event_time) AS gap_end,
        if(year(event_time) < 2000, 'clock_fault', 'silence') AS kind,
        if(kind = 'silence', epoch_us(gap_end) - epoch_us(gap_start), NULL) / 1e6 AS silent_seconds
    FROM {_STORED} QUALIFY gap_end >= gap_start + INTERVAL 5 MINUTE"""

ACTION_BURSTS = f"""
    WITH windows AS (
        SELECT {window_columns_sql("event_time", "3 minutes")}, count(*) AS n
        FROM {_STORED} WHERE event_time IS NOT NULL GROUP BY ALL),
    high AS (
        FROM windows QUALIFY n > 5 * quantile_disc(n, 0.5) OVER (PARTITION BY window_start::DATE)),
    starts AS (
        SELECT window_start AS started_at FROM high
        WHERE window_start NOT IN (SELECT window_end FROM high))
    SELECT started_at, max(window_end) AS ended_at, sum(n)::BIGINT AS event_count,
        max(n) AS peak_count
    FROM high ASOF JOIN starts ON window_start >= started_at GROUP BY 1"""
