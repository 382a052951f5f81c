"""Door events and door-open intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.functions.text import equals_ignoring_case
from pedalpulse.functions.times import is_clock_reset
from pedalpulse.operators.columns import evaluate_once
from pedalpulse.operators.sequences import collapse_runs
from pedalpulse.sensors.states import DOOR, parse_readings


def extract_door_events(readings: DataFrame) -> DataFrame:
    """Extract ``sensor``, ``ev_ts``, ``id`` and ``is_open`` from batch or streaming readings.

    Keeps open and close events (case-insensitive) with a non-null sensor and a valid timestamp
    that does not indicate a clock reset.
    """
    is_open, is_close = (
        equals_ignoring_case(F.col("ev_value"), value) for value in ("open", "close")
    )
    door_readings = readings.where(
        (F.col("s_type") == DOOR) & (is_open | is_close)
    ).dropna(subset="sensor")
    events = parse_readings(door_readings).select(
        "sensor", "ev_ts", "id", is_open.alias("is_open")
    )
    return evaluate_once(events, "ev_ts").where(~is_clock_reset(F.col("ev_ts")))


def get_open_intervals(events: DataFrame) -> DataFrame:
    """Return ``sensor``, ``opened_at`` and nullable ``closed_at`` for each run of open events.

    Timestamp ties are broken by id (nulls first), then by close before open.
    """
    intervals = collapse_runs(
        events, ["sensor"], time="ev_ts", value="is_open", ties=["id"]
    ).where("is_open")
    return intervals.selectExpr(
        "sensor", "started_at AS opened_at", "ended_at AS closed_at"
    )
