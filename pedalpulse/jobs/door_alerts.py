"""Alerts for doors left open, with support for arbitrarily late readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from pedalpulse.operators.lookup import salted_join
from pedalpulse.schemas import RAW_READING, record
from pedalpulse.sensors.doors import extract_door_events, get_open_intervals
from pedalpulse.sources.batch_log import BatchLog
from pedalpulse.sources.keyed_table import KeyedTable
from pedalpulse.storage import create_scratch_folder
from pedalpulse.streaming import sinks
from pedalpulse.streaming.job import StreamJob
from pedalpulse.streaming.options import DEFAULT_OPTIONS, StreamOptions
from pedalpulse.streaming.reports import print_rows
from pedalpulse.streaming.watch import read_table_stream

ALERT = "alert"
WATCHED = "watched"
WITHDRAWN = "withdrawn"

_KEYS = ["sensor", "opened_at"]
_OPEN_INTERVAL_SCHEMA = record(
    sensor=LongType(),
    opened_at=TimestampType(),
    closed_at=TimestampType(),
    open_seconds=LongType(),
)
_STORED_SCHEMA = record(
    _OPEN_INTERVAL_SCHEMA, status=StringType(), raised_in=LongType(), batch=LongType()
)


def start_door_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
    *,
    limit_minutes: float = 30,
    name: str = "door_alerts",
) -> StreamJob:
    """Stream a readings table and alert on doors that stay open longer than a time limit.

    A door with no close event is considered open until the latest reading of any door, so alerts
    fire even if it stops reporting. Alerts are printed when raised; later readings may close,
    correct or withdraw them. In ``OUTPUT/table``, ``status`` is ``alert`` for alerts and
    ``watched`` for open doors within the limit. Changing the limit requires a new ``output``.
    """
    events = extract_door_events(read_table_stream(spark, source, RAW_READING, options))
    history = BatchLog(spark, f"{output}/readings", events.schema)
    table = KeyedTable(
        spark, sinks.table_path(output), _STORED_SCHEMA, _KEYS, ["batch"]
    )
    tracker = _OpenIntervalTracker(history, table, round(limit_minutes * 60 * 10**6))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates = tracker.update(history.append(batch, batch_id), batch_id)
        if options.show_rows:
            new_alerts = _select_alerts(updates.where(F.col("raised_in") == batch_id))
            print_rows(
                name,
                batch_id,
                new_alerts.orderBy("opened_at", "sensor"),
                options.show_rows,
            )

    query = sinks.for_each_batch(events, process_batch, output, options, name=name)
    return StreamJob([query], lambda: _select_alerts(table.read()))


def _select_alerts(intervals: DataFrame) -> DataFrame:
    return intervals.where(F.col("status") == ALERT).select(
        *_OPEN_INTERVAL_SCHEMA.names
    )


class _OpenIntervalTracker:
    """Tracks intervals that are still open or over the limit, reprocessing only recent events.

    A sensor's ``horizon`` is its reprocessing cutoff: its earliest new event time minus the limit.
    An interval that starts before the horizon and extends to a new event is still open or over the
    limit, so it is already stored and its start time can substitute for all older events.
    """

    def __init__(self, history: BatchLog, table: KeyedTable, limit_micros: int):
        self._history = history
        self._table = table
        self._limit = limit_micros

    def update(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Process events already appended to the history, and return the upserted rows."""
        with create_scratch_folder(new_events.sparkSession, "door-spells") as scratch:
            horizon = F.timestamp_micros(F.unix_micros(F.min("ev_ts")) - self._limit)
            horizons = scratch.store(
                new_events.groupBy("sensor").agg(horizon.alias("horizon"))
            )
            min_horizon = _collect_timestamp_literal(horizons, F.min("horizon"))
            recent_events = self._history.read().where(F.col("ev_ts") >= min_horizon)
            stored_intervals = scratch.store(self._unsettled(horizons))
            recomputed = get_open_intervals(
                scratch.store(
                    _get_events_to_reprocess(recent_events, horizons, stored_intervals)
                )
            )
            idle_intervals = stored_intervals.where(F.col("horizon").isNull()).select(
                *recomputed.columns
            )
            max_event_time = _collect_timestamp_literal(recent_events, F.max("ev_ts"))
            updates = self._judge(
                recomputed.union(idle_intervals),
                stored_intervals,
                max_event_time,
                batch_id,
            )
            return self._table.merge(updates, one_per_key=True)

    def _unsettled(self, horizons: DataFrame) -> DataFrame:
        """Return active intervals that are still open or end at or after their sensor's horizon."""
        active_intervals = self._table.read().where(F.col("status") != WITHDRAWN)
        closed_at = F.col("closed_at")
        with_horizon = salted_join(active_intervals, horizons, "sensor")
        return with_horizon.where(closed_at.isNull() | (closed_at >= F.col("horizon")))

    def _judge(
        self,
        intervals: DataFrame,
        stored_intervals: DataFrame,
        max_event_time: Column,
        batch_id: int,
    ) -> DataFrame:
        """Classify ``intervals`` as of ``max_event_time``, and withdraw obsolete stored intervals."""
        end_time = F.coalesce("closed_at", max_event_time)
        duration_micros = F.unix_micros(end_time) - F.unix_micros("opened_at")
        exceeds_limit = duration_micros > self._limit
        classified = intervals.select(
            "*",
            F.call_function("div", duration_micros, F.lit(10**6)).alias("open_seconds"),
            F.when(exceeds_limit, ALERT)
            .when(F.col("closed_at").isNull(), WATCHED)
            .alias("status"),
        ).where(F.col("status").isNotNull())
        batch_id_col = F.lit(batch_id).cast("long")
        updates = classified.join(
            stored_intervals.select(*_KEYS, "raised_in"), _KEYS, "full"
        ).withColumns(
            {
                "status": F.coalesce("status", F.lit(WITHDRAWN)),
                "raised_in": F.when(
                    F.col("status") == ALERT, F.coalesce("raised_in", batch_id_col)
                ),
                "batch": batch_id_col,
            }
        )
        # A batch without door events has a null max event time and produces no updates.
        return updates.where(max_event_time.isNotNull())


def _get_events_to_reprocess(
    recent_events: DataFrame, horizons: DataFrame, stored_intervals: DataFrame
) -> DataFrame:
    horizon = F.col("horizon")
    events_since_horizon = (
        salted_join(recent_events, horizons, "sensor")
        .where(F.col("ev_ts") >= horizon)
        .drop("horizon")
    )
    prior_open_events = stored_intervals.where(F.col("opened_at") < horizon).select(
        "sensor", F.col("opened_at").alias("ev_ts"), F.lit(True).alias("is_open")
    )
    return events_since_horizon.unionByName(prior_open_events, allowMissingColumns=True)


def _collect_timestamp_literal(df: DataFrame, agg_expr: Column) -> Column:
    """Collect a timestamp aggregate as a literal, so scans that filter on it can skip files."""
    (micros,) = df.agg(F.unix_micros(agg_expr)).first()
    return F.timestamp_micros(F.lit(micros).cast("long"))
