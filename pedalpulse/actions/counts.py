"""Event counts per action. Actions are grouped by exact text, with null as its own group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.functions.text import equals_ignoring_case
from pedalpulse.operators.ordered import running_sum, scan_table
from pedalpulse.operators.windows import count_per_watermarked_window, count_per_window

ACTION_WINDOW = "3 minutes"


def is_action(action_name: str) -> Column:
    """Return a predicate that matches ``action_name`` case-insensitively."""
    return equals_ignoring_case(F.col("action"), action_name)


def count_actions_per_window(
    actions: DataFrame, size: str = ACTION_WINDOW
) -> DataFrame:
    """Count batch or streaming events per action and window, including late rows."""
    return count_per_window(
        actions, ["action"], time="event_time", size=size, name="event_count"
    )


def count_actions_with_watermark(
    actions: DataFrame, lateness: str, size: str = ACTION_WINDOW
) -> DataFrame:
    """Count streaming events per action and window, with a watermark delay of ``lateness``."""
    return count_per_watermarked_window(
        actions,
        ["action"],
        time="event_time",
        size=size,
        lateness=lateness,
        name="event_count",
    )


def count_by_action(actions: DataFrame) -> DataFrame:
    """Count batch or streaming events per action, including rows with a null event time."""
    return actions.groupBy("action").agg(F.count("*").alias("event_count"))


def open_close_balance(actions: DataFrame, size: str = ACTION_WINDOW) -> DataFrame:
    """Count opens and closes per window, with their cumulative difference as ``open_balance``."""
    is_open = is_action("open")
    is_close = is_action("close")
    window_counts = (
        actions.where(is_open | is_close)
        .groupBy(F.window("event_time", size)["start"].alias("window_start"))
        .agg(
            F.count_if(is_open).alias("open_count"),
            F.count_if(is_close).alias("close_count"),
        )
    )
    net_opens = F.col("open_count") - F.col("close_count")
    return scan_table(
        window_counts, ["window_start"], open_balance=running_sum(net_opens)
    )
