"""Broadcast and salted joins between a very large table and a lookup table that grows with it."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.operators.columns import make_unique_column_name
from pedalpulse.operators.ordered import find_skewed_groups

# Tens of megabytes per executor for a lookup table with a few numeric columns.
MAX_BROADCAST_ROWS = 2_000_000

# The equivalent limit for entries with composite keys, which take about 150 bytes each.
MAX_BROADCAST_ENTRIES = 500_000

_SALT_BUCKETS = 256


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``df`` to a narrow ``lookup`` table with one row per ``key``.

    The lookup is counted first and broadcast if it is within the limit, which avoids shuffling
    ``df``. Larger lookups fall back to :func:`salted_join`.
    """
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), key, "left")
    return salted_join(df, lookup.hint("merge"), key)


def broadcast_if_small(
    lookup: DataFrame,
    entries_per_row: Column | None = None,
    limit: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Hint a broadcast join for a stored table of at most ``limit`` small entries, else sort-merge.

    Each row counts as ``entries_per_row`` entries (default 1). Intended for joins to wide rows,
    such as text, where avoiding the shuffle justifies a larger broadcast than Spark would choose.
    """
    (size,) = lookup.agg(
        F.sum(F.lit(1) if entries_per_row is None else entries_per_row)
    ).first()
    return F.broadcast(lookup) if (size or 0) <= limit else lookup.hint("merge")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_key_hashes: Collection[int] | None = None,
    *,
    spread: Column | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup`` on ``key``, salting hot keys to split them across tasks.

    Only the lookup rows for hot keys are replicated. ``hot_key_hashes`` holds their ``xxhash64``
    values; by default they are detected from ``df``. The choice of keys does not affect the result,
    and Spark still broadcasts a lookup that is below the session's broadcast threshold.

    The salt is derived from the numeric expression ``spread``. It defaults to the source partition
    ID, which can separate even identical rows.
    """
    if hot_key_hashes is None:
        hot_key_hashes = find_skewed_groups(df, [key])
    if not hot_key_hashes:
        return df.join(lookup, key, "left")
    if dict(df.dtypes)[key] != dict(lookup.dtypes)[key]:
        raise ValueError(
            f"{key} must have one type on both sides, or its hashes would differ"
        )
    salt_col = make_unique_column_name(df, "_salt")
    num_salts = F.when(F.xxhash64(key).isin(*hot_key_hashes), _SALT_BUCKETS).otherwise(
        1
    )
    salt_source = F.spark_partition_id() if spread is None else spread
    salted_df = df.withColumn(salt_col, F.pmod(salt_source, num_salts).cast("int"))
    salted_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup, [key, salt_col], "left").drop(salt_col)
