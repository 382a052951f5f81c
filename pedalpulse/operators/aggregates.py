"""Exact aggregations that stay distributed across tasks regardless of key skew."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalpulse.operators.ordered import Scan, group_sum, running_sum, scan_groups


def count_by_key(
    df: DataFrame, key: Column | str, value: Column | str, name: str
) -> DataFrame:
    """Count non-null values (as ``name``) and total rows (as ``row_count``) per ``key``."""
    return df.groupBy(key).agg(
        F.count(value).alias(name), F.count("*").alias("row_count")
    )


def cross_join_totals(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), totals)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def count_distinct_values(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row with the distinct count of each named column set, including nulls.

    Each count reads and shuffles only its own columns. Multiple ``count_distinct`` calls in one
    aggregation would shuffle every row once per count, with all of the counted columns each time.
    """
    return cross_join_totals(
        *(
            df.select(*columns).distinct().agg(F.count("*").alias(name))
            for name, columns in column_sets.items()
        )
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based row number as ``place``.

    Spark applies the limit before the shuffle, so each task emits at most ``count`` rows per group.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= count)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values (nulls last)."""
    return get_top_n_per_group(df, keys, [F.desc(name) for name in order_by], 1).drop(
        "place"
    )


def weighted_median(
    histogram: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Return each group's exact median ``value``, or the lower median for an even total weight.

    The ``weight`` column of ``histogram`` holds each value's frequency. Null values are ignored,
    and groups with only null values are omitted.
    """
    row_weight = F.col(weight)

    def select_median(df: DataFrame, scan: Scan) -> DataFrame:
        df = scan(df, _reached=running_sum(row_weight), _all=group_sum(row_weight))
        cumulative = F.col("_reached")
        total = F.col("_all")
        is_median = (2 * cumulative >= total) & (2 * (cumulative - row_weight) < total)
        return df.where(is_median).select(*keys, value)

    non_null_df = histogram.where(F.col(value).isNotNull()).select(*keys, value, weight)
    return scan_groups(non_null_df, keys, [value], select_median)
