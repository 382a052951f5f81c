"""Range partitioning and quantile bucketing."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_partition(
    df: DataFrame, order_by: Sequence[Column | str], num_ranges: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``order_by``; Spark chooses ``num_ranges`` if it is omitted.

    Unlike plain ``repartitionByRange``, this can split a long run of equal values across ranges.
    """
    # Break ties on the source partition ID so that equal rows stay distributed.
    # Unlike a random salt, it is deterministic across task retries.
    args = (
        [*order_by, "_origin"]
        if num_ranges is None
        else [num_ranges, *order_by, "_origin"]
    )
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return tagged.repartitionByRange(*args).drop("_origin")


def build_range_predicates(
    df: DataFrame, col_name: str, num_ranges: int
) -> list[Column]:
    """Return predicates that split an integer column into ``num_ranges`` ascending ranges.

    Returns fewer predicates if the column spans fewer values, and none for an empty table.
    """
    if num_ranges < 1:
        raise ValueError("there must be at least one part")
    min_val, max_val = df.agg(F.min(col_name), F.max(col_name)).first()
    if min_val is None:
        return []
    bounds = {
        min_val + (max_val - min_val + 1) * i // num_ranges
        for i in range(num_ranges + 1)
    }
    return [
        F.col(col_name).between(start, end - 1)
        for start, end in pairwise(sorted(bounds))
    ]


def assign_quantile_bucket(df: DataFrame, col_name: str, num_buckets: int) -> Column:
    """Return each row's zero-based index among up to ``num_buckets`` approximate quantile buckets.

    Equal values share a bucket, so some buckets may be empty.
    """
    if num_buckets < 2:
        return F.lit(0)
    percentiles = [i / num_buckets for i in range(1, num_buckets)]
    (bounds,) = df.agg(
        F.percentile_approx(col_name, percentiles, 100 * num_buckets)
    ).first()
    return _find_bucket_index(F.col(col_name), sorted(set(bounds or [])))


def _find_bucket_index(value: Column, bounds: list[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` at or below ``value``."""
    if not bounds:
        return F.lit(offset)
    middle = len(bounds) // 2
    below = _find_bucket_index(value, bounds[:middle], offset)
    above = _find_bucket_index(value, bounds[middle + 1 :], offset + middle + 1)
    return F.when(value < bounds[middle], below).otherwise(above)
