"""Helpers for attaching computed results to input rows with an arbitrary schema."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.functions.text import quote_name
from pedalpulse.operators.columns import make_unique_column_name
from pedalpulse.operators.lookup import salted_join


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a join key from a row's id and a hash of its ``content_columns``.

    The key is never null, distinguishes different rows with duplicate or null ids, and sorts by id.
    """
    # xxhash64 skips nulls, so the flags are needed to distinguish which column is null.
    null_flags = [F.col(name).isNull() for name in content_columns]
    content_hash = F.xxhash64(*content_columns, *null_flags)
    return F.struct(F.col(id_column).alias("id"), content_hash.alias("content"))


def join_results(
    df: DataFrame, key: Column, results: DataFrame, busy: Collection[int] | None = ()
) -> DataFrame:
    """Left-join ``results``, which has one row per ``key``, adding its other columns to ``df``.

    ``busy`` is passed to :func:`salted_join`: hot key hashes to salt, or ``None`` to detect them.
    """
    key_column = make_unique_column_name(df, "_key")
    lookup = results.withColumnRenamed("key", key_column)
    keyed = df.withColumn(key_column, key).drop(*lookup.drop(key_column).columns)
    return salted_join(keyed, lookup, key_column, busy).drop(key_column)


def transform_with_passthrough(
    df: DataFrame,
    input_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to ``input_columns`` and return the same columns as ``df``.

    Other columns pass through in a struct, so they cannot collide with columns ``transform`` adds.
    """
    passthrough = [quote_name(name) for name in df.columns if name not in input_columns]
    if not passthrough:
        return transform(df).select(*df.columns)
    transformed = transform(
        df.select(*input_columns, F.struct(*passthrough).alias("_others"))
    )
    return transformed.select(*input_columns, "_others.*").select(
        *map(quote_name, df.columns)
    )
