"""Readers that load raw deliveries as DataFrames of lines for the record parsers.

Each row has its text in ``line`` and its source file in ``origin``. Batch readers add ``arrival``,
a struct that sorts lines in delivery order. Empty lines are dropped. Since a record never spans
lines, a large file can be split across many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpulse.schemas import ARCHIVED_LINE, ARRIVAL


def read_lines(
    spark: SparkSession, path: str, *, header: bool, delivery: int | None = None
) -> DataFrame:
    """Read the lines at ``path``, skipping the first line of each file if ``header`` is set.

    ``path`` is a text file, a folder or a glob pattern. If it ends in ``.parquet`` it is an archive
    of text files: a table of ``file_id``, ``line_no`` and ``line``.

    Files are ordered by delivery number, then by name and path, so copying one does not affect the
    result. In an archive the delivery number is ``file_id``. For text files it is ``delivery`` if
    given, else the first number in the file name, else 0.
    """
    if path.rstrip("/").endswith(".parquet"):
        return extract_archived_lines(
            spark.read.schema(ARCHIVED_LINE).parquet(path), header=header
        )
    return _read_file_lines(spark, path, header, delivery).where(F.col("line") != "")


def extract_archived_lines(archive_df: DataFrame, *, header: bool) -> DataFrame:
    """Return the non-empty data lines of an archive table or a subset of one."""
    lines_df = archive_df.where(
        (F.col("line_no") > int(header)) & (F.col("line") != "")
    )
    arrival = _build_arrival_struct(
        F.col("file_id"), F.lit(""), F.lit(0), F.col("line_no")
    )
    return lines_df.select(
        F.col("file_id").cast("string").alias("origin"), "line", arrival
    )


def _read_file_lines(
    spark: SparkSession, path: str, header: bool, delivery: int | None
) -> DataFrame:
    meta = F.col("_metadata")
    file_name = meta["file_name"]
    origin = meta["file_path"]
    block_start = meta["file_block_start"]
    delivery_from_name = F.regexp_substr(file_name, F.lit("[0-9]+")).try_cast("long")
    arrival = _build_arrival_struct(
        F.coalesce(F.lit(delivery), delivery_from_name, F.lit(0)),
        F.concat_ws(" ", file_name, origin),
        block_start,
        F.monotonically_increasing_id(),
    )
    is_first_line = _differs_from_previous(F.xxhash64(origin, block_start)) & (
        block_start == 0
    )
    raw_df = spark.read.option("recursiveFileLookup", True).text(path)
    df = raw_df.select(
        origin, "value", arrival, is_first_line if header else F.lit(False)
    )
    return (
        df.toDF("origin", "line", "arrival", "header")
        .where(~F.col("header"))
        .drop("header")
    )


def _differs_from_previous(column: Column) -> Column:
    """Flag the rows where ``column`` changes within a task, such as at the start of a file split.

    Spark's text reader has no line numbers, and its CSV reader skips blank lines, even in place of
    the header. This needs neither a shuffle nor a second scan, and the lines stay in the JVM.
    """

    def flag_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = None
        for batch in batches:
            values = batch.to_numpy()
            yield pa.array(np.append(values[0] != previous, values[1:] != values[:-1]))
            previous = values[-1]

    # The UDF compares adjacent rows, so mark it nondeterministic to block predicate pushdown.
    return F.arrow_udf(flag_changes, "boolean").asNondeterministic()(column)


def _build_arrival_struct(
    delivery: Column, file: Column, block: Column, row: Column
) -> Column:
    return F.struct(delivery, file, block, row).cast(ARRIVAL).alias("arrival")
