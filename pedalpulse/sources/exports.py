"""CSV and JSON exports that round-trip losslessly.

Spark's defaults are lossy: CSV trims surrounding whitespace and conflates nulls with empty strings,
and both formats drop microseconds.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from pedalpulse import schemas
from pedalpulse.operators.partitioning import range_partition, get_shuffle_partitions
from pedalpulse.operators.selection import require_columns
from pedalpulse.sources.csv_records import QUOTE_ESCAPE_OPTIONS
from pedalpulse.storage import Location, draft_of

# RFC 4180: a quote is escaped by doubling it, and a quoted field may contain line breaks.
CSV_DIALECT = {"sep": ",", "lineSep": "\n", "multiLine": "true", **QUOTE_ESCAPE_OPTIONS}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
MAX_CSV_FILE_RECORDS = 1_000_000

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_EXPORT_MARKER = "_JSON_EXPORT"
_EXPORT_FILE_PATTERN = re.compile(
    rf"{_EXPORT_MARKER}|_SUCCESS|part-\d+-[0-9a-f-]{{36}}.*\.json.*"
)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a headerless CSV writer that leaves nulls blank and writes empty strings as ``""``."""
    return df.write.format("csv").options(
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_CSV_FILE_RECORDS,
        **CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
    )


def publish_csv(df: DataFrame, path: str) -> None:
    """Write headerless CSV to a new directory.

    Output is written to a hidden staging directory and then renamed, so consumers watching the
    parent never see a partial write. Raises ``FileExistsError`` without changing anything if
    ``path`` already exists.
    """
    with draft_of(df.sparkSession, path) as staging_path:
        csv_writer(df).save(staging_path)


def export_keyed_csv(df: DataFrame, partition_key: str, path: str) -> None:
    """Write headerless CSV partitioned by ``partition_key``; ``path`` must not already exist.

    The files contain all columns, including the key, so each ``key=value`` directory is
    self-contained and no values are lost to partition path encoding.
    """
    require_columns(df, [partition_key])
    renamed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    keyed = renamed.withColumn(
        partition_key, F.col(f"_{df.columns.index(partition_key)}")
    )
    # Range partitioning colocates each key's rows to limit the file count, while still splitting
    # a skewed key across tasks.
    partitioned = range_partition(keyed, [partition_key], get_shuffle_partitions(df))
    with draft_of(df.sparkSession, path) as staging_path:
        csv_writer(partitioned).partitionBy(partition_key).save(staging_path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`publish_csv` or :func:`export_keyed_csv`."""
    # The reader maps unquoted empty fields to ``nullValue``, and ``nullValue`` to null. A random
    # sentinel that matches no real value preserves quoted empty strings.
    return spark.read.options(
        nullValue=uuid.uuid4().hex, recursiveFileLookup=True, **CSV_DIALECT
    ).csv(path, schema)


def export_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines to ``path``, overwriting any previous export.

    The data and an export marker file are written to a staging directory, which is then swapped
    in. A failed write therefore leaves the previous export intact, and the job is safe to rerun
    after an interruption at any step. Raises ``FileExistsError`` if ``path`` contains other data.
    """
    spark = df.sparkSession
    existing_files = Location(spark, path).names()
    is_export = _EXPORT_MARKER in existing_files
    unexpected_files = [
        name
        for name in existing_files
        if not (is_export and _EXPORT_FILE_PATTERN.fullmatch(name))
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} is not a JSON export: it holds {unexpected_files[-1]}"
        )
    with draft_of(spark, path, replace=True) as staging_path:
        df.write.options(ignoreNullFields=False, **_TIMESTAMP_OPTIONS).json(
            staging_path
        )
        Location(spark, staging_path).child(_EXPORT_MARKER).make_empty_file()


def read_json_export(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    times: Sequence[str] = (),
) -> DataFrame:
    """Read JSON Lines with ``schema``, or infer the schema in an extra pass.

    Inference treats timestamps as strings. For data written by :func:`export_json`, the fields in
    ``times`` are read as timestamps instead, so filters can be pushed down to the parser to skip
    the rest of a line. Other files may contain arbitrary strings in those fields, which must not
    fail queries that do not use them.
    """
    df = spark.read.json(path, schema, mode="FAILFAST")
    type_overrides = {
        name: TimestampType() for name in times if (name, "string") in df.dtypes
    }
    if type_overrides and _is_export(Location(spark, path)):
        return read_json_export(
            spark, path, schemas.record(df.schema, **type_overrides)
        )
    return df


def _is_export(location: Location) -> bool:
    return not location.is_file() and location.child(_EXPORT_MARKER).exists()
