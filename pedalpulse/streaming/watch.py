"""Streaming file sources that watch a folder, or all folders that match a glob pattern.

Inside a watched folder, names that start with ``_`` or ``.`` are ignored, so a producer can write
under such a name and rename the file once it is complete.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pedalpulse.sources.exports import CSV_DIALECT
from pedalpulse.sources.quarantine import drop_rejected_rows
from pedalpulse.storage import Location
from pedalpulse.streaming.options import StreamOptions

# By default Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_lines_stream(
    spark: SparkSession, source: str, options: StreamOptions
) -> DataFrame:
    """Stream the non-empty lines of text files, as ``origin`` and ``line``."""
    raw_df = (
        _build_stream_reader(spark, options)
        .option("recursiveFileLookup", True)
        .text(source)
    )
    return raw_df.select(
        F.col("_metadata.file_path").alias("origin"), F.col("value").alias("line")
    ).where(F.col("line") != "")


def read_published_csv_stream(
    spark: SparkSession, source: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Stream published CSV folders, allowing multiline fields. Empty strings are read as null."""
    reader = _build_stream_reader(spark, options).options(
        recursiveFileLookup=True, **CSV_DIALECT
    )
    return reader.csv(source, schema)


def read_table_stream(
    spark: SparkSession, source: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Stream the columns named in ``schema`` from an append-only Parquet table.

    The table may be the output of an ingest job: its timestamps stay typed and its rejected lines
    are dropped. An empty folder is assumed to have the types in ``schema``.
    """
    read_schema = _infer_stored_schema(spark, source) or schema
    location = Location(spark, source)
    if location.is_file():
        # Spark only watches folders and globs, so pass a single file as a glob.
        source = f"{location.parent.path}/{{{location.name}}}"
    df = _build_stream_reader(spark, options).schema(read_schema).parquet(source)
    return drop_rejected_rows(df).select(*schema.names)


def _infer_stored_schema(spark: SparkSession, source: str) -> StructType | None:
    root = Location(spark, source)
    if not root.matches_anything():
        return None
    if root.child("merges-*").matches_anything():
        raise ValueError(
            f"{source} cannot be watched: its rows are replaced, not only added"
        )
    if (
        root.child("_spark_metadata").exists()
        and not root.child("[^_.]*").matches_anything()
    ):
        raise ValueError(
            f"{source} can be watched once its own job has stored a first row"
        )
    try:
        return spark.read.parquet(source).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _build_stream_reader(
    spark: SparkSession, options: StreamOptions
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if options.bytes_per_batch is not None:
        return reader.option("maxBytesPerTrigger", options.bytes_per_batch)
    if options.files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", options.files_per_batch)
