"""Separation of valid records from rejected lines, and tables that store both.

The input is always the output of a record parser: lines with their fields and their ``problem``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pedalpulse import schemas
from pedalpulse.session import fallback_settings
from pedalpulse.storage import Location, draft_of

STATUS, GOOD, BAD = "status", "good", "bad"
REJECT_COLUMNS = ("origin", "problem", "line")

# Keeping a file open per status lets each task skip sorting its rows by status before writing.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def get_valid_records(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the records that parsed without errors."""
    return parsed_df.where(F.col("problem").isNull()).select(*schema.names)


def count_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Count lines by source file and ``problem``, which is null for valid lines."""
    return parsed_df.groupBy("origin", "problem").agg(F.count("*").alias("line_count"))


def with_status(
    parsed_df: DataFrame, schema: StructType, *, strict: bool = False
) -> DataFrame:
    """Convert lines to the :class:`IngestTable` layout. If ``strict``, fail on an invalid line."""
    is_valid = F.col("problem").isNull()
    error_msg = F.format_string("%s in %s: %s", "problem", "origin", "line")
    status = F.when(is_valid, GOOD).otherwise(
        F.raise_error(error_msg) if strict else F.lit(BAD)
    )
    return parsed_df.select(
        *(F.when(is_valid, F.col(name)).alias(name) for name in schema.names),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in REJECT_COLUMNS),
        status.alias(STATUS),
    )


def build_status_schema(schema: StructType) -> StructType:
    """Return the output schema of :func:`with_status`."""
    return schemas.record(
        schema, **dict.fromkeys((*REJECT_COLUMNS, STATUS), StringType())
    )


def drop_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the valid records if ``df`` has the :func:`with_status` layout, else ``df`` as is."""
    if not {STATUS, *REJECT_COLUMNS} <= set(df.columns):
        return df
    return df.where(F.col(STATUS) == GOOD).drop(STATUS, *REJECT_COLUMNS)


@dataclass(frozen=True)
class IngestTable:
    """A Parquet table with typed records under ``status=good`` and raw lines under ``status=bad``.

    Both partitions are written in a single pass over the input and committed together.
    """

    spark: SparkSession
    path: str
    record: StructType

    def records(self) -> DataFrame:
        """Return the typed records."""
        return self._rows(GOOD).select(*self.record.names)

    def rejects(self) -> DataFrame:
        """Return each rejected line with its source file and parse error."""
        return self._rows(BAD).select(*REJECT_COLUMNS)

    def _rows(self, status: str) -> DataFrame:
        df = self.spark.read.schema(build_status_schema(self.record)).parquet(self.path)
        return df.where(F.col(STATUS) == status)


def load(
    parsed_df: DataFrame,
    schema: StructType,
    path: str,
    *,
    strict: bool = False,
    wanted: Column | None = None,
) -> IngestTable:
    """Write records and rejects to a new table at ``path``. ``wanted`` filters only the records."""
    spark = parsed_df.sparkSession
    if wanted is not None:
        parsed_df = parsed_df.where(F.col("problem").isNotNull() | wanted)
    output_df = with_status(parsed_df, schema, strict=strict)
    with draft_of(spark, path) as staging_dir, fallback_settings(
        spark, CONCURRENT_WRITER_SETTINGS
    ):
        output_df.write.partitionBy(STATUS).parquet(staging_dir)
        valid_partition = Location(spark, f"{staging_dir}/{STATUS}={GOOD}")
        if not valid_partition.exists():
            # Write an empty file so that readers can still infer the schema.
            output_df.drop(STATUS).limit(0).write.parquet(valid_partition.path)
    return IngestTable(spark, path, schema)
