"""Schemas and readers for stored Parquet tables.

A data folder holds each of ``TABLES`` as ``NAME.parquet``. ``file_id`` identifies a row's source
file and increases in arrival order. The ``*_lines`` tables archive raw deliveries line by line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from pedalpulse import schemas
from pedalpulse.sources.keyed_table import KeyedTable
from pedalpulse.sources.quarantine import drop_rejected_rows

TABLES = {
    "stations": schemas.RAW_STATION,
    "trips": schemas.record(schemas.RAW_TRIP, file_id=LongType()),
    "actions": schemas.record(schemas.ACTION, file_id=LongType()),
    "sensor_readings": schemas.record(schemas.RAW_READING, file_id=LongType()),
    "people": schemas.MEASURED_PERSON,
    "tokens": schemas.TOKEN,
    "station_lines": schemas.ARCHIVED_LINE,
    "trip_lines": schemas.ARCHIVED_LINE,
    "action_lines": schemas.ARCHIVED_LINE,
    "sensor_lines": schemas.ARCHIVED_LINE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed, ingest or plain Parquet table, excluding superseded and rejected rows."""
    keyed_table = KeyedTable.find(spark, path)
    return drop_rejected_rows(
        keyed_table.read() if keyed_table else spark.read.parquet(path)
    )
