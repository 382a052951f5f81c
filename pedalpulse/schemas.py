"""Schema definitions. All fields are nullable.

``RAW_`` schemas keep dates and timestamps as source strings; their unprefixed counterparts use
date and timestamp types.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema of nullable ``fields`` that override or extend those of ``base``."""
    field_types = {field.name: field.dataType for field in base or []} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


RAW_STATION = record(
    id=LongType(),
    name=StringType(),
    lat=DoubleType(),
    lon=DoubleType(),
    dockcount=IntegerType(),
    landmark=StringType(),
    installation=StringType(),
)
STATION = record(RAW_STATION, installation=DateType())

RAW_TRIP = record(
    id=LongType(),
    duration=IntegerType(),
    start_date=StringType(),
    start_station=StringType(),
    start_terminal=LongType(),
    end_date=StringType(),
    end_station=StringType(),
    end_terminal=LongType(),
    bike_num=LongType(),
    subscriber_type=StringType(),
    zipcode=StringType(),
)
TRIP = record(RAW_TRIP, start_date=TimestampType(), end_date=TimestampType())

RAW_READING = record(
    id=LongType(),
    sensor=LongType(),
    s_type=StringType(),
    ev_ts=StringType(),
    ev_value_type=StringType(),
    ev_value=StringType(),
)
READING = record(RAW_READING, ev_ts=TimestampType())

ACTION = record(event_time=TimestampType(), action=StringType())

PERSON = record(id=LongType(), name=StringType(), age=IntegerType())
MEASURED_PERSON = record(PERSON, height=DoubleType())

TOKEN = record(name=StringType(), product_id=LongType(), score=DoubleType())

ARCHIVED_LINE = record(file_id=LongType(), line_no=IntegerType(), line=StringType())

# Sort key for the arrival order of lines. Archived files are ordered by id, and other files by
# the numbers in their file names.
ARRIVAL = record(
    delivery=LongType(), file=StringType(), block=LongType(), row=LongType()
)
DELIVERED_TRIP = record(TRIP, arrival=ARRIVAL)
