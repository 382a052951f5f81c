"""Batch jobs for person records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalpulse.operators.cleaning import Repair
from pedalpulse.operators.records import conform_to_schema
from pedalpulse.schemas import PERSON
from pedalpulse.sources.exports import export_keyed_csv, read_csv_export

UNKNOWN = "UNKNOWN"

# Default values for empty or null names, null ages and missing heights.
DEFAULT_REPAIR = Repair(
    replacements={"name_replaced": {"": UNKNOWN}},
    defaults={"name_filled": UNKNOWN, "age": 2},
    number_default=0.0,
    number_columns=["height"],
)


def clean_people(people: DataFrame, repair: Repair = DEFAULT_REPAIR) -> DataFrame:
    """Fill missing values in person records.

    Consumers handle null and empty names differently, so the result has two name columns. By
    default, ``name_filled`` has no nulls and ``name_replaced`` has no empty strings.
    """
    name = F.col("name")
    return repair.apply(
        people.select(
            "id",
            name.alias("name_filled"),
            name.alias("name_replaced"),
            "age",
            "height",
        )
    )


def export_people(people: DataFrame, target: str, key: str = "age") -> DataFrame:
    """Export id, name and age as headerless CSV partitioned by ``key``, and read them back.

    If ``target`` exists, the job fails without modifying it.
    """
    export_keyed_csv(conform_to_schema(people, PERSON), key, target)
    return read_csv_export(people.sparkSession, target, PERSON)
