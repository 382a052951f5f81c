"""Schema enforcement and DataFrame creation from local rows."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from pedalpulse.functions.text import quote_name

# Lossless widening conversions, keyed by source type.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame is incompatible with the target schema."""


def conform_to_schema(
    df: DataFrame, schema: StructType, *, by_position: bool = False
) -> DataFrame:
    """Return ``df`` with exactly the fields of ``schema``, matched by name or by position.

    Extra columns are dropped and numeric types are widened. Unlike ``DataFrame.to``, a missing
    field or a potentially lossy cast raises :class:`SchemaMismatchError` before any row is read.
    """
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))

    def resolve_field(position: int, field: StructField) -> Column:
        matches = [
            index
            for index, name in enumerate(df.columns)
            if (index == position if by_position else name == field.name)
        ]
        if len(matches) != 1:
            raise SchemaMismatchError(
                f"field {field.name!r} needs one column, found {len(matches)}"
            )
        source = positional_df.schema[matches[0]]
        if not _can_upcast(source.dataType, field.dataType):
            raise SchemaMismatchError(
                f"field {field.name!r} is {field.dataType.simpleString()} "
                f"and cannot hold {source.dataType.simpleString()}"
            )
        return F.col(source.name).cast(field.dataType).alias(field.name)

    return positional_df.select(
        *(resolve_field(i, field) for i, field in enumerate(schema))
    )


def _can_upcast(source: DataType, target: DataType) -> bool:
    source_type = source.simpleString()
    target_type = target.simpleString()
    return source_type in (target_type, "void") or target_type in _WIDER_TYPES.get(
        source_type, ()
    )


def restore_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a DataFrame whose schema was inferred from text back to its declared ``schema``.

    Schema inference reads timestamps as strings and all integers as 64-bit, and omits fields that
    are always null.
    """

    def restore_field(field: StructField) -> Column:
        value = (
            F.col(quote_name(field.name)) if field.name in df.columns else F.lit(None)
        )
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(restore_field, schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Make a table of a few ``rows``, with names and types such as ``"id long, name string"``.

    The rows travel as Arrow and become part of the plan. Spark then knows their size and starts no
    Python worker, neither of which holds for a plain list.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
