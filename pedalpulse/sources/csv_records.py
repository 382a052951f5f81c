"""Strict CSV parsing (RFC 4180), for batch and streaming DataFrames.

Spark's CSV source pads short lines, accepts unclosed quotes and validates only the columns that a
query uses. This parser validates the entire line, regardless of downstream column pruning.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from pedalpulse import schemas
from pedalpulse.functions.labels import first_match
from pedalpulse.functions.text import parse_decimal, parse_integer
from pedalpulse.functions.times import parse_day, parse_epoch_micros, parse_minute
from pedalpulse.operators.columns import evaluate_once
from pedalpulse.sources.lines import read_lines


@dataclass(frozen=True)
class CsvLayout:
    """Schema and parsing rules for one type of CSV file. Empty fields are parsed as null."""

    record: StructType
    """The record schema, with fields matched by position."""
    header: bool
    """Whether each file starts with a header line. Its contents are ignored."""
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    """Parsers for non-string, non-numeric fields. Each returns null for invalid input."""
    required: frozenset[str] = frozenset()
    """The fields that must not be empty."""


# A doubled quote is the only escape. Without the second option, NUL also acts as an escape.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# ``from_csv`` treats this character as a line terminator, so it is temporarily replaced with a
# newline, which cannot occur within a line.
_PARSER_LINE_END = "\uffff"

# ``from_csv`` fails the job above this field count. A line with fewer bytes cannot exceed it.
_PARSER_MAX_FIELDS = 20_480

STATION_CSV = CsvLayout(
    schemas.STATION, header=True, parsers={"installation": parse_day}
)
TRIP_CSV = CsvLayout(
    schemas.TRIP,
    header=True,
    parsers={"start_date": parse_minute, "end_date": parse_minute},
)
SENSOR_CSV = CsvLayout(
    schemas.READING,
    header=False,
    parsers={"ev_ts": parse_epoch_micros},
    required=frozenset({"ev_ts"}),
)


def read_csv(
    spark: SparkSession, path: str, layout: CsvLayout, separator: str = ","
) -> DataFrame:
    """Read the CSV files or their archive at ``path`` and parse them with :func:`parse_csv`."""
    return parse_csv(read_lines(spark, path, header=layout.header), layout, separator)


def parse_csv(lines: DataFrame, layout: CsvLayout, separator: str = ",") -> DataFrame:
    """Parse each ``line``, adding its typed fields and first error as ``problem`` (null if valid).

    The error codes are ``bad_quoting``, ``wrong_field_count`` and ``bad_<field name>``.
    """
    if len(separator) != 1 or separator in '"\\\r\n':
        raise ValueError(f"{separator!r} cannot separate CSV fields")
    field_names = layout.record.names
    line, raw_fields = F.col("line"), F.col("_text")

    def is_invalid_field(name: str) -> Column:
        is_null = F.col(name).isNull()
        return (
            is_null
            if name in layout.required
            else is_null & raw_fields[name].isNotNull()
        )

    error_code = first_match(
        [
            (
                line.contains('"') & ~line.rlike(_build_line_pattern(separator)),
                "bad_quoting",
            ),
            (
                raw_fields.isNull() | raw_fields["_misshapen"].isNotNull(),
                "wrong_field_count",
            ),
            *((is_invalid_field(name), f"bad_{name}") for name in field_names),
        ]
    )
    parsed = (
        lines.withColumn("_text", _split_fields(line, field_names, separator))
        .withColumns(
            {f.name: _parse_field(raw_fields[f.name], f, layout) for f in layout.record}
        )
        .withColumn("problem", error_code)
        .drop("_text")
    )
    return evaluate_once(parsed, *field_names, "problem")


def _split_fields(line: Column, field_names: list[str], separator: str) -> Column:
    """Split a line into a struct of string fields.

    If the field count is wrong, the struct is null or has ``_misshapen`` set.
    """
    schema = ", ".join(f"{name} string" for name in [*field_names, "_misshapen"])
    options = {
        "sep": separator,
        "columnNameOfCorruptRecord": "_misshapen",
        **QUOTE_ESCAPE_OPTIONS,
    }
    is_within_limit = F.octet_length(line) < _PARSER_MAX_FIELDS
    safe_line = F.when(
        is_within_limit | line.rlike(_build_line_pattern(separator, len(field_names))),
        line,
    )
    return F.from_csv(
        F.replace(safe_line, F.lit(_PARSER_LINE_END), F.lit("\n")), schema, options
    )


def _build_line_pattern(separator: str, num_fields: int | None = None) -> str:
    """Build a regex for a correctly quoted line with ``num_fields`` fields (any number if None)."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|[^"{escaped_sep}]*+)'
    quantifier = "*" if num_fields is None else f"{{{num_fields - 1}}}"
    return rf"\A{field_pattern}(?:{escaped_sep}{field_pattern}){quantifier}+\z"


def _parse_field(
    raw_value: Column, schema_field: StructField, layout: CsvLayout
) -> Column:
    if schema_field.name in layout.parsers:
        return layout.parsers[schema_field.name](raw_value)
    match schema_field.dataType:
        case StringType():
            return F.replace(raw_value, F.lit("\n"), F.lit(_PARSER_LINE_END))
        case IntegralType():
            return parse_integer(raw_value, schema_field.dataType)
        case DoubleType():
            return parse_decimal(raw_value)
    raise TypeError(f"field {schema_field.name!r} needs a parser")
