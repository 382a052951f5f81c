"""Strict string parsing. Spark's built-in casts also accept padding, ``NaN``, ``1d``, etc."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_integer(text: Column, integer_type: DataType | str = "long") -> Column:
    """Parse an optionally signed integer, returning null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent as a double, null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def equals_ignoring_case(text: Column, word: str) -> Column:
    """Compare case-insensitively with an ASCII ``word``, without trimming. Nulls propagate."""
    if not word.isascii():
        raise ValueError(f"{word!r} is not ASCII")
    # The byte length check rejects Unicode characters that lowercase to ASCII, such as the Kelvin
    # sign, and short-circuits the case conversion for most rows.
    return (F.octet_length(text) == len(word)) & (F.lower(text) == word.lower())


def quote_name(name: str) -> str:
    """Quote and escape a name so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"
