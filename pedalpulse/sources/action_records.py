"""Strict parsing of the JSON action feed, for batch and streaming DataFrames."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, VariantType

from pedalpulse import schemas
from pedalpulse.functions.labels import first_match
from pedalpulse.functions.times import from_epoch_seconds, parse_iso_instant
from pedalpulse.operators.columns import evaluate_once

# A variant distinguishes the number 1475798400 (valid) from the string "1475798400" (invalid).
ACTION_JSON = schemas.record(time=VariantType(), action=StringType())

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_actions(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``event_time``, ``action`` and ``problem`` (null if valid).

    A line must be exactly one JSON object, or it is flagged ``not_an_object``. Its ``time`` must be
    integer epoch seconds or an ISO 8601 string with a time zone, or it is flagged ``bad_time``.
    Other fields are ignored.
    """
    # The JSON parser ignores anything after the first value. Wrapping the line in an array makes
    # trailing content an error, and a random sentinel that the input cannot forge confirms that
    # the parser consumed the whole line.
    sentinel = secrets.token_hex(6)
    wrapped_line = F.concat(F.lit("["), "line", F.lit(f',{{"action":"{sentinel}"}}]'))
    values = F.col("_values")
    fields = F.get(values, 0)
    is_single_object = fields.isNotNull() & F.get(values, 1)["action"].eqNullSafe(
        sentinel
    )

    time_columns = {
        "_time_type": F.schema_of_variant(fields["time"]),
        "_time_text": fields["time"].try_cast("string"),
    }
    time_type, time_text = map(F.col, time_columns)
    event_time = first_match(
        [
            (time_type == "STRING", parse_iso_instant(time_text)),
            (time_type == "BIGINT", from_epoch_seconds(time_text.try_cast("long"))),
        ]
    )
    error_code = first_match(
        [
            (~is_single_object, "not_an_object"),
            (F.col("event_time").isNull(), "bad_time"),
        ]
    )
    parsed = (
        lines.withColumn(
            "_values",
            F.from_json(wrapped_line, ArrayType(ACTION_JSON), _STRICT_JSON_OPTIONS),
        )
        .withColumns(time_columns)
        .withColumns({"event_time": event_time, "action": fields["action"]})
        .withColumn("problem", error_code)
        .drop("_values", *time_columns)
    )
    return evaluate_once(parsed, "event_time", "action", "problem")


def may_have_action(action: str) -> Column:
    """Build a case-insensitive prefilter for unparsed lines that may have the given ``action``.

    False positives are possible, but false negatives are not: a line with that action contains
    either its literal text or an escape sequence.
    """
    line = F.col("line")
    return F.lower(line).contains(F.lower(F.lit(action))) | line.contains("\\")
