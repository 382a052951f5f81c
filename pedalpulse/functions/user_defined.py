"""A caller's own functions, written in SQL or in Python.

Prefer SQL: Spark inlines such a function, so it costs no more than a built-in expression. Next best
is a vectorized function. Once registered, a function can be called from SQL text or with
``F.call_function(name, ...)``.
"""

import math
from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pedalpulse.functions.text import quote_name


def register_sql_udf(
    spark: SparkSession,
    name: str,
    parameters: Mapping[str, str],
    result_type: str,
    body: str,
) -> None:
    """Register the SQL expression ``body`` for this session; ``parameters`` maps names to types."""
    signature = ", ".join(
        f"{quote_name(key)} {sql_type}" for key, sql_type in parameters.items()
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_name(name)}({signature}) "
        f"RETURNS {result_type} RETURN {body}"
    )


def scalar_function(
    function: Callable[..., Any], result_type: DataType | str
) -> Callable[..., Column]:
    """Turn a Python function of plain values into a function of columns.

    Rows reach Python in Arrow batches. A row with a null or NaN argument gives null without a
    call, so ``function`` need not guard against missing values.
    """

    def unless_missing(*values: Any) -> Any:
        for value in values:
            if value is None or (isinstance(value, float) and math.isnan(value)):
                return None
        return function(*values)

    unless_missing.__name__ = getattr(function, "__name__", "scalar_function")
    return F.udf(unless_missing, result_type, useArrow=True)


def vectorized_function(
    function: Callable[..., np.ndarray], result_type: DataType | str
) -> Callable[..., Column]:
    """Turn a Python function of numpy arrays into a function of columns, called once per batch.

    Rows with a null or NaN argument are not passed to it and give null, and so does a NaN result.
    """
    spark_type = (
        DataType.fromDDL(result_type) if isinstance(result_type, str) else result_type
    )
    arrow_type = to_arrow_type(spark_type)

    def unless_missing(*columns: pa.Array) -> pa.Array:
        absent = [
            column.is_null(nan_is_null=True).to_numpy(False) for column in columns
        ]
        complete = ~np.any(absent, axis=0)
        results = function(
            *(column.filter(complete).to_numpy(False) for column in columns)
        )
        places = pa.array(complete.cumsum() - 1, mask=~complete)
        return pa.array(results, arrow_type, from_pandas=True).take(places)

    unless_missing.__name__ = getattr(function, "__name__", "vectorized_function")
    return F.arrow_udf(unless_missing, spark_type)


def register_scalar_udf(
    spark: SparkSession,
    name: str,
    function: Callable[..., Any],
    result_type: DataType | str,
) -> None:
    """Register a :func:`scalar_function` for this session."""
    spark.udf.register(name, scalar_function(function, result_type))
