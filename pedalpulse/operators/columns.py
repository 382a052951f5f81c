"""Column-level DataFrame operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Add ``prefix`` to every column name, so a table can be joined twice without ambiguity."""
    return df.toDF(*(prefix + name for name in df.columns))


def parse_text_columns(
    df: DataFrame, **parsers: Callable[[Column], Column]
) -> DataFrame:
    """Apply each parser to its named column, leaving non-string columns unchanged."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: parse(F.col(name))
            for name, parse in parsers.items()
            if dtypes[name] == "string"
        }
    )


def evaluate_once(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, ensuring the expensive ``columns`` are evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a parsed
    column is re-parsed for every reference. A single-row generator acts as a barrier to that
    pushdown. Filters on the other columns are still pushed down to the scan.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid a column collision."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
