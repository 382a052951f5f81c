"""Operators for filling and dropping missing values.

A value is missing if it is null or NaN. Empty strings are not considered missing.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.operators.selection import require_columns

Value = bool | int | float | str


@dataclass(frozen=True)
class Repair:
    """Value replacements and fill values, applied in field order."""

    replacements: Mapping[str, Mapping[Value, Value]] = field(default_factory=dict)
    """Per-column mapping of old values to new values. Nulls are left unchanged."""
    defaults: Mapping[str, Value] = field(default_factory=dict)
    """Per-column fill value for missing values."""
    number_default: float | None = None
    """Fill value for missing values in ``number_columns``."""
    number_columns: Sequence[str] | None = None
    """Columns to fill with ``number_default``. Defaults to all numeric columns."""
    text_default: str | None = None
    """Fill value for nulls in all string columns."""

    def apply(self, rows: DataFrame) -> DataFrame:
        """Apply the replacements and fills to ``rows``. Raise if a configured column is absent."""
        require_columns(
            rows, [*self.replacements, *self.defaults, *(self.number_columns or ())]
        )
        for column, value_map in self.replacements.items():
            rows = rows.replace(dict(value_map), subset=[column])
        if self.defaults:
            rows = rows.fillna(dict(self.defaults))
        if self.number_default is not None:
            subset = None if self.number_columns is None else list(self.number_columns)
            rows = rows.fillna(self.number_default, subset=subset)
        if self.text_default is not None:
            rows = rows.fillna(self.text_default)
        return rows


def drop_missing(
    rows: DataFrame, columns: Sequence[str] | None = None, how: str = "any"
) -> DataFrame:
    """Drop rows where ``"any"`` or ``"all"`` of ``columns`` (default: every column) are missing.

    Unlike ``DataFrame.dropna``, this builds a predicate that can be pushed down to Parquet scans to
    skip row groups.
    """
    combine = {"any": operator.and_, "all": operator.or_}.get(how)
    if combine is None:
        raise ValueError(f"how must be 'any' or 'all', not {how!r}")
    subset = rows.columns if columns is None else columns
    if not subset:
        raise ValueError("choose at least one column")
    require_columns(rows, subset)
    dtypes = dict(rows.dtypes)

    def is_present(name: str) -> Column:
        value = rows[rows.columns.index(name)]
        if dtypes[name] in ("float", "double"):
            return value.isNotNull() & ~F.isnan(value)
        return value.isNotNull()

    return rows.where(reduce(combine, map(is_present, subset)))
