"""Ad-hoc query helpers: parameterized selects, previews and scoped caching."""

import operator
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.functions.text import quote_name

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


class Condition(NamedTuple):
    """A predicate comparing a column with a literal. Nulls never match."""

    column: str
    comparison: str
    value: Any


class SortKey(NamedTuple):
    """A sort column and direction. Nulls sort first when ascending and last when descending."""

    column: str
    descending: bool = False


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` unless every name exactly matches a column of ``rows``."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {rows.columns}")


@dataclass(frozen=True)
class Selection:
    """A select query that can be built from untrusted input.

    Column names are validated and values become literals, so nothing is parsed as SQL.
    """

    columns: Sequence[str | tuple[str, str]] = ()
    """Names or ``(name, alias)`` pairs; empty selects all. Filters and sort keys may use either."""
    where: Sequence[Condition] = ()
    order_by: Sequence[SortKey | str] = ()

    def apply(self, table: DataFrame) -> DataFrame:
        """Filter, sort and project ``table``. Unknown columns raise ``ValueError``."""
        refs = [clause.column for clause in (*self.where, *self._sort_keys())]
        require_columns(
            table, [*(src for src, _ in self._renames()), *map(self.source_of, refs)]
        )
        filtered = self.matching(table)
        return self.project(
            filtered.orderBy(*self.order()) if self.order_by else filtered
        )

    def matching(self, table: DataFrame) -> DataFrame:
        """Return the rows that satisfy all conditions."""
        for name, comparison, value in self.where:
            if comparison not in COMPARISONS:
                raise ValueError(
                    f"unknown comparison {comparison!r}; use one of {[*COMPARISONS]}"
                )
            column = _column(self.source_of(name))
            table = table.where(COMPARISONS[comparison](column, F.lit(value)))
        return table

    def order(self) -> list[Column]:
        """Return the sort expressions with aliases resolved to source columns."""
        keys = [
            (_column(self.source_of(name)), is_desc)
            for name, is_desc in self._sort_keys()
        ]
        return [column.desc() if is_desc else column for column, is_desc in keys]

    def project(self, table: DataFrame) -> DataFrame:
        """Select the requested columns and apply their aliases."""
        projection = [_column(src).alias(alias) for src, alias in self._renames()]
        return table.select(*projection) if projection else table

    def source_of(self, name: str) -> str:
        """Resolve an alias to its source column name; other names are returned unchanged."""
        return next((src for src, alias in self._renames() if alias == name), name)

    def _renames(self) -> list[tuple[str, str]]:
        return [
            (name, name) if isinstance(name, str) else name for name in self.columns
        ]

    def _sort_keys(self) -> list[SortKey]:
        return [SortKey(key) if isinstance(key, str) else key for key in self.order_by]


def select(
    table: DataFrame,
    columns: Sequence[str],
    where: Sequence[Condition] = (),
    order_by: Sequence[SortKey | str] = (),
) -> DataFrame:
    """Build a :class:`Selection` from the arguments and apply it to ``table``."""
    return Selection(columns, where, order_by).apply(table)


def _column(name: str) -> Column:
    return F.col(quote_name(name))


def preview(rows: DataFrame, num_rows: int = 20, *, shorten: bool = True) -> DataFrame:
    """Show up to ``num_rows`` arbitrary rows, optionally truncated, and return as many untruncated.

    Spark stops reading once it reaches the limit.
    """
    preview_df = rows.limit(num_rows)
    preview_df.show(num_rows, truncate=shorten)
    return preview_df


@contextmanager
def held(rows: DataFrame, pieces: int) -> Iterator[DataFrame]:
    """Repartition ``rows`` evenly into ``pieces`` partitions, cache them, and unpersist on exit.

    Lineage is preserved, so partitions are recomputed if an executor is lost.
    """
    cached = rows.repartition(pieces).persist()
    try:
        yield cached
    finally:
        cached.unpersist()
