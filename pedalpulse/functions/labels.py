"""Rule-based label expressions."""

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, else ``default``."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def label_completeness(
    columns: Iterable[str], complete: str, incomplete: str
) -> Column:
    """Label rows by whether all ``columns`` are non-null. NaN and empty strings are not null."""
    is_complete = reduce(
        operator.and_, (F.col(name).isNotNull() for name in columns), F.lit(True)
    )
    return F.when(is_complete, complete).otherwise(incomplete)
