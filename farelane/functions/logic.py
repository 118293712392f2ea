"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR, returning false if there are none.

    Builds a balanced expression tree to limit depth, since Spark recurses once per level.
    """
    conditions = list(conditions)
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def is_false_or_null(condition: Column) -> Column:
    """Return true where `condition` is false or null, i.e. for rows a filter on it would drop."""
    return ~coalesce(condition, lit(False))
