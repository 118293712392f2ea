"""Helpers for expressing range joins as equi-joins using a segment tree.

Positions are grouped into aligned blocks of size 1, 2, 4, ... Each position belongs to one block
per level, and any range decomposes into at most two blocks per level. A range aggregate can
therefore be computed from a few per-block totals. This avoids subtracting prefix sums, which
loses precision and propagates a single NaN to every later range.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    flatten,
    greatest,
    least,
    lit,
    shiftright,
    transform,
    when,
)


def blocks_holding(position: Column, size: int) -> Column:
    """Return the IDs of the blocks containing `position`, which must be in `0 .. size - 1`."""
    leaf = position + _first_leaf(size)
    return array(*(shiftright(leaf, level) for level in _levels(size)))


def blocks_tiling(first: Column, last: Column, size: int) -> Column:
    """Return IDs of disjoint blocks exactly covering `first .. last` within `0 .. size - 1`."""
    start = greatest(first, lit(0)) + _first_leaf(size)
    stop = least(last + 1, lit(size)) + _first_leaf(size)

    def get_boundary_blocks(level: Column) -> Column:
        left = call_function("shiftright", start - 1, level) + 1
        right = call_function("shiftright", stop, level) - 1
        return array(
            when((left <= right) & (left % 2 == 1), left),
            when((left <= right) & (right % 2 == 0), right),
        )

    return array_compact(
        flatten(transform(lit(list(_levels(size))), get_boundary_blocks))
    )


def _levels(size: int) -> range:
    return range(size.bit_length() + 1)


def _first_leaf(size: int) -> int:
    """Return the first leaf ID. As in a binary heap, block `b` has children `2b` and `2b + 1`."""
    return 1 << size.bit_length()
