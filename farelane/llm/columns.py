"""Column expressions for text, and helpers for adding columns without name collisions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
    translate,
    xxhash64,
    zip_with,
)

# A run of characters other than ASCII whitespace (Java's `\s` only matches ASCII).
WORD_PATTERN = r"\S+"

# Sentinel that replaces a null `doc_id` in id comparisons.
MAX_ID = 2**63 - 1


def text() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def extract_words(value: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern` from `value`."""
    return regexp_extract_all(value, lit(pattern), 0)


def ascii_lower(value: Column) -> Column:
    """Lowercase the ASCII letters in `value`, leaving other characters unchanged."""
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` elements with `combine`, in order.

    The window size doubles on each pass. The last pass may combine two overlapping windows.
    """

    def make_combiner(step: int) -> Callable[[Column], Column]:
        def combine_windows(windows: Column) -> Column:
            count = greatest(size(windows) - step, lit(0))
            left = F.slice(windows, 1, count)
            right = F.slice(windows, 1 + step, count)
            return zip_with(left, right, lambda a, b: combine(a, b))

        return combine_windows

    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = let(values, make_combiner(step))
        current_width = current_width + step
    return values


def ngram_hashes(items: Column, width: int) -> Column:
    """Compute a 64-bit hash of each n-gram of `width` items, in order."""
    return sliding_reduce(
        transform(items, lambda item: xxhash64(item)), width, xxhash64
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name.

    The struct is passed through a generator to block predicate pushdown, which would otherwise
    recompute it for each downstream filter on its fields.
    """
    temp_col = get_unique_column_name(df, "fields")
    df = df.withColumn(temp_col, explode(array(struct)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
