"""Multi-column hashing: keys reproducible in other SQL engines, and fast row hashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    greatest,
    isnan,
    least,
    lit,
    log10,
    md5,
    printf,
    regexp_replace,
    when,
    xxhash64,
)


def hash_key(*cols: Column) -> Column:
    """Return the lowercase hex MD5 of `cols` joined by `|`, treating nulls as empty strings."""
    return md5(concat_ws("|", *(coalesce(col.cast("string"), lit("")) for col in cols)))


def row_hash(*cols: Column) -> Column:
    """Return a 64-bit hash of `cols`. Null flags are included because `xxhash64` skips nulls."""
    return xxhash64(*cols, *(col.isNull() for col in cols))


def format_decimal(value: Column) -> Column:
    """Format a double as the shortest string that round-trips, matching Python's `repr`.

    Spark's built-in cast matches from 0.001 up to ten million, which covers nearly every row.
    Outside that range it uses notation like `1.0E7`, sometimes with more digits than needed.
    """
    magnitude = F.abs(value)
    scientific = _format_shortest_scientific(value)
    positional = scientific.cast("decimal(38,21)").cast("string")
    return (
        when(
            ((magnitude >= 1e-3) & (magnitude < 1e7)) | (magnitude == 0),
            value.cast("string"),
        )
        .when(
            (magnitude >= 1e-4) & (magnitude < 1e16),
            regexp_replace(positional, r"(?<!\.)0+$", ""),
        )
        .when(magnitude < float("inf"), regexp_replace(scientific, r"\.?0*e", "e"))
        .when(isnan(value), "nan")
        .when(value > 0, "inf")
        .when(value < 0, "-inf")
    )


def _format_shortest_scientific(value: Column) -> Column:
    """Format a double in the shortest round-trip scientific notation, ignoring trailing zeros.

    A double preserves 15 significant digits, so only three precisions are tried. Subnormal
    doubles are evenly spaced and preserve digits only down to 1e-323.
    """
    safe_precision = least(greatest(log10(F.abs(value)) + 323, lit(0)), lit(14)).cast(
        "int"
    )
    fmt = lit("%.16e")
    for precision in (safe_precision + 1, safe_precision):
        candidate_fmt = format_string("%%.%de", precision)
        round_trips = printf(candidate_fmt, value).try_cast("double") == value
        fmt = when(round_trips, candidate_fmt).otherwise(fmt)
    return printf(fmt, value)
