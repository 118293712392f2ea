"""Bit-pack trip columns to reduce shuffle size, since every shuffled column takes eight bytes.

Nearly all amounts are whole cents, and nearly all durations whole seconds. These are encoded as
16-bit integers, up to four per column. Other values stay in their original columns, so the
encoding is lossless.
"""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    rint,
    shiftleft,
    shiftright,
    when,
)

from farelane.functions.clock import seconds_between
from farelane.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE

# A packed column that depends only on the trip's natural key.
JOURNEY_COLUMN = "journey"

_PACKED_COLUMNS = {
    JOURNEY_COLUMN: (DROPOFF_TIME, *ROUTE, "trip_distance"),
    "amounts": ("total_amount", "fare_amount", "tip_amount"),
}

_BITS_PER_FIELD = 16
_NOT_PACKED_SENTINEL = 2**_BITS_PER_FIELD - 1


def pack_trips(trips: DataFrame) -> DataFrame:
    """Add the packed columns to `trips` and null out the source values that were packed."""
    codes = {
        name: code for name, code in _encode_fields().items() if name in trips.columns
    }
    encoded = trips.withColumns({f"_{name}": code for name, code in codes.items()})

    def pack_fields(names: tuple[str, ...]) -> Column:
        shifted_fields = (
            shiftleft(
                coalesce(f"_{name}", lit(_NOT_PACKED_SENTINEL)), _BITS_PER_FIELD * index
            )
            for index, name in enumerate(names)
            if name in codes
        )
        return reduce(
            lambda acc, x: acc.bitwiseOR(x), shifted_fields, lit(0).cast("long")
        )

    def null_if_packed(name: str) -> Column:
        return when(isnull(f"_{name}"), col(name)) if name in codes else col(name)

    packed = (
        pack_fields(names).alias(column) for column, names in _PACKED_COLUMNS.items()
    )
    return encoded.select(
        *packed, *(null_if_packed(name).alias(name) for name in trips.columns)
    )


def unpack_trips(trips: DataFrame) -> DataFrame:
    """Restore the original values of packed `trips`, without dropping the packed columns."""
    return trips.withColumns(
        {name: c for name, c in restored().items() if name in trips.columns}
    )


@cache
def restored(prefix: str = "") -> Mapping[str, Column]:
    """Return a decode expression for each packable field, reading columns named with `prefix`."""
    decoded = {}
    for column, names in _PACKED_COLUMNS.items():
        for index, name in enumerate(names):
            code = shiftright(prefix + column, _BITS_PER_FIELD * index).bitwiseAND(
                _NOT_PACKED_SENTINEL
            )
            fallback = when(code == _NOT_PACKED_SENTINEL, col(prefix + name))
            decoded[name] = fallback.otherwise(_decode_field(name, code, prefix))
    return decoded


@cache
def _encode_fields() -> Mapping[str, Column]:
    """Return each field's integer code, which is null if the value cannot be encoded losslessly."""
    codes = {}
    for name in restored():
        value = col(name)
        if name in ROUTE:
            code, is_exact = value, lit(True)
        elif name == DROPOFF_TIME:
            code = seconds_between(col(PICKUP_TIME), value)
            is_exact = code == rint(code)
        else:
            code = rint(value * 100)
            # -0.0 compares equal to 0.0, so check the sign of the reciprocal to distinguish them.
            is_exact = (code / 100 == value) & (F.pow(value, -1) > 0)
        codes[name] = when(
            code.between(0, _NOT_PACKED_SENTINEL - 1) & is_exact, code.cast("long")
        )
    return codes


def _decode_field(name: str, code: Column, prefix: str) -> Column:
    if name == DROPOFF_TIME:
        return col(prefix + PICKUP_TIME) + code.cast("interval second")
    return code.cast("int") if name in ROUTE else code / 100
