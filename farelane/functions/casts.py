"""Type casts for source data.

Spark's built-in cast truncates fractions, accepts suffixes such as `3d`, and either fails or wraps
around on overflow depending on the ANSI setting. These casts round instead, and return the same
result regardless of session configuration.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, rint, when
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
)

# Possessive quantifiers prevent backtracking, so long malformed strings are checked in linear time.
_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity)\s*+\z"
)

_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}


def cast_or_null(value: Column, source: DataType, target: DataType) -> Column:
    """Cast `value` from the `source` type to the `target` type, returning null on failure.

    When casting to an integer, floating-point values round half to even. Strings and decimals
    round half away from zero.
    """
    if is_always_castable(source, target):
        return value if source == target else value.cast(target)
    if type(target) in _INTEGER_BITS:
        if isinstance(source, StringType):
            return _parse_integer(value).try_cast(target)
        if isinstance(source, DecimalType):
            return F.round(value).try_cast(target)
        if isinstance(source, (FloatType, DoubleType)):
            return _downcast_integer(rint(value), target)
        if type(source) in _INTEGER_BITS:
            return _downcast_integer(value, target)
    if isinstance(source, StringType) and isinstance(target, (FloatType, DoubleType)):
        # The only well-formed number that Spark cannot parse is a signed NaN.
        parsed = coalesce(value.try_cast(target), lit(float("nan")).cast(target))
        return when(value.rlike(_NUMBER_PATTERN), parsed)
    return value.try_cast(target)


def cast_or_fail(
    value: Column, source: DataType, target: DataType, label: str
) -> Column:
    """Cast like `cast_or_null`, but fail the job on an invalid value, with `label` in the error."""
    converted = cast_or_null(value, source, target)
    if is_always_castable(source, target):
        return converted
    message = concat(
        lit(f"{label} is not a {target.simpleString()}: "), value.cast("string")
    )
    return when(value.isNotNull(), coalesce(converted, raise_error(message)))


def is_always_castable(source: DataType, target: DataType) -> bool:
    """Return whether every `source` value can be cast to `target` without validation."""
    if type(source) in _INTEGER_BITS and type(target) in _INTEGER_BITS:
        return _INTEGER_BITS[type(source)] <= _INTEGER_BITS[type(target)]
    return source == target or (
        isinstance(source, NumericType) and isinstance(target, DoubleType)
    )


def _downcast_integer(value: Column, target: DataType) -> Column:
    limit = 2.0 ** (_INTEGER_BITS[type(target)] - 1)
    return when((value >= -limit) & (value < limit), value.cast(target))


def _parse_integer(text: Column) -> Column:
    """Parse and round a numeric string as a decimal, avoiding the precision loss of a double.

    Magnitude is checked first because rescaling extreme exponents would take minutes.
    """
    magnitude = F.abs(text.try_cast("double"))
    rounded = when(magnitude < 0.25, 0).when(
        magnitude < 1e19, text.try_cast("decimal(20,0)")
    )
    return when(text.rlike(_NUMBER_PATTERN), rounded)
