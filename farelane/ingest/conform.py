"""Handle schema drift by conforming delivery column names and types to a target schema."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, when
from pyspark.sql.types import StructField, StructType

from farelane.functions.casts import cast_or_null, cast_or_fail, is_always_castable
from farelane.ingest.deliveries import DeliveryError
from farelane.operators.frames import union_all
from farelane.schemas import RAW_TRIPS_SCHEMA

log = logging.getLogger(__name__)


class ColumnMatch(NamedTuple):
    """A mapping from a source column in a delivery to its target table column."""

    delivered: StructField
    declared: StructField

    @property
    def has_drifted(self) -> bool:
        """Whether the source and target columns differ in name or type."""
        return self.delivered.simpleString() != self.declared.simpleString()


def match_by_name(
    name: str, source: StructType, target: StructType
) -> list[ColumnMatch]:
    """Match columns by case-insensitive name. Ignore extra columns and raise on missing ones."""
    source_fields = {field.name.lower(): field for field in source}
    missing_cols = [
        field.name for field in target if field.name.lower() not in source_fields
    ]
    if missing_cols:
        raise DeliveryError(name, f"lacks the columns {', '.join(missing_cols)}")
    return [ColumnMatch(source_fields[field.name.lower()], field) for field in target]


def match_by_position(
    name: str, source: StructType, target: StructType
) -> list[ColumnMatch]:
    """Match columns by position, ignoring names. Raise if the column counts differ."""
    if len(source) != len(target):
        raise DeliveryError(name, f"has {len(source)} columns instead of {len(target)}")
    return list(map(ColumnMatch, source, target))


def conform_to_schema(
    name: str, df: DataFrame, matches: Sequence[ColumnMatch]
) -> DataFrame:
    """Rename and cast a delivery's columns to the target schema, logging a warning on drift.

    A value that cannot be cast fails the job that reads it rather than becoming null.
    """
    drift = [
        f"{match.delivered.simpleString()} for {match.declared.simpleString()}"
        for match in matches
        if match.has_drifted
    ]
    if drift:
        log.warning("delivery %s has %s", name, ", ".join(drift))
    return df.select(
        *(
            cast_or_fail(
                _quoted_column(source),
                source.dataType,
                target.dataType,
                f"{source.name} of {name}",
            ).alias(target.name)
            for source, target in matches
        )
    )


def validate_castable(name: str, df: DataFrame, matches: Sequence[ColumnMatch]) -> None:
    """Raise `DeliveryError` with the invalid column and value if `conform_to_schema` would fail.

    Only columns whose cast can fail are read, and the scan stops at the first error.
    """
    error_exprs = [
        when(
            _quoted_column(source).isNotNull()
            & cast_or_null(
                _quoted_column(source), source.dataType, target.dataType
            ).isNull(),
            format_string(
                "has '%s' in %s, which is not a %s",
                _quoted_column(source).cast("string"),
                lit(source.name),
                lit(target.dataType.simpleString()),
            ),
        )
        for source, target in matches
        if not is_always_castable(source.dataType, target.dataType)
    ]
    if not error_exprs:
        return
    first_error = df.select(coalesce(*error_exprs).alias("problem")).dropna().first()
    if first_error:
        raise DeliveryError(name, first_error.problem)


def conform_to_raw_schema(name: str, df: DataFrame) -> DataFrame:
    """Conform a delivery to the raw schema. A missing `source_month` column defaults to `name`."""
    if "source_month" not in map(str.lower, df.columns):
        df = df.withColumn("source_month", lit(name))
    return conform_to_schema(name, df, match_by_name(name, df.schema, RAW_TRIPS_SCHEMA))


def union_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Conform each delivery to the raw schema and union the results."""
    return union_all(conform_to_raw_schema(name, df) for name, df in deliveries.items())


def _quoted_column(field: StructField) -> Column:
    """Return a backtick-quoted column reference, since source names may contain dots or spaces."""
    return col("`" + field.name.replace("`", "``") + "`")
