"""Staging models: cast, validate and deduplicate trips, and filter the zone lookup.

The larger expressions are cached, because building one takes a call into the JVM for every node.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, trim, xxhash64
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from farelane.domain import FIRST_LOCATION_ID, LAST_LOCATION_ID
from farelane.functions.casts import cast_or_null, cast_or_fail
from farelane.functions.keys import format_decimal, hash_key
from farelane.functions.logic import all_of, is_false_or_null
from farelane.models.packing import JOURNEY_COLUMN, pack_trips, unpack_trips
from farelane.operators.dedupe import deduplicate_hot_keys, deduplicate_by_key
from farelane.operators.sizing import is_large, estimate_partitions
from farelane.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE

# The staged columns in output order, each with its type.
STAGED_TYPES = {
    "vendorid": LongType(),
    PICKUP_TIME: TimestampNTZType(),
    DROPOFF_TIME: TimestampNTZType(),
    "passenger_count": IntegerType(),
    "trip_distance": DoubleType(),
    "rate_code_id": IntegerType(),
    "store_and_fwd_flag": StringType(),
    "pu_location_id": IntegerType(),
    "do_location_id": IntegerType(),
    "payment_type": IntegerType(),
    "fare_amount": DoubleType(),
    "extra": DoubleType(),
    "mta_tax": DoubleType(),
    "tip_amount": DoubleType(),
    "tolls_amount": DoubleType(),
    "improvement_surcharge": DoubleType(),
    "total_amount": DoubleType(),
    "congestion_surcharge": DoubleType(),
    "airport_fee": DoubleType(),
}

# Counts, codes and amounts, which arrive in varying numeric types or as strings.
NUMERIC_COLUMNS = tuple(
    name
    for name, data_type in STAGED_TYPES.items()
    if data_type in (IntegerType(), DoubleType())
)

# Staged columns that have a different name in the source data.
_SOURCE_COLUMN_NAMES = {
    "rate_code_id": "ratecodeid",
    "pu_location_id": "pulocationid",
    "do_location_id": "dolocationid",
}

# Records that match on these columns are duplicates of the same trip.
TRIP_NATURAL_KEY = (PICKUP_TIME, DROPOFF_TIME, *ROUTE, "trip_distance", "vendorid")

# The non-key columns, in tiebreak order for deduplication.
TRIP_DETAILS = (
    "total_amount",
    *(name for name in STAGED_TYPES if name not in (*TRIP_NATURAL_KEY, "total_amount")),
)

# When adjacent, these columns repeat from row to row, which improves shuffle compression.
_LOW_CARDINALITY_COLUMNS = (
    "vendorid",
    "passenger_count",
    "extra",
    "tolls_amount",
    "airport_fee",
    "congestion_surcharge",
    "improvement_surcharge",
    "mta_tax",
    "store_and_fwd_flag",
    "rate_code_id",
    "payment_type",
)


def delivered_name(staged_name: str) -> str:
    """Return the lowercase source name of a staged column."""
    return _SOURCE_COLUMN_NAMES.get(staged_name, staged_name)


@cache
def typed_columns(delivered: StructType) -> Mapping[str, Column]:
    """Return a cast expression per staged column, matching source names case-insensitively."""
    source_cols = {name.lower() for name in delivered.names}
    missing_cols = [
        name for name in map(delivered_name, STAGED_TYPES) if name not in source_cols
    ]
    if missing_cols:
        raise ValueError(f"trip records lack the columns {', '.join(missing_cols)}")
    return {
        name: _cast_source_column(staged_type, name, delivered).alias(name)
        for name, staged_type in STAGED_TYPES.items()
    }


def _cast_source_column(
    target_type: DataType, staged_name: str, delivered: StructType
) -> Column:
    field = next(
        field
        for field in delivered
        if field.name.lower() == delivered_name(staged_name)
    )
    return cast_or_null(col(field.name), field.dataType, target_type)


@cache
def is_valid(delivered: StructType) -> Column:
    """Return a predicate that is true if a record passes all cleaning rules, else false or null."""
    return all_of(_cleaning_rules(delivered).values())


@cache
def broken_rules(delivered: StructType) -> Mapping[str, Column]:
    """Map each rejection reason to its violation predicate. A null result counts as a violation."""
    return {
        reason: is_false_or_null(rule)
        for reason, rule in _cleaning_rules(delivered).items()
    }


def _cleaning_rules(delivered: StructType) -> dict[str, Column]:
    def is_valid_location(name: str) -> Column:
        # Compare before narrowing to int, so the range filter is pushed down for integer columns.
        return _cast_source_column(LongType(), name, delivered).between(
            FIRST_LOCATION_ID, LAST_LOCATION_ID
        )

    def is_positive(name: str) -> Column:
        # NaN exceeds every number, but Parquet statistics leave it out: a bare `> 0` would let the
        # scan skip a row group whose other values are not positive.
        return (typed_cols[name] > 0) | isnan(typed_cols[name])

    typed_cols = typed_columns(delivered)
    return {
        "no_pickup_time": typed_cols[PICKUP_TIME].isNotNull(),
        "no_dropoff_time": typed_cols[DROPOFF_TIME].isNotNull(),
        "bad_fare": is_positive("fare_amount"),
        "bad_total": is_positive("total_amount"),
        "bad_distance": is_positive("trip_distance"),
        "bad_passengers": typed_cols["passenger_count"] > 0,
        "bad_pickup_location": is_valid_location("pu_location_id"),
        "bad_dropoff_location": is_valid_location("do_location_id"),
    }


def valid_records(raw: DataFrame, *carried: str) -> DataFrame:
    """Return typed, valid records, including duplicates, plus the `carried` raw columns."""
    return raw.filter(is_valid(raw.schema)).select(
        *typed_columns(raw.schema).values(), *carried
    )


def get_tiebreak_columns(required_cols: Iterable[str]) -> tuple[str, ...]:
    """Return the shortest prefix of `TRIP_DETAILS` that includes all `required_cols`."""
    return TRIP_DETAILS[
        : max((TRIP_DETAILS.index(name) + 1 for name in required_cols), default=0)
    ]


@cache
def surrogate_key() -> Column:
    """Build a trip's surrogate key from its natural key columns."""
    key_cols = map(col, ("vendorid", PICKUP_TIME, DROPOFF_TIME, *ROUTE))
    return hash_key(*key_cols, format_decimal(col("trip_distance"))).alias(
        "surrogate_key"
    )


def trip_hash() -> Column:
    """Return a fast hash of a trip's natural key, for steps that tolerate collisions."""
    return xxhash64(*TRIP_NATURAL_KEY)


def deduplicate_trips(
    df: DataFrame, details: Iterable[str] = TRIP_DETAILS
) -> DataFrame:
    """Keep each trip's valid record with the lowest total, then lowest details, and add its key.

    Spark cannot prune tiebreak columns, so callers specify the `details` they need. Later tiebreak
    columns cannot change those values and are neither read nor shuffled.
    """
    return with_surrogate_key(
        deduplicate_by_key(df, TRIP_NATURAL_KEY, get_tiebreak_columns(details))
    )


def deduplicate_trips_in_time_order(
    df: DataFrame, details: Iterable[str] = TRIP_DETAILS
) -> DataFrame:
    """Like `deduplicate_trips`, but range-partition by pickup time and omit the surrogate key.

    Duplicates have the same timestamps, so one shuffle both deduplicates and clusters by date.
    The partition count scales with the input size. A large input is scanned eagerly.
    """
    details = get_tiebreak_columns(details)
    df = df.select(order_columns_for_shuffle([*TRIP_NATURAL_KEY, *details]))
    partition_args = [estimate_partitions(df)] if is_large(df) else []
    packed_df = pack_trips(deduplicate_hot_keys(df, TRIP_NATURAL_KEY, details))
    partitioned_df = unpack_trips(
        packed_df.repartitionByRange(*partition_args, PICKUP_TIME, JOURNEY_COLUMN)
    )
    return deduplicate_by_key(
        partitioned_df, (*TRIP_NATURAL_KEY, JOURNEY_COLUMN), details
    ).drop(JOURNEY_COLUMN)


def order_columns_for_shuffle(columns: Sequence[str]) -> list[str]:
    """Move low-cardinality trip columns to the end to improve shuffle compression."""
    high_cardinality = [
        name for name in columns if name not in _LOW_CARDINALITY_COLUMNS
    ]
    return [
        *high_cardinality,
        *(name for name in reversed(_LOW_CARDINALITY_COLUMNS) if name in columns),
    ]


def with_surrogate_key(trips: DataFrame) -> DataFrame:
    """Select the surrogate key and staged columns. The key takes more storage than all the rest."""
    return trips.select(
        surrogate_key(), *(name for name in STAGED_TYPES if name in trips.columns)
    )


def stage_trips(raw: DataFrame, details: Iterable[str] = TRIP_DETAILS) -> DataFrame:
    """Cast, clean and deduplicate raw records and add their keys, in one scan and one shuffle."""
    return deduplicate_trips(valid_records(raw), details)


def stage_trips_with_all_details(raw: DataFrame) -> DataFrame:
    """Stage all trip columns. Rows are wide, so large inputs are repartitioned before any sort."""
    valid_df = valid_records(raw)
    return (
        with_surrogate_key(deduplicate_trips_in_time_order(valid_df))
        if is_large(valid_df)
        else deduplicate_trips(valid_df)
    )


def stage_zones(lookup: DataFrame, *carried: str) -> DataFrame:
    """Return lookup rows with a valid ID and a non-blank borough, leaving strings unchanged."""
    is_valid_zone, columns = _zone_expressions(
        lookup.select("LocationID").schema[0].dataType
    )
    return lookup.filter(is_valid_zone).select(*columns, *carried)


@cache
def _zone_expressions(id_type: DataType) -> tuple[Column, list[Column]]:
    long_id = cast_or_fail(col("LocationID"), id_type, LongType(), "LocationID")
    columns = [
        cast_or_fail(long_id, LongType(), IntegerType(), "LocationID").alias(
            "location_id"
        ),
        col("Borough").alias("borough"),
        col("Zone").alias("zone"),
        col("service_zone"),
    ]
    return (long_id <= LAST_LOCATION_ID) & (trim("Borough") != ""), columns
