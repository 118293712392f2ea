"""Input schemas and column names shared across jobs."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
ROUTE = ("pu_location_id", "do_location_id")

# Trip record columns, in source file order.
TRIP_RECORD_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField(PICKUP_TIME, TimestampNTZType()),
        StructField(DROPOFF_TIME, TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("airport_fee", DoubleType()),
    ]
)

# A trip record plus its delivery month (yyyy-MM).
RAW_TRIPS_SCHEMA = StructType(
    [*TRIP_RECORD_SCHEMA, StructField("source_month", StringType())]
)

ZONE_LOOKUP_SCHEMA = StructType(
    [
        StructField("LocationID", LongType()),
        StructField("Borough", StringType()),
        StructField("Zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)
