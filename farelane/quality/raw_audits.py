"""Data quality audits of raw records, including those that staging silently drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, NumericType

from farelane.functions.clock import month_label, start_of_month
from farelane.functions.labels import concat_matching_labels, first_matching_label
from farelane.functions.logic import is_false_or_null
from farelane.functions.numbers import is_finite, sum_where
from farelane.models.staging import (
    NUMERIC_COLUMNS,
    TRIP_NATURAL_KEY,
    broken_rules,
    delivered_name,
    is_valid,
    surrogate_key,
    typed_columns,
    valid_records,
)
from farelane.operators.dedupe import deduplicate_by_key
from farelane.operators.frames import lowercase_column_names
from farelane.operators.sizing import is_large, estimate_partitions, split_hot_keys
from farelane.schemas import PICKUP_TIME, TRIP_RECORD_SCHEMA


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return invalid records with their original values and all failed rules in `reasons`."""
    rejected_df = raw.filter(is_false_or_null(is_valid(raw.schema)))
    return lowercase_column_names(
        rejected_df.withColumn(
            "reasons", concat_matching_labels(broken_rules(raw.schema))
        )
    )


def load_reconciliation(raw: DataFrame) -> DataFrame:
    """Count the rejected, duplicate and retained records in each delivery.

    A trip is attributed to the delivery with its lowest total. Ties go to the earliest delivery.
    """
    raw_counts = raw.groupBy("source_month").agg(
        count("*").alias("raw_rows"), count_if(is_valid(raw.schema)).alias("valid_rows")
    )
    deduplicated_df = deduplicate_by_key(
        valid_records(raw, "source_month"),
        TRIP_NATURAL_KEY,
        ("total_amount", "source_month"),
    )
    retained_totals = deduplicated_df.groupBy("source_month").agg(
        count("*").alias("kept_rows"), F.sum("total_amount").alias("kept_revenue")
    )
    retained_count = coalesce("kept_rows", lit(0))
    return raw_counts.join(retained_totals, "source_month", "left").select(
        "source_month",
        "raw_rows",
        (col("raw_rows") - col("valid_rows")).alias("rejected_rows"),
        (col("valid_rows") - retained_count).alias("duplicate_rows"),
        retained_count.alias("kept_rows"),
        coalesce("kept_revenue", lit(0.0)).alias("kept_revenue"),
    )


def get_distinct_records(raw: DataFrame) -> DataFrame:
    """Return each distinct record with its occurrence count (`copies`) and first delivery month.

    Nearly all records are distinct, so for large inputs only hot keys are pre-aggregated before the
    shuffle. The rest are repartitioned first, so that no task has to sort its entire input.
    """
    # Sort aggregation uses a prefix of the first column, so put the most selective one first.
    group_cols = list(dict.fromkeys([PICKUP_TIME, *TRIP_RECORD_SCHEMA.names]))

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        copies = coalesce(F.sum("copies"), lit(0)).alias("copies")
        return df.groupBy(*group_cols).agg(
            copies, F.min("first_month").alias("first_month")
        )

    initial_metrics = lit(1).cast("long").alias("copies"), col("source_month").alias(
        "first_month"
    )
    records = raw.select(*group_cols, *initial_metrics)
    if is_large(records):
        # Grouping normalizes zeros and NaNs, so partitioning by floats would add a second shuffle.
        fields = records.select(*group_cols).schema
        partition_cols = [
            field.name
            for field in fields
            if not isinstance(field.dataType, FractionalType)
        ]
        hot_df, remaining_df = split_hot_keys(records, group_cols)
        records = remaining_df.unionByName(aggregate_duplicates(hot_df)).repartition(
            estimate_partitions(records), *partition_cols
        )
    return lowercase_column_names(
        aggregate_duplicates(records).select(
            *TRIP_RECORD_SCHEMA.names, "copies", "first_month"
        )
    )


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return trips with multiple valid records, with the range of their total amounts.

    Both steps aggregate partially before the shuffle, which limits skew from a stuck meter
    repeating one key. Only months are collected into arrays.
    """
    valid_df = valid_records(raw, "source_month")
    versions = valid_df.groupBy(*TRIP_NATURAL_KEY, "total_amount").agg(
        count("*").alias("copies"),
        sort_array(collect_set("source_month")).alias("months"),
    )
    months = array_distinct(flatten(collect_set("months")))
    trips = versions.groupBy(*TRIP_NATURAL_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("distinct_totals"),
        F.min("total_amount").alias("kept_total"),
        F.max("total_amount").alias("highest_total"),
        size(months).cast("long").alias("deliveries"),
    )
    return (
        trips.filter(col("copies") > 1)
        .select(surrogate_key(), "*")
        .drop(*TRIP_NATURAL_KEY)
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute counts, range and mean of the raw values in each numeric column, per delivery.

    Counting value frequencies in one pass keeps the shuffle small and the distinct count exact.
    """
    numeric_fields = [
        field for field in raw.schema if isinstance(field.dataType, NumericType)
    ]

    def build_value_struct(index: int, column_name: str, is_integral: bool) -> Column:
        # Integers beyond 2 ** 53 lose precision as doubles, so also group by the exact value.
        exact_value = col(column_name) if is_integral else lit(0)
        return struct(
            lit(index).alias("field"),
            col(column_name).cast("double").alias("value"),
            exact_value.cast("long").alias("exact"),
        )

    value_structs = (
        build_value_struct(index, field.name, isinstance(field.dataType, IntegralType))
        for index, field in enumerate(numeric_fields)
    )
    value_counts = (
        raw.select("source_month", inline(array(*value_structs)))
        .groupBy("source_month", "field", "value", "exact")
        .agg(count("*").alias("rows"))
    )
    value, row_count = col("value"), col("rows")
    finite_value = when(is_finite(value), value)
    column_name = lit([field.name.lower() for field in numeric_fields])[col("field")]
    return value_counts.groupBy("source_month", column_name.alias("column_name")).agg(
        F.sum(row_count).alias("row_count"),
        sum_where(row_count, value.isNull()).alias("null_count"),
        sum_where(row_count, ~is_finite(value)).alias("nonfinite_count"),
        sum_where(row_count, finite_value == 0).alias("zero_count"),
        sum_where(row_count, finite_value < 0).alias("negative_count"),
        count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        try_divide(
            F.sum(finite_value * row_count), sum_where(row_count, is_finite(value))
        ).alias("mean_value"),
    )


def summarize_cast_failures(delivery: DataFrame) -> DataFrame:
    """Report nulls, successful and failed casts, and the top invalid value per numeric column."""
    typed_cols = typed_columns(delivery.schema)
    source_names = [delivered_name(name) for name in NUMERIC_COLUMNS]

    def build_outcome_struct(index: int, staged_name: str) -> Column:
        source_col = col(delivered_name(staged_name))
        return struct(
            lit(index).alias("field"),
            source_col.isNull().alias("missing"),
            when(typed_cols[staged_name].isNull(), source_col.cast("string")).alias(
                "failure"
            ),
        )

    outcome_structs = array(
        *(
            build_outcome_struct(index, name)
            for index, name in enumerate(NUMERIC_COLUMNS)
        )
    )
    outcome_counts = (
        delivery.select(inline(outcome_structs))
        .groupBy("field", "missing", "failure")
        .agg(count("*").alias("rows"))
    )
    # Emit a row for each column even when the delivery is empty.
    placeholder_df = delivery.sparkSession.range(
        len(source_names), numPartitions=1
    ).select(col("id").cast("int").alias("field"))
    row_count = col("rows")
    cast_failed = col("failure").isNotNull()
    return (
        outcome_counts.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(lit(source_names)[col("field")].alias("column_name"))
        .agg(
            sum_where(row_count, col("missing")).alias("missing_count"),
            sum_where(row_count, ~col("missing") & ~cast_failed).alias(
                "converted_count"
            ),
            sum_where(row_count, cast_failed).alias("failed_count"),
            F.min(when(cast_failed, struct(-row_count, "failure")))["failure"].alias(
                "commonest_failure"
            ),
        )
    )


def pickup_months_by_delivery(raw: DataFrame) -> DataFrame:
    """Summarize each delivery by pickup month, labeled as on time, late, early or undated."""
    pickup_time = col(PICKUP_TIME)
    monthly_stats = raw.groupBy(
        "source_month", start_of_month(pickup_time).alias("month")
    ).agg(
        count("*").alias("row_count"),
        F.min(pickup_time).alias("first_pickup"),
        F.max(pickup_time).alias("last_pickup"),
    )
    pickup_month = month_label(col("month"))
    timing_conditions = {
        "undated": pickup_month.isNull(),
        "on_time": pickup_month == col("source_month"),
        "late": pickup_month < col("source_month"),
    }
    return monthly_stats.select(
        "source_month",
        coalesce(pickup_month, lit("none")).alias("pickup_month"),
        first_matching_label(timing_conditions, default="early").alias("timing"),
        "row_count",
        "first_pickup",
        "last_pickup",
    )
