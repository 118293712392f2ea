"""Distribution drift detection between consecutive deliveries.

Row counts and validation rules miss deliveries whose records are valid but distributed differently,
such as when distances switch to kilometres, a vendor stops reporting, or clocks are hours off.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, log

from farelane.functions.labels import first_matching_label
from farelane.models.enrichment import with_measures
from farelane.models.staging import valid_records
from farelane.operators.ranking import share_of
from farelane.sources.scratch import checkpoint

# Columns compared with one bin per distinct value.
CATEGORICAL_COLUMNS = (
    "vendorid",
    "rate_code_id",
    "payment_type",
    "pu_location_id",
    "pickup_hour",
)

# Numeric columns to bin. Each edge is the inclusive lower bound of a new bin.
BIN_EDGES = {
    "passenger_count": (2, 3, 4, 5, 7),
    "trip_distance": (0.5, 1, 1.5, 2, 3, 5, 10, 20),
    "trip_duration_sec": (60, 300, 600, 900, 1200, 1800, 3600, 10800),
    "fare_amount": (5, 7.5, 10, 15, 20, 30, 50, 100),
}

# Standard population stability index (PSI) thresholds, most severe first.
DRIFT_THRESHOLDS = {"changed": 0.25, "shifted": 0.1}

# Additive smoothing keeps the PSI finite when a bin is empty in one delivery.
_PSEUDO_COUNT = 0.5


def compute_delivery_drift(raw_df: DataFrame) -> DataFrame:
    """Compute per-column drift of each delivery's valid records against the previous delivery.

    `stability_index` is the PSI minus the sampling noise expected for the record counts, and
    `status` is `stable`, `shifted` or `changed`. Duplicates are included so that a stuck taximeter
    is detected. The input is scanned once and only the bin counts are shuffled.
    """
    counts_df = checkpoint(_count_by_bin(raw_df))
    previous_month = lag("source_month").over(Window.orderBy("source_month"))
    month_pairs_df = (
        counts_df.select("source_month")
        .distinct()
        .withColumn("previous_month", previous_month)
        .dropna()
    )
    current_df = counts_df.withColumnRenamed("count", "now")
    previous_df = counts_df.withColumnsRenamed(
        {"source_month": "previous_month", "count": "before"}
    )
    group_cols = ["source_month", "previous_month", "column_name"]
    bins_df = (
        current_df.join(month_pairs_df, "source_month")
        .unionByName(
            previous_df.join(month_pairs_df, "previous_month"), allowMissingColumns=True
        )
        .fillna({"now": 0, "before": 0})
        .groupBy(*group_cols, "band")
        .agg(*((F.sum(name) + _PSEUDO_COUNT).alias(name) for name in ("now", "before")))
        .withColumns(
            {"p": share_of("now", group_cols), "q": share_of("before", group_cols)}
        )
    )
    p, q = col("p"), col("q")
    sampling_noise = (count("*") - 1) * (1 / F.sum("now") + 1 / F.sum("before"))
    psi = greatest(F.sum((p - q) * log(p / q)) - sampling_noise, lit(0.0))
    status_conditions = {
        status: psi >= threshold for status, threshold in DRIFT_THRESHOLDS.items()
    }
    return bins_df.groupBy(*group_cols).agg(
        psi.alias("stability_index"),
        first_matching_label(status_conditions, default="stable").alias("status"),
    )


def _count_by_bin(raw_df: DataFrame) -> DataFrame:
    def assign_bin(name: str) -> Column:
        if name in CATEGORICAL_COLUMNS:
            return col(name)
        return sum((col(name) >= edge).cast("int") for edge in BIN_EDGES[name])

    column_names = [*CATEGORICAL_COLUMNS, *BIN_EDGES]
    binned_df = with_measures(valid_records(raw_df, "source_month")).select(
        "source_month",
        *(assign_bin(name).cast("long").alias(name) for name in column_names)
    )
    unpivoted_df = binned_df.unpivot(
        "source_month", column_names, "column_name", "band"
    )
    return unpivoted_df.groupBy("source_month", "column_name", "band").count()
