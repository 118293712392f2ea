"""Interval overlap and gap detection over wall-clock timestamps.

Neither operator sorts all of a key's events in one task. Events are first aggregated into time
buckets, and only the buckets, whose number is bounded by the date range, are sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    hour,
    inline,
    lead,
    lit,
    min_by,
    minute,
    struct,
)

from farelane.functions.clock import SECONDS_PER_HOUR, seconds_between
from farelane.functions.logic import all_of
from farelane.operators.joins import broadcast_or_merge_hint
from farelane.sources.scratch import checkpoint, materialize_and_count


def daily_peak_overlap(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute peak concurrency per key and `day`, measured at that day's interval starts.

    An interval runs from `start_col`, inclusive, to `end_col`, exclusive, which must be later. The
    result has the count as `peak` and the earliest start that reaches it as `peak_time`.

    Per-minute counts prune most of the day, and only events in the remaining minutes are sorted.
    The input is read twice, so it should be stored or materialized.
    """
    endpoints = array(
        struct(col(start_col).alias("moment"), lit(1).alias("change")),
        struct(col(end_col).alias("moment"), lit(-1).alias("change")),
    )
    events = intervals.select(key, inline(endpoints)).withColumns(
        {
            "day": col("moment").cast("date"),
            "minute": hour("moment") * 60 + minute("moment"),
        }
    )
    candidate_minutes, candidate_count = materialize_and_count(
        _find_candidate_peak_minutes(events, key)
    )
    bucket_cols = ("minute", "day", key)
    candidate_minutes = candidate_minutes.withColumnsRenamed(
        {name: f"_{name}" for name in bucket_cols}
    )
    same_minute = all_of(col(name).eqNullSafe(col(f"_{name}")) for name in bucket_cols)
    cumulative_change = F.sum("change").over(
        Window.partitionBy(*bucket_cols).orderBy("moment")
    )
    return (
        events.join(
            broadcast_or_merge_hint(candidate_minutes, candidate_count), same_minute
        )
        .groupBy("moment", *bucket_cols, "open_before")
        .agg(F.sum("change").alias("change"), (F.max("change") > 0).alias("is_start"))
        .withColumn("open", col("open_before") + cumulative_change)
        .filter("is_start")
        .groupBy(key, "day")
        .agg(
            F.max("open").alias("peak"),
            min_by("moment", struct(-col("open"), "moment")).alias("peak_time"),
        )
    )


def _find_candidate_peak_minutes(events: DataFrame, key: str) -> DataFrame:
    """Return the minutes that could contain the daily peak, each with its initial concurrency.

    A minute's peak is at most its initial concurrency plus its number of starts, and at least its
    final concurrency, since the count can only fall after the last start.
    """
    minute_counts = events.groupBy(key, "day", "minute").agg(
        count_if(col("change") > 0).alias("starts"), F.sum("change").alias("net")
    )
    open_after = F.sum("net").over(Window.partitionBy(key).orderBy("day", "minute"))
    open_before = col("open_after") - col("net")
    return (
        minute_counts.withColumn("open_after", open_after)
        .filter(col("starts") > 0)
        .withColumn("assured", F.max("open_after").over(Window.partitionBy(key, "day")))
        .filter(open_before + col("starts") >= col("assured"))
        .select(key, "day", "minute", open_before.alias("open_before"))
    )


def find_event_gaps(
    events: DataFrame, key: str, time_col: str, threshold_hours: int
) -> DataFrame:
    """Find gaps longer than `threshold_hours` between consecutive events of each key.

    A key that has been inactive that long as of the latest event overall gets an `ongoing` gap.
    No such gap fits inside an hourly bucket, so only each hour's first and last events are needed.
    """
    if threshold_hours < 1:
        raise ValueError(
            "silences shorter than an hour cannot be found from hourly summaries"
        )
    hourly_df = checkpoint(
        events.filter(col(time_col).isNotNull())
        .groupBy(
            key, col(time_col).cast("date").alias("day"), hour(time_col).alias("hour")
        )
        .agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    )
    latest_event_time = hourly_df.agg(F.max("last")).scalar()
    next_event_time = lead("first").over(Window.partitionBy(key).orderBy("first"))
    gaps_df = hourly_df.withColumn("resumed", next_event_time).withColumn(
        "gap_end", coalesce("resumed", latest_event_time)
    )
    return gaps_df.select(
        key,
        col("last").alias("gap_start"),
        "gap_end",
        seconds_between(col("last"), col("gap_end")).alias("gap_seconds"),
        col("resumed").isNull().alias("ongoing"),
    ).filter(col("gap_seconds") > threshold_hours * SECONDS_PER_HOUR)
