"""Incremental updates to the daily mart. Only the days affected by a delivery are reaggregated."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from farelane.functions.clock import is_in_dates
from farelane.functions.labels import first_matching_label
from farelane.maintenance.facts import Changes
from farelane.models.enrichment import pickup_date, with_measures
from farelane.models.marts import (
    DAILY_DETAILS,
    aggregate_daily_totals,
    with_moving_average,
)
from farelane.models.staging import TRIP_NATURAL_KEY, stage_trips
from farelane.operators.dedupe import deduplicate_by_key
from farelane.sources.scratch import materialize
from farelane.sources.tables import Table


def merge_delivery(
    mart: Table, existing_trips: DataFrame, delivery: DataFrame | Changes
) -> DataFrame:
    """Upsert a delivery into the mart, using the same rules as the fact table merge.

    `existing_trips` are the trips the mart was built from, such as the fact table before or after
    merging the same delivery. `delivery` is either raw records or the output of `stage_delivery`.
    Returns the mart with each day's `action`: `inserted`, `updated` or `kept`.
    """
    columns = (*TRIP_NATURAL_KEY, *DAILY_DETAILS)
    if not isinstance(delivery, Changes):
        staged = stage_trips(delivery, DAILY_DETAILS)
        delivery = Changes.of(
            staged.select(*columns, pickup_date().alias("pickup_date"))
        )
    incoming_df = delivery.rows
    affected_days = delivery.days
    existing_df = existing_trips.filter(is_in_dates(col("pickup_date"), affected_days))
    candidates = existing_df.select(
        *columns, lit(False).alias("delivered")
    ).unionByName(incoming_df.select(*columns, lit(True).alias("delivered")))
    # The existing trip sorts first when totals are equal, so only a lower total replaces it.
    merged = deduplicate_by_key(
        candidates,
        TRIP_NATURAL_KEY,
        ("total_amount", "delivered", "fare_amount", "tip_amount"),
    )
    totals = aggregate_daily_totals(
        with_measures(merged), bool_or("delivered").alias("changed")
    )

    stored_days = mart.read().select("day", lit(True).alias("stored"))
    actions = {"inserted": col("stored").isNull(), "updated": col("changed")}
    affected_totals = materialize(
        totals.join(stored_days, "day", "left")
        .withColumn("action", first_matching_label(actions))
        .drop("stored", "changed")
    )
    replace_days(
        mart, is_in_dates(col("day"), affected_days), affected_totals.drop("action")
    )
    return (
        mart.read()
        .join(affected_totals.select("day", "action"), "day", "left")
        .fillna("kept", "action")
    )


def replace_days(mart: Table, is_stale: Column, totals: DataFrame) -> None:
    """Replace the days matching `is_stale` with `totals` and recompute the moving averages."""
    mart.rewrite(with_moving_average(mart.updated(is_stale, totals)))


def rebuild_period(
    mart: Table, facts: DataFrame, start_date: date, end_date: date
) -> None:
    """Rebuild `start_date` to `end_date` (inclusive) from `facts`, dropping days without trips."""
    totals = aggregate_daily_totals(
        facts.filter(col("pickup_date").between(start_date, end_date))
    )
    replace_days(mart, col("day").between(start_date, end_date), totals)
