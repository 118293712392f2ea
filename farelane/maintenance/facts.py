"""Incremental updates to the fact table. Only affected pickup date partitions are rewritten."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, when

from farelane.functions.clock import is_in_dates
from farelane.functions.labels import first_matching_label
from farelane.models.enrichment import TRIP_ENDS, pickup_date, with_zone_names
from farelane.models.marts import (
    FACT_COLUMNS,
    FACT_DETAILS,
    ZONE_NAME_COLUMNS,
    facts_by_date,
    arrange_for_write,
    drop_derived_columns,
    build_trip_facts,
    restore_derived_columns,
)
from farelane.models.staging import (
    stage_trips,
    deduplicate_trips_in_time_order,
    valid_records,
)
from farelane.operators.frames import create_small_df, union_all
from farelane.operators.joins import broadcast_or_merge_hint, can_broadcast
from farelane.sources.scratch import materialize_and_measure, observe_metrics
from farelane.sources.tables import Table

# Below this size, opening a file costs about as much as reading it.
SMALL_FILE_BYTES = 8 * 1024 * 1024


class Changes(NamedTuple):
    """A materialized change set of trips, with its row count and pickup dates."""

    rows: DataFrame
    size: int
    days: Sequence[date]

    @classmethod
    def of(cls, df: DataFrame) -> "Changes":
        """Materialize `df` eagerly, before its source table is modified."""
        df, metrics = materialize_and_measure(
            df, compact=True, size=count("*"), days=collect_set("pickup_date")
        )
        return cls(df, **metrics)

    def on_their_days(self) -> Column:
        """Return a filter that prunes the fact table to the affected partitions."""
        return is_in_dates(col("pickup_date"), self.days)

    def keys(self, *extra_columns: str) -> DataFrame:
        """Return the surrogate keys and `extra_columns`, hinted for a join to the fact table."""
        return broadcast_or_merge_hint(
            self.rows.select("surrogate_key", *extra_columns), self.size
        )


def stage_delivery(delivery: DataFrame) -> Changes:
    """Stage a delivery's trips once, for reuse across all mart merges."""
    return Changes.of(
        stage_trips(delivery, FACT_DETAILS).withColumn("pickup_date", pickup_date())
    )


def merge_delivery(
    facts: Table, delivery: DataFrame | Changes, zones: DataFrame
) -> Changes:
    """Upsert a delivery: insert new trips, and update existing ones if the new total is lower.

    `delivery` is either raw records or the output of `stage_delivery`. The table's keys must be
    unique. Returns the staged trips that were written, each with its `action`: `inserted` or
    `updated`.
    """
    incoming = delivery if isinstance(delivery, Changes) else stage_delivery(delivery)
    stored = facts.read()
    stored_totals = stored.filter(incoming.on_their_days()).select(
        "surrogate_key", col("total_amount").alias("stored_total")
    )
    if can_broadcast(incoming.size):
        stored_totals = stored_totals.join(
            incoming.keys(), "surrogate_key", "left_semi"
        )
    actions = {
        "inserted": col("stored_total").isNull(),
        "updated": col("total_amount") < col("stored_total"),
    }
    changes = Changes.of(
        incoming.rows.join(
            broadcast_or_merge_hint(stored_totals, incoming.size),
            "surrogate_key",
            "left",
        )
        .select(*incoming.rows.columns, first_matching_label(actions).alias("action"))
        .filter(col("action").isNotNull())
    )
    updated_keys = changes.rows.filter(col("action") == "updated").select(
        "surrogate_key"
    )
    unchanged = stored.filter(changes.on_their_days()).join(
        broadcast_or_merge_hint(updated_keys, updated_keys.count()),
        "surrogate_key",
        "left_anti",
    )
    merged = drop_derived_columns(
        unchanged.unionByName(build_trip_facts(changes.rows, zones))
    )
    facts.replace_partitions(restore_derived_columns(arrange_for_write(merged)))
    return changes


def with_merge_actions(facts: DataFrame, changes: Changes) -> DataFrame:
    """Add the merge `action` to each merged fact row, defaulting to `kept`.

    Only the affected dates are joined, so the other partitions are never shuffled.
    """
    is_affected = changes.on_their_days()
    joined = facts.filter(is_affected).join(
        changes.keys("action"), "surrogate_key", "left"
    )
    merged = joined.unionByName(facts.filter(~is_affected), allowMissingColumns=True)
    return merged.fillna({"action": "kept"})


def relabel_zones(facts: Table, zones: DataFrame) -> DataFrame:
    """Update the stored zone and borough names from `zones`, which must have one row per id.

    Returns each changed trip's key and new names, and whether its pickup, dropoff or both changed.
    """
    old_names = {name: f"old_{name}" for name in ZONE_NAME_COLUMNS}
    relabelled = with_zone_names(facts.read().withColumnsRenamed(old_names), zones)
    changed = {
        end: ~col(f"{prefix}_zone").eqNullSafe(col(f"old_{prefix}_zone"))
        | ~col(f"{prefix}_borough").eqNullSafe(col(f"old_{prefix}_borough"))
        for end, prefix in TRIP_ENDS.items()
    }
    changed_end = first_matching_label(
        {"both": changed["pickup"] & changed["dropoff"], **changed}
    )
    changes = Changes.of(
        relabelled.select(
            "pickup_date",
            "surrogate_key",
            *ZONE_NAME_COLUMNS,
            changed_end.alias("changed_end"),
        ).filter(col("changed_end").isNotNull())
    )
    # Every stored file holds one date, so the rows can be written back without a shuffle.
    facts.replace_partitions(
        relabelled.filter(changes.on_their_days()).select(*FACT_COLUMNS)
    )
    return changes.rows.drop("pickup_date")


def backfill(
    facts: Table,
    deliveries: Sequence[DataFrame],
    zones: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Rebuild pickup dates `start` through `end` from `deliveries`, whose column types may differ.

    Partitions in the range that no longer have trips are emptied. Returns one row per date in the
    resulting table, with a `rebuilt` flag, the trip counts before and after, and the revenue.
    """
    in_range = col("pickup_date").between(start, end)
    before, metrics = materialize_and_measure(
        facts.read().groupBy("pickup_date").agg(count("*").alias("trips_before")),
        days=collect_set(when(in_range, col("pickup_date"))),
    )
    records = union_all(map(valid_records, deliveries)).filter(
        pickup_date().between(start, end)
    )
    trips = deduplicate_trips_in_time_order(records, FACT_DETAILS)
    replace_dates(facts, metrics["days"], facts_by_date(trips, zones))

    after = (
        facts.read()
        .groupBy("pickup_date")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    return after.join(before, "pickup_date", "left").select(
        "pickup_date",
        in_range.alias("rebuilt"),
        coalesce("trips_before", lit(0)).alias("trips_before"),
        "trips",
        "revenue",
    )


def replace_dates(facts: Table, days: Sequence[date], df: DataFrame) -> None:
    """Overwrite the date partitions present in `df`, and empty any other partitions in `days`."""
    df, observation = observe_metrics(df, days=collect_set("pickup_date"))
    facts.replace_partitions(df)
    for empty_day in set(days) - set(observation.get["days"]):
        facts.replace_partition(
            empty_day, create_small_df(facts.spark, [], facts.schema())
        )


def compact(facts: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Compact partitions that streaming writes left with multiple files of a small average size.

    The data is unchanged. Returns the compacted dates with their file counts before and after.
    """
    file_count = col("files")
    fragmented, metrics = materialize_and_measure(
        facts.file_sizes().filter(
            (file_count > 1) & (col("bytes") < file_count * small_file_bytes)
        ),
        days=collect_set("pickup_date"),
    )
    df = facts.read().filter(is_in_dates(col("pickup_date"), metrics["days"]))
    after = facts.replace_partitions(arrange_for_write(df)).file_sizes()
    return fragmented.select("pickup_date", file_count.alias("files_before")).join(
        after, "pickup_date"
    )
