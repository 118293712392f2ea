"""Persistent history of the trip records that a stream has processed.

Each batch stores one deduplicated record per trip, bucketed by trip hash, and is matched to earlier
records with a bucketed join. Shuffle size therefore scales with the batch, not with the history.
Larger batches get more buckets, so per-task memory grows with neither.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
)

from farelane.functions.clock import is_in_dates
from farelane.models.enrichment import pickup_date
from farelane.models.staging import (
    TRIP_NATURAL_KEY,
    get_tiebreak_columns,
    order_columns_for_shuffle,
    trip_hash,
    deduplicate_trips_in_time_order,
    valid_records,
)
from farelane.operators.dedupe import deduplicate_hot_keys, deduplicate_by_key
from farelane.sources.buckets import BucketedBatches
from farelane.sources.files import FileSystemClient
from farelane.sources.writing import bounded_writes
from farelane.streaming.job import ForeachBatchJob, StreamJob


class StatefulJob(ForeachBatchJob):
    """A job that appends each batch to a `RecordHistory`."""

    def run(self, records: DataFrame, trigger_interval: str | None = None) -> None:
        """Run with small input splits, since a task writing to many buckets buffers all its rows.

        Spark splits a batch into tasks before calling `process`, so the limit covers the whole run.
        """
        with bounded_writes(records.sparkSession):
            super().run(records, trigger_interval)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the history for its pickup `days`.

    `remembered` holds all stored records for those days, including this batch's.
    """

    batch_id: int
    is_replay: bool
    days: Sequence[date]
    remembered: DataFrame
    details: Sequence[str]

    def winners(self) -> DataFrame:
        """Return the batch's inserts and updates; `previous` is the superseded record or null."""
        batch_id = col("batch_id")
        current_df = self.remembered.filter(batch_id == self.batch_id)
        prior_matches_df = self.remembered.filter(batch_id < self.batch_id).join(
            current_df.select("trip").hint("shuffle_hash"), "trip", "left_semi"
        )
        previous_df = deduplicate_by_key(
            prior_matches_df, ("trip", *TRIP_NATURAL_KEY), (*self.details, "batch_id")
        ).select(
            col("trip").alias("rival"),
            struct(*TRIP_NATURAL_KEY).alias("identity"),
            struct(batch_id, *self.details).alias("previous"),
        )
        # An equality would become part of the join key, which would no longer match the bucketing.
        same_natural_key = struct(*TRIP_NATURAL_KEY).between(
            col("identity"), col("identity")
        )
        same_trip = (col("trip") == col("rival")) & same_natural_key
        previous = col("previous")
        should_upsert = previous.isNull()
        if self.details:
            current_sort_key = _nulls_last_sort_key(
                [col(name) for name in self.details]
            )
            should_upsert |= current_sort_key < _nulls_last_sort_key(
                [previous[name] for name in self.details]
            )
        joined_df = current_df.join(previous_df.hint("merge"), same_trip, "left")
        return joined_df.filter(should_upsert).drop("rival", "identity")

    def changes(self) -> DataFrame:
        """Return a changelog with `sign` 1 for `winners` and -1 for the records they supersede."""
        addition = struct(lit(1).alias("sign"), *self.details)
        previous_values = (col("previous")[name].alias(name) for name in self.details)
        retraction = when(
            col("previous").isNotNull(), struct(lit(-1).alias("sign"), *previous_values)
        )
        return self.winners().select(
            *TRIP_NATURAL_KEY,
            "pickup_date",
            inline(array_compact(array(addition, retraction))),
        )

    def whole_days(self) -> DataFrame:
        """Return all trips on the batch's days in time order, to recover from a partial write."""
        return deduplicate_trips_in_time_order(self.remembered, self.details)


@dataclass(frozen=True)
class RecordHistory:
    """The stored records of a `job`, pruned to the columns that its trip `details` need."""

    job: StreamJob
    details: Sequence[str] = ()

    def worth_keeping(self, raw_df: DataFrame) -> DataFrame:
        """Filter a raw stream to valid records and select the columns that the history stores."""
        return valid_records(raw_df, "source_month").select(
            *TRIP_NATURAL_KEY, *get_tiebreak_columns(self.details), "source_month"
        )

    def extend(self, batch_df: DataFrame, batch_id: int) -> MicroBatch:
        """Deduplicate a batch by trip and store it. Ties go to the earliest delivery."""
        tiebreak_columns = get_tiebreak_columns(self.details)
        spark = self.job.warehouse.spark
        path = self.job.own_table("history").path
        table = BucketedBatches(
            spark, FileSystemClient(spark).qualified(path), "trip", "pickup_date"
        )
        table = table.with_room_for(batch_df)
        is_replay = table.has_batch(batch_id)
        order_by = (*tiebreak_columns, "source_month")
        records = batch_df.select(
            *order_columns_for_shuffle([*TRIP_NATURAL_KEY, *tiebreak_columns]),
            "source_month",
        )
        deskewed_df = deduplicate_hot_keys(records, TRIP_NATURAL_KEY, order_by)
        bucketed_df = deskewed_df.repartition(table.buckets(), trip_hash()).withColumn(
            "trip", trip_hash()
        )
        deduplicated_df = deduplicate_by_key(
            bucketed_df, ("trip", *TRIP_NATURAL_KEY), order_by
        )
        table.write(batch_id, deduplicated_df.withColumn("pickup_date", pickup_date()))

        history_df = table.read()
        current_df = history_df.filter(col("batch_id") == batch_id)
        pickup_dates = current_df.agg(collect_set("pickup_date")).first()[0]
        affected_days_df = history_df.filter(
            is_in_dates(col("pickup_date"), pickup_dates)
        )
        return MicroBatch(
            batch_id, is_replay, pickup_dates, affected_days_df, tiebreak_columns
        )


def _nulls_last_sort_key(columns: Sequence[Column]) -> Column:
    """Build a struct sort key equivalent to ordering by `columns` with nulls last."""
    parts = (part for column in columns for part in (column.isNull(), column))
    return struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))
