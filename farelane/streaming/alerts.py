"""Streaming jobs that check each delivery on arrival. Deliveries must be complete and in order."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, when

from farelane.functions.logic import any_of, is_false_or_null
from farelane.models.enrichment import pickup_date, with_measures
from farelane.models.marts import aggregate_daily_totals
from farelane.models.staging import (
    TRIP_NATURAL_KEY,
    is_valid,
    surrogate_key,
    typed_columns,
    deduplicate_trips,
)
from farelane.operators.frames import create_small_df, union_all
from farelane.quality.monitors import get_latest_volume_status
from farelane.sources.scratch import materialize
from farelane.sources.tables import Table
from farelane.streaming.history import RecordHistory, StatefulJob
from farelane.streaming.job import ForeachBatchJob, append_batch

_ALERT_SCHEMA = "source_month string, latest_day date, trips long, previous_trips long, status string"


class VolumeAlerts(ForeachBatchJob):
    """Logs the volume status once after each delivery, based on all trips received so far.

    The latest pickup date never decreases, so only the last two days of a delivery can ever be
    compared. Only those days are retained as state.
    """

    name = "volume_alerts"

    @property
    def verdicts(self) -> Table:
        """The append-only volume status log. Later batches never modify existing rows."""
        return self.warehouse.table(self.name, "batch_id")

    def prepare(self, records: DataFrame) -> DataFrame:
        """Keep invalid records with a null date, so an all-invalid delivery is still evaluated."""
        typed_cols = typed_columns(records.schema)
        day = when(is_valid(records.schema), pickup_date()).alias("pickup_date")
        return records.select(
            "source_month", day, *(typed_cols[name] for name in TRIP_NATURAL_KEY)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = batch.groupBy("source_month")
        cutoff_by_month = dict(
            deliveries.agg(date_sub(F.max("pickup_date"), 1)).collect()
        )
        in_last_two_days = any_of(
            (col("source_month") == month) & (col("pickup_date") >= cutoff_date)
            for month, cutoff_date in cutoff_by_month.items()
            if cutoff_date
        )
        state_table = self.own_table("last_days", "batch_id")
        append_batch(state_table, batch.filter(in_last_two_days), batch_id)

        records = state_table.read()
        status_dfs = [create_small_df(self.warehouse.spark, [], _ALERT_SCHEMA)]
        for month in sorted(cutoff_by_month.keys() - self._judged_before(batch_id)):
            status_dfs.append(
                _get_volume_status(records, month, since=cutoff_by_month[month])
            )
        append_batch(self.verdicts, union_all(status_dfs), batch_id)

    def result(self) -> DataFrame:
        """Return one volume status row per delivery."""
        return self.verdicts.read().drop("batch_id")

    def _judged_before(self, batch_id: int) -> set[str]:
        if not self.verdicts.exists():
            return set()
        previous_statuses = self.verdicts.read().filter(col("batch_id") < batch_id)
        return {
            row.source_month
            for row in previous_statuses.select("source_month").collect()
        }


def _get_volume_status(records: DataFrame, month: str, since: date | None) -> DataFrame:
    """Return the volume status for deliveries through `month`, ignoring days before `since`."""
    received_df = records.filter(col("source_month") <= month)
    recent_df = (
        received_df.filter(col("pickup_date") >= since) if since else received_df
    )
    return get_latest_volume_status(
        aggregate_daily_totals(with_measures(deduplicate_trips(recent_df, details=())))
    ).select(
        lit(month).alias("source_month"),
        col("day").alias("latest_day"),
        "trips",
        "previous_trips",
        "status",
    )


@dataclass(frozen=True)
class LateTripRouter(StatefulJob):
    """Counts on-time trips per day and routes late-arriving trips to a separate table.

    A trip is late if its pickup date is more than `grace_days` before its delivery month. Unlike a
    watermark, this cutoff ignores event time, so a future-dated pickup cannot make others late.
    """

    name = "late_trips"
    grace_days: int = 3

    @property
    def on_time(self) -> Table:
        """The per-batch increments to each day's on-time trip count."""
        return self.warehouse.table("on_time_counts", "batch_id")

    @property
    def late(self) -> Table:
        """The trips that first arrived after the grace period for their pickup date."""
        return self.warehouse.table(self.name, "batch_id")

    def prepare(self, records: DataFrame) -> DataFrame:
        return RecordHistory(self).worth_keeping(records)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        day = col("pickup_date")
        month_start = col("source_month").try_cast("date")
        is_late = day < date_sub(month_start, self.grace_days)
        new_trips = materialize(RecordHistory(self).extend(batch, batch_id).winners())
        append_batch(
            self.on_time,
            aggregate_daily_totals(new_trips.filter(is_false_or_null(is_late))),
            batch_id,
        )
        late_trips = new_trips.filter(is_late).select(
            surrogate_key(), *TRIP_NATURAL_KEY, day
        )
        append_batch(self.late, late_trips, batch_id)

    def result(self) -> DataFrame:
        """Return the on-time and late trip counts for each day."""
        on_time_counts = self.on_time.read().select(
            "day", col("trips").alias("on_time")
        )
        late_counts = aggregate_daily_totals(self.late.read()).withColumnRenamed(
            "trips", "late"
        )
        return (
            on_time_counts.unionByName(late_counts, allowMissingColumns=True)
            .fillna(0)
            .groupBy("day")
            .agg(
                F.sum("on_time").alias("on_time_trips"),
                F.sum("late").alias("late_trips"),
            )
        )
