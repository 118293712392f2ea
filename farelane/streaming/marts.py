"""Streaming jobs that update marts incrementally to match a full rebuild from all records so far.

Each job starts from empty state and sees only its own records, so it refuses to write to a mart
that it did not create.
"""

from abc import abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, desc, explode, lit, when

from farelane.functions.clock import HOURS_PER_DAY, at_hour, is_in_dates
from farelane.functions.numbers import round_to_cents
from farelane.models.enrichment import with_measures, with_pickup_borough
from farelane.models.marts import (
    DAILY_DETAILS,
    FACT_DETAILS,
    facts_by_date,
    arrange_for_write,
    with_moving_average,
)
from farelane.models.staging import (
    TRIP_NATURAL_KEY,
    order_columns_for_shuffle,
    surrogate_key,
)
from farelane.operators.joins import broadcast_or_merge_hint
from farelane.operators.ledger import IncrementalAggregator
from farelane.operators.ranking import top_k
from farelane.sources.scratch import materialize_and_measure
from farelane.sources.tables import Table
from farelane.streaming.history import RecordHistory, StatefulJob


@dataclass(frozen=True)
class LiveFacts(StatefulJob):
    """Upserts trips into the fact table, with pickup and dropoff names from the staged `zones`.

    A failed attempt may have written part of a batch, so a replay rebuilds its date partitions.
    """

    name = "facts"
    zones: DataFrame

    def prepare(self, records: DataFrame) -> DataFrame:
        return RecordHistory(self, FACT_DETAILS).worth_keeping(records)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        facts = self.claim(self.warehouse.facts)
        micro_batch = RecordHistory(self, FACT_DETAILS).extend(batch_df, batch_id)
        if micro_batch.is_replay:
            facts.replace_partitions(
                facts_by_date(micro_batch.whole_days(), self.zones)
            )
            return

        columns = order_columns_for_shuffle(
            ["pickup_date", *TRIP_NATURAL_KEY, *FACT_DETAILS]
        )
        is_update = col("amends")
        upserts_df, update_stats = materialize_and_measure(
            micro_batch.winners().select(
                *columns, col("previous").isNotNull().alias("amends")
            ),
            compact=True,
            trips=count_if(is_update),
            days=collect_set(when(is_update, col("pickup_date"))),
        )
        # Only date partitions with an updated trip need a rewrite. The others are appended to.
        needs_rewrite = is_in_dates(col("pickup_date"), update_stats["days"])
        if update_stats["trips"]:
            updated_keys = broadcast_or_merge_hint(
                upserts_df.filter(is_update).select(surrogate_key()),
                update_stats["trips"],
            )
            unchanged_df = (
                facts.read()
                .filter(needs_rewrite)
                .join(updated_keys, "surrogate_key", "left_anti")
            )
            new_facts_df = facts_by_date(
                arrange_for_write(upserts_df.filter(needs_rewrite)), self.zones
            )
            facts.replace_partitions(unchanged_df.unionByName(new_facts_df))
        facts.append(
            facts_by_date(
                arrange_for_write(upserts_df.filter(~needs_rewrite)), self.zones
            )
        )

    def result(self) -> DataFrame:
        """Read the fact table."""
        return self.warehouse.facts.read()


class RunningTotals(StatefulJob):
    """A job that aggregates trip counts and `amounts` per pickup date and `grain`.

    Totals are maintained incrementally across batches. When a trip's record is superseded, the old
    values are retracted and the new ones are added.
    """

    grain: ClassVar[tuple[str, ...]] = ()
    amounts: ClassVar[tuple[str, ...]] = ()

    @property
    def table(self) -> Table:
        """The output table for the report."""
        return self.warehouse.table(self.name)

    def with_grain(self, trips: DataFrame) -> DataFrame:
        """Return the trips to aggregate, adding any `grain` columns not among the measures."""
        return trips

    @abstractmethod
    def report(self, totals: DataFrame) -> DataFrame:
        """Build the output rows from the `IncrementalAggregator` totals of all trips so far."""

    def prepare(self, records: DataFrame) -> DataFrame:
        return RecordHistory(self, self.amounts).worth_keeping(records)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.claim(self.table)
        micro_batch = RecordHistory(self, self.amounts).extend(batch_df, batch_id)
        aggregator = IncrementalAggregator(("pickup_date", *self.grain), self.amounts)
        entries = aggregator.entries(
            self.with_grain(with_measures(micro_batch.changes())), "sign"
        )
        if batch_id > 0:
            entries = entries.unionByName(self._balances_after(batch_id - 1).read())
        state_table = self._balances_after(batch_id).replace(
            aggregator.balances(entries)
        )
        table.replace(self.report(aggregator.totals(state_table.read())))

    def result(self) -> DataFrame:
        """Read the stored report."""
        return self.table.read()

    def _balances_after(self, batch_id: int) -> Table:
        """Return a batch's state table. Two alternate, so a replay starts from the same state."""
        return self.own_table(f"balances_{batch_id % 2}")


class LiveDailyStats(RunningTotals):
    """Updates the daily mart, including moving averages, as late and corrected records arrive."""

    name = "daily_stats"
    amounts = DAILY_DETAILS

    @property
    def table(self) -> Table:
        return self.warehouse.daily_stats

    def report(self, totals: DataFrame) -> DataFrame:
        daily_df = totals.select(
            col("pickup_date").alias("day"),
            col("rows").alias("trips"),
            col("sum_total_amount").alias("revenue"),
            col("avg_fare_amount").alias("avg_fare"),
            col("avg_tip_amount").alias("avg_tip"),
        )
        return with_moving_average(daily_df)


@dataclass(frozen=True)
class LiveDemand(RunningTotals):
    """Counts distinct trips per clock hour and pickup borough, looked up in the staged `zones`."""

    name = "hourly_demand"
    grain = ("pickup_hour", "pickup_borough")
    zones: DataFrame

    def with_grain(self, trips: DataFrame) -> DataFrame:
        return with_pickup_borough(trips, self.zones)

    def report(self, totals: DataFrame) -> DataFrame:
        window_start = at_hour(col("pickup_date"), col("pickup_hour")).alias(
            "window_start"
        )
        return totals.select(window_start, "pickup_borough", col("rows").alias("trips"))


@dataclass(frozen=True)
class LiveLeaderboard(RunningTotals):
    """Ranks pickup locations by revenue in sliding windows of wall-clock hours.

    Trips are pre-aggregated into slots of `slide_hours`. Windows sum those stored slots, which
    avoids duplicating a trip for each window that contains it.
    """

    name = "zone_leaderboard"
    grain = ("slot_hour", "pu_location_id")
    amounts = ("total_amount",)
    window_hours: int = 24
    slide_hours: int = 6
    places: int = 10

    def __post_init__(self) -> None:
        if HOURS_PER_DAY % self.slide_hours or self.window_hours % self.slide_hours:
            raise ValueError("slide_hours must divide both a day and window_hours")

    def with_grain(self, trips: DataFrame) -> DataFrame:
        hour = col("pickup_hour")
        return trips.withColumn("slot_hour", hour - hour % self.slide_hours)

    def report(self, totals: DataFrame) -> DataFrame:
        hours_back = explode(lit(list(range(0, self.window_hours, self.slide_hours))))
        window_start = at_hour(col("pickup_date"), col("slot_hour") - col("hours_back"))
        window_totals = (
            totals.withColumn("hours_back", hours_back)
            .groupBy(window_start.alias("window_start"), "pu_location_id")
            .agg(
                F.sum("rows").alias("trips"), F.sum("sum_total_amount").alias("revenue")
            )
            .withColumn("cents", round_to_cents(col("revenue")))
        )
        top_locations = top_k(
            window_totals,
            [desc("cents"), "pu_location_id"],
            self.places,
            ["window_start"],
        )
        return top_locations.select(
            "window_start", "position", "pu_location_id", "trips", "revenue"
        )
