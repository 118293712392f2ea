"""Apply deliveries to an existing warehouse, or roll them back."""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count_if, lit

from farelane.functions.clock import is_in_dates
from farelane.functions.logic import is_false_or_null
from farelane.ingest.conform import conform_to_schema, match_by_name
from farelane.ingest.deliveries import DeliveryError
from farelane.ingest.incremental import get_load_journal
from farelane.maintenance import daily, facts
from farelane.models.enrichment import pickup_date
from farelane.models.marts import (
    FACT_DETAILS,
    aggregate_daily_totals,
    facts_by_date,
    arrange_for_write,
    drop_derived_columns,
    restore_derived_columns,
)
from farelane.models.staging import (
    TRIP_NATURAL_KEY,
    get_tiebreak_columns,
    trip_hash,
    deduplicate_trips_in_time_order,
    valid_records,
)
from farelane.operators.frames import create_small_df, union_all
from farelane.operators.joins import broadcast_or_merge_hint, can_broadcast
from farelane.sources.scratch import (
    checkpoint,
    materialize_and_count,
    observe_metrics,
    new_scratch_path,
)
from farelane.sources.tables import Table
from farelane.warehouse import Warehouse


def merge_into_marts(warehouse: Warehouse, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into the live marts only, updating a trip only if the new total is lower.

    Returns the daily mart with the `action` taken on each day.
    """
    marts = warehouse.live()
    staged = facts.stage_delivery(delivery)
    daily_df = daily.merge_delivery(marts.daily_stats, marts.facts.read(), staged)
    facts.merge_delivery(marts.facts, staged, marts.dimension.read())
    return daily_df


def apply_deliveries(warehouse: Warehouse, deliveries: Mapping[str, DataFrame]) -> None:
    """Overwrite the data stored under each delivery's name, in both the raw table and the marts.

    Columns are matched by name and cast to the raw table's types. A delivery with a missing column
    is rejected before any write. The resulting marts match a full rebuild. They are updated before
    the raw table, so retrying an interrupted run detects the same changes.
    """
    table, conformed = warehouse.raw_trips, {}
    for name, delivery in deliveries.items():
        if not re.fullmatch(r"[\w.-]+", name):
            raise DeliveryError(name, "has a name that cannot name a partition")
        tagged = delivery.withColumn("source_month", lit(name))
        conformed[name] = conform_to_schema(
            name, tagged, match_by_name(name, tagged.schema, table.schema())
        )
    if not conformed:
        return
    raw = table.read()
    is_replaced = col("source_month").isin(list(conformed))
    old_df = raw.filter(is_replaced)
    other_df = raw.filter(is_false_or_null(is_replaced))
    _recompute_affected_trips(
        warehouse.live(), old_df, union_all(conformed.values()), other_df
    )
    for name, df in conformed.items():
        table.replace_partition(name, df)
    get_load_journal(table).record(deliveries=list(conformed))


def withdraw_delivery(warehouse: Warehouse, name: str) -> None:
    """Roll back a delivery, restoring the records from other deliveries that it superseded.

    The load journal marks it as withdrawn. No data changes if the raw table has no rows for it.
    """
    table = warehouse.raw_trips
    if not table.read().filter(col("source_month") == name).isEmpty():
        apply_deliveries(
            warehouse, {name: create_small_df(warehouse.spark, [], table.schema())}
        )
    get_load_journal(table).record(withdrawn=[name])


def _recompute_affected_trips(
    marts: Warehouse, old_df: DataFrame, new_df: DataFrame, other_df: DataFrame
) -> None:
    """Update the marts for every trip that has a record in `old_df` or `new_df`.

    Stored trips are compared by hash only, and just the few matches are looked up in `other_df`.
    A hash collision only causes an extra trip to be recomputed. Fact rows are shuffled only when
    both the stale and the unaffected trips are too large to broadcast.
    """
    columns = [*TRIP_NATURAL_KEY, *get_tiebreak_columns(FACT_DETAILS)]
    old_df, new_df, other_df = (
        valid_records(df).select(columns) for df in (old_df, new_df, other_df)
    )
    hash_col = trip_hash().alias("trip")
    delivery_keys = old_df.unionByName(new_df).select(
        hash_col, pickup_date().alias("day")
    )
    days = _collect_distinct_days(delivery_keys)
    partition_filter = is_in_dates(col("pickup_date"), days)
    stored = marts.facts.read().filter(partition_filter)
    stored_keys = stored.select(hash_col, col("pickup_date").alias("day"))
    # Most of a delivery falls on days with no facts yet, where it cannot invalidate a stored trip.
    is_stored_day = is_in_dates(col("day"), _collect_distinct_days(stored_keys))
    affected_keys, key_count = materialize_and_count(
        delivery_keys.filter(is_stored_day).distinct()
    )
    stale_lookup = broadcast_or_merge_hint(
        affected_keys.withColumn("stale", lit(True)), key_count
    )
    flagged = stored_keys.join(stale_lookup, ["trip", "day"], "left").fillna(
        False, "stale"
    )
    flagged, observation = observe_metrics(flagged, stale=count_if("stale"))
    # Partition by the flag, since each later step reads either the stale or the unaffected trips.
    table = Table(
        marts.spark, new_scratch_path(marts.spark, "marks"), partition_by=("stale",)
    )
    flags_df = table.replace(flagged).read()
    skewed_days = _find_skewed_days(flags_df, observation.get["stale"])
    regular_days = set(days).difference(skewed_days)

    def select_keys(dates: Iterable[date], stale: bool) -> DataFrame:
        return flags_df.filter(
            is_in_dates(col("day"), dates) & (col("stale") == stale)
        ).select("trip")

    hash_matches = trip_hash() == col("trip")
    stale_keys = broadcast(select_keys(regular_days, stale=True))
    candidates = other_df.filter(is_in_dates(pickup_date(), regular_days)).join(
        stale_keys, hash_matches, "semi"
    )
    unaffected = stored.filter(is_in_dates(col("pickup_date"), regular_days)).join(
        stale_keys, hash_matches, "anti"
    )
    if skewed_days:
        skewed_records = other_df.filter(is_in_dates(pickup_date(), skewed_days))
        skewed_keys = select_keys(skewed_days, stale=True)
        candidates = candidates.unionByName(
            skewed_records.join(skewed_keys.hint("merge"), hash_matches, "semi")
        )
        skewed_facts = stored.filter(is_in_dates(col("pickup_date"), skewed_days))
        unaffected_keys = select_keys(skewed_days, stale=False)
        if can_broadcast(sum(skewed_days.values())):
            unaffected = unaffected.unionByName(
                skewed_facts.join(broadcast(unaffected_keys), hash_matches, "semi")
            )
        else:
            pruned = drop_derived_columns(skewed_facts).join(
                unaffected_keys.hint("merge"), hash_matches, "semi"
            )
            unaffected = unaffected.unionByName(
                restore_derived_columns(arrange_for_write(pruned))
            )
    # Staging scans its input several times, so materialize the raw table lookup first. A
    # checkpoint retains that table's size estimate, which staging uses to keep its tasks small.
    trips = deduplicate_trips_in_time_order(
        new_df.unionByName(checkpoint(candidates)), FACT_DETAILS
    )
    recomputed = facts_by_date(trips, marts.dimension.read())
    facts.replace_dates(marts.facts, days, unaffected.unionByName(recomputed))
    totals = aggregate_daily_totals(marts.facts.read().filter(partition_filter))
    daily.replace_days(marts.daily_stats, is_in_dates(col("day"), days), totals)


def _collect_distinct_days(trips: DataFrame) -> list[date]:
    return [day for (day,) in trips.select("day").distinct().collect()]


def _find_skewed_days(flags_df: DataFrame, stale_count: int) -> dict[date, int]:
    """Find the fewest days to exclude so that the remaining stale trips can be broadcast.

    Returns the number of unaffected trips for each excluded day.
    """
    if can_broadcast(stale_count):
        return {}
    counts = flags_df.groupBy("day").agg(count_if("stale"), count_if(~col("stale")))
    day_counts = sorted(
        (stale, day, unaffected) for day, stale, unaffected in counts.collect()
    )
    running_totals = accumulate(stale for stale, _, _ in day_counts)
    return {
        day: unaffected
        for (_, day, unaffected), total in zip(day_counts, running_totals)
        if not can_broadcast(total)
    }
