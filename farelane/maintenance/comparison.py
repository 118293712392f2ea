"""Compare two builds of the fact table, such as a candidate build and the live one."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, collect_set, count_if, lit, struct, when

from farelane.functions.clock import is_in_dates
from farelane.functions.keys import row_hash
from farelane.functions.labels import concat_matching_labels, first_matching_label
from farelane.models.marts import FACT_COLUMNS, FACT_DETAILS
from farelane.models.packing import JOURNEY_COLUMN, pack_trips, restored
from farelane.models.staging import TRIP_NATURAL_KEY, order_columns_for_shuffle
from farelane.operators.joins import broadcast_or_merge_hint
from farelane.schemas import PICKUP_TIME
from farelane.sources.scratch import materialize_and_measure

_TRIP_KEY_COLUMNS = ["surrogate_key", "pickup_date"]
_COMPARED_COLUMNS = [name for name in FACT_COLUMNS if name not in _TRIP_KEY_COLUMNS]


def diff_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the trips that were `added`, `removed` or `amended` between two stored builds.

    Amended trips list their `changed_columns`. Each input must have one row per trip. Daily
    checksums are compared first, without shuffling trips. For days that differ, each trip's key,
    total and checksum are joined, and only the amended trips are then compared column by column.
    """
    is_changed_day = is_in_dates(col("pickup_date"), _find_changed_days(before, after))
    is_amended = col("change") == "amended"
    changes, amended_metrics = materialize_and_measure(
        _classify_changes(before.filter(is_changed_day), after.filter(is_changed_day)),
        compact=True,
        trips=count_if(is_amended),
        days=collect_set(when(is_amended, col("pickup_date"))),
    )
    amended_keys = broadcast_or_merge_hint(
        changes.filter(is_amended).select(*_TRIP_KEY_COLUMNS), amended_metrics["trips"]
    )
    is_amended_day = is_in_dates(col("pickup_date"), amended_metrics["days"])
    amended_dfs = (
        facts.filter(is_amended_day).join(amended_keys, _TRIP_KEY_COLUMNS, "semi")
        for facts in (before, after)
    )
    return _get_amended_trips(*amended_dfs).unionByName(
        changes.filter(~is_amended), allowMissingColumns=True
    )


def _classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `diff_trips` output without `changed_columns`, to avoid shuffling full rows."""

    def select_checksums(facts: DataFrame, name: str) -> DataFrame:
        total = col("total_amount").alias(f"total_{name}")
        return facts.select(*_TRIP_KEY_COLUMNS, _row_checksum().alias(name), total)

    old, new = col("before"), col("after")
    change = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, default="amended"
    )
    return (
        select_checksums(before, "before")
        .join(select_checksums(after, "after"), _TRIP_KEY_COLUMNS, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *_TRIP_KEY_COLUMNS, change.alias("change"), "total_before", "total_after"
        )
    )


def _get_amended_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the `diff_trips` output for trips present in both builds."""

    def select_as_struct(facts: DataFrame, name: str) -> DataFrame:
        return facts.select(*_TRIP_KEY_COLUMNS, struct(*_COMPARED_COLUMNS).alias(name))

    old, new = col("before"), col("after")
    changed_columns = concat_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in _COMPARED_COLUMNS}
    )
    return (
        select_as_struct(before, "before")
        .join(select_as_struct(after, "after").hint("merge"), _TRIP_KEY_COLUMNS)
        .filter(~old.eqNullSafe(new))
        .select(
            *_TRIP_KEY_COLUMNS,
            lit("amended").alias("change"),
            changed_columns.alias("changed_columns"),
            old["total_amount"].alias("total_before"),
            new["total_amount"].alias("total_after"),
        )
    )


def compare_trip_details(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the natural key and the old (`was`) and new (`is`) details of each trip in `before`.

    `is` is null if the trip is missing from `after`. Trips are joined on the natural key, which
    takes fewer bytes to store and shuffle than the surrogate key.
    """
    columns = order_columns_for_shuffle([*TRIP_NATURAL_KEY, *FACT_DETAILS])
    old, new = (pack_trips(trips.select(columns)) for trips in (before, after))

    def unpack_columns(prefix: str, names: Sequence[str]) -> list[Column]:
        return [
            restored(prefix).get(name, col(prefix + name)).alias(name) for name in names
        ]

    join_keys = (
        PICKUP_TIME,
        JOURNEY_COLUMN,
        *(name for name in TRIP_NATURAL_KEY if name != PICKUP_TIME),
    )
    join_conditions = [
        col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in join_keys
    ]
    is_present = col(f"new.{JOURNEY_COLUMN}").isNotNull()
    joined_df = old.alias("old").join(
        new.alias("new").hint("merge"), join_conditions, "left"
    )
    return joined_df.select(
        *unpack_columns("old.", TRIP_NATURAL_KEY),
        struct(*unpack_columns("old.", FACT_DETAILS)).alias("was"),
        when(is_present, struct(*unpack_columns("new.", FACT_DETAILS))).alias("is"),
    )


def _find_changed_days(before: DataFrame, after: DataFrame) -> list[date]:
    """Return the days with a nonzero XOR checksum. Rows identical in both builds cancel out."""
    checksum = bit_xor(_row_checksum()).alias("checksum")
    daily_checksums = before.unionByName(after).groupBy("pickup_date").agg(checksum)
    return [
        row.pickup_date
        for row in daily_checksums.filter(col("checksum") != 0).collect()
    ]


def _row_checksum() -> Column:
    return row_hash(*map(col, FACT_COLUMNS))
