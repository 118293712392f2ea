"""Compute panels for an entire log of dashboard requests in one batch job.

Requests are never joined directly to trips. Trips are pre-aggregated into cells keyed by date
block, borough and payment code. Each distinct selection is expanded into the few cell keys it
covers and equi-joined to those aggregates, so it is computed once however often it is requested.
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from farelane.dashboard.panels import (
    ADDITIVE_MEASURES,
    Panels,
    join_pickup_zones,
    build_rollup_aggregates,
    build_trip_aggregates,
)
from farelane.domain import PAYMENT_CODES, REPORTING_START
from farelane.operators.frames import spread
from farelane.operators.joins import (
    broadcast_or_merge_hint,
    broadcast_if_small,
    join_skewed,
)
from farelane.operators.ranges import blocks_holding, blocks_tiling
from farelane.sources.scratch import materialize_and_count, materialize_and_measure

# Two synthetic payment groups supplement the codes a request can select: one for all other codes,
# including null, and one for all named codes combined, which is what most requests select.
_UNNAMED_PAYMENTS = 0
_ALL_NAMED_PAYMENTS = -1

# Approximate size of a result row, including its selection and label, in multiples of a trip key.
_ANSWER_WIDTH = 5

_SELECTION_COLUMNS = ["first_day", "last_day", "boroughs", "payments"]


class _Calendar(NamedTuple):
    """The date range covered by the aggregates, starting at `first` and split into blocks."""

    first: date
    days: int

    def blocks_holding(self, date_col: str) -> Column:
        return blocks_holding(self._position(date_col), self.days)

    def blocks_tiling(self, start_col: str, end_col: str) -> Column:
        return blocks_tiling(
            self._position(start_col), self._position(end_col), self.days
        )

    def _position(self, date_col: str) -> Column:
        return datediff(date_col, lit(self.first))


def kpi_per_request(
    facts: DataFrame, dimension: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute the KPIs for each request, including requests that match no trips."""
    cells_df = _aggregate_daily_cells(facts, dimension, ADDITIVE_MEASURES)
    return _compute_panel_per_request(
        requests, cells_df, Panels.kpi_summary, "left"
    ).fillna({"total_trips": 0})


def top_zones_per_request(
    facts: DataFrame, dimension: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute the top pickup zones by revenue for each request."""
    cells_df = _aggregate_daily_cells(facts, dimension, ["revenue"], "pickup_zone")
    return _compute_panel_per_request(requests, cells_df, Panels.top_zones)


def payments_per_request(
    facts: DataFrame, dimension: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute the payment method breakdown for each request."""
    cells_df = _aggregate_daily_cells(facts, dimension, ["trips"], "payment_type")
    return _compute_panel_per_request(requests, cells_df, Panels.payment_breakdown)


def demand_per_request(
    facts: DataFrame, dimension: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute the hour-by-borough demand heat map for each request."""
    cells_df = _aggregate_daily_cells(facts, dimension, ["trips"], "pickup_hour")
    return _compute_panel_per_request(requests, cells_df, Panels.demand_matrix)


def compute_trend_per_request(daily_stats: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute daily trips and revenue for each request. Ignores borough and payment filters."""
    daily_df, calendar = _materialize_with_calendar(
        daily_stats.select("day", "trips", "revenue"), "day"
    )
    blocks_df = daily_df.withColumn("block", explode(calendar.blocks_holding("day")))
    range_blocks = explode(calendar.blocks_tiling("first_day", "last_day")).alias(
        "block"
    )
    request_blocks_df = spread(_normalize_requests(requests), "request_id").select(
        "request_id", range_blocks
    )
    return request_blocks_df.join(broadcast_if_small(blocks_df), "block").drop("block")


def _aggregate_daily_cells(
    facts: DataFrame, dimension: DataFrame, measures: Sequence[str], *group_cols: str
) -> DataFrame:
    """Aggregate `measures` by pickup date, borough, payment group and a panel's `group_cols`."""
    code = col("payment_type")
    is_named = code.isin(*PAYMENT_CODES.values())
    groups = when(is_named, array(code, lit(_ALL_NAMED_PAYMENTS))).otherwise(
        array(code)
    )
    return (
        join_pickup_zones(facts, dimension)
        .withColumn("payment_type", when(is_named, code).otherwise(_UNNAMED_PAYMENTS))
        .groupBy(
            *dict.fromkeys(
                ["pickup_date", "pickup_borough", "payment_type", *group_cols]
            )
        )
        .agg(*build_trip_aggregates(measures))
        .withColumn("payment_group", explode(groups))
        .groupBy("pickup_date", "pickup_borough", "payment_group", *group_cols)
        .agg(*build_rollup_aggregates(measures))
    )


def _compute_panel_per_request(
    requests: DataFrame,
    daily_cells_df: DataFrame,
    panel_fn: Callable[[Panels], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Compute the panel once per distinct selection, then join the results back to the requests."""
    requests = _normalize_requests(requests)
    selections_df = requests.groupBy(*_SELECTION_COLUMNS).agg(
        F.min("request_id").alias("selection")
    )
    results_df = panel_fn(
        Panels(_get_selected_cells(selections_df, daily_cells_df), per=["selection"])
    )
    results_df, result_count = materialize_and_count(
        results_df.join(selections_df, "selection").drop("selection")
    )
    requests, results_df = (
        df.withColumn("asked", struct(*_SELECTION_COLUMNS)).drop(*_SELECTION_COLUMNS)
        for df in (requests, results_df)
    )
    return join_skewed(
        requests, results_df, "asked", result_count, how, _ANSWER_WIDTH
    ).drop("asked")


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize selections to a canonical, non-null form. An empty borough list matches all."""
    selected_codes = array_compact(
        array(
            *(
                when(array_contains("payment_methods", name), code)
                for name, code in PAYMENT_CODES.items()
            )
        )
    )
    payment_groups = (
        when(size(selected_codes) == 0, lit([_ALL_NAMED_PAYMENTS, _UNNAMED_PAYMENTS]))
        .when(size(selected_codes) == len(PAYMENT_CODES), lit([_ALL_NAMED_PAYMENTS]))
        .otherwise(selected_codes)
    )
    return requests.select(
        "request_id",
        coalesce("start_date", lit(REPORTING_START)).alias("first_day"),
        coalesce("end_date", lit("9999-12-31").cast("date")).alias("last_day"),
        sort_array(array_distinct(coalesce("boroughs", array()))).alias("boroughs"),
        payment_groups.alias("payments"),
    )


def _materialize_with_calendar(
    df: DataFrame, date_col: str
) -> tuple[DataFrame, _Calendar]:
    """Materialize `df` and return it with a calendar spanning the dates in `date_col`."""
    df, bounds = materialize_and_measure(
        df,
        first=coalesce(F.min(date_col), lit(REPORTING_START)),
        last=coalesce(F.max(date_col), lit(REPORTING_START)),
    )
    return df, _Calendar(bounds["first"], (bounds["last"] - bounds["first"]).days + 1)


def _get_selected_cells(
    selections_df: DataFrame, daily_cells_df: DataFrame
) -> DataFrame:
    """Join each selection to the disjoint pre-aggregated cells that cover exactly its trips."""
    daily_cells_df, calendar = _materialize_with_calendar(daily_cells_df, "pickup_date")
    measures = [name for name in daily_cells_df.columns if name in ADDITIVE_MEASURES]
    group_cols = [
        name
        for name in daily_cells_df.columns
        if name not in ("pickup_date", *measures)
    ]
    blocks_df, block_count = materialize_and_count(
        spread(daily_cells_df, *group_cols)
        .withColumn("block", explode(calendar.blocks_holding("pickup_date")))
        .groupBy("block", *group_cols)
        .agg(*build_rollup_aggregates(measures))
    )

    all_boroughs = daily_cells_df.agg(collect_set("pickup_borough")).scalar()
    range_blocks = calendar.blocks_tiling("first_day", "last_day")
    boroughs = when(size("boroughs") > 0, col("boroughs")).otherwise(all_boroughs)
    selection_keys_df = (
        spread(selections_df, "selection")
        .withColumns({"block": range_blocks, "pickup_borough": boroughs})
        .withColumn("block", explode("block"))
        .withColumn("pickup_borough", explode("pickup_borough"))
        .withColumn("payment_group", explode("payments"))
    )
    join_keys = ["block", "pickup_borough", "payment_group"]
    return selection_keys_df.select("selection", *join_keys).join(
        broadcast_or_merge_hint(blocks_df, block_count), join_keys
    )
