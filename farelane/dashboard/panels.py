"""Dashboard panel aggregations for a filter selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    format_string,
    lit,
)

from farelane.dashboard.selection import Selection
from farelane.domain import BOROUGHS, PAYMENT_CODES, REPORTING_START
from farelane.functions.labels import decode
from farelane.functions.numbers import sum_where, round_to_cents
from farelane.operators.frames import create_small_df, union_all
from farelane.operators.joins import look_up
from farelane.operators.ranking import share_of, top_k
from farelane.sources.scratch import checkpoint

TOP_ZONES = 10

# Measures that the panels can sum at any grain.
ADDITIVE_MEASURES = ("trips", "passengers", "miles", "revenue")

# Payment methods listed individually in the breakdown; the rest are grouped as "Other".
NAMED_PAYMENT_METHODS = ("Credit Card", "Cash", "No Charge", "Dispute")

# Heat map column name for each accepted borough.
MATRIX_COLUMNS = {
    **{borough: borough.lower().replace(" ", "_") for borough in BOROUGHS},
    "Unknown": "unknown_borough",
}


def build_trip_aggregates(measures: Sequence[str] = ADDITIVE_MEASURES) -> list[Column]:
    """Build additive aggregates over fact rows that can be rolled up to any coarser grain."""
    measure_cols = _build_measure_columns()
    return [F.sum(measure_cols[name]).alias(name) for name in measures]


def _build_measure_columns() -> dict[str, Column]:
    """Map each additive measure to its row-level expression on the fact table."""
    return {
        "trips": lit(1),
        "passengers": col("passenger_count"),
        "miles": col("trip_distance"),
        "revenue": col("total_amount"),
    }


def build_rollup_aggregates(
    measures: Sequence[str] = ADDITIVE_MEASURES,
) -> list[Column]:
    """Build aggregates that roll up `build_trip_aggregates` output, keeping the column names."""
    return [F.sum(name).alias(name) for name in measures]


def join_pickup_zones(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join to the zone dimension, adding `pickup_borough` and the `pickup_zone` label."""
    aliases = {"borough": "pickup_borough", "borough_zone_name": "pickup_zone"}
    return look_up(
        df, dimension, ("pu_location_id", "location_id"), aliases, how="inner"
    )


def filter_trips_by_selection(
    facts: DataFrame, dimension: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Filter fact rows by `selection`. Scans of a stored fact table are pruned to its dates."""
    filtered_df = facts.filter(
        selection.covers_day("pickup_date") & selection.covers_payment("payment_type")
    )
    return join_pickup_zones(
        filtered_df, dimension.filter(selection.covers_borough("borough"))
    )


@dataclass(frozen=True)
class Panels:
    """Panels that apply every filter in a selection. Each is a single aggregation of `totals`.

    If `totals` covers multiple selections, `per` lists the key columns that identify each one.
    """

    totals: DataFrame
    per: Sequence[str] = ()

    @classmethod
    def select(
        cls, facts: DataFrame, dimension: DataFrame, selection: Selection = Selection()
    ) -> "Panels":
        """Create panels over the selected trips, with `totals` at one row per trip."""
        return cls(
            filter_trips_by_selection(facts, dimension, selection).withColumns(
                _build_measure_columns()
            )
        )

    def computed(self) -> "Panels":
        """Pre-aggregate and checkpoint the trips so all panels share one fact table scan."""
        grouped = self._by(
            "pickup_borough", "pickup_zone", "pickup_hour", "payment_type"
        )
        return Panels(checkpoint(grouped.agg(*build_rollup_aggregates())), self.per)

    def kpi_summary(self) -> DataFrame:
        """Compute the KPIs. A single selection returns one row even if no trips match.

        `avg_fare` is the mean total amount here, whereas the daily mart averages only the fare.
        """
        return self._by().agg(
            F.sum("passengers").alias("total_passengers"),
            F.sum("miles").alias("total_distance_miles"),
            F.sum("revenue").alias("total_revenue"),
            (F.sum("revenue") / F.sum("trips")).alias("avg_fare"),
            coalesce(F.sum("trips"), lit(0)).alias("total_trips"),
        )

    def top_zones(self, limit: int = TOP_ZONES) -> DataFrame:
        """Return the top pickup zones by revenue. Zone IDs that share a label are combined."""
        revenue = col("total_revenue")
        zones_df = self._by("pickup_zone").agg(F.sum("revenue").alias("total_revenue"))
        positive_df = zones_df.filter(revenue > 0).withColumn(
            "_cents", round_to_cents(revenue)
        )
        top_df = top_k(
            positive_df,
            [desc("_cents"), asc_nulls_last("pickup_zone")],
            limit,
            self.per,
        )
        return top_df.select(*self.per, "position", "pickup_zone", revenue)

    def payment_breakdown(self) -> DataFrame:
        """Compute the trip count and share of trips per payment method."""
        codes = {name: PAYMENT_CODES[name] for name in NAMED_PAYMENT_METHODS}
        method = decode(col("payment_type"), codes, default="Other").alias(
            "payment_method"
        )
        counts_df = self._by(method).agg(F.sum("trips").alias("total_trips"))
        return counts_df.withColumn("share", share_of("total_trips", within=self.per))

    def demand(self) -> DataFrame:
        """Count trips by hour of day and pickup borough."""
        return self._by("pickup_hour", "pickup_borough").agg(
            F.sum("trips").alias("total_trips")
        )

    def demand_matrix(self) -> DataFrame:
        """Pivot demand to one row per hour and one column per borough; empty cells are zero.

        Unrecognized boroughs share a column, so a typo in the lookup cannot change the schema.
        """
        borough = col("pickup_borough")
        conditions = {
            column: borough == name for name, column in MATRIX_COLUMNS.items()
        }
        conditions["other_boroughs"] = ~borough.isin(*MATRIX_COLUMNS)
        return self._by("pickup_hour").agg(
            *(
                sum_where(col("trips"), cond).alias(name)
                for name, cond in conditions.items()
            )
        )

    def _by(self, *group_cols: Column | str) -> GroupedData:
        return self.totals.groupBy(*self.per, *group_cols)


def get_daily_trend(
    daily_stats: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return trips and revenue per selected day, in order. Ignores borough and payment filters."""
    filtered_df = daily_stats.filter(selection.covers_day("day"))
    return filtered_df.select("day", "trips", "revenue").orderBy("day")


def filter_domains(dimension: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Return the available filter options: boroughs, payment methods and date bounds."""

    def to_option_rows(df: DataFrame, filter_name: str) -> DataFrame:
        null_code = lit(None).cast("int").alias("code")
        return df.dropna().select(
            lit(filter_name).alias("filter_name"), "choice", null_code
        )

    boroughs_df = dimension.select(col("borough").alias("choice")).distinct()
    max_date_df = daily_stats.agg(F.max("day").cast("string").alias("choice"))
    static_df = create_small_df(
        dimension.sparkSession,
        [
            *(("payment", name, code) for name, code in PAYMENT_CODES.items()),
            ("min_date", REPORTING_START.isoformat(), None),
        ],
        "filter_name string, choice string, code int",
    )
    return union_all(
        [
            to_option_rows(boroughs_df, "borough"),
            static_df,
            to_option_rows(max_date_df, "max_date"),
        ]
    )


def build_all_panels(
    facts: DataFrame,
    dimension: DataFrame,
    daily_stats: DataFrame,
    selection: Selection = Selection(),
) -> DataFrame:
    """Build all dashboard panels in long format: `panel`, `item`, `measure` and `value`."""
    panels = Panels.select(facts, dimension, selection).computed()
    kpi_df = panels.kpi_summary()
    trend_df = get_daily_trend(daily_stats, selection)
    zone = coalesce("pickup_zone", lit("(none)"))
    method = col("payment_method")
    hour_borough = format_string("%02d|%s", "pickup_hour", "pickup_borough")
    return union_all(
        [
            _unpivot_panel("kpi_summary", kpi_df, lit("all"), *kpi_df.columns),
            _unpivot_panel("daily_trend", trend_df, col("day"), "trips", "revenue"),
            _unpivot_panel("top_zones", panels.top_zones(), zone, "total_revenue"),
            _unpivot_panel(
                "payment_breakdown", panels.payment_breakdown(), method, "total_trips"
            ),
            _unpivot_panel(
                "demand_by_hour_borough", panels.demand(), hour_borough, "total_trips"
            ),
        ]
    )


def _unpivot_panel(
    panel_name: str, df: DataFrame, item: Column, *measures: str
) -> DataFrame:
    wide_df = df.select(
        lit(panel_name).alias("panel"),
        item.cast("string").alias("item"),
        *(col(name).cast("double") for name in measures),
    )
    return wide_df.unpivot(["panel", "item"], list(measures), "measure", "value")
