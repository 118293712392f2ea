"""Data quality tests that the staging models and marts must pass before downstream use."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from farelane.domain import BOROUGHS
from farelane.models.build import build_lazy_models, read_marts
from farelane.models.marts import DAILY_DETAILS
from farelane.models.staging import (
    TRIP_DETAILS,
    with_surrogate_key,
    stage_trips,
    stage_zones,
)
from farelane.quality.expectations import (
    AcceptedValues,
    Expectation,
    NotNull,
    Relationship,
    Unique,
    ValidationResult,
    evaluate_expectations,
)
from farelane.sources.scratch import materialize
from farelane.warehouse import Warehouse

MODEL_TESTS = (
    NotNull("stg_trips", "surrogate_key"),
    Unique("stg_trips", "surrogate_key"),
    NotNull("stg_trips", "pu_location_id"),
    NotNull("stg_trips", "do_location_id"),
    NotNull("stg_zones", "location_id"),
    Unique("stg_zones", "location_id"),
    AcceptedValues("stg_zones", "borough", BOROUGHS),
    NotNull("fct_trips", "surrogate_key"),
    Unique("fct_trips", "surrogate_key"),
    Relationship("fct_trips", "pu_location_id", "dim_zones", "location_id"),
    Relationship("fct_trips", "do_location_id", "dim_zones", "location_id"),
    NotNull("fct_trips", "total_amount"),
    NotNull("dim_zones", "location_id"),
    Unique("dim_zones", "location_id"),
    NotNull("agg_daily_stats", "day"),
    Unique("agg_daily_stats", "day"),
)


def check_inputs(
    warehouse: Warehouse,
    raw: DataFrame,
    zone_lookup: DataFrame,
    tests: Sequence[Expectation] = MODEL_TESTS,
) -> ValidationResult:
    """Validate models derived from `raw` and `zone_lookup`, writing only results to `warehouse`.

    Three models depend on the trips, so they are staged, keyed and materialized to scratch once.
    """
    trips = materialize(stage_trips(raw, _get_tested_details(tests)))
    return evaluate_expectations(
        build_lazy_models(trips, stage_zones(zone_lookup)),
        tests,
        warehouse.test_results,
    )


def check_warehouse(
    warehouse: Warehouse,
    raw: DataFrame,
    zone_lookup: DataFrame,
    tests: Sequence[Expectation] = MODEL_TESTS,
) -> ValidationResult:
    """Validate the stored marts and their upstream staging models, and save the results."""
    detail_cols = _get_tested_details(
        [test for test in tests if test.model == "stg_trips"]
    )
    trips = materialize(
        stage_trips(raw, detail_cols).drop("surrogate_key"), compact=True
    )
    return check_marts(warehouse, with_surrogate_key(trips), zone_lookup, tests)


def check_marts(
    warehouse: Warehouse,
    trips: DataFrame,
    zone_lookup: DataFrame,
    tests: Sequence[Expectation] = MODEL_TESTS,
) -> ValidationResult:
    """Run the same validation as `check_warehouse`, reusing already staged `trips`."""
    staging_models = {"stg_trips": trips, "stg_zones": stage_zones(zone_lookup)}
    return evaluate_expectations(
        {**staging_models, **read_marts(warehouse)}, tests, warehouse.test_results
    )


def get_tests_with_size_hints(warehouse: Warehouse) -> list[Expectation]:
    """Return `MODEL_TESTS` with the trip count from a new build's daily mart as a size hint."""
    trip_count = sum(
        row.trips for row in warehouse.daily_stats.read().select("trips").collect()
    )
    return [
        (
            replace(test, size=trip_count)
            if isinstance(test, Unique) and test.model in ("stg_trips", "fct_trips")
            else test
        )
        for test in MODEL_TESTS
    ]


def _get_tested_details(tests: Sequence[Expectation]) -> set[str]:
    """Return the trip detail columns that `tests` need, so staging can prune the rest."""
    detail_cols = {test.column for test in tests}.intersection(TRIP_DETAILS)
    if any(test.model == "agg_daily_stats" and test.column != "day" for test in tests):
        detail_cols.update(DAILY_DETAILS)
    return detail_cols
