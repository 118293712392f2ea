"""Tests for ingesting missing, corrupt, schema-drifted and already loaded deliveries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from farelane.ingest import zone_csv
from farelane.ingest.conform import union_deliveries
from farelane.ingest.deliveries import SPARK_ERRORS, DeliveryError, DeliveryFolder
from farelane.ingest.incremental import load_new_deliveries
from farelane.ingest.positional import load_by_position
from farelane.ingest.refresh import ingest_months, load_months
from farelane.schemas import RAW_TRIPS_SCHEMA
from farelane.sources.journal import Journal
from tests.compare import assert_same_rows
from tests.faults import stopped_at
from tests.records import make_zone_lookup_csv, make_raw_df, record

JANUARY, FEBRUARY, MARCH = MONTHS = ("2023-01", "2023-02", "2023-03")


@pytest.fixture
def landing(spark, tmp_path_factory):
    return DeliveryFolder(spark, str(tmp_path_factory.mktemp("landing")))


@pytest.fixture
def source(spark, tmp_path_factory):
    return DeliveryFolder(spark, str(tmp_path_factory.mktemp("source")), "cabs-{}.pq")


def delivery(spark, row_count=1, **overrides):
    """Build a DataFrame of identical records; `overrides` replace column values and types."""
    df = make_raw_df(spark, *[record()] * row_count).drop("source_month")
    return df.withColumns({name: lit(value) for name, value in overrides.items()})


def write_parquet_file(folder, name, df):
    pq.write_table(df.toArrow(), folder.path(name))


def test_refresh_skips_missing_months_and_overwrites_table(
    spark, landing, warehouse, caplog
):
    write_parquet_file(landing, "2022-12", delivery(spark))
    write_parquet_file(landing, FEBRUARY, delivery(spark, 2, passenger_count=1))
    write_parquet_file(
        landing,
        MARCH,
        delivery(spark, passenger_count=2.5).withColumnRenamed("extra", "ex.tra"),
    )
    load_months(landing, ["2022-12", MARCH], warehouse.raw_trips)

    report_df = load_months(landing, MONTHS, warehouse.raw_trips)

    expected_loaded = [(FEBRUARY, "loaded", 2, 24.0, 3), (MARCH, "loaded", 1, 12.0, 3)]
    assert_same_rows(report_df, [(JANUARY, "missing", 0, None, 3), *expected_loaded])
    assert_same_rows(
        warehouse.raw_trips.read().select("passenger_count"), [(1,), (1,), (2,)]
    )
    assert f"delivery {JANUARY} is missing" in caplog.text


def test_strict_refresh_raises_on_missing_month_and_preserves_table(
    spark, landing, warehouse
):
    write_parquet_file(landing, JANUARY, delivery(spark))
    load_months(landing, [JANUARY], warehouse.raw_trips)
    with pytest.raises(DeliveryError, match=FEBRUARY):
        load_months(landing, MONTHS, warehouse.raw_trips, skip_missing=False)
    assert warehouse.raw_trips.read().count() == 1


@pytest.mark.parametrize("damage", ["whole file", "first page"])
def test_retry_refetches_corrupt_delivery(spark, source, landing, warehouse, damage):
    for row_count, month in enumerate(MONTHS):
        write_parquet_file(source, month, delivery(spark, row_count))
    write_parquet_file(landing, JANUARY, delivery(spark, 0))
    # Both corruption cases are synthetic; the second leaves the Parquet footer intact.
    intact = Path(source.path(FEBRUARY)).read_bytes()
    corrupt = (
        b"not found"
        if damage == "whole file"
        else intact[:4] + b"\xff" * 40 + intact[44:]
    )
    Path(landing.path(FEBRUARY)).write_bytes(corrupt)

    attempts_df = ingest_months(source, landing, MONTHS, warehouse.raw_trips)

    assert_same_rows(
        attempts_df,
        [
            (1, JANUARY, False, True, 0, False, None),
            (1, FEBRUARY, False, False, None, False, None),
            (1, MARCH, True, True, 2, False, None),
            (2, JANUARY, False, True, 0, True, 3),
            (2, FEBRUARY, True, True, 1, True, 3),
            (2, MARCH, False, True, 2, True, 3),
        ],
    )
    assert [
        path.read_bytes() for path in Path(landing.folder).glob("_superseded/*")
    ] == [corrupt]


def test_ingest_fails_when_month_is_missing_from_source(source, landing, warehouse):
    with pytest.raises(DeliveryError, match=JANUARY):
        ingest_months(source, landing, [JANUARY], warehouse.raw_trips)


def test_incremental_load_recovers_from_crash_before_journal_write(
    spark, landing, warehouse
):
    write_parquet_file(landing, JANUARY, delivery(spark, 2))
    load_new_deliveries(landing, warehouse)
    january_files = set(warehouse.raw_trips.read().inputFiles())
    write_parquet_file(
        landing, FEBRUARY, delivery(spark, 3, passenger_count=1, Airport_fee=0.0)
    )
    with stopped_at(Journal, "record"):
        load_new_deliveries(landing, warehouse)

    report_df = load_new_deliveries(landing, warehouse)

    assert_same_rows(
        report_df, [(JANUARY, "skipped", 2, 5), (FEBRUARY, "loaded", 3, 5)]
    )
    assert january_files < set(warehouse.raw_trips.read().inputFiles())
    assert warehouse.raw_trips.read().schema == RAW_TRIPS_SCHEMA
    assert {
        row.action for row in load_new_deliveries(landing, warehouse).collect()
    } == {"skipped"}


def test_union_matches_columns_by_name_and_logs_schema_drift(spark, caplog):
    drifted_df = delivery(spark, passenger_count=1, Airport_fee=0.0)
    union_df = union_deliveries(
        {JANUARY: drifted_df.select(*reversed(drifted_df.columns))}
    )
    assert_same_rows(union_df, [tuple(record().values())])
    assert (
        "passenger_count:int for passenger_count:double, Airport_fee:double"
        in caplog.text
    )


def test_union_rejects_delivery_with_missing_column(spark):
    with pytest.raises(DeliveryError, match=f"{MARCH} lacks the columns extra"):
        union_deliveries(
            {JANUARY: delivery(spark), MARCH: delivery(spark).drop("extra")}
        )


def test_positional_load_rejects_whole_delivery_on_invalid_value_and_continues(
    spark, warehouse
):
    string_df = delivery(spark, passenger_count="2.5")
    deliveries = {
        "integers": delivery(spark, passenger_count=1),
        "junk": string_df.union(delivery(spark, passenger_count="two")),
        "short": string_df.drop("extra"),
        "doubles": delivery(spark, passenger_count=2.5),
        "text": string_df,
    }
    report_df = load_by_position(warehouse.table("raw"), deliveries)
    assert_same_rows(
        report_df.drop("refusal"),
        [
            ("integers", "loaded", 1, 1, 1, 1),
            ("junk", "refused", 2, 0, None, 1),
            ("short", "refused", 1, 0, None, 1),
            ("doubles", "loaded", 1, 1, 2, 2),
            ("text", "loaded", 1, 1, 3, 3),
        ],
    )
    assert (
        "'two' in passenger_count"
        in report_df.filter("delivery = 'junk'").first().refusal
    )


def test_read_lookup_preserves_nulls_empty_strings_and_whitespace(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        make_zone_lookup_csv(
            (1, "", '""', " a\\b "), (2, "NULL", '"x, ""y""\nz"', "#Étang")
        )
    )
    expected = [(1, None, "", " a\\b "), (2, "NULL", 'x, "y"\nz', "#Étang")]
    assert_same_rows(zone_csv.read_lookup(spark, str(path)), expected)


def test_malformed_lines_fail_strict_read_but_are_quarantined_by_seed(
    spark, warehouse, tmp_path
):
    path = tmp_path / "zones.csv"
    path.write_text(
        make_zone_lookup_csv(
            (1, "Queens", "Park", "Outer\r"), ("tbd", "a", "b", "c"), (2, "x")
        )
    )
    with pytest.raises(SPARK_ERRORS):
        zone_csv.read_lookup(spark, str(path)).collect()

    zone_csv.seed_from_lines(warehouse, zone_csv.read_lines(spark, str(path)))

    assert_same_rows(warehouse.zone_lookup.read(), [(1, "Queens", "Park", "Outer")])
    rejected_df = warehouse.table("refused_zone_lines").read()
    assert_same_rows(rejected_df, [(3, "tbd,a,b,c", "bad_id"), (4, "2,x", "malformed")])
