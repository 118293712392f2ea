"""End-to-end tests of the CLI commands in typical operator workflows."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from farelane.cli import main
from farelane.models.marts import daily_stats
from farelane.operators.frames import create_small_df
from tests.compare import assert_same_frame, assert_same_rows
from tests.records import (
    REVISIONS_SCHEMA,
    ZONES,
    day,
    make_zone_lookup_csv,
    make_raw_df,
    record,
    make_trip_records,
)


@pytest.fixture
def inputs(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = SimpleNamespace(
        landing=landing,
        january=landing / "trips_2023-01.parquet",
        lookup=landing / "taxi_zone_lookup.csv",
        extra=tmp_path / "extra.parquet",
    )
    pq.write_table(
        make_raw_df(spark, *make_trip_records("2023-01-10", 2)).toArrow(), paths.january
    )
    paths.lookup.write_text(make_zone_lookup_csv())
    return paths


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root], spark)


def test_build_merge_revise_and_backfill_workflow(spark, warehouse, inputs, run):
    assert run("run-all", "--landing", inputs.landing) == 0
    assert run("monitor", "--expected-day", "2023-01-11") == 1

    pq.write_table(
        make_raw_df(spark, record("2023-01-11 09:00")).toArrow(), inputs.extra
    )
    assert run("merge", "--delivery", inputs.extra) == 0
    assert run("monitor", "--expected-day", "2023-01-11") == 0

    revision = (1, 1, "Bronx", "Moved", None, day("2023-01-01"))
    pq.write_table(
        create_small_df(spark, [revision], REVISIONS_SCHEMA).toArrow(), inputs.extra
    )
    assert run("revise-zones", "--revisions", inputs.extra) == 0
    assert_same_rows(warehouse.facts.read().select("pu_zone"), [("Moved",)] * 3)

    date_range_args = "--first", "2023-01-10", "--last", "2023-01-11"
    assert run("backfill", "--raw", warehouse.raw_trips.path, *date_range_args) == 0
    assert warehouse.facts.read().count() == 2
    assert_same_frame(warehouse.daily_stats.read(), daily_stats(warehouse.facts.read()))


def test_failed_data_tests_exit_nonzero_and_record_failures(warehouse, inputs, run):
    inputs.lookup.write_text(make_zone_lookup_csv(ZONES[0]))
    assert run("nightly", "--raw", inputs.january, "--lookup", inputs.lookup) == 1
    assert run("test", "--raw", inputs.january) == 1
    expected = [("fct_trips", "do_location_id", "relationships", "2", 2)]
    assert_same_rows(warehouse.table("test_failures").read(), expected)


def test_sql_can_query_views_and_published_marts(spark, inputs, run, tmp_path):
    assert run("load-new", "--landing", inputs.landing) == 0
    assert run("seed", "--lookup", inputs.lookup) == 0
    assert run("publish", "--raw", inputs.january, "--lookup", inputs.lookup) == 0
    statement = (
        "SELECT count(*) AS n FROM trips_enhanced JOIN fct_trips USING (surrogate_key)"
    )
    assert run("sql", statement, "--output", tmp_path / "answer") == 0
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), [(2,)])


def test_dashboard_reads_published_marts(inputs, run, capsys):
    assert run("publish", "--raw", inputs.january, "--lookup", inputs.lookup) == 0
    assert (
        run("dashboard", "--boroughs", "Queens", "--payment-methods", "Credit Card")
        == 0
    )
    assert "Queens - Airfield" in capsys.readouterr().out


def test_commands_use_latest_marts(spark, inputs, run, tmp_path_factory):
    def get_dashboard_trip_count():
        output = tmp_path_factory.mktemp("dashboard") / "panels"
        assert run("dashboard", "--output", output) == 0
        return (
            spark.read.parquet(str(output))
            .filter("measure = 'total_trips'")
            .first()
            .value
        )

    assert run("publish", "--raw", inputs.january, "--lookup", inputs.lookup) == 0
    pq.write_table(
        make_raw_df(spark, *make_trip_records("2023-01-11", 7)).toArrow(), inputs.extra
    )
    assert run("merge", "--delivery", inputs.extra) == 0
    assert get_dashboard_trip_count() == 9
    assert run("nightly", "--raw", inputs.extra, "--lookup", inputs.lookup) == 0
    assert get_dashboard_trip_count() == 7


def test_run_all_prints_dashboard_but_exits_nonzero_when_data_tests_fail(
    inputs, run, capsys
):
    inputs.lookup.write_text(make_zone_lookup_csv(ZONES[0]))
    assert run("run-all", "--landing", inputs.landing) == 1
    assert "Queens - Airfield" in capsys.readouterr().out


def test_load_new_reloads_month_omitted_by_full_refresh(spark, warehouse, inputs, run):
    february_table = make_raw_df(spark, record("2023-02-01")).toArrow()
    pq.write_table(february_table, inputs.landing / "trips_2023-02.parquet")
    for command, expected_count in [
        ("load-new", 3),
        ("load --months 2023-01", 2),
        ("load-new", 3),
    ]:
        assert run(*command.split(), "--landing", inputs.landing) == 0
        assert warehouse.raw_trips.read().count() == expected_count


def test_landed_delivery_with_schema_drift_can_be_streamed(
    spark, warehouse, inputs, run, tmp_path
):
    drifted_df = (
        make_raw_df(spark, record())
        .drop("source_month")
        .withColumn("RatecodeID", lit(1))
    )
    pq.write_table(drifted_df.toArrow(), inputs.extra)
    landing_args = "--landing", str(tmp_path / "records")
    delivery_args = "--delivery", str(inputs.extra), "--month", "2023-04"
    assert main(["land", *delivery_args, *landing_args], spark) == 0
    assert run("stream", "volume_alerts", *landing_args) == 0
    alerts_df = warehouse.table("volume_alerts").read()
    assert_same_rows(alerts_df.select("source_month", "trips"), [("2023-04", 1)])


def test_each_load_command_populates_raw_table(warehouse, inputs, run, tmp_path):
    fetch_dir = tmp_path / "fetched"
    commands = [
        ("load-new", "--landing", inputs.landing),
        ("load", "--landing", inputs.landing, "--months", "2023-01", "2023-02"),
        (
            "ingest",
            "--source",
            inputs.landing,
            "--landing",
            fetch_dir,
            "--months",
            "2023-01",
        ),
    ]
    for command in commands:
        assert run(*command) == 0
        assert warehouse.raw_trips.read().count() == 2


def test_stream_enriches_facts_from_seeded_zone_lookup(
    spark, warehouse, inputs, run, tmp_path
):
    make_raw_df(spark, record()).write.parquet(str(tmp_path / "arriving"))
    assert run("seed", "--lookup", inputs.lookup) == 0
    assert run("stream", "facts", "--landing", tmp_path / "arriving") == 0
    assert run("compact") == 0
    assert_same_rows(warehouse.facts.read().select("pu_zone"), [("Airfield",)])
    assert run("diff", "--other", warehouse.root, "--output", tmp_path / "diff") == 0
    assert spark.read.parquet(str(tmp_path / "diff")).isEmpty()


def test_query_writes_results_to_output_directory(spark, small_dir, tmp_path):
    output = str(tmp_path / "top")
    assert (
        main(["query", "top_zones", "--data", small_dir, "--output", output], spark)
        == 0
    )
    assert spark.read.parquet(output).count() == 10
