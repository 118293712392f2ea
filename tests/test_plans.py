"""Tests for the nightly run and write-audit-publish, including failures and interruptions."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from farelane.ingest.deliveries import SPARK_ERRORS
from farelane.models import build, marts
from farelane.models.relations import RELATIONS
from farelane.models.staging import stage_trips, stage_zones
from farelane.operators import repeats
from farelane.plans.nightly import RUN_JOURNAL, NightlyRun, get_build_folder
from farelane.plans.publish import publish
from tests.compare import assert_same_frame, assert_same_rows
from tests.faults import stopped_at
from tests.records import (
    ZONES,
    make_zone_lookup_df,
    make_zone_lookup_csv,
    make_raw_df,
    record,
    make_trip_records,
)
from tests.writes import MAX_PARTITION_BYTES_KEY, simulate_large_input, watched_writes


@pytest.fixture
def raw(spark):
    return make_raw_df(
        spark,
        *make_trip_records("2023-01-01", 2),
        record(),
        record(),
        record(fare_amount=0.0),
    )


@pytest.fixture
def nightly(warehouse, raw, tmp_path):
    raw.write.parquet(str(tmp_path / "raw"))
    (tmp_path / "zones.csv").write_text(make_zone_lookup_csv())
    return NightlyRun(warehouse, str(tmp_path / "raw"), str(tmp_path / "zones.csv"))


def test_catalog_is_not_written_until_data_tests_pass(spark, warehouse, nightly):
    Path(nightly.lookup_path).write_text(make_zone_lookup_csv(ZONES[0]))
    assert not nightly.run()
    failed_df = nightly.summary().filter("tests_failed > 0")
    assert_same_rows(failed_df, [("fct_trips", "table", 3, 5, 1, False)])
    assert not warehouse.table("catalog").exists()

    Path(nightly.lookup_path).write_text(make_zone_lookup_csv())
    assert nightly.run()
    for row in nightly.summary().collect():
        is_view = row.kind == "view"
        df = (
            spark.table(row.relation)
            if is_view
            else warehouse.table(row.relation).read()
        )
        assert (row.row_count, row.tests_failed, row.catalog_written) == (
            df.count(),
            0,
            True,
        )
    catalog = warehouse.table("catalog").read().drop("description").collect()
    expected_kinds = {name: relation.kind for name, relation in RELATIONS.items()}
    assert {row.relation: row.kind for row in catalog} == expected_kinds
    assert (
        "fct_trips",
        "table",
        ["trips_enhanced"],
        5,
        "pickup_date",
        "date",
        [],
    ) in catalog
    assert sum(len(row.tests) for row in catalog) == 16


def test_seed_failure_is_journaled_and_skips_models(warehouse, nightly):
    Path(nightly.lookup_path).write_text(make_zone_lookup_csv(("no id", "a", "b", "c")))
    with pytest.raises(SPARK_ERRORS):
        nightly.run()
    entries = warehouse.journal(RUN_JOURNAL).entries()
    events = [(entry["stage"], entry["event"]) for entry in entries]
    assert events == [("seed", "begun"), ("seed", "failed")]


def test_resumed_run_skips_completed_steps(spark, warehouse, nightly, raw):
    with stopped_at(build, "write_daily_stats"):
        nightly.run()
    fact_files = set(warehouse.build(get_build_folder(1)).facts.read().inputFiles())
    assert not warehouse.facts.exists() and not warehouse.daily_stats.exists()
    # The trips are already staged, so this overwrite affects neither data tests nor row counts.
    raw.limit(1).write.mode("overwrite").parquet(nightly.raw_path)

    resumed_run = NightlyRun(warehouse, nightly.raw_path, nightly.lookup_path)
    assert resumed_run.run(resume=True)

    assert list(
        map(resumed_run.progress().times_begun, ("seed", "models", "tests"))
    ) == [1, 2, 1]
    assert set(warehouse.facts.read().inputFiles()) == fact_files
    expected = build.build_lazy_models(
        stage_trips(raw), stage_zones(make_zone_lookup_df(spark))
    )
    for name, mart in build.read_marts(warehouse).items():
        assert_same_frame(mart, expected[name])
    counts = dict(resumed_run.summary().select("relation", "row_count").collect())
    assert counts["stg_trips"] == counts["trips_enhanced"] == counts["fct_trips"] == 3


def test_failed_fact_write_leaves_previous_marts_readable(spark, warehouse, nightly):
    publish(warehouse, make_raw_df(spark, record()), make_zone_lookup_df(spark))
    original_facts_by_date = marts.facts_by_date

    def failing_facts_by_date(trips_df, zones_df):
        return original_facts_by_date(trips_df, zones_df).filter(
            "assert_true(pickup_date < '2023-01-10') IS NULL"
        )

    with (
        patch.object(marts, "facts_by_date", failing_facts_by_date),
        pytest.raises(SPARK_ERRORS),
    ):
        nightly.run()
    assert [mart.count() for mart in build.read_marts(warehouse).values()] == [1, 3, 1]
    assert nightly.run(resume=True)
    assert [mart.count() for mart in build.read_marts(warehouse).values()] == [3, 3, 2]


def test_failed_publish_keeps_last_valid_release(spark, warehouse, raw):
    lookup_df = make_zone_lookup_df(spark)
    orphan_df = make_raw_df(spark, record(PULocationID=99))
    assert warehouse.released() is None
    passed_attempt = publish(warehouse, raw, lookup_df)
    with stopped_at(build, "write_dimension"):
        publish(warehouse, orphan_df, lookup_df)
    failed_attempt = publish(warehouse, orphan_df, lookup_df)

    assert warehouse.released() == passed_attempt.candidate
    expected = [("fct_trips", 1, 3), ("dim_zones", 3, 3), ("agg_daily_stats", 1, 2)]
    assert_same_rows(
        failed_attempt.report(),
        [
            (3, mart, new_count, 1, False, live_count)
            for mart, new_count, live_count in expected
        ],
    )
    assert [
        attempt.candidate.test_results.read().count()
        for attempt in (passed_attempt, failed_attempt)
    ] == [16, 16]


@pytest.mark.parametrize("job", ["nightly", "publish"])
def test_large_build_detects_duplicates_without_counting_trips(
    spark, nightly, raw, job
):
    zones = (*ZONES, (1, "Queens", None, None))
    df_class = type(raw)
    Path(nightly.lookup_path).write_text(make_zone_lookup_csv(*zones))
    with (
        simulate_large_input(),
        patch.object(repeats, "GROUP_ROWS", 2),
        patch.object(
            df_class, "count", autospec=True, side_effect=df_class.count
        ) as count_spy,
    ):
        if job == "nightly":
            nightly.run()
            results_df = nightly.warehouse.test_results.read()
        else:
            results_df = publish(
                nightly.warehouse, raw, make_zone_lookup_df(spark, *zones)
            ).verdict.results
    assert not any(
        "surrogate_key" in call.args[0].columns for call in count_spy.call_args_list
    )
    key_checks_df = results_df.filter(
        "test = 'unique' AND column_name = 'surrogate_key'"
    )
    expected = [("stg_trips", 0, 3), ("fct_trips", 3, 6)]
    assert_same_rows(key_checks_df.select("model", "failures", "model_rows"), expected)


def test_candidate_build_uses_one_shuffle_and_compact_storage(spark, warehouse, raw):
    with watched_writes() as writes:
        attempt = publish(warehouse, raw, make_zone_lookup_df(spark))
    staging_write, fact_write = (
        write for write in writes if "trip_distance" in write.columns
    )
    assert (staging_write.plan + fact_write.plan).count(" Exchange ") == 1
    assert "surrogate_key" not in staging_write.columns
    files = Path(attempt.candidate.facts.path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_candidate_staging_reads_raw_table_in_small_splits(spark, warehouse, raw):
    original_split_size = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    with watched_writes() as writes, stopped_at(build, "write_staged_facts"):
        publish(warehouse, raw, make_zone_lookup_df(spark))
    assert [write.split_size for write in writes] == [str(16 * 1024 * 1024)]
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_split_size
