"""Tests that in-place updates rewrite only the affected data and are idempotent."""

import re
from unittest.mock import patch

import pytest

from farelane.maintenance import comparison, daily, facts, zones
from farelane.models import build, marts
from farelane.models.staging import stage_trips, stage_zones
from farelane.operators import joins
from farelane.operators.frames import create_small_df
from tests.compare import assert_same_frame, assert_same_rows
from tests.records import (
    REVISIONS_SCHEMA,
    ZONES,
    day,
    make_zone_lookup_df,
    make_raw_df,
    record,
    make_trip_records,
)
from tests.writes import get_physical_plan, watched_writes

FIRST, SECOND, THIRD, FOURTH = (f"2023-01-0{n} 08:00" for n in range(1, 5))


@pytest.fixture
def raw(spark):
    return make_raw_df(
        spark,
        record(FIRST),
        record(SECOND),
        record(SECOND, 900),
        record(THIRD, DOLocationID=3),
    )


@pytest.fixture
def delivery(spark):
    return make_raw_df(
        spark,
        record(FIRST, tip_amount=0.0),
        record(SECOND, total_amount=11.0),
        record(THIRD, DOLocationID=3, total_amount=13.0),
        record(FOURTH),
        record(FOURTH, 900, fare_amount=0.0),
    )


@pytest.fixture
def table(spark, warehouse, raw):
    return build.write_facts(warehouse, raw, make_zone_lookup_df(spark))


@pytest.fixture
def staged_zones(spark):
    return stage_zones(make_zone_lookup_df(spark))


def files(table):
    return set(table.read().inputFiles())


def extract_partition_dates(paths):
    return sorted(path.split("pickup_date=")[1][:10] for path in paths)


def test_merge_rewrites_only_changed_partitions_and_is_idempotent(
    table, delivery, staged_zones
):
    files_before = files(table)
    changes = facts.merge_delivery(table, delivery, staged_zones)

    merged_df = facts.with_merge_actions(table.read(), changes)
    expected = [
        *[(12.0, 2.0, "kept")] * 3,
        (11.0, 2.0, "updated"),
        (12.0, 2.0, "inserted"),
    ]
    assert_same_rows(merged_df.select("total_amount", "tip_amount", "action"), expected)
    files_after = files(table)
    assert extract_partition_dates(files_after - files_before) == [
        "2023-01-02",
        "2023-01-04",
    ]
    assert facts.merge_delivery(table, delivery, staged_zones).rows.isEmpty()
    assert files(table) == files_after


def test_merged_mart_matches_merged_facts(warehouse, table, delivery, staged_zones):
    mart = build.write_daily_stats(warehouse, table.read())
    daily_rows = (
        daily.merge_delivery(mart, table.read(), delivery).orderBy("day").collect()
    )
    assert [row.action for row in daily_rows] == ["kept", "updated", "kept", "inserted"]

    facts.merge_delivery(table, delivery, staged_zones)
    assert_same_frame(mart.read(), marts.daily_stats(table.read()))
    rerun_df = daily.merge_delivery(mart, table.read(), delivery)
    assert_same_rows(rerun_df, [(*row[:-1], "kept") for row in daily_rows])


def test_relabel_zones_matches_full_rebuild(spark, table, raw):
    renamed_zones_df = stage_zones(
        make_zone_lookup_df(spark, *ZONES[:2], (3, "Brooklyn", None, "Outer"))
    )
    files_before = files(table)
    changes_df = facts.relabel_zones(table, renamed_zones_df)
    assert_same_rows(changes_df.select("do_zone", "changed_end"), [(None, "dropoff")])
    assert_same_frame(
        table.read(), marts.build_trip_facts(stage_trips(raw), renamed_zones_df)
    )
    assert extract_partition_dates(files(table) - files_before) == ["2023-01-03"]


def test_backfill_overwrites_date_range_and_clears_stale_partitions(
    spark, warehouse, table, staged_zones
):
    mart = build.write_daily_stats(warehouse, table.read())
    corrected_df = make_raw_df(
        spark, record(FIRST, total_amount=1.0), record(THIRD, total_amount=50.0)
    )
    date_range = (day("2023-01-02"), day("2023-01-03"))
    files_before = files(table)
    for _ in range(2):
        report_df = facts.backfill(table, [corrected_df], staged_zones, *date_range)
        expected = [
            (day("2023-01-01"), False, 1, 1, 12.0),
            (day("2023-01-03"), True, 1, 1, 50.0),
        ]
        assert_same_rows(report_df, expected)
    assert extract_partition_dates(files(table) & files_before) == ["2023-01-01"]

    daily.rebuild_period(mart, table.read(), *date_range)
    assert_same_frame(mart.read(), marts.daily_stats(table.read()))


def test_compaction_merges_small_files_and_preserves_rows(spark, table, staged_zones):
    late_df = stage_trips(make_raw_df(spark, record(SECOND, 1200)))
    rows = table.append(marts.build_trip_facts(late_df, staged_zones)).read().collect()
    files_before = files(table)
    assert facts.compact(table, small_file_bytes=100).isEmpty()

    report_df = facts.compact(table).drop("bytes")

    assert_same_rows(report_df, [(day("2023-01-02"), 2, 1)])
    assert_same_rows(table.read(), rows)
    assert extract_partition_dates(files(table) - files_before) == ["2023-01-02"]


def test_diff_trips_returns_only_changed_trips(spark, table, staged_zones):
    records = (
        record(FIRST),
        record(SECOND, tip_amount=None),
        record(SECOND, 900),
        record(FOURTH),
    )
    rebuilt_df = marts.build_trip_facts(
        stage_trips(make_raw_df(spark, *records)), staged_zones
    )
    assert_same_rows(
        comparison.diff_trips(table.read(), rebuilt_df).drop("surrogate_key"),
        [
            (day("2023-01-02"), "amended", "tip_amount", 12.0, 12.0),
            (day("2023-01-03"), "removed", None, 12.0, None),
            (day("2023-01-04"), "added", None, None, 12.0),
        ],
    )
    assert comparison.diff_trips(table.read(), table.read()).isEmpty()


@pytest.fixture
def two_builds(spark, warehouse):
    """Return two builds of 50 same-day trips; the second amends one, removes one and adds one."""
    trips = make_trip_records("2023-01-10", 51)
    records_by_build = {
        "old": trips[:50],
        "new": [record(total_amount=5.0), *trips[2:]],
    }
    lookup_df = make_zone_lookup_df(spark)
    return [
        build.write_facts(
            warehouse.build(name), make_raw_df(spark, *records), lookup_df
        ).read()
        for name, records in records_by_build.items()
    ]


def test_diff_trips_shuffles_full_rows_only_for_amended_trips(two_builds):
    diff_df = comparison.diff_trips(*two_builds)
    assert len(diff_df.collect()) == 3
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", get_physical_plan(diff_df, "formatted")
    )
    assert shuffle_row_counts == ["1", "1"]


@pytest.mark.parametrize("broadcast_rows", [0, 1])
def test_diff_trips_result_is_independent_of_broadcast_limit(
    two_builds, broadcast_rows
):
    with patch.object(joins, "BROADCAST_LIMIT_ROWS", broadcast_rows):
        diff_df = comparison.diff_trips(*two_builds)
    expected = [
        ("amended", "total_amount", 12.0, 5.0),
        ("removed", None, 12.0, None),
        ("added", None, None, 12.0),
    ]
    assert_same_rows(diff_df.drop("surrogate_key", "pickup_date"), expected)


def test_merge_revisions_applies_latest_valid_and_quarantines_invalid(spark, warehouse):
    build.write_dimension(warehouse, make_zone_lookup_df(spark))
    revision_rows = [
        (1, 1, "Bronx", "Replaced on the same day", None, day("2023-02-01")),
        (2, 1, "EWR", None, None, day("2023-02-01")),
        (3, 1, "Bronx", "Effective earlier", None, day("2023-01-01")),
        (4, *ZONES[1], day("2023-01-01")),
        (5, 3, "Bronx", "Undated", None, None),
        (6, 3, " ", "Blank", None, day("2023-01-01")),
        (7, 4, "Bronx", "New", None, day("2023-01-01")),
    ]
    revisions_df = create_small_df(spark, revision_rows, REVISIONS_SCHEMA)
    boroughs = {1: "EWR", 2: "Manhattan", 3: "Brooklyn", 4: "Bronx"}
    for actions in ({1: "updated", 4: "inserted"}, {}):
        merged_df = zones.merge_revisions(warehouse, revisions_df)
        expected = [
            (zone_id, borough, actions.get(zone_id, "kept"))
            for zone_id, borough in boroughs.items()
        ]
        assert_same_rows(merged_df.select("location_id", "borough", "action"), expected)
    assert_same_rows(
        warehouse.table("unusable_zone_revisions").read(), revision_rows[4:6]
    )


def test_merge_actions_are_joined_only_to_changed_partitions(
    table, delivery, staged_zones
):
    changes = facts.merge_delivery(table, delivery, staged_zones)
    plan = get_physical_plan(
        facts.with_merge_actions(table.read(), changes), "formatted"
    )
    changed_filter, unchanged_filter = re.findall("PartitionFilters: (.*)", plan)
    assert "2023-01-02" in changed_filter and changed_filter != unchanged_filter


def test_write_facts_uses_single_shuffle(spark, warehouse, raw):
    with watched_writes() as writes:
        build.write_facts(warehouse, raw, make_zone_lookup_df(spark))
    assert [write.plan.count(" Exchange ") for write in writes] == [1]
