"""Tests that streaming matches batch results regardless of arrival order, batching or restarts."""

import os
import re
from collections import Counter, defaultdict
from datetime import timedelta
from math import inf, nan
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from farelane.dataset import Dataset
from farelane.ingest.deliveries import SPARK_ERRORS
from farelane.models.staging import stage_zones
from farelane.operators import sizing
from farelane.plans.publish import publish
from farelane.session import shuffle_partitions
from farelane.sources import buckets, writing
from farelane.sources.buckets import BucketedBatches
from farelane.sources.scratch import get_shared_folder
from farelane.streaming.alerts import LateTripRouter, VolumeAlerts
from farelane.streaming.history import RecordHistory
from farelane.streaming.job import read_records
from farelane.streaming.landing import QualityRouter, RawIngest
from farelane.streaming.marts import (
    LiveDailyStats,
    LiveDemand,
    LiveFacts,
    LiveLeaderboard,
)
from tests.compare import assert_same_frame, assert_same_rows
from tests.faults import stopped_at
from tests.records import (
    day,
    make_zone_lookup_df,
    make_raw_df,
    record,
    make_trip_records,
)
from tests.writes import (
    MAX_PARTITION_BYTES_KEY,
    simulate_large_input,
    get_physical_plan,
)


class LandingFolder:
    """A landing folder that receives one file at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def deliver(self, table):
        self.files += 1
        pq.write_table(table, self.folder / f"{self.files}.parquet")
        return self

    def deliver_records(self, *records):
        return self.deliver(make_raw_df(self.spark, *records).toArrow())

    def run(self, job, files_per_batch=None):
        job.catch_up(read_records(self.spark, str(self.folder), files_per_batch))

    def run_with_replay(self, job):
        """Stop the job after it has written a batch but before Spark commits it, then resume."""
        original_process = type(job).process

        def process_then_fail(*args):
            original_process(*args)
            raise RuntimeError("stopped by the test")

        with patch.object(type(job), "process", process_then_fail):
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                self.run(job)
        self.run(job)


@pytest.fixture
def feed(spark, tmp_path_factory):
    return LandingFolder(spark, tmp_path_factory.mktemp("landing"))


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def stream_in_batches(feed, job, data):
    """Stream the raw records in three micro-batches and return the job's result.

    Records are interleaved so that the one deduplication keeps may arrive first, in the middle
    or last. The second batch is replayed.
    """
    records = data.raw.toArrow()
    feed.deliver(records[1::2]).run(job)
    feed.deliver(records[0::6]).deliver(records[2::6]).run_with_replay(job)
    feed.deliver(records[4::6]).run(job)
    return job.result()


def test_raw_ingest_loads_each_file_once_regardless_of_age(
    spark, feed, warehouse, data
):
    job = RawIngest(warehouse)
    records = data.raw.toArrow()
    feed.deliver(records[:100]).run(job)
    feed.deliver(records[100:200]).deliver(records[200:])
    os.utime(feed.folder / "3.parquet", (1e9, 1e9))
    feed.run(job, files_per_batch=1)
    feed.run(job)
    assert_same_frame(spark.read.parquet(job.path), data.raw)
    assert job.result().agg(F.sum("row_count")).first()[0] == len(records)


def test_quality_router_writes_each_record_to_exactly_one_table(feed, warehouse, data):
    job = QualityRouter(warehouse)
    counts_df = stream_in_batches(feed, job, data)
    routed_df = job.accepted.read().unionByName(job.quarantined.read().drop("reason"))
    assert_same_frame(routed_df.drop("batch_id"), data.raw)
    source_counts = Counter(data.raw.toArrow()["source_month"].to_pylist())
    assert_same_rows(
        counts_df.groupBy("source_month").sum("row_count", "share"),
        [(month, row_count, 1.0) for month, row_count in source_counts.items()],
    )


def test_quality_router_reports_first_violated_rule(feed, warehouse):
    job = QualityRouter(warehouse)
    feed.deliver_records(record(total_amount=None, PULocationID=0)).run(job)
    assert_same_rows(job.result(), [("2023-01", "bad_total", 1, 1.0)])


def test_micro_batch_cleans_up_scratch_tables(spark, feed, warehouse, data):
    job = LiveFacts(warehouse, data.zones)
    shared_folder = Path(get_shared_folder(spark))
    paths_before = set(shared_folder.rglob("rows-*"))
    feed.deliver_records(record()).run(job)
    assert (
        set(shared_folder.rglob("rows-*")) == paths_before
        and not job.result().isEmpty()
    )


def test_live_facts_match_batch_facts(feed, warehouse, data):
    assert_same_frame(
        stream_in_batches(feed, LiveFacts(warehouse, data.zones), data), data.facts()
    )


def test_live_facts_rewrite_only_affected_partitions(feed, warehouse, data):
    job = LiveFacts(warehouse, data.zones)
    feed.deliver_records(record("2023-01-01 08:00"), record()).run(job)
    files_before = set(job.result().inputFiles())
    feed.deliver_records(record(total_amount=5.0)).run(job)
    unchanged_files = files_before & set(job.result().inputFiles())
    assert [Path(file).parent.name for file in unchanged_files] == [
        "pickup_date=2023-01-01"
    ]
    assert_same_rows(job.result().select("total_amount"), [(12.0,), (5.0,)])


def test_live_daily_stats_match_batch_mart(feed, warehouse, data):
    assert_same_frame(
        stream_in_batches(feed, LiveDailyStats(warehouse), data), data.daily_stats()
    )


def test_superseded_amounts_are_fully_retracted(feed, warehouse):
    job = LiveDailyStats(warehouse)
    other_day = "2023-01-11 08:00"
    outlier_records = [
        record(total_amount=nan, tip_amount=1e300),
        record(other_day, total_amount=inf, tip_amount=7.0),
    ]
    normal_records = [
        record(seconds=900),
        record(other_day, seconds=900, tip_amount=None),
    ]
    feed.deliver_records(*outlier_records, *normal_records).run(job)
    feed.deliver_records(
        record(tip_amount=1.0), record(other_day, tip_amount=None)
    ).run(job)
    daily_df = job.result().select("trips", "revenue", "avg_tip")
    assert_same_rows(daily_df, [(2, 24.0, 1.5), (2, 24.0, None)])


def test_late_record_updates_only_matching_trip(spark, warehouse):
    history = RecordHistory(LiveDailyStats(warehouse), ["total_amount"])
    first_batch_df = make_raw_df(
        spark, *make_trip_records("2023-01-10", 50), *make_trip_records("2023-02-01", 1)
    )
    second_batch_df = make_raw_df(
        spark, record(total_amount=5.0), *make_trip_records("2023-02-01", 3)
    )
    history.extend(history.worth_keeping(first_batch_df), 0)
    update = history.extend(history.worth_keeping(second_batch_df), 1)
    expected = [(5.0, 1), (12.0, -1), *[(12.0, 1)] * 2]
    assert_same_rows(update.changes().select("total_amount", "sign"), expected)
    replayed = history.extend(history.worth_keeping(second_batch_df), 1)
    assert replayed.is_replay and not update.is_replay
    assert_same_rows(replayed.changes().select("total_amount", "sign"), expected)


def test_history_is_neither_shuffled_nor_broadcast(spark, warehouse, capsys):
    history = RecordHistory(LiveDailyStats(warehouse), ["total_amount"])
    history.extend(
        history.worth_keeping(make_raw_df(spark, record())), 0
    ).changes().explain()
    _, join_plan = capsys.readouterr().out.split("ShuffledHashJoin")
    assert join_plan.count("Bucketed: true") == 2 and not re.search(
        "Exchange|Broadcast", join_plan
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_stream_rejects_marts_it_did_not_create(spark, feed, warehouse, data):
    publish(
        warehouse,
        make_raw_df(spark, *make_trip_records("2023-01-10", 100)),
        make_zone_lookup_df(spark),
    )
    feed.deliver_records(record(seconds=5))
    for job in (LiveFacts(warehouse, data.zones), LiveDailyStats(warehouse)):
        with pytest.raises(StreamingQueryException, match="did not create"):
            feed.run(job)
    assert (
        warehouse.facts.read().count()
        == warehouse.daily_stats.read().first().trips
        == 100
    )


def test_missing_source_month_fails_stream_and_reports_file_name(
    spark, feed, warehouse
):
    feed.deliver(make_raw_df(spark, record()).drop("source_month").toArrow())
    with pytest.raises(
        StreamingQueryException, match="1.parquet has a record without a source"
    ):
        feed.run(VolumeAlerts(warehouse))


def test_mart_is_rebuilt_from_history_after_failed_write(spark, feed, warehouse):
    job = LiveDailyStats(warehouse)
    feed.deliver_records(*make_trip_records("2023-01-01", 3)).run(job)
    with pytest.raises(SPARK_ERRORS):
        warehouse.daily_stats.replace(
            spark.range(1).filter(raise_error("lost").isNull())
        )
    feed.deliver_records(record()).run(job)
    assert_same_rows(
        job.result().select("trips", "avg_trips_7d_ma"), [(3, 3.0), (1, 2.0)]
    )


def test_live_demand_counts_each_trip_once(feed, warehouse, data):
    expected = Counter(
        (
            trip.tpep_pickup_datetime.replace(minute=0, second=0, microsecond=0),
            trip.pu_borough,
        )
        for trip in data.facts().filter("pu_borough is not null").collect()
    )
    counts_df = stream_in_batches(feed, LiveDemand(warehouse, data.zones), data)
    assert_same_rows(
        counts_df, [(*group_key, trips) for group_key, trips in expected.items()]
    )


def test_leaderboard_matches_reference_ranking_per_window(feed, warehouse, data):
    windows = defaultdict(lambda: defaultdict(list))
    for trip in data.facts().collect():
        midnight = trip.tpep_pickup_datetime.replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        for start in (midnight + timedelta(hours=hours) for hours in range(-18, 24, 6)):
            if start <= trip.tpep_pickup_datetime < start + timedelta(days=1):
                windows[start][trip.pu_location_id].append(trip.total_amount)

    def ranking_key(entry):
        location, totals = entry
        return (
            (1, -round(sum(totals), 2), location)
            if sum(totals) > 0
            else (0, 0, location)
        )

    expected = [
        (start, rank, location, len(totals), sum(totals))
        for start, locations in windows.items()
        for rank, (location, totals) in enumerate(
            sorted(locations.items(), key=ranking_key), 1
        )
        if rank <= 3
    ]
    assert_same_rows(
        stream_in_batches(feed, LiveLeaderboard(warehouse, places=3), data), expected
    )


def test_volume_alerts_emit_one_immutable_status_per_delivery(feed, warehouse):
    job = VolumeAlerts(warehouse)
    feed.deliver_records(record("2022-12-05 08:00", fare_amount=0.0)).run(job)
    january_records = [
        *make_trip_records("2023-01-30", 5),
        *make_trip_records("2023-01-31", 2),
    ]
    february_records = make_trip_records("2023-01-31", 6, source_month="2023-02")
    feed.deliver_records(*january_records).deliver_records(
        *february_records
    ).run_with_replay(job)
    feed.deliver_records(record("2023-01-31 23:00"), record("2023-03-01 08:00")).run(
        job
    )
    assert_same_rows(
        job.result(),
        [
            ("2022-12", None, None, None, "no_data"),
            ("2023-01", day("2023-01-31"), 2, 5, "anomaly"),
            ("2023-02", day("2023-01-31"), 6, 5, "ok"),
            ("2023-03", day("2023-03-01"), 1, None, "incomplete"),
        ],
    )


def test_late_trips_are_routed_separately_without_changing_finalized_counts(
    feed, warehouse
):
    job = LateTripRouter(warehouse)
    future_dated_record = record("2030-01-01 08:00", source_month="2023-01")
    feed.deliver_records(*make_trip_records("2023-01-28", 2), future_dated_record).run(
        job
    )
    feed.deliver_records(
        *make_trip_records("2023-01-28", 3, source_month="2023-02"),
        *make_trip_records("2023-01-29", 1, source_month="2023-02"),
        *make_trip_records("2023-01-29", 2, source_month="2023-03"),
    ).run_with_replay(job)
    expected = [
        (day("2023-01-28"), 2, 1),
        (day("2023-01-29"), 1, 1),
        (day("2030-01-01"), 1, 0),
    ]
    assert_same_rows(job.result(), expected)
    assert job.late.read().select("surrogate_key").distinct().count() == 2


def test_history_deduplicates_without_shuffle(spark, warehouse):
    history = RecordHistory(LiveDailyStats(warehouse), ["tip_amount"])
    batches = (
        (None, 1.0, nan, 1.0),
        (3.0, 2.0, None, 0.0),
        (2.0, None, inf, -0.0, 4.0),
    )
    for batch_id, tips in enumerate(batches):
        records = (
            record(seconds=trip_index, tip_amount=tip)
            for trip_index, tip in enumerate(tips)
        )
        update = history.extend(
            history.worth_keeping(make_raw_df(spark, *records)), batch_id
        )
    assert "Exchange" not in get_physical_plan(update.winners())
    upserts_df = update.winners().select(
        "tip_amount", "previous.tip_amount", "previous.batch_id"
    )
    assert_same_rows(
        upserts_df.collect(), [(2.0, 3.0, 1), (inf, nan, 0), (4.0, None, None)]
    )


def get_max_rows_per_file(folder):
    return max(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def test_history_bucket_count_grows_with_batch_size(spark, warehouse):
    history = RecordHistory(LiveDailyStats(warehouse), ["total_amount"])
    second_batch_df = make_raw_df(
        spark, record(total_amount=5.0), *make_trip_records("2023-02-01", 400)
    )
    history.extend(history.worth_keeping(make_raw_df(spark, record())), 0)
    with simulate_large_input(40):
        with stopped_at(BucketedBatches, "write"):
            history.extend(history.worth_keeping(second_batch_df), 1)
        update, replayed = (
            history.extend(history.worth_keeping(second_batch_df), 1) for _ in range(2)
        )
    assert len(replayed.remembered.inputFiles()) > 30
    assert replayed.is_replay and not update.is_replay
    expected = [(5.0, 1), (12.0, -1), *[(12.0, 1)] * 400]
    assert_same_rows(replayed.changes().select("total_amount", "sign"), expected)

    next_update = history.extend(
        history.worth_keeping(make_raw_df(spark, record(total_amount=4.0))), 2
    )
    assert_same_rows(
        next_update.changes().select("total_amount", "sign"), [(4.0, 1), (5.0, -1)]
    )


def run_large_batch(feed, job):
    """Run the job on a 400-trip file sized to span many tasks and return its result.

    Also assert that the history is stored in correspondingly small buckets.
    """
    feed.deliver_records(*make_trip_records("2023-01-10", 400))
    with patch.object(
        sizing, "SHARE_BYTES", (feed.folder / "1.parquet").stat().st_size // 100
    ):
        feed.run(job)
    rows_per_partition = 400 / shuffle_partitions(feed.spark)
    assert get_max_rows_per_file(job.own_table("history").path) < rows_per_partition / 2
    return job.result()


def test_daily_stats_split_large_batch_into_small_buckets(feed, warehouse):
    daily_df = run_large_batch(feed, LiveDailyStats(warehouse))
    assert_same_rows(daily_df.select("trips", "revenue"), [(400, 4800.0)])


def test_live_demand_splits_large_batch_into_small_buckets(spark, feed, warehouse):
    hourly_df = run_large_batch(
        feed, LiveDemand(warehouse, stage_zones(make_zone_lookup_df(spark)))
    )
    assert_same_rows(hourly_df.select("pickup_borough", "trips"), [("Queens", 400)])


def test_late_trip_router_splits_large_batch_into_small_buckets(feed, warehouse):
    daily_df = run_large_batch(feed, LateTripRouter(warehouse))
    assert_same_rows(daily_df, [(day("2023-01-10"), 400, 0)])


def test_leaderboard_splits_large_batch_into_small_buckets(feed, warehouse):
    leaderboard_df = run_large_batch(feed, LiveLeaderboard(warehouse))
    assert_same_rows(leaderboard_df.select("trips", "revenue"), [(400, 4800.0)] * 4)


DENSE_BATCH_TRIP_COUNT = 600_000


def run_dense_batch(feed, job):
    """Run the job on a small file with a very high row count and return its result.

    One of the trips is processed beforehand, so it is already in the job's history.
    """
    seed_trip = make_raw_df(feed.spark, record()).toArrow()
    trips = seed_trip.take([0] * DENSE_BATCH_TRIP_COUNT)
    dropoff_col = "tpep_dropoff_datetime"
    dropoff_times = pc.add(
        trips[dropoff_col], pa.array(range(DENSE_BATCH_TRIP_COUNT), pa.duration("us"))
    )
    trips = trips.set_column(
        trips.schema.get_field_index(dropoff_col), dropoff_col, dropoff_times
    )
    with patch.object(buckets, "shuffle_partitions", return_value=1):
        feed.deliver(seed_trip).run(job)
    with simulate_large_input(), patch.object(SparkContext, "defaultParallelism", 1):
        feed.deliver(trips).run(job)
    assert get_max_rows_per_file(Path(job.own_table("history").path).parent) < 250_000
    return job.result()


def count_backlog_read_tasks(feed, job):
    """Return the number of tasks that read a file twenty times the split size.

    Also assert that the session's own split size is unchanged.
    """
    feed.deliver_records(*make_trip_records("2023-01-10", 400))
    split_size = (feed.folder / "1.parquet").stat().st_size // 20
    original_split_size = feed.spark.conf.get(MAX_PARTITION_BYTES_KEY)
    task_counts = []

    def count_tasks(job, batch_df, batch_id):
        task_counts.append(batch_df.rdd.getNumPartitions())

    with patch.object(writing, "_PIECE_BYTES", split_size):
        with patch.object(type(job), "process", count_tasks):
            feed.run(job)
    assert feed.spark.conf.get(MAX_PARTITION_BYTES_KEY) == original_split_size
    return sum(task_counts)


def test_live_demand_sizes_buckets_by_row_count(spark, feed, warehouse):
    hourly_df = run_dense_batch(
        feed, LiveDemand(warehouse, stage_zones(make_zone_lookup_df(spark)))
    )
    assert_same_rows(
        hourly_df.select("pickup_borough", "trips"),
        [("Queens", DENSE_BATCH_TRIP_COUNT)],
    )


def test_live_demand_reads_backlog_in_small_splits(spark, feed, warehouse):
    job = LiveDemand(warehouse, stage_zones(make_zone_lookup_df(spark)))
    assert count_backlog_read_tasks(feed, job) >= 20


def test_late_trip_router_sizes_buckets_by_row_count(feed, warehouse):
    daily_df = run_dense_batch(feed, LateTripRouter(warehouse))
    assert_same_rows(daily_df, [(day("2023-01-10"), DENSE_BATCH_TRIP_COUNT, 0)])


def test_late_trip_router_reads_backlog_in_small_splits(feed, warehouse):
    assert count_backlog_read_tasks(feed, LateTripRouter(warehouse)) >= 20


def test_leaderboard_sizes_buckets_by_row_count(feed, warehouse):
    leaderboard_df = run_dense_batch(feed, LiveLeaderboard(warehouse))
    assert_same_rows(
        leaderboard_df.select("trips", "revenue"),
        [(DENSE_BATCH_TRIP_COUNT, DENSE_BATCH_TRIP_COUNT * 12.0)] * 4,
    )


def test_leaderboard_reads_backlog_in_small_splits(feed, warehouse):
    assert count_backlog_read_tasks(feed, LiveLeaderboard(warehouse)) >= 20
