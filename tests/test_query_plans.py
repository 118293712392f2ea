"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import Mock

import pytest
from pyspark import SparkConf
from pyspark.sql.functions import col, struct

from farelane.catalog import QUERIES
from farelane.dataset import Dataset
from farelane.models.staging import stage_trips
from farelane.operators.joins import broadcast_or_merge_hint, broadcast_if_small
from farelane.quality.raw_audits import duplicate_keys
from farelane.session import tune_shuffle_partitions
from farelane.sources.scratch import materialize_and_count
from tests.records import make_raw_df, record


def plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_facts_scan_and_shuffle_trips_once(spark, small_dir):
    plan_text = plan(Dataset(spark, small_dir).facts(), "simple")
    assert plan_text.count("Exchange hashpartitioning") == 1
    assert plan_text.count("BroadcastHashJoin") == 2
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_text)


def make_skewed_trips_df(spark):
    trip_struct = make_raw_df(spark, record()).select(struct("*")).scalar()
    return (
        spark.range(400_000, numPartitions=4)
        .select(trip_struct.alias("copy"))
        .select("copy.*")
    )


def get_shuffle_row_counts(df):
    return list(
        map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan(df)))
    )


@pytest.mark.parametrize("details", [(), ("total_amount",), ("airport_fee",)])
def test_staging_deduplicates_skewed_key_before_shuffle(spark, details):
    staged_df = stage_trips(make_skewed_trips_df(spark), details)
    assert len(staged_df.collect()) == 1
    assert get_shuffle_row_counts(staged_df)[0] == 4


@pytest.mark.parametrize("audit", [duplicate_keys])
def test_audit_aggregates_skewed_key_before_every_shuffle(spark, audit):
    audit_df = audit(
        make_skewed_trips_df(spark).unionByName(
            make_raw_df(spark, record(total_amount=-1.0))
        )
    )
    assert len(audit_df.collect()) == 1
    assert max(get_shuffle_row_counts(audit_df)) <= 5 and "Join" not in plan(audit_df)


def test_report_prunes_unused_columns(spark, small_dir):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan(QUERIES["zone_daily_stats"](spark, small_dir))
    )
    assert "total_amount" in read_schema
    assert not re.search(
        "tip_amount|payment_type|store_and_fwd_flag|source_month", read_schema
    )


def test_date_filter_is_pushed_down_through_staging(spark, small_dir):
    plan_text = plan(QUERIES["kpi_summary"](spark, small_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tpep_pickup_datetime", plan_text
    )
    assert "md5" not in plan_text


def test_drill_down_prunes_date_partitions(spark, small_dir):
    plan_text = plan(QUERIES["filtered_trips"](spark, small_dir))
    assert re.search(r"PartitionFilters: .*2023-02-01.*2023-02-28", plan_text)


def test_broadcasts_only_join_side_known_to_be_small(spark):
    def get_join_plan(row_count):
        return plan(
            spark.range(10**10).join(broadcast_if_small(spark.range(row_count)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(2 * 10**6)
    assert "Broadcast" not in get_join_plan(10**8)


def test_high_row_count_prevents_broadcast_despite_compression(spark):
    def get_join_plan(row_count):
        df_and_count = materialize_and_count(
            spark.range(row_count).select((col("id") * 0).alias("id"))
        )
        return plan(
            spark.range(10**10).join(broadcast_or_merge_hint(*df_and_count), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(1000)
    assert "Broadcast" not in get_join_plan(3 * 10**6)


def test_location_range_filter_is_pushed_down(spark, small_dir):
    plan_text = plan(QUERIES["stg_trips"](spark, small_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(PULocationID,263\)", plan_text)


@pytest.mark.parametrize(
    "name", ["trip_anomaly_scores", "generous_tip_model", "requests_daily_trend"]
)
def test_baselines_coefficients_and_dates_use_equi_joins(spark, small_dir, name):
    assert not re.search(
        "NestedLoop|Cartesian|UDF", plan(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize("name", ["stg_trips", "trip_anomaly_scores"])
def test_generated_methods_stay_within_jit_size_limit(spark, small_dir, name):
    non_aqe_session = spark.newSession()
    non_aqe_session.conf.set("spark.sql.adaptive.enabled", False)
    code = plan(QUERIES[name](non_aqe_session, small_dir), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) <= 8000


@pytest.mark.parametrize(
    ("input_bytes", "chosen", "partitions"),
    [
        (0, False, [8]),
        (2**36, False, [1024]),
        (10**14, False, [100_000]),
        (10**14, True, []),
    ],
)
def test_shuffle_partitions_scale_with_input_unless_configured(
    input_bytes, chosen, partitions
):
    conf = SparkConf(loadDefaults=False)
    if chosen:
        conf.set("spark.sql.shuffle.partitions", "16")
    session = Mock(sparkContext=Mock(defaultParallelism=8, getConf=lambda: conf))
    tune_shuffle_partitions(session, input_bytes)
    assert [call.args[1] for call in session.conf.set.call_args_list] == partitions
