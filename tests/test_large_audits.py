"""Tests that full-record audits repartition large inputs before sorting."""

import re

from farelane.catalog import QUERIES
from tests.compare import assert_same_frame
from tests.writes import simulate_large_input, get_physical_plan


def test_distinct_raw_trips_scales_partition_count_with_input_size(spark, data_dir):
    with simulate_large_input(shares=131):
        result_df = QUERIES["distinct_raw_trips"](spark, data_dir)
    assert re.search(
        r"Exchange hashpartitioning\(.*, 131\)", get_physical_plan(result_df)
    )
    assert_same_frame(result_df, QUERIES["distinct_raw_trips"](spark, data_dir))


def test_large_input_staging_codegen_fits_jit_method_size_limit(spark, small_dir):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", False)
    with simulate_large_input():
        generated_code = get_physical_plan(
            QUERIES["stg_trips"](no_aqe_session, small_dir), "codegen"
        )
    method_sizes = list(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))
    )
    assert max(method_sizes) <= 8000
