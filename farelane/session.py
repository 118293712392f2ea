"""Spark session setup and default tuning for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and disk usage, never results.
DEFAULT_SPARK_CONF = {
    # Clean up unreferenced checkpoints, which would otherwise accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even when that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs repeat stages, which the default of 100 entries would recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A task that loads a delivery writes to one partition, so it can skip the pre-write sort.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, opening and listing files is cheap.
LOCAL_SPARK_CONF = {
    # Split inputs of only a few megabytes across all cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# 64 MiB of Parquet expands to about half a gigabyte of rows in a task. Above the partition limit,
# tracking shuffle blocks costs more than letting tasks spill.
_INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024
_MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("farelane").config(map=DEFAULT_SPARK_CONF)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SPARK_CONF if is_local(master) else {}
        )
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the shuffle partition count to the input size, unless it was set at launch.

    Adaptive query execution coalesces small partitions but never adds any to an aggregation.
    """
    if spark.sparkContext.getConf().contains(_SHUFFLE_PARTITIONS_KEY):
        return
    num_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        max(num_partitions, spark.sparkContext.defaultParallelism),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def is_local(master: str) -> bool:
    """Return whether `master` is a local-mode master URL."""
    return master.partition("[")[0] == "local"
