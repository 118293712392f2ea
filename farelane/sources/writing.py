"""Write settings that limit file size and per-task memory usage for large tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# 16 MiB of Parquet holds up to about a million trips.
_PIECE_BYTES = 16 * 1024 * 1024

# Snappy does not compress hexadecimal keys. Zstandard halves their size at its fastest level.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": _PIECE_BYTES,
}

_MAX_OPEN_FILES = 16


@contextmanager
def bounded_writes(spark: SparkSession) -> Iterator[None]:
    """Limit per-task memory usage for writes in this block.

    By default, Spark sorts a task's rows by partition before writing. With concurrent writers, a
    task sorts only the rows remaining once it hits the open file limit. Input splits are kept small
    because a task feeding a shuffle with many partitions buffers all its rows and may spill.
    The session configuration is restored on exit. These settings do not affect results.
    """
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    conf_overrides = {
        "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
        "spark.sql.files.maxPartitionBytes": min(split_bytes, _PIECE_BYTES),
    }
    original_conf = {key: spark.conf.get(key, None) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
