"""Spark runtime helpers that limit Arrow batch sizes and release disk space early."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count
from pyspark.sql.types import StructType

from farelane.llm.columns import expand_struct
from farelane.session import is_local
from farelane.sources import scratch

# This much text per batch keeps a Python worker's arrays at about 100 MB.
BATCH_BYTES = 4 * 1024 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Applied while writing an intermediate table. Its shuffle files are not needed after the write.
_SCRATCH_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and add this repo to local workers' PYTHONPATH."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    if is_local(sc.master):
        existing_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, existing_paths), str(Path(__file__).resolve().parents[2])]
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)


@contextmanager
def _use_scratch_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _SCRATCH_SETTINGS}
    for key, value in _SCRATCH_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write to shared scratch storage to truncate lineage, computing `metrics` during the write."""
    with _use_scratch_settings(rows.sparkSession):
        return scratch.materialize_and_measure(rows, **metrics)


def materialize_and_count_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write to shared scratch storage to truncate lineage, and count the rows."""
    rows, metrics = materialize_with_metrics(rows, rows=count("*"))
    return rows, metrics["rows"]


def store(rows: DataFrame) -> DataFrame:
    """Write to shared scratch storage to truncate lineage."""
    with _use_scratch_settings(rows.sparkSession):
        return scratch.materialize(rows)


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Materialize the result of `job()` and delete its intermediate tables.

    `path` must not exist yet, and defaults to a new scratch path.
    """
    path = path or scratch.new_scratch_path(spark, "result")
    with scratch.scratch_scope(spark):
        result_df = job()
        with _use_scratch_settings(spark):
            result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], tuple],
    output_ddl: str,
) -> DataFrame:
    """Add the columns in `output_ddl` by applying `compute` to `input_col`, a few MB at a time."""
    prepare_workers(rows.sparkSession)
    schema = StructType.fromDDL(output_ddl)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in get_balanced_slices(_get_lengths(batch), BATCH_BYTES):
                yield pa.StructArray.from_arrays(
                    compute(batch[start:stop]), schema.names
                )
                pa.default_memory_pool().release_unused()

    return expand_struct(rows, compute_udf(input_col))


def get_balanced_slices(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Return (start, stop) bounds of consecutive slices that each sum to about `target_size`."""
    offsets = np.cumsum(sizes) - sizes
    total = max(int(np.sum(sizes)), 1)
    slice_ids = offsets * max(round(total / target_size), 1) // (total + 1)
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def _get_lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
