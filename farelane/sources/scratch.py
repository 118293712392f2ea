"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from farelane.session import is_local
from farelane.sources.files import FileSystemClient
from farelane.sources.writing import COMPACT_WRITE_OPTIONS

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch paths allocated by this thread in its innermost `scratch_scope`.
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes in the cluster.

    Local sessions fall back to a temporary directory. On a cluster it must be configured.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farelane-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique path in the shared directory, namespaced by Spark application ID."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_shared_folder(spark)}/farelane-{app_id}/{prefix}-{uuid.uuid4().hex}"
    _scoped_scratch_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths that this thread allocates in the block on exit, even on error.

    Other paths in the shared directory are left intact. Any DataFrame that reads from the scoped
    paths must be written out before the block exits.
    """
    fs, scratch_paths = FileSystemClient(spark), []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for hadoop_fs, hadoop_path in map(fs.locate, scratch_paths):
            hadoop_fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write `rows` to scratch Parquet files and read them back.

    Use this for large results or when size statistics are needed. `compact` applies the same
    compression as tables use, which is worthwhile for trip data.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.options(**(COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write `rows` to a reliable checkpoint. Use this for aggregates and iteration state."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return `rows` with `metrics` attached, and the observation that writing them populates."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


def materialize_and_measure(
    rows: DataFrame, /, compact: bool = False, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate `metrics` in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows, compact), observation.get


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    rows, metrics = materialize_and_measure(rows, rows=count("*"))
    return rows, metrics["rows"]
