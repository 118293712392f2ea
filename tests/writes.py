"""Test helpers for recording Parquet writes and simulating large inputs."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from farelane.operators import sizing

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


class RecordedWrite(NamedTuple):
    """A write's path, columns, physical plan, concurrent writer limit and input split size."""

    path: str
    columns: list[str]
    plan: str
    open_files: int
    split_size: str


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan of `df` as text."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def watched_writes() -> Iterator[list[RecordedWrite]]:
    """Yield a list that records every Parquet write made within the context."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        df = writer._df
        max_file_writers = int(df.sparkSession.conf.get(MAX_FILE_WRITERS_KEY))
        split_size = df.sparkSession.conf.get(MAX_PARTITION_BYTES_KEY)
        writes.append(
            RecordedWrite(
                path, df.columns, get_physical_plan(df), max_file_writers, split_size
            )
        )
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def simulate_large_input(shares: int = 2):
    """Patch size estimation so that every input appears large enough to need `shares` tasks."""
    return patch.object(
        sizing, "estimated_bytes", return_value=shares * sizing.SHARE_BYTES - 1
    )
