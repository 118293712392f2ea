"""Run corpus pipeline stages in order, resuming interrupted runs after the last completed stage."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelane.llm.runtime import materialize_result
from farelane.operators.frames import create_small_df
from farelane.sources.files import FileSystemClient
from farelane.sources.journal import Journal

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_REPORT_SCHEMA = (
    "stage string, rows_in long, rows_out long, reused boolean, folder string"
)


@dataclass(frozen=True)
class PipelineRun:
    """A resumable run of named `stages` over `tables` in `data`. The first table is the corpus.

    Each stage attempt writes to a new directory under `work`, and a journal entry marks it as
    complete. Nothing is overwritten or deleted. Concurrent runs must not share a work directory.
    """

    spark: SparkSession
    stages: Sequence[tuple[str, Stage]]
    data: str
    tables: Sequence[str]
    work: str

    def complete(self) -> DataFrame:
        """Run any pending stages, and report every stage's row counts and output `folder`.

        An output is reused if the stage name, input path and table sizes match a journal entry.
        Use a new work directory after a code change, or after a data change that leaves the table
        sizes unchanged.
        """
        spark = self.spark
        fs = FileSystemClient(self.spark)
        journal = Journal(spark, f"{self.work}/journal")
        paths = [fs.qualified(f"{self.data}/{table}.parquet") for table in self.tables]
        table_sizes = list(map(fs.size, paths))
        input_path = paths[0]
        report = []
        for name, stage in self.stages:
            cache_key = {
                "stage": name,
                "source": input_path,
                "table_bytes": table_sizes,
            }
            cached = next(
                (e for e in journal.newest_first() if e["origin"] == cache_key), None
            )
            result = cached or self._attempt(name, stage, input_path)
            if not cached:
                journal.record(origin=cache_key, **result)
            input_path = result["folder"]
            report.append(
                (name, result["rows_in"], result["rows_out"], bool(cached), input_path)
            )
        return create_small_df(spark, report, _REPORT_SCHEMA)

    def _attempt(self, name: str, stage: Stage, input_path: str) -> dict:
        docs = self.spark.read.parquet(input_path)
        output_path = FileSystemClient(self.spark).qualified(
            f"{self.work}/{name}-{uuid.uuid4().hex}"
        )
        output_df = materialize_result(
            self.spark, partial(stage, self.spark, docs, self.data), output_path
        )
        return {
            "folder": output_path,
            "rows_in": docs.count(),
            "rows_out": output_df.count(),
        }
