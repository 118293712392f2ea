"""Parquet tables written with Spark's built-in save modes."""

import json
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from farelane.functions.logic import is_false_or_null
from farelane.sources.files import FileSystemClient
from farelane.sources.scratch import checkpoint
from farelane.sources.writing import COMPACT_WRITE_OPTIONS, bounded_writes

# Used verbatim in partition paths, so strings must not contain characters that need escaping.
PartitionValue = int | date | str

# The schema of Spark's binaryFile data source.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class MissingTableError(FileNotFoundError):
    """Raised when a table was never written or its last full write did not complete."""


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files that any Parquet reader can open.

    A schema sidecar file is saved after each full write. It acts as a completion marker, keeps an
    empty table readable, and preserves the types and positions of partition columns.

    Writes do not shuffle, so each task adds a file to every partition it has rows for. If the data
    spans many partitions, call `rebalance_by` on the partition columns first to avoid small files.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return FileSystemClient(self.spark).exists(self._schema_path)

    def read(self) -> DataFrame:
        """Read the table's current contents. Call again after modifying the table."""
        schema = self.schema()
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def schema(self) -> StructType:
        """Return the schema that the table was created with."""
        fs = FileSystemClient(self.spark)
        if not fs.exists(self._schema_path):
            raise MissingTableError(self.path)
        return StructType.fromJson(json.loads(fs.read_text(self._schema_path)))

    def file_sizes(self) -> DataFrame:
        """Return the number of `files` and total `bytes` per partition, without opening them."""
        schema = self.schema()
        partition_fields = [schema[name] for name in self.partition_by]
        listing_schema = StructType(
            [*StructType.fromDDL(FILE_LISTING_SCHEMA), *partition_fields]
        )
        files_df = (
            self.spark.read.format("binaryFile").schema(listing_schema).load(self.path)
        )
        return files_df.groupBy(*self.partition_by).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the table with `df`, which must not read from this table."""
        self._save(df, "overwrite", partitionOverwriteMode="static")
        FileSystemClient(self.spark).create_text(self._schema_path, df.schema.json())
        return self

    def rewrite(self, df: DataFrame) -> "Table":
        """Overwrite the table with `df`, which may be derived from this table."""
        return self.replace(checkpoint(df) if self.exists() else df)

    def updated(self, is_stale: Column, updates_df: DataFrame) -> DataFrame:
        """Union `updates_df` with the same columns of any existing rows not matching `is_stale`."""
        if not self.exists():
            return updates_df
        return (
            self.read()
            .filter(is_false_or_null(is_stale))
            .select(*updates_df.columns)
            .unionByName(updates_df)
        )

    def append(self, df: DataFrame) -> "Table":
        """Append `df` in a single Spark job, so that a failed task commits nothing."""
        if not self.exists():
            return self.replace(df)
        self._save(df, "append")
        return self

    def replace_partitions(self, df: DataFrame) -> "Table":
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Spark swaps partitions only after every task has finished, so `df` may be derived from
        this table.
        """
        if not self.exists():
            return self.replace(df)
        self._save(df, "overwrite", partitionOverwriteMode="dynamic")
        return self

    def replace_partition(self, value: PartitionValue, df: DataFrame) -> "Table":
        """Overwrite the top-level partition for `value` with `df`, even if `df` is empty.

        Unlike `replace_partitions`, this avoids sorting by the first partition column, but `df`
        must not read from the target partition.
        """
        partition_col, *subpartition_cols = self.partition_by
        writer = (
            df.drop(partition_col)
            .write.mode("overwrite")
            .options(**COMPACT_WRITE_OPTIONS)
            .partitionBy(*subpartition_cols)
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._partition_path(value)
        )
        if not self.exists():
            FileSystemClient(self.spark).create_text(
                self._schema_path, df.schema.json()
            )
        return self

    @property
    def _schema_path(self) -> str:
        return f"{self.path}/_schema.json"

    def _partition_path(self, value: PartitionValue) -> str:
        return f"{self.path}/{self.partition_by[0]}={value}"

    def _save(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = (
            df.write.mode(mode)
            .options(**COMPACT_WRITE_OPTIONS, **options)
            .partitionBy(*self.partition_by)
        )
        with bounded_writes(df.sparkSession) if self.partition_by else nullcontext():
            writer.parquet(self.path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet at `path`, using the stored schema for a `Table` and inferring it otherwise."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
