"""A bucketed table that is written incrementally and can be joined on its key without a shuffle."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.operators.sizing import estimate_partitions_by_count, is_large
from farelane.session import shuffle_partitions
from farelane.sources.files import FileSystemClient
from farelane.sources.writing import COMPACT_WRITE_OPTIONS

# Batches may exceed the table's sizing by this factor before it is rebucketed.
_MAX_PARTITIONS_PER_BUCKET = 2


@dataclass(frozen=True)
class BucketedBatches:
    """A Parquet table partitioned by `batch_id`, bucketed by `key` and sorted by `order` per file.

    The first batch fixes the bucket count at the larger of the shuffle partition count and
    `least_buckets`.
    """

    spark: SparkSession
    path: str
    key: str
    order: str
    least_buckets: int = 1

    def with_room_for(self, batch: DataFrame) -> "BucketedBatches":
        """Return the table with enough buckets for each bucket of `batch` to fit in one task.

        A table with too few is rebucketed into a sibling directory. The old directory is retained
        and redirects to the new one only once the copy completes, so an interruption is safe.
        """
        fs = FileSystemClient(self.spark)
        redirect_path = f"{self.path}/_moved_to"
        if fs.exists(redirect_path):
            return self._beside(fs.read_text(redirect_path)).with_room_for(batch)
        table = replace(
            self,
            least_buckets=estimate_partitions_by_count(batch) if is_large(batch) else 1,
        )
        if table.least_buckets <= _MAX_PARTITIONS_PER_BUCKET * table.buckets():
            return table
        folder = f"buckets-{uuid.uuid4().hex}"
        rebucketed_table = table._beside(folder)
        existing_df = self.read()
        for partition_dir in fs.names(self.path):
            batch_id = int(partition_dir.removeprefix("batch_id="))
            rebucketed_table.write(
                batch_id,
                existing_df.filter(col("batch_id") == batch_id).drop("batch_id"),
            )
        fs.create_text(redirect_path, folder)
        return rebucketed_table

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a write of `batch_id` has started, even if it did not complete."""
        return FileSystemClient(self.spark).exists(self._batch_path(batch_id))

    def buckets(self) -> int:
        """Return the bucket count. Data partitioned by `key` to this count is not reshuffled."""
        if FileSystemClient(self.spark).exists(self._layout_path):
            return self._layout()["buckets"]
        return max(shuffle_partitions(self.spark), self.least_buckets)

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write `rows` to the `batch_id` partition, overwriting any previous attempt."""
        fs = FileSystemClient(self.spark)
        num_buckets = self.buckets()
        if not fs.exists(self._layout_path):
            layout = {"columns": rows.schema.toDDL(), "buckets": num_buckets}
            fs.create_text(self._layout_path, json.dumps(layout))
        writer = rows.repartition(num_buckets, self.key).write.bucketBy(
            num_buckets, self.key
        )
        with self._external_table() as table_name:
            writer.options(**COMPACT_WRITE_OPTIONS).sortBy(self.order).saveAsTable(
                table_name,
                format="parquet",
                mode="overwrite",
                path=self._batch_path(batch_id),
            )

    def read(self) -> DataFrame:
        """Read all batches written so far, including the `batch_id` column."""
        layout = self._layout()
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._external_table() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({layout['columns']}, batch_id BIGINT) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name).select("*")

    @contextmanager
    def _external_table(self) -> Iterator[str]:
        """Yield a temporary name for an external table, and drop the table on exit.

        Spark only supports bucketing through its catalog. Dropping the table keeps its files.
        """
        table_name = f"farelane_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _beside(self, folder: str) -> "BucketedBatches":
        return replace(self, path=f"{posixpath.dirname(self.path)}/{folder}")

    def _layout(self) -> dict:
        return json.loads(FileSystemClient(self.spark).read_text(self._layout_path))

    @property
    def _layout_path(self) -> str:
        return f"{self.path}/_layout.json"

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"
