"""A durable log of job progress, used to resume after a restart."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from farelane.sources.files import FileSystemClient


@dataclass(frozen=True)
class Journal:
    """An append-only, single-writer log stored as a directory of numbered JSON files.

    There is one entry per stage, load or release, never per row. The directory can be queried
    with `spark.read.json`.
    """

    spark: SparkSession
    path: str

    def record(self, **fields: object) -> None:
        """Append an entry atomically, so a crash never leaves a partial entry."""
        fs = FileSystemClient(self.spark)
        entry = {**fields, "recorded_at": datetime.now(timezone.utc).isoformat()}
        filenames = fs.names(self.path)
        sequence_number = (
            int(filenames[-1].removesuffix(".json")) + 1 if filenames else 1
        )
        fs.create_text(f"{self.path}/{sequence_number:09d}.json", json.dumps(entry))

    def entries(self) -> list[dict]:
        """Return all entries, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[dict]:
        """Lazily read and yield entries, newest first."""
        fs = FileSystemClient(self.spark)
        for filename in reversed(fs.names(self.path)):
            yield json.loads(fs.read_text(f"{self.path}/{filename}"))
