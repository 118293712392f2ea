"""Read and write Parquet deliveries in a directory."""

import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from farelane.sources.files import FileSystemClient

# Exceptions raised by a failed Spark read or job; the type depends on where it fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class DeliveryError(Exception):
    """Raised when a delivery is missing, unreadable or incompatible with the target table."""

    def __init__(self, delivery: str, reason: str):
        super().__init__(f"delivery {delivery} {reason}")
        self.delivery = delivery


@dataclass(frozen=True)
class DeliveryFolder:
    """A directory of deliveries, each a Parquet file or a directory of Parquet files.

    `pattern` is the file name template, where `{}` is the delivery name, usually its month.
    """

    spark: SparkSession
    folder: str
    pattern: str = "trips_{}.parquet"

    def path(self, name: str) -> str:
        """Return the path for the named delivery."""
        return f"{self.folder}/{self.pattern.format(name)}"

    def names(self) -> list[str]:
        """Return the sorted names of the deliveries in the directory."""
        prefix, _, suffix = self.pattern.partition("{}")
        return sorted(
            filename.removeprefix(prefix).removesuffix(suffix)
            for filename in FileSystemClient(self.spark).names(self.folder)
            if filename.startswith(prefix) and filename.endswith(suffix)
        )

    def read(self, name: str) -> DataFrame:
        """Read a delivery using its own schema, since types differ between deliveries."""
        if not FileSystemClient(self.spark).exists(self.path(name)):
            raise DeliveryError(name, f"is missing from {self.folder}")
        try:
            return self.spark.read.parquet(self.path(name))
        except SPARK_ERRORS as error:
            raise DeliveryError(name, f"in {self.folder} is unreadable") from error

    def count_if_readable(self, name: str) -> int | None:
        """Decode every value in a delivery and return its row count, or None if reading fails."""
        observation = Observation()
        try:
            observed_df = self.read(name).observe(observation, count("*").alias("rows"))
            observed_df.write.format("noop").mode("overwrite").save()
        except (DeliveryError, *SPARK_ERRORS):
            return None
        return observation.get["rows"]

    def land(self, name: str, df: DataFrame) -> None:
        """Write a delivery to a staging path, then rename it so partial writes are never visible.

        Any existing version is archived in the hidden `_superseded` directory for inspection.
        """
        fs = FileSystemClient(self.spark)
        unique_name = f"{uuid.uuid4().hex}-{self.pattern.format(name)}"
        staging_path = f"{self.folder}/_incoming/{unique_name}"
        df.write.parquet(staging_path)
        if fs.exists(self.path(name)):
            fs.rename(self.path(name), f"{self.folder}/_superseded/{unique_name}")
        fs.rename(staging_path, self.path(name))
