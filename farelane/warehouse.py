"""The output folder of the jobs, and the layout of the tables in it."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.journal import Journal
from farelane.sources.scratch import new_scratch_path
from farelane.sources.tables import Table

RELEASE_JOURNAL = "releases"

# Tables that a build writes and that are published to readers atomically.
_BUILT_TABLES = (
    "fct_trips",
    "dim_zones",
    "daily_metrics",
    "agg_daily_stats",
    "test_results",
)


@dataclass(frozen=True)
class Warehouse:
    """Tables and journals stored as `<root>/<name>`.

    Marts are built in a separate folder and then released. Their names always resolve to the
    latest release, so every job reads and updates the same marts, and a rebuild never disrupts a
    reader.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared folder, for runs without an output."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the path of `name` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str, *partition_by: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        warehouse = self.live() if name in _BUILT_TABLES else self
        return Table(self.spark, warehouse.path(name), partition_by)

    def build(self, folder: str) -> "Warehouse":
        """Return a nested warehouse for staging marts, hidden from readers until released."""
        return replace(self, root=self.path(folder))

    def release(self, folder: str, **metadata: object) -> None:
        """Switch all readers to the marts built in `folder`, with one journal entry."""
        self.journal(RELEASE_JOURNAL).record(
            event="published", folder=folder, **metadata
        )

    def released(self) -> "Warehouse | None":
        """Return the latest released build, or None if there is no release."""
        for entry in self.journal(RELEASE_JOURNAL).newest_first():
            if entry["event"] == "published":
                return self.build(entry["folder"])
        return None

    def live(self) -> "Warehouse":
        """Return the warehouse that holds the current marts.

        A job that uses several marts reuses the result to stay pinned to one release.
        """
        return self.released() or self

    def journal(self, name: str) -> Journal:
        """Return a handle to the named journal, which need not exist yet."""
        return Journal(self.spark, self.path(name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with `df` and read it back."""
        return self.table(name).replace(df).read()

    @property
    def raw_trips(self) -> Table:
        """Meter records as delivered, one partition per delivery."""
        return self.table("trips_raw", "source_month")

    @property
    def zone_lookup(self) -> Table:
        """The seeded zone lookup."""
        return self.table("taxi_zone_lookup")

    @property
    def facts(self) -> Table:
        """The fact table. A trip's natural key determines its date, so its partition is stable."""
        return self.table("fct_trips", "pickup_date")

    @property
    def dimension(self) -> Table:
        """The zone dimension."""
        return self.table("dim_zones")

    @property
    def daily_metrics(self) -> Table:
        """The daily metrics from which the daily mart is published."""
        return self.table("daily_metrics")

    @property
    def daily_stats(self) -> Table:
        """The published daily mart."""
        return self.table("agg_daily_stats")

    @property
    def test_results(self) -> Table:
        """The outcome of each model test in the latest run."""
        return self.table("test_results")
