"""Nightly pipeline that builds and tests the marts from the raw table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, map_from_arrays

from farelane.ingest.zone_csv import read_lookup
from farelane.models import build
from farelane.models.marts import build_enhanced_trips
from farelane.models.relations import RELATIONS, register_views
from farelane.models.staging import with_surrogate_key, stage_zones
from farelane.operators.frames import create_small_df, union_all
from farelane.plans.progress import RunProgress
from farelane.quality.suite import MODEL_TESTS, check_marts, get_tests_with_size_hints
from farelane.sources.tables import Table, read_parquet
from farelane.sources.writing import bounded_writes
from farelane.warehouse import Warehouse

RUN_JOURNAL = "nightly_runs"

_STAGED_TRIPS_TABLE = "staged_trips"

_CATALOG_SCHEMA = (
    "relation string, kind string, built_from array<string>, description string, "
    "position int, column_name string, type string, tests array<string>"
)


def get_build_folder(run_number: int) -> str:
    """Return the warehouse-relative folder where the given nightly run builds its marts."""
    return f"nightly/{run_number:06d}"


@dataclass(frozen=True)
class NightlyRun:
    """Builds `warehouse` from the Parquet table at `raw_path` and the CSV file at `lookup_path`."""

    warehouse: Warehouse
    raw_path: str
    lookup_path: str

    def run(self, resume: bool = False) -> bool:
        """Run the seed, build, test and catalog stages, and return whether the tests passed.

        Stops at the first failed stage. Readers see the old marts until all new ones are written,
        then switch over regardless of the test results. With `resume`, continues the latest run
        and skips its completed stages.
        """
        progress = RunProgress(self.warehouse.journal(RUN_JOURNAL), resume)
        progress.perform("seed", self._seed)
        progress.perform("models", lambda: self._build_tables(progress))
        # Views are session-scoped, so a resumed run must register them again.
        views = register_views(self._raw, self._lookup())
        return progress.perform(
            "tests", lambda: self._test(progress)
        ) and progress.perform("catalog", lambda: self._write_catalog(views))

    def progress(self) -> RunProgress:
        """Load the latest run's progress from the journal."""
        return RunProgress(self.warehouse.journal(RUN_JOURNAL), resume=True)

    def summary(self) -> DataFrame:
        """Return each relation's kind, row count and test results. The test stage must have run."""
        progress = self.progress()
        build_warehouse = self._build(progress)
        lookup_df = self._lookup()
        test_summary_df = (
            build_warehouse.test_results.read()
            .groupBy(col("model").alias("relation"))
            .agg(
                F.max("model_rows").alias("row_count"),
                count("*").cast("int").alias("tests_run"),
                count_if(~col("passed")).cast("int").alias("tests_failed"),
            )
        )
        untested_relations = {
            "taxi_zone_lookup": lookup_df,
            "trips_enhanced": build_enhanced_trips(
                self._staged(progress), stage_zones(lookup_df)
            ),
            "daily_metrics": build_warehouse.daily_metrics.read(),
        }
        untested_summaries = (
            df.agg(
                lit(name).alias("relation"),
                count("*").alias("row_count"),
                lit(0).alias("tests_run"),
                lit(0).alias("tests_failed"),
            )
            for name, df in untested_relations.items()
        )
        kinds = map_from_arrays(
            lit(list(RELATIONS)),
            lit([relation.kind for relation in RELATIONS.values()]),
        )
        return union_all([test_summary_df, *untested_summaries]).select(
            "relation",
            kinds[col("relation")].alias("kind"),
            "row_count",
            "tests_run",
            "tests_failed",
            lit(progress.has_finished("catalog")).alias("catalog_written"),
        )

    @cached_property
    def _raw(self) -> DataFrame:
        return read_parquet(self.warehouse.spark, self.raw_path)

    def _lookup(self) -> DataFrame:
        return self.warehouse.zone_lookup.read()

    def _seed(self) -> None:
        # The file is fully parsed first, so a malformed one leaves the existing lookup intact.
        self.warehouse.zone_lookup.rewrite(
            read_lookup(self.warehouse.spark, self.lookup_path)
        )

    def _build(self, progress: RunProgress) -> Warehouse:
        return self.warehouse.build(get_build_folder(progress.run))

    def _staged(self, progress: RunProgress) -> DataFrame:
        return with_surrogate_key(
            self._build(progress).table(_STAGED_TRIPS_TABLE).read()
        )

    def _build_tables(self, progress: RunProgress) -> None:
        """Build and release the marts, staging trips once for both the fact table and the tests.

        Long-running steps are journaled separately so that a resumed run can skip them.
        """
        build_warehouse = self._build(progress)
        lookup_df = self._lookup()
        staging_table = build_warehouse.table(_STAGED_TRIPS_TABLE)
        progress.perform("models.staging", lambda: self._stage(staging_table))
        progress.perform(
            "models.facts",
            lambda: build.write_staged_facts(
                build_warehouse, staging_table.read(), lookup_df
            ),
        )
        build.write_dimension(build_warehouse, lookup_df)
        build.write_daily_stats(build_warehouse, build_warehouse.facts.read())
        self.warehouse.release(get_build_folder(progress.run))

    def _stage(self, table: Table) -> None:
        with bounded_writes(self.warehouse.spark):
            table.replace(build.stage_for_facts(self._raw))

    def _test(self, progress: RunProgress) -> bool:
        build_warehouse = self._build(progress)
        return check_marts(
            build_warehouse,
            self._staged(progress),
            self._lookup(),
            get_tests_with_size_hints(build_warehouse),
        ).passed

    def _write_catalog(self, views: dict[str, DataFrame]) -> None:
        """Write one catalog row per column of each relation, with its data type and tests."""
        catalog_rows = []
        for name, relation in RELATIONS.items():
            schema = (
                views[name].schema
                if name in views
                else self.warehouse.table(name).schema()
            )
            for position, field in enumerate(schema, start=1):
                tests = [
                    t.kind
                    for t in MODEL_TESTS
                    if (t.model, t.column) == (name, field.name)
                ]
                column_metadata = (
                    position,
                    field.name,
                    field.dataType.simpleString(),
                    tests,
                )
                catalog_rows.append((name, *relation, *column_metadata))
        catalog_df = create_small_df(
            self.warehouse.spark, catalog_rows, _CATALOG_SCHEMA
        )
        self.warehouse.table("catalog").replace(catalog_df.coalesce(1))
