"""Write-audit-publish: release all marts atomically, and only after their tests pass."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from farelane.models import build
from farelane.models.staging import with_surrogate_key
from farelane.operators.frames import union_all
from farelane.quality.expectations import ValidationResult
from farelane.quality.suite import check_marts, get_tests_with_size_hints
from farelane.sources.scratch import materialize
from farelane.sources.writing import bounded_writes
from farelane.warehouse import RELEASE_JOURNAL, Warehouse


@dataclass(frozen=True)
class PublishAttempt:
    """A publish attempt's candidate marts, validation result, and the marts live afterwards."""

    number: int
    candidate: Warehouse
    verdict: ValidationResult
    live: Warehouse | None

    def report(self) -> DataFrame:
        """Return candidate and live row counts per mart. `live_rows` is null if nothing is live."""
        live_marts = build.read_marts(self.live) if self.live else {}

        def count_live_rows(mart: str) -> Column:
            return (
                live_marts[mart].agg(count("*")).scalar()
                if live_marts
                else lit(None).cast("long")
            )

        validation = self.verdict
        single_row_df = self.candidate.spark.range(1, numPartitions=1)
        return union_all(
            single_row_df.select(
                lit(self.number).alias("attempt"),
                lit(mart).alias("mart"),
                lit(validation.model_rows[mart]).cast("long").alias("candidate_rows"),
                lit(len(validation.failed)).alias("tests_failed"),
                lit(validation.passed).alias("published"),
                count_live_rows(mart).alias("live_rows"),
            )
            for mart in build.MARTS
        )


def publish(
    warehouse: Warehouse, raw_df: DataFrame, lookup_df: DataFrame
) -> PublishAttempt:
    """Build candidate marts in an isolated folder, test them, and publish them if all tests pass.

    Publishing is atomic: a single journal entry points readers at that folder, so no data moves
    and all marts switch together. Test results are stored with each candidate.
    """
    journal = warehouse.journal(RELEASE_JOURNAL)
    attempts = (
        entry["attempt"] for entry in journal.newest_first() if "attempt" in entry
    )
    attempt_number = next(attempts, 0) + 1
    journal.record(attempt=attempt_number, event="begun")

    folder = f"candidates/{attempt_number:06d}"
    candidate = warehouse.build(folder)
    with bounded_writes(raw_df.sparkSession):
        trips_df = materialize(build.stage_for_facts(raw_df), compact=True)
    fact_table = build.write_staged_facts(candidate, trips_df, lookup_df)
    build.write_dimension(candidate, lookup_df)
    build.write_daily_stats(candidate, fact_table.read())
    validation = check_marts(
        candidate,
        with_surrogate_key(trips_df),
        lookup_df,
        get_tests_with_size_hints(candidate),
    )

    if validation.passed:
        warehouse.release(folder, attempt=attempt_number)
    else:
        journal.record(attempt=attempt_number, event="rejected")
    return PublishAttempt(attempt_number, candidate, validation, warehouse.released())
