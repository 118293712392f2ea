"""Declarative data quality tests for model columns.

Each test flags rows as candidate failures. The flagged values of all tests and models are then
counted in a single aggregation that scans each model once, regardless of how many tests it has.
Uniqueness tests pre-scan the column on large models to reduce the number of candidates.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    stack,
    struct,
    unhex,
    when,
)

from farelane.operators.frames import create_small_df, union_all
from farelane.operators.joins import broadcast_if_small
from farelane.operators.repeats import flag_possible_duplicates
from farelane.sources.tables import Table

Models = Mapping[str, DataFrame]

_LABELS_SCHEMA = "model string, column_name string, test string"
_RESULTS_SCHEMA = f"{_LABELS_SCHEMA}, failures long, passed boolean, model_rows long"
_FAILING_VALUES_SCHEMA = f"{_LABELS_SCHEMA}, value string, occurrences long"


@dataclass(frozen=True)
class Expectation(ABC):
    """A constraint on one column of a model. Only `NotNull` treats nulls as failures."""

    kind: ClassVar[str]
    model: str
    column: str

    @abstractmethod
    def flag(self, df: DataFrame, flag_col: str, models: Models) -> DataFrame:
        """Add a boolean column `flag_col` that marks candidate failures."""

    def failures(self, occurrences: Column) -> Column:
        """Return the failure count for a flagged value. Defaults to one per occurrence."""
        return occurrences


class NotNull(Expectation):
    """Checks that the column contains no nulls."""

    kind = "not_null"

    def flag(self, df: DataFrame, flag_col: str, models: Models) -> DataFrame:
        return df.withColumn(flag_col, col(self.column).isNull())


@dataclass(frozen=True)
class Relationship(Expectation):
    """Checks referential integrity: every value must exist in a column of the parent model."""

    kind = "relationships"
    parent: str
    parent_column: str

    def flag(self, df: DataFrame, flag_col: str, models: Models) -> DataFrame:
        parent_keys_df = (
            models[self.parent]
            .select(col(self.parent_column).alias(flag_col))
            .distinct()
        )
        joined_df = df.join(
            broadcast_if_small(parent_keys_df),
            col(self.column) == col(flag_col),
            "left",
        )
        return joined_df.withColumn(
            flag_col, col(self.column).isNotNull() & col(flag_col).isNull()
        )


@dataclass(frozen=True)
class Unique(Expectation):
    """Checks uniqueness. Each duplicated value counts as one failure, however often it occurs.

    Passing the model's approximate row count as `size` saves a scan and never affects the result.
    """

    kind = "unique"
    size: int | None = field(default=None, compare=False)

    def flag(self, df: DataFrame, flag_col: str, models: Models) -> DataFrame:
        return flag_possible_duplicates(df, self.column, flag_col, self.size)

    def failures(self, occurrences: Column) -> Column:
        return (occurrences > 1).cast("long")


@dataclass(frozen=True)
class AcceptedValues(Expectation):
    """Checks for an exact match in `values`. Each distinct invalid value counts as one failure."""

    kind = "accepted_values"
    values: tuple[object, ...]

    def flag(self, df: DataFrame, flag_col: str, models: Models) -> DataFrame:
        return df.withColumn(flag_col, ~col(self.column).isin(*self.values))

    def failures(self, occurrences: Column) -> Column:
        return lit(1)


@dataclass(frozen=True)
class ValidationResult:
    """The stored `results` of validating `models`, and the expectations that `failed`."""

    results: DataFrame
    models: Models
    failed: Sequence[Expectation]
    model_rows: Mapping[str, int]

    @property
    def passed(self) -> bool:
        """Whether all expectations passed."""
        return not self.failed

    def failing_values(self) -> DataFrame:
        """Return each failing value as a string, with its row count."""
        if self.passed:
            return create_small_df(
                self.results.sparkSession, [], _FAILING_VALUES_SCHEMA
            )
        labels = array(
            *(
                struct(
                    lit(expectation.model).alias("model"),
                    lit(expectation.column).alias("column_name"),
                    lit(expectation.kind).alias("test"),
                )
                for expectation in self.failed
            )
        )
        return (
            _find_candidate_failures(self.models, self.failed)
            .filter(col("failures") > 0)
            .withColumn("label", labels[col("counter")])
            .select("label.*", "value", "occurrences")
        )


def evaluate_expectations(
    models: Models, expectations: Sequence[Expectation], results_table: Table
) -> ValidationResult:
    """Eagerly evaluate all `expectations`, even if some fail, and overwrite `results_table`.

    The table has one row per expectation with its `failures`, whether it `passed`, and the
    number of rows evaluated (`model_rows`).
    """
    if not expectations:
        raise ValueError("there are no expectations to check")
    by_counter = _find_candidate_failures(models, expectations).groupBy("counter")
    totals_df = by_counter.agg(coalesce(F.sum("failures"), F.sum("occurrences")))
    totals = dict(totals_df.collect())
    row_counts = {
        model: totals.get(counter_id, 0)
        for model, counter_id in _get_row_counter_ids(expectations).items()
    }
    outcomes = [
        (test, totals.get(counter_id, 0))
        for counter_id, test in enumerate(expectations)
    ]
    result_rows = [
        (
            test.model,
            test.column,
            test.kind,
            failures,
            not failures,
            row_counts[test.model],
        )
        for test, failures in outcomes
    ]
    results_table.replace(
        create_small_df(results_table.spark, result_rows, _RESULTS_SCHEMA).coalesce(1)
    )
    failed_tests = [test for test, failures in outcomes if failures]
    return ValidationResult(results_table.read(), models, failed_tests, row_counts)


def _get_row_counter_ids(expectations: Sequence[Expectation]) -> dict[str, int]:
    """Assign each model a row counter ID after the expectations' IDs, which are list indices."""
    model_names = dict.fromkeys(expectation.model for expectation in expectations)
    return {
        model: counter_id
        for counter_id, model in enumerate(model_names, start=len(expectations))
    }


def _find_candidate_failures(
    models: Models, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return the `occurrences` and `failures` for each `counter` and flagged `value`."""
    candidates_df = union_all(
        _get_model_candidate_failures(model, row_counter_id, models, expectations)
        for model, row_counter_id in _get_row_counter_ids(expectations).items()
    )
    failure_exprs = (
        when(col("counter") == counter_id, expectation.failures(col("occurrences")))
        for counter_id, expectation in enumerate(expectations)
    )
    return _count_occurrences(candidates_df).withColumn(
        "failures", coalesce(*failure_exprs)
    )


def _count_occurrences(candidates_df: DataFrame) -> DataFrame:
    """Count `occurrences` by `counter` and `value`.

    Nearly all values are hex MD5 keys, which are losslessly packed into 16 bytes for the shuffle.
    """
    digest = when(col("value").rlike(r"\A[0-9a-f]{32}\z"), unhex("value"))
    non_digest = when(col("digest").isNull(), col("value")).alias("other")
    counts_df = (
        candidates_df.withColumn("digest", digest)
        .groupBy("counter", "digest", non_digest)
        .count()
    )
    value = coalesce("other", lower(F.hex("digest"))).alias("value")
    return counts_df.select("counter", value, col("count").alias("occurrences"))


def _get_model_candidate_failures(
    model: str, row_counter_id: int, models: Models, expectations: Sequence[Expectation]
) -> DataFrame:
    """For each row of `model`, emit a (`counter`, `value`) per flag set and one for row counts."""
    df = models[model]
    stack_args = [lit(row_counter_id), lit(None).cast("string")]
    for counter_id, expectation in enumerate(expectations):
        if expectation.model == model:
            flag_col = f"_suspect_{counter_id}"
            df = expectation.flag(df, flag_col, models)
            value = col(expectation.column).cast("string")
            stack_args += [when(col(flag_col), counter_id), when(col(flag_col), value)]
    stacked_df = df.select(
        stack(lit(len(stack_args) // 2), *stack_args).alias("counter", "value")
    )
    return stacked_df.filter(col("counter").isNotNull())
