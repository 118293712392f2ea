"""Incremental sums and means that support retractions.

Subtraction cannot undo adding a NaN, an infinity or a very large number. These amounts are kept out
of the running sum and counted per value instead, so a row and its retraction cancel exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

# Retracting an amount below this leaves a rounding error of less than a millionth of a cent.
_LARGE_AMOUNT_THRESHOLD = 1e6


@dataclass(frozen=True)
class IncrementalAggregator:
    """Maintains row counts and aggregates of the `amounts` columns, grouped by `per`."""

    per: Sequence[str]
    amounts: Sequence[str] = ()

    def entries(self, df: DataFrame, sign_col: str) -> DataFrame:
        """Convert rows to signed deltas. `sign_col` is 1 to add a row or -1 to retract one."""
        sign = col(sign_col).cast("long")
        columns = [sign.alias("rows")]
        for name in self.amounts:
            amount = col(name)
            is_below_threshold = F.abs(amount) < _LARGE_AMOUNT_THRESHOLD
            columns += [
                when(~is_below_threshold, amount).alias(f"{name}_outsized"),
                when(is_below_threshold, sign * amount).alias(f"{name}_sum"),
                when(amount.isNotNull(), sign).otherwise(0).alias(f"{name}_count"),
            ]
        return df.select(*self.per, *columns)

    def balances(self, entries: DataFrame) -> DataFrame:
        """Sum `entries` into partial aggregates, which can be reused as entries in a later run."""
        large_amount_cols = [f"{name}_outsized" for name in self.amounts]
        additive_cols = [
            name
            for name in entries.columns
            if name not in (*self.per, *large_amount_cols)
        ]
        grouped = entries.groupBy(*self.per, *large_amount_cols)
        return grouped.agg(*(F.sum(name).alias(name) for name in additive_cols)).filter(
            col("rows") != 0
        )

    def totals(self, balances: DataFrame) -> DataFrame:
        """Return each group's `rows` count and the `sum_...` and `avg_...` of non-null amounts."""
        columns = [column for name in self.amounts for column in _sum_and_mean(name)]
        return balances.groupBy(*self.per).agg(F.sum("rows").alias("rows"), *columns)


def _sum_and_mean(name: str) -> tuple[Column, Column]:
    count = F.sum(f"{name}_count")
    total = F.sum(coalesce(col(f"{name}_outsized") * col("rows"), f"{name}_sum"))
    return (
        when(count > 0, total).alias(f"sum_{name}"),
        try_divide(total, count).alias(f"avg_{name}"),
    )
