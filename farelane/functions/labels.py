"""Map codes and conditions to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none match."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(default))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order, as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def decode(
    code: Column, codes: Mapping[str, int], default: str | None = None
) -> Column:
    """Map `code` to its label in `codes`, returning `default` for null or unmapped codes."""
    return first_matching_label(
        {label: code == value for label, value in codes.items()}, default
    )
