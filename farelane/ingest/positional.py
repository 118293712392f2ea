"""Append deliveries by column position, loading or rejecting each delivery as a whole."""

import logging
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from farelane.ingest.conform import (
    conform_to_schema,
    match_by_position,
    validate_castable,
)
from farelane.ingest.deliveries import DeliveryError
from farelane.operators.frames import union_all
from farelane.sources.tables import Table

log = logging.getLogger(__name__)


def append_delivery(table: Table, name: str, delivery_df: DataFrame) -> DataFrame:
    """Append a delivery, matching columns by position, and return the newly written rows.

    If any value cannot be cast to its target type, the delivery is rejected before any write.
    """
    existing_df = table.read()
    matches = match_by_position(name, delivery_df.schema, existing_df.schema)
    validate_castable(name, delivery_df, matches)
    existing_files = set(existing_df.inputFiles())
    updated_df = table.append(conform_to_schema(name, delivery_df, matches)).read()
    new_files = set(updated_df.inputFiles()) - existing_files
    return table.spark.read.schema(updated_df.schema).parquet(*map(unquote, new_files))


def load_by_position(table: Table, deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Recreate `table` with the first delivery's schema, then append each delivery in order.

    A rejected delivery does not block later ones. Returns one row per delivery with its row
    counts, stored passenger total, table row count after the load, and any error in `refusal`.
    """
    table.replace(next(iter(deliveries.values())).limit(0))
    return union_all(
        [_try_append_delivery(table, name, df) for name, df in deliveries.items()]
    )


def _try_append_delivery(table: Table, name: str, delivery_df: DataFrame) -> DataFrame:
    try:
        loaded_df, rejection_reason = append_delivery(table, name, delivery_df), None
    except DeliveryError as error:
        log.warning("refused: %s", error)
        loaded_df, rejection_reason = table.read().limit(0), str(error)
    return loaded_df.agg(
        lit(name).alias("delivery"),
        lit("refused" if rejection_reason else "loaded").alias("status"),
        lit(delivery_df.count()).cast("long").alias("rows_offered"),
        count("*").alias("rows_loaded"),
        F.sum("passenger_count").alias("passenger_sum"),
        lit(table.read().count()).cast("long").alias("table_rows"),
        lit(rejection_reason).cast("string").alias("refusal"),
    )
