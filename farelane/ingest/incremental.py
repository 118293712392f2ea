"""Incrementally load each delivery exactly once, even if runs are repeated or interrupted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from farelane.ingest.conform import union_deliveries
from farelane.ingest.deliveries import DeliveryFolder
from farelane.operators.frames import create_small_df
from farelane.schemas import RAW_TRIPS_SCHEMA
from farelane.sources.journal import Journal
from farelane.sources.scratch import checkpoint
from farelane.sources.tables import Table
from farelane.warehouse import Warehouse


def get_load_journal(raw_table: Table) -> Journal:
    """Return the load journal. It is stored in the table directory, so a full refresh resets it."""
    return Journal(raw_table.spark, f"{raw_table.path}/_loads")


def get_loaded_deliveries(raw_table: Table) -> set[str]:
    """Return the names of fully loaded deliveries that have not since been withdrawn."""
    loaded = set()
    for entry in get_load_journal(raw_table).entries():
        loaded = loaded.union(entry.get("deliveries", ())).difference(
            entry.get("withdrawn", ())
        )
    return loaded


def load_new_deliveries(landing: DeliveryFolder, warehouse: Warehouse) -> DataFrame:
    """Load deliveries from `landing` into the raw table, skipping those recorded as loaded.

    Each delivery is written to its own partition and recorded in the journal only afterwards. If
    a run fails in between, the retry overwrites that partition, so no rows are lost or duplicated.

    Returns one row per delivery in `landing`, with the `action` taken and the row counts of the
    delivery and the table.
    """
    raw_table = warehouse.raw_trips
    available = landing.names()
    loaded = get_loaded_deliveries(raw_table)
    pending = [name for name in available if name not in loaded]
    if pending:
        deliveries = {name: landing.read(name).drop("source_month") for name in pending}
        raw_table.replace_partitions(union_deliveries(deliveries))
        get_load_journal(raw_table).record(deliveries=pending)
    elif not raw_table.exists():
        raw_table.replace(create_small_df(warehouse.spark, [], RAW_TRIPS_SCHEMA))

    actions_df = create_small_df(
        warehouse.spark,
        [(name, "loaded" if name in pending else "skipped") for name in available],
        "delivery string, action string",
    )
    counts_df = checkpoint(
        raw_table.read().groupBy(col("source_month").alias("delivery")).count()
    )
    return actions_df.join(counts_df, "delivery", "left").select(
        "delivery",
        "action",
        coalesce("count", lit(0)).alias("delivery_rows"),
        coalesce(counts_df.agg(F.sum("count")).scalar(), lit(0)).alias("table_rows"),
    )
