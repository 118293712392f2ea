"""Manual or scheduled full refresh of the raw table from monthly deliveries."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from farelane.ingest.conform import conform_to_schema, match_by_position
from farelane.ingest.deliveries import SPARK_ERRORS, DeliveryError, DeliveryFolder
from farelane.ingest.incremental import get_load_journal
from farelane.operators.frames import create_small_df, union_all
from farelane.schemas import RAW_TRIPS_SCHEMA
from farelane.sources.tables import Table

log = logging.getLogger(__name__)

_ATTEMPT_SCHEMA = (
    "attempt int, source_month string, fetched boolean, readable boolean, file_rows long, "
    "attempt_ok boolean, table_rows long"
)


def load_months(
    folder: DeliveryFolder,
    months: Sequence[str],
    table: Table,
    skip_missing: bool = True,
) -> DataFrame:
    """Overwrite `table` with the given months and return a per-month load report.

    The first available delivery defines the schema; later ones are matched by column position.
    Each row is tagged with its `source_month`. A missing month is skipped with a warning if
    `skip_missing` is set; otherwise it raises before the existing table is modified.
    """
    months = list(dict.fromkeys(months))
    available_months = set(folder.names())
    deliveries = {}
    for month in months:
        if skip_missing and month not in available_months:
            log.warning(
                "delivery %s is missing from %s and is skipped", month, folder.folder
            )
        else:
            deliveries[month] = folder.read(month)
    table.replace(
        _union_by_position(deliveries)
        if deliveries
        else create_small_df(table.spark, [], RAW_TRIPS_SCHEMA)
    )
    get_load_journal(table).record(deliveries=list(deliveries))

    status_df = create_small_df(
        table.spark,
        [(month, "loaded" if month in deliveries else "missing") for month in months],
        "source_month string, status string",
    )
    totals_df = (
        table.read()
        .groupBy("source_month")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.sum("total_amount").alias("amount_loaded"),
        )
    )
    return (
        status_df.join(totals_df, "source_month", "left")
        .fillna({"rows_loaded": 0})
        .withColumn("table_rows", F.sum("rows_loaded").over(Window.partitionBy()))
    )


def _union_by_position(deliveries: dict[str, DataFrame]) -> DataFrame:
    schema = next(iter(deliveries.values())).schema
    return union_all(
        conform_to_schema(
            month, df, match_by_position(month, df.schema, schema)
        ).withColumn("source_month", lit(month))
        for month, df in deliveries.items()
    )


def ingest_months(
    source: DeliveryFolder,
    landing: DeliveryFolder,
    months: Sequence[str],
    table: Table,
    max_retries: int = 1,
) -> DataFrame:
    """Fetch the months missing from `landing`, then overwrite `table` with all requested months.

    A missing or unreadable delivery fails the attempt. Each retry also re-fetches unreadable
    deliveries, and the last error is raised once retries are exhausted. Returns one row per
    attempt and month.
    """
    history, unreadable = [], set()
    for attempt in range(1, max_retries + 2):
        available = set(landing.names()) - unreadable
        fetched = {
            m
            for m in months
            if m not in available and _fetch_delivery(source, landing, m)
        }
        try:
            report_df = load_months(landing, months, table, skip_missing=False)
            row_counts = dict(report_df.select("source_month", "rows_loaded").collect())
            total_rows = sum(row_counts.values())
        except (DeliveryError, *SPARK_ERRORS) as error:
            if attempt > max_retries:
                raise
            log.warning("attempt %d failed and is retried: %s", attempt, error)
            row_counts, total_rows = {
                month: landing.count_if_readable(month) for month in months
            }, None
        unreadable = {month for month, count in row_counts.items() if count is None}
        succeeded = total_rows is not None
        history += [
            (
                attempt,
                m,
                m in fetched,
                m not in unreadable,
                count,
                succeeded,
                total_rows,
            )
            for m, count in row_counts.items()
        ]
        if succeeded:
            break
    return create_small_df(table.spark, history, _ATTEMPT_SCHEMA)


def _fetch_delivery(
    source: DeliveryFolder, landing: DeliveryFolder, month: str
) -> bool:
    """Copy a delivery with a Spark job. On failure, return False and let the load step raise."""
    try:
        landing.land(month, source.read(month))
    except (DeliveryError, *SPARK_ERRORS) as error:
        log.warning("delivery %s could not be fetched: %s", month, error)
        return False
    return True
