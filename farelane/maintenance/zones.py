"""Apply the zone lookup's revision log to the zone dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from farelane.functions.labels import first_matching_label
from farelane.models.marts import build_zone_dimension
from farelane.models.staging import stage_zones
from farelane.operators.frames import upsert
from farelane.operators.ranking import top_k
from farelane.sources.scratch import materialize
from farelane.warehouse import Warehouse


def get_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions that have a valid zone and an effective date, as staged zones."""
    dated = revisions.filter(col("effective_date").isNotNull())
    return stage_zones(dated, "effective_date", "revision_id")


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions that fail validation, in their raw form."""
    return revisions.join(get_valid_revisions(revisions), "revision_id", "left_anti")


def build_zone_history(revisions: DataFrame) -> DataFrame:
    """Return one zone version per location and effective date, keeping the highest revision id."""
    keys = ("location_id", "effective_date")
    return top_k(get_valid_revisions(revisions), [desc("revision_id")], 1, keys).drop(
        "position"
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each location's latest revision by effective date, as a dimension row."""
    newest_first = [desc("effective_date"), desc("revision_id")]
    return build_zone_dimension(
        top_k(get_valid_revisions(revisions), newest_first, 1, ["location_id"])
    )


def apply_revisions(dimension: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the dimension with each location's latest revision upserted."""
    return upsert(dimension, get_latest_revisions(revisions), ["location_id"])


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into the stored dimension, and quarantine invalid ones in a separate table.

    Returns the dimension with each zone's `action`: `inserted`, `updated` or `kept`.
    """
    warehouse.table("unusable_zone_revisions").replace(get_invalid_revisions(revisions))
    stored = warehouse.dimension.read()
    attributes = struct("borough", "zone", "service_zone")
    actions = {
        "inserted": col("before").isNull(),
        "updated": col("before") != attributes,
    }
    merged = materialize(
        apply_revisions(stored, revisions)
        .join(
            stored.select("location_id", attributes.alias("before")),
            "location_id",
            "left",
        )
        .withColumn("action", first_matching_label(actions, default="kept"))
    )
    written = warehouse.dimension.replace(merged.select(*stored.columns)).read()
    return written.join(merged.select("location_id", "action"), "location_id")
