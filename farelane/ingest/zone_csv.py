"""Seed the zone lookup from CSV, parsing exports strictly and hand-edited files leniently."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

from farelane.functions.labels import first_matching_label
from farelane.schemas import ZONE_LOOKUP_SCHEMA
from farelane.sources.scratch import materialize_and_measure
from farelane.warehouse import Warehouse

log = logging.getLogger(__name__)

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(ZONE_LOOKUP_SCHEMA)) + r"\z"
_ID_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed lookup CSV without altering values, failing on a bad line or header.

    A missing value is read as null, and `""` as an empty string.
    """
    return spark.read.csv(
        path,
        schema=ZONE_LOOKUP_SCHEMA,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        # Spark reads empty strings as null unless nullValue is set to something else.
        nullValue="\0",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one hand-edited file, assumed to be small, as 1-based `line_no` and `line_text`."""
    exploded_lines = posexplode(split("value", "\n")).alias("line_no", "line_text")
    lines_df = spark.read.text(path, wholetext=True).select(exploded_lines)
    return lines_df.withColumn("line_no", col("line_no").cast("long") + 1)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line after the header into a `status` and, if `loaded`, its four fields.

    The other statuses are `malformed` and `bad_id`; empty lines are skipped. Spark's CSV reader
    silently repairs stray quotes, so lines are validated against a strict regex instead.
    """
    header_line_no = lines_df.agg(F.min("line_no")).scalar()
    text = regexp_replace("line_text", r"\r\z", "")
    data_lines_df = lines_df.filter((col("line_no") > header_line_no) & (text != ""))
    fields_df = data_lines_df.select(
        "line_no",
        "line_text",
        text.rlike(_LINE_PATTERN).alias("well_formed"),
        *(
            _unquote(regexp_extract(text, _LINE_PATTERN, group_index)).alias(name)
            for group_index, name in enumerate(ZONE_LOOKUP_SCHEMA.names, start=1)
        ),
    )
    raw_id = col("LocationID")
    location_id = when(raw_id.rlike(_ID_PATTERN), raw_id.try_cast("int"))
    error_conditions = {
        "malformed": ~col("well_formed"),
        "bad_id": raw_id.isNotNull() & location_id.isNull(),
    }
    status = first_matching_label(error_conditions, default="loaded")
    output_cols = {
        "location_id": location_id,
        "borough": col("Borough"),
        "zone": col("Zone"),
        "service_zone": col("service_zone"),
    }
    return fields_df.select(
        "line_no",
        "line_text",
        status.alias("status"),
        *(
            when(status == "loaded", value).alias(name)
            for name, value in output_cols.items()
        ),
    )


def seed_from_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Overwrite the lookup with valid lines, quarantine the rest, and return a per-line report."""
    is_valid = col("status") == "loaded"
    parsed_df, metrics = materialize_and_measure(
        parse_lines(lines_df), refused=count_if(~is_valid)
    )
    if metrics["refused"]:
        log.warning("%d lines of the zone lookup were refused", metrics["refused"])
    zones = parsed_df.filter(is_valid).select(
        "location_id", "borough", "zone", "service_zone"
    )
    warehouse.zone_lookup.replace(
        zones.toDF(*ZONE_LOOKUP_SCHEMA.names).to(ZONE_LOOKUP_SCHEMA)
    )
    rejected_df = parsed_df.filter(~is_valid).select("line_no", "line_text", "status")
    warehouse.table("refused_zone_lines").replace(rejected_df)
    return parsed_df.drop("line_text")


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))
