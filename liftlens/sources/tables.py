"""Fixed schemas of the export tables and readers for them.

Exports are always read with these schemas, never inferred: a column that is missing from a file reads as NULL,
and columns outside the schema are never loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKS_AND_SPEND = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ab_test_group", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("cost_eur", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("audience", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)

ATTRIBUTIONS = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("partner_event", T.StringType()),
        T.StructField("revenue_eur", T.LongType()),
        T.StructField("appsflyer_deduplicated", T.BooleanType()),
        T.StructField("event_value", T.StringType()),
        T.StructField("audience", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)

LEGACY_MARKS_AND_SPEND = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ab_test_group", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("cost_eur", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ingest_batch", T.StringType()),
        T.StructField("audience", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)

EXPERIMENTS = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("audience", T.StringType()),
        T.StructField("control_share", T.DoubleType()),
        T.StructField("reshuffle_date", T.DateType()),
        T.StructField("salt", T.LongType()),
    ]
)

ASSIGNMENT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

CAMPAIGN_GROUPS = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
    ]
)

ERASURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

#: Export files delivered again, as lines of text with their file's header.
CORRECTED_EXPORTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("audience", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("export_date", T.DateType()),
        T.StructField("header", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

#: Curated marks and spend: typed, validated rows.
CURATED_MARKS_AND_SPEND = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_key", T.LongType()),
        T.StructField("is_test", T.BooleanType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("cost_eur", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("audience", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)

#: Curated revenue events.
CURATED_ATTRIBUTIONS = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_key", T.LongType()),
        T.StructField("revenue_eur", T.LongType()),
        T.StructField("appsflyer_deduplicated", T.BooleanType()),
        T.StructField("audience", T.StringType()),
        T.StructField("export_date", T.DateType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "marks_and_spend": MARKS_AND_SPEND,
    "attributions": ATTRIBUTIONS,
    "legacy_marks_and_spend": LEGACY_MARKS_AND_SPEND,
    "experiments": EXPERIMENTS,
    "assignment_requests": ASSIGNMENT_REQUESTS,
    "campaign_groups": CAMPAIGN_GROUPS,
    "corrected_exports": CORRECTED_EXPORTS,
    "erasure_requests": ERASURE_REQUESTS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
