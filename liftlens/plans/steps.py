"""The steps of the report pipeline as standalone jobs over an export root.

Each function returns the table one step produces, so a step can be inspected, tested or reused on its own: the
validation filters, the typed columns, the segment rows, and the groups of report metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlens.config import TEST_LABEL
from liftlens.functions.timestamps import epoch_seconds
from liftlens.operators import cleaning, cohorts
from liftlens.operators.cohorts import checked_broadcast
from liftlens.operators.ingest import is_mark, valid_arm, valid_user_id
from liftlens.plans import jobs
from liftlens.sources import sinks
from liftlens.sources.tables import ATTRIBUTIONS, MARKS_AND_SPEND, read_table

SEGMENT = ["segment_kind", "segment"]


def select_known_columns(spark: SparkSession, root: str) -> DataFrame:
    """Both exports with only their known columns, by name; free-text payloads are never read."""
    known_m = [f.name for f in MARKS_AND_SPEND.fields]
    known_a = [f.name for f in ATTRIBUTIONS.fields if f.name != "event_value"]
    m = read_table(spark, root, "marks_and_spend").select(*known_m).withColumn("source", F.lit("marks_and_spend"))
    a = read_table(spark, root, "attributions").select(*known_a).withColumn("source", F.lit("attributions"))
    return m.unionByName(a, allowMissingColumns=True)


def valid_arms(spark: SparkSession, root: str) -> DataFrame:
    """Raw marks-and-spend rows labelled exactly 'test' or 'control'."""
    return jobs.raw_marks(spark, root).where(valid_arm(F.col("ab_test_group")))


def valid_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of both exports whose id has exactly 36 characters."""
    return select_known_columns(spark, root).where(valid_user_id(F.col("user_id")))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every export row's text time with its whole UTC epoch seconds."""
    rows = select_known_columns(spark, root).select("source", "audience", "export_date", "ts")
    return rows.withColumn("epoch_seconds", epoch_seconds(F.col("ts")))


def hash_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw ids with their 64-bit keys."""
    return jobs.user_id_hashes(spark, root)


def encode_arms(spark: SparkSession, root: str) -> DataFrame:
    """Valid marks-and-spend rows with the arm as a boolean."""
    return valid_arms(spark, root).select(
        "ts", "user_id", (F.col("ab_test_group") == TEST_LABEL).alias("is_test"), "campaign_id", "audience", "export_date"
    )


def mark_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid, typed mark rows, without the event type."""
    return jobs.marks(spark, root).where(is_mark()).drop("event_type", "cost_eur")


def filter_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned marks and spend of the campaigns each named group lists, tagged with the group."""
    marks = jobs.marks(spark, root)
    groups = jobs.groups(spark, root).select("segment", "campaign_id").distinct()
    joined = marks.join(checked_broadcast(groups, groups, cohorts.MAX_BROADCAST_GROUP_ROWS), "campaign_id")
    return cleaning.remove_double_marked(marks, jobs.SETTINGS.skew, joined).select(
        "campaign_id", "ts", "user_id", "user_key", "is_test", "cost_eur", "event_type", "audience", "export_date", "segment"
    )


def expand_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per-(user, campaign) summaries of cleaned rows, once for every segment they belong to."""
    segmented = cohorts.expand_segments(jobs.clean_summary(spark, root), jobs.groups(spark, root))
    return segmented.select(
        *SEGMENT,
        "user_id",
        "campaign_id",
        cohorts.code_ts(F.col("first_mark")).alias("first_mark_ts"),
        cohorts.code_is_test(F.col("first_mark")).alias("first_mark_is_test"),
        "spend",
    )


def arm_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct members of each arm per audience and export day, before any file is written."""
    return sinks.arm_members(jobs.marks(spark, root))


def union_exports(spark: SparkSession, root: str) -> DataFrame:
    """Both exports as one table by column name, with the columns the other source lacks as NULL."""
    return select_known_columns(spark, root)


def _report_columns(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return jobs.report(spark, root).select(*SEGMENT, *columns)


def scaled_control(spark: SparkSession, root: str) -> DataFrame:
    return _report_columns(spark, root, ["arm_ratio", "scaled_control_conversions", "scaled_control_revenue"])


def incremental_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _report_columns(spark, root, ["incremental_conversions", "incremental_converters", "incremental_revenue"])


def cost_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return _report_columns(spark, root, ["iroas", "icpa", "cost_per_incremental_converter"])


def conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    return _report_columns(
        spark,
        root,
        ["test_revenue_per_conversion", "control_revenue_per_conversion", "test_cvr", "control_cvr", "cvr_lift"],
    )


def chi_squared_test(spark: SparkSession, root: str) -> DataFrame:
    return _report_columns(spark, root, ["chi2", "p_value"])


def bonferroni(spark: SparkSession, root: str) -> DataFrame:
    return _report_columns(spark, root, ["hypotheses", "p_value", "significant"])

