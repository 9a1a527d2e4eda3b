"""Validation and typing of the raw exports.

Raw rows carry text times, text device ids and text arm labels. Valid rows become typed rows: epoch seconds, the
raw id plus its 64-bit key, and a boolean arm. Filters come first so that the parquet scan can skip data and the
hash is only computed for rows that are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.config import (
    CONTROL_LABEL,
    MARK_EVENT,
    SPEND_EVENT,
    TEST_LABEL,
    USER_ID_LENGTH,
    SkewSettings,
)
from liftlens.functions.hashing import user_key
from liftlens.functions.timestamps import epoch_seconds, parsed_datetime
from liftlens.operators.skew import skew_safe_join

CURATED_MARKS_COLUMNS = [
    "ts",
    "user_id",
    "user_key",
    "is_test",
    "campaign_id",
    "cost_eur",
    "event_type",
    "audience",
    "export_date",
]
CURATED_EVENT_COLUMNS = ["ts", "user_id", "user_key", "revenue_eur", "appsflyer_deduplicated", "audience", "export_date"]


def valid_user_id(user_id: Column) -> Column:
    """Exactly 36 characters; no trimming or case folding, NULL is invalid."""
    return user_id.isNotNull() & (F.length(user_id) == USER_ID_LENGTH)


def valid_arm(label: Column) -> Column:
    """Exactly 'test' or 'control'; case and white space matter."""
    return label.isin(TEST_LABEL, CONTROL_LABEL)


def is_mark(event_type: Column | None = None) -> Column:
    return (F.col("event_type") if event_type is None else event_type) == MARK_EVENT


def is_spend(event_type: Column | None = None) -> Column:
    return (F.col("event_type") if event_type is None else event_type) == SPEND_EVENT


def curate_marks_and_spend(raw: DataFrame, on_bad_ts: str = "fail") -> DataFrame:
    """Valid marks-and-spend rows, typed. Repeated lines stay: each input line is one output row."""
    return raw.where(valid_arm(F.col("ab_test_group")) & valid_user_id(F.col("user_id"))).select(
        epoch_seconds(F.col("ts"), on_bad_ts).alias("ts"),
        F.col("user_id"),
        user_key(F.col("user_id")).alias("user_key"),
        (F.col("ab_test_group") == TEST_LABEL).alias("is_test"),
        F.col("campaign_id"),
        F.col("cost_eur"),
        F.col("event_type"),
        F.col("audience"),
        F.col("export_date"),
    )


def upgrade_legacy(legacy: DataFrame, on_bad_ts: str = "fail") -> DataFrame:
    """Old curated copies with text ids and times in the current layout. Nothing is filtered; extra columns go."""
    return legacy.select(
        epoch_seconds(F.col("ts"), on_bad_ts).alias("ts"),
        F.col("user_id"),
        user_key(F.col("user_id")).alias("user_key"),
        (F.col("ab_test_group") == TEST_LABEL).alias("is_test"),
        F.col("campaign_id"),
        F.col("cost_eur"),
        F.col("event_type"),
        F.col("audience"),
        F.col("export_date"),
    )


def curate_revenue_events(raw: DataFrame, revenue_event: str = "purchase", on_bad_ts: str = "fail") -> DataFrame:
    """App events named exactly ``revenue_event`` with a valid id, typed; marked or not."""
    flag = (
        F.col("appsflyer_deduplicated")
        if "appsflyer_deduplicated" in raw.columns
        else F.lit(None).cast("boolean")
    )
    return raw.where((F.col("partner_event") == revenue_event) & valid_user_id(F.col("user_id"))).select(
        epoch_seconds(F.col("ts"), on_bad_ts).alias("ts"),
        F.col("user_id"),
        user_key(F.col("user_id")).alias("user_key"),
        F.col("revenue_eur"),
        flag.alias("appsflyer_deduplicated"),
        F.col("audience"),
        F.col("export_date"),
    )


def marked_users(curated_marks: DataFrame) -> DataFrame:
    """Distinct ids with at least one valid mark row, in either arm (users marked in both arms included)."""
    return curated_marks.where(is_mark()).select("user_key", "user_id").distinct()


def revenue_events_of_marked_users(
    events: DataFrame, curated_marks: DataFrame, skew: SkewSettings | None = None
) -> DataFrame:
    """Keep curated revenue events whose id equals a marked user's id as text.

    The semi join is keyed by the 64-bit key and checks the text too. Events of hot ids are salted so that
    one device id cannot hold up a single task.
    """
    marked = marked_users(curated_marks)
    return skew_safe_join(events, marked, ["user_key", "user_id"], "left_semi", skew)


def quarantine_marks_and_spend(raw: DataFrame) -> DataFrame:
    """Rows of marks and spend that fail validation, with the first failing check as the reason."""
    reason = (
        F.when(~valid_user_id(F.col("user_id")), F.lit("bad_user_id"))
        .when(~valid_arm(F.col("ab_test_group")) | F.col("ab_test_group").isNull(), F.lit("bad_arm"))
        .when(parsed_datetime(F.col("ts")).isNull(), F.lit("bad_ts"))
    )
    return _quarantine(raw, reason, "marks_and_spend")


def quarantine_attributions(raw: DataFrame) -> DataFrame:
    """App event rows with an invalid id or time. Other event names are not failures."""
    reason = F.when(~valid_user_id(F.col("user_id")), F.lit("bad_user_id")).when(
        parsed_datetime(F.col("ts")).isNull(), F.lit("bad_ts")
    )
    return _quarantine(raw, reason, "attributions")


def _quarantine(raw: DataFrame, reason: Column, source: str) -> DataFrame:
    return (
        raw.select(
            F.lit(source).alias("source"),
            reason.alias("reason"),
            F.col("ts"),
            F.col("user_id"),
            F.col("audience"),
            F.col("export_date"),
        )
        .where(F.col("reason").isNotNull())
    )
