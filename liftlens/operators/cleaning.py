"""Users enrolled in both arms, and their removal.

A user marked as both test and control cannot be attributed to either arm, so every row of such a user is
removed before any metric, spend included. Arms are judged from mark rows only, across all campaigns, audiences
and days.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.config import SkewSettings
from liftlens.operators.ingest import is_mark
from liftlens.operators.skew import skew_safe_join

log = logging.getLogger(__name__)

USER = ["user_key", "user_id"]


def double_marked_users(curated_marks: DataFrame) -> DataFrame:
    """One row per user with valid mark rows in both arms: mark counts by arm and the first mark time."""
    return (
        curated_marks.where(is_mark())
        .groupBy(*USER)
        .agg(
            F.count(F.lit(1)).alias("marks"),
            F.count_if(F.col("is_test")).alias("test_marks"),
            F.count_if(~F.col("is_test")).alias("control_marks"),
            F.min("ts").alias("first_ts"),
        )
        .where((F.col("test_marks") > 0) & (F.col("control_marks") > 0))
    )


def double_mark_rate(curated_marks: DataFrame) -> DataFrame:
    """One row: double-marked users, all distinct users on any valid row, and the percentage."""
    per_user = curated_marks.groupBy(*USER).agg(
        F.bool_or(is_mark() & F.col("is_test")).alias("has_test"),
        F.bool_or(is_mark() & ~F.col("is_test")).alias("has_control"),
    )
    return per_user.agg(
        F.count_if(F.col("has_test") & F.col("has_control")).alias("double_marked"),
        F.count(F.lit(1)).alias("all_users"),
    ).select(
        "double_marked",
        "all_users",
        F.when(F.col("all_users") > 0, F.lit(100.0) * F.col("double_marked") / F.col("all_users")).alias(
            "percentage"
        ),
    )


def remove_double_marked(
    curated_marks: DataFrame, skew: SkewSettings | None = None, rows: DataFrame | None = None
) -> DataFrame:
    """All rows of users who are not double-marked; rows of users without any mark stay.

    Where only some rows or columns are wanted, give them as ``rows``: the join then carries nothing else, and their
    filters reach the scan. Arms are judged from all of ``curated_marks`` in any case.
    """
    doubles = double_marked_users(curated_marks).select(*USER)
    return skew_safe_join(curated_marks if rows is None else rows, doubles, USER, "left_anti", skew)


def log_removed(counts: dict) -> dict:
    """Log the number and percentage of users removed for being marked in both arms."""
    doubles, users = counts.get("double_marked") or 0, counts.get("all_users") or 0
    pct = 100.0 * doubles / users if users else None
    log.warning(
        "removing %s users marked in both arms out of %s users (%s%%)",
        doubles,
        users,
        None if pct is None else round(pct, 3),
    )
    return {"double_marked": doubles, "all_users": users, "percentage": pct}


def log_double_mark_rate(curated_marks: DataFrame) -> dict:
    """Compute the double-mark rate (one small aggregate), log it, and return it."""
    row = double_mark_rate(curated_marks).first()
    return log_removed(row.asDict() if row is not None else {})
