"""Cohorts: first marks, report segments and the purchases that count as conversions.

Everything starts from a per-(user, campaign) summary of the cleaned marks and spend. It is computed with one
partially aggregated shuffle, so a hot id or a hot campaign costs one row per task and campaign, never a task full
of raw rows. A first mark is encoded as ``ts * 2 + is_control``: its minimum is the earliest mark, test first on a
tie, and it aggregates with plain hash aggregation.

Segments: ``total`` holds every row, a campaign segment ``c_<id>`` the rows of one campaign, and a named group the
rows of the campaigns it lists. Groups may overlap, and a user's first mark is recomputed inside every segment, so
segments do not add up. Each summary row is expanded into the segments it belongs to with ``explode`` after a
broadcast lookup of its campaign's groups; all segments are then computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from liftlens.config import SkewSettings
from liftlens.operators.ingest import is_mark, is_spend
from liftlens.operators.skew import skew_safe_join

USER = ["user_key", "user_id"]
SEGMENT = ["segment_kind", "segment"]

#: Above this many distinct (campaign, group) listings the group lookup is joined by shuffle, not broadcast.
MAX_BROADCAST_GROUP_ROWS = 100_000


def mark_code(ts: Column, is_test: Column) -> Column:
    """Sortable code of a mark: earliest first, test before control at the same second."""
    return ts * F.lit(2) + F.when(is_test, F.lit(0)).otherwise(F.lit(1))


def code_ts(code: Column) -> Column:
    return F.shiftright(code, 1)


def code_is_test(code: Column) -> Column:
    return F.pmod(code, F.lit(2)) == 0


def user_campaign_summary(curated_marks: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """One row per (user, campaign): first mark code, arms marked, and test-arm spend in micro-euros.

    ``campaign_id`` may be NULL; such rows belong to the total only. ``scope`` columns (such as ``audience``) split
    the data into independent experiments: a user in two scopes is two users.
    """
    mark = is_mark()
    return curated_marks.groupBy(*(scope or []), *USER, "campaign_id").agg(
        F.min(F.when(mark, mark_code(F.col("ts"), F.col("is_test")))).alias("first_mark"),
        F.bool_or(mark & F.col("is_test")).alias("test_marked"),
        F.bool_or(mark & ~F.col("is_test")).alias("control_marked"),
        F.sum(F.when(is_spend() & F.col("is_test"), F.coalesce(F.col("cost_eur"), F.lit(0)))).alias("spend"),
        F.count_if(is_spend() & F.col("is_test")).alias("clicks"),
    )


def clean_user_campaigns(
    summary: DataFrame, scope: list[str] | None = None, observation: Observation | None = None
) -> DataFrame:
    """Drop every row of users marked in both arms. The summary holds few rows per user, so a window is cheap.

    With ``observation``, the numbers of removed users (``double_marked``) and of all users (``all_users``) are
    collected while the plan runs, at no extra pass over the data.
    """
    user = Window.partitionBy(*(scope or []), *USER)
    both = F.bool_or(F.col("test_marked")).over(user) & F.bool_or(F.col("control_marked")).over(user)
    flagged = summary.withColumn("__double", both)
    if observation is not None:
        first = F.row_number().over(user.orderBy(F.col("campaign_id").asc_nulls_first())) == 1
        flagged = flagged.withColumn("__first", first).observe(
            observation,
            F.count_if(F.col("__first") & F.col("__double")).alias("double_marked"),
            F.count_if(F.col("__first")).alias("all_users"),
        ).drop("__first")
    return flagged.where(~F.col("__double")).drop("__double")


def first_marks(clean_summary: DataFrame) -> DataFrame:
    """Each user's first mark over all campaigns: ties test first, then the lowest campaign, NULL last."""
    marked = clean_summary.where(F.col("first_mark").isNotNull())
    order = Window.partitionBy(*USER).orderBy(
        F.col("first_mark"), F.col("campaign_id").asc_nulls_last()
    )
    return (
        marked.withColumn("__rn", F.row_number().over(order))
        .where(F.col("__rn") == 1)
        .select(
            "user_id",
            "user_key",
            code_ts(F.col("first_mark")).alias("mark_ts"),
            code_is_test(F.col("first_mark")).alias("is_test"),
            "campaign_id",
        )
    )


def first_marks_by_campaign(clean_summary: DataFrame) -> DataFrame:
    """Each user's first mark within each campaign (campaign not NULL)."""
    return clean_summary.where(F.col("first_mark").isNotNull() & F.col("campaign_id").isNotNull()).select(
        "campaign_id",
        "user_id",
        "user_key",
        code_ts(F.col("first_mark")).alias("mark_ts"),
        code_is_test(F.col("first_mark")).alias("is_test"),
    )


def group_lookup(groups: DataFrame | None) -> DataFrame | None:
    """campaign_id -> array of the names of the groups listing it; repeated listings count once."""
    if groups is None:
        return None
    return (
        groups.where(F.col("campaign_id").isNotNull() & F.col("segment").isNotNull())
        .groupBy("campaign_id")
        .agg(F.array_sort(F.collect_set("segment")).alias("__groups"))
    )


def checked_broadcast(small: DataFrame, source: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``small`` only if ``source`` (its input) has at most ``max_rows`` rows; otherwise leave the join
    to the planner, which shuffles, or broadcasts once adaptive execution has measured the side."""
    if source.count() <= max_rows:
        return F.broadcast(small)
    return small


def expand_segments(clean_summary: DataFrame, groups: DataFrame | None, campaigns: bool = True) -> DataFrame:
    """Each summary row once per segment it belongs to, with ``segment_kind`` and ``segment`` columns."""
    total = F.array(F.struct(F.lit("total").alias("k"), F.lit("total").alias("s")))
    parts = [total]
    if campaigns:
        own = F.when(
            F.col("campaign_id").isNotNull(),
            F.array(F.struct(F.lit("campaign").alias("k"), F.concat(F.lit("c_"), F.col("campaign_id").cast("string")).alias("s"))),
        ).otherwise(F.array().cast("array<struct<k:string,s:string>>"))
        parts.append(own)
    df = clean_summary
    if groups is not None:
        lookup = group_lookup(groups)
        df = df.join(checked_broadcast(lookup, groups, MAX_BROADCAST_GROUP_ROWS), "campaign_id", "left")
        named = F.transform(
            F.coalesce(F.col("__groups"), F.array().cast("array<string>")),
            lambda g: F.struct(F.lit("group").alias("k"), g.alias("s")),
        )
        parts.append(named)
    seg = F.explode(F.concat(*parts)).alias("__seg")
    out = df.select("*", seg).select(
        F.col("__seg.k").alias("segment_kind"), F.col("__seg.s").alias("segment"), *[c for c in df.columns if c != "__groups"]
    )
    return out


def segment_users(segmented: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Per (segment, user): first mark code within the segment and test-arm spend."""
    return segmented.groupBy(*(scope or []), *SEGMENT, *USER).agg(
        F.min("first_mark").alias("first_mark"),
        F.sum("spend").alias("spend"),
        F.sum("clicks").alias("clicks"),
    )


def segment_first_marks(seg_users: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """(segment, user, mark_ts, is_test) for users with a mark in the segment."""
    return seg_users.where(F.col("first_mark").isNotNull()).select(
        *(scope or []),
        *SEGMENT,
        *USER,
        code_ts(F.col("first_mark")).alias("mark_ts"),
        code_is_test(F.col("first_mark")).alias("is_test"),
    )


def purchases_by_second(weighted_events: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Kept purchases per (user, second): how many, and their revenue in micro-euros (NULL counts as 0)."""
    return weighted_events.groupBy(*(scope or []), *USER, "ts").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.coalesce(F.col("revenue_eur"), F.lit(0))).alias("revenue"),
    )


def segment_conversions(
    seg_marks: DataFrame, purchases: DataFrame, skew: SkewSettings | None = None, scope: list[str] | None = None
) -> DataFrame:
    """Per (segment, user) with conversions: their number and revenue, counting purchases strictly after the mark.

    ``purchases`` is ``purchases_by_second``. The join is salted on hot ids; every purchase of a user meets each of the
    user's segment marks, and the inequality keeps the later ones.
    """
    scope = scope or []
    joined = skew_safe_join(purchases, seg_marks, [*scope, *USER], "inner", skew)
    return (
        joined.where(F.col("ts") > F.col("mark_ts"))
        .groupBy(*scope, *SEGMENT, *USER, "is_test")
        .agg(F.sum("n").alias("conversions"), F.sum("revenue").alias("revenue"))
    )
