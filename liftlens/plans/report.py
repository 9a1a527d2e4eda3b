"""The incrementality report as one lazy plan.

Inputs are typed, validated marks and spend (``curate_marks_and_spend``) and typed revenue events
(``curate_revenue_events``). The plan:

1. summarises marks and spend per (user, campaign) with one partially aggregated shuffle;
2. drops users marked in both arms with a window over that small summary;
3. expands each summary row into its segments (total, named groups, campaigns) and reduces to one row per
   (segment, user): the first mark inside the segment and the test-arm spend;
4. collapses purchases to (user, second) counts, after the chosen duplicate rule, and joins them to the segment
   first marks with a salted join, keeping purchases strictly after the mark;
5. counts arm sizes, conversions, converters, revenue and spend per segment, and adds the 27 metrics.

Every shuffle is keyed by user (and segment) or carries already-aggregated rows, so the plan holds no task whose size
grows with one hot id, campaign or segment. Only a handful of rows per segment reach the final joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from liftlens.config import ReportSettings
from liftlens.operators import cohorts
from liftlens.operators.dedup import weighted_events
from liftlens.plans.metrics import METRIC_NAMES, with_metrics

KINDS = ("total", "group", "campaign")
SEGMENT = cohorts.SEGMENT


def with_catalog(
    seg_sizes: DataFrame,
    groups: DataFrame | None,
    kinds: tuple[str, ...],
    scope: list[str] | None = None,
) -> DataFrame:
    """Per-segment figures for every segment of the catalog, with each segment's hypothesis count.

    ``seg_sizes`` has a row for every segment with cleaned rows; this adds the total and every listed group even when
    they have no rows. Hypotheses: 1 for the total, the number of groups, or the number of campaign segments.
    """
    scope = scope or []
    keys = [*scope, *SEGMENT]
    spark = seg_sizes.sparkSession
    extra = None
    if not scope:
        fixed = []
        if "total" in kinds:
            fixed.append(spark.range(1).select(F.lit("total").alias("segment_kind"), F.lit("total").alias("segment")))
        if "group" in kinds and groups is not None:
            fixed.append(
                groups.where(F.col("segment").isNotNull())
                .select(F.lit("group").alias("segment_kind"), "segment")
                .distinct()
            )
        for part in fixed:
            extra = part if extra is None else extra.unionByName(part)
    joined = seg_sizes if extra is None else seg_sizes.join(extra, keys, "full")
    per_kind = Window.partitionBy(*scope, "segment_kind")
    hypotheses = F.when(F.col("segment_kind") == "total", F.lit(1)).otherwise(F.count(F.lit(1)).over(per_kind))
    return joined.withColumn("hypotheses", hypotheses.cast("long"))


def segment_outcomes(
    curated_marks: DataFrame,
    events: DataFrame,
    groups: DataFrame | None = None,
    settings: ReportSettings = ReportSettings(),
    kinds: tuple[str, ...] = KINDS,
    scope: list[str] | None = None,
    weighted: DataFrame | None = None,
    summary: DataFrame | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Per segment and user: ``first_mark`` (null without one), ``spend``, ``conversions`` and ``revenue`` (in micros).

    ``summary`` (from ``user_campaign_summary``) and ``weighted`` (from ``weighted_events``) may be given instead of
    being derived from the rows, for instance when they are kept up to date incrementally.
    """
    scope = scope or []
    if summary is None:
        summary = cohorts.user_campaign_summary(curated_marks, scope)
    clean = cohorts.clean_user_campaigns(summary, scope, observation)
    segmented = cohorts.expand_segments(
        clean, groups if "group" in kinds else None, campaigns="campaign" in kinds
    )
    if "total" not in kinds:
        segmented = segmented.where(F.col("segment_kind") != "total")
    seg_users = cohorts.segment_users(segmented, scope).select(*scope, *SEGMENT, *cohorts.USER, "first_mark", "spend")
    if weighted is None:
        weighted = weighted_events(
            events, settings.dedup, settings.dedup_gap_seconds, settings.cutoff_epoch, scope
        )
    purchases = cohorts.purchases_by_second(weighted, scope)
    marks = seg_users.where(F.col("first_mark").isNotNull()).withColumn(
        "mark_ts", cohorts.code_ts(F.col("first_mark"))
    )
    keys = [*scope, *SEGMENT]
    user_keys = [*keys, *cohorts.USER]
    converted = cohorts.skew_safe_join(purchases, marks, [*scope, *cohorts.USER], "inner", settings.skew).where(
        F.col("ts") > F.col("mark_ts")
    )
    # Both branches carry the same columns of seg_users, so its plan (and shuffle) is computed once. Per (segment,
    # user), first_mark and spend are constant, so taking their maximum over the union is exact.
    rows = converted.select(*user_keys, "first_mark", "spend", "n", "revenue").unionByName(
        seg_users.select(*user_keys, "first_mark", "spend", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("revenue"))
    )
    return rows.groupBy(*user_keys).agg(
        F.max("first_mark").alias("first_mark"),
        F.max("spend").alias("spend"),
        F.sum("n").alias("conversions"),
        F.sum("revenue").alias("revenue"),
    )


def segment_sizes(
    curated_marks: DataFrame, groups: DataFrame | None = None, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Per segment: hypotheses, arm sizes and spend (in micros), from marks and spend alone."""
    clean = cohorts.clean_user_campaigns(cohorts.user_campaign_summary(curated_marks))
    users = cohorts.segment_users(cohorts.expand_segments(clean, groups, campaigns="campaign" in kinds))
    test, control = arm_conditions()
    sizes = users.groupBy(*SEGMENT).agg(
        F.count_if(test).alias("test_size"), F.count_if(control).alias("control_size"), F.sum("spend").alias("spend_micros")
    )
    zero = F.lit(0).cast("long")
    filled = [F.coalesce(F.col(c), zero).alias(c) for c in ("test_size", "control_size", "spend_micros")]
    return with_catalog(sizes, groups, kinds).select(*SEGMENT, "hypotheses", *filled)


def arm_conditions() -> tuple[Column, Column]:
    """Whether a row of ``segment_outcomes`` is a test user, and whether it is a control user."""
    marked = F.col("first_mark").isNotNull()
    return marked & cohorts.code_is_test(F.col("first_mark")), marked & ~cohorts.code_is_test(F.col("first_mark"))


def segment_inputs(
    curated_marks: DataFrame,
    events: DataFrame,
    groups: DataFrame | None = None,
    settings: ReportSettings = ReportSettings(),
    kinds: tuple[str, ...] = KINDS,
    scope: list[str] | None = None,
    weighted: DataFrame | None = None,
    summary: DataFrame | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Per segment: hypotheses, arm sizes, conversions, converters, revenue and spend (money in micros).

    The arguments are those of ``segment_outcomes``.
    """
    scope = scope or []
    keys = [*scope, *SEGMENT]
    per_user = segment_outcomes(curated_marks, events, groups, settings, kinds, scope, weighted, summary, observation)
    test, control = arm_conditions()
    converted_user = F.col("conversions") > 0
    seg_sizes = per_user.groupBy(*keys).agg(
        F.count_if(test).alias("test_size"),
        F.count_if(control).alias("control_size"),
        F.coalesce(F.sum("spend"), F.lit(0)).alias("spend_micros"),
        F.sum(F.when(test, F.col("conversions"))).alias("test_conversions"),
        F.count_if(test & converted_user).alias("test_converters"),
        F.sum(F.when(test, F.col("revenue"))).alias("test_revenue_micros"),
        F.sum(F.when(control, F.col("conversions"))).alias("control_conversions"),
        F.count_if(control & converted_user).alias("control_converters"),
        F.sum(F.when(control, F.col("revenue"))).alias("control_revenue_micros"),
    )
    joined = with_catalog(seg_sizes, groups, kinds, scope)
    zero = F.lit(0).cast("long")
    filled = [
        F.coalesce(F.col(c), zero).alias(c)
        for c in (
            "test_size",
            "control_size",
            "spend_micros",
            "test_conversions",
            "test_converters",
            "test_revenue_micros",
            "control_conversions",
            "control_converters",
            "control_revenue_micros",
        )
    ]
    return joined.select(*keys, "hypotheses", *filled)


def incrementality_report(
    curated_marks: DataFrame,
    events: DataFrame,
    groups: DataFrame | None = None,
    settings: ReportSettings = ReportSettings(),
    kinds: tuple[str, ...] = KINDS,
    scope: list[str] | None = None,
    weighted: DataFrame | None = None,
    summary: DataFrame | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """One row per segment: ``segment_kind``, ``segment``, ``hypotheses`` and the 27 metrics.

    ``events`` are curated revenue events of any users; only those of users marked in a segment can count, so the
    marked-user filter of the event input is implied. Double-marked users are always removed here.
    """
    scope = scope or []
    inputs = segment_inputs(curated_marks, events, groups, settings, kinds, scope, weighted, summary, observation)
    return with_metrics(
        inputs, [*scope, *SEGMENT], settings.alpha, settings.use_converters_for_significance
    )


REPORT_COLUMNS = ["segment_kind", "segment", "hypotheses", *METRIC_NAMES]
