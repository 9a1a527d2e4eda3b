"""The report seen from its users: what happened to each of them, and whether the ads reached them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.config import MICROS_PER_EURO, SPEND_EVENT, ReportSettings, SkewSettings
from liftlens.operators import cohorts
from liftlens.operators.ingest import is_mark
from liftlens.operators.skew import skew_safe_join
from liftlens.plans.report import KINDS, SEGMENT, arm_conditions, segment_outcomes, with_catalog

#: Rows that show a user met an ad.
AD_EVENTS = ("impression", "click", SPEND_EVENT)
TIMELINE_COLUMNS = [*SEGMENT, "user_id", "step", "day", "ts", "is_test", "revenue_eur"]


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(ts / 86400).cast("int"))


def user_timeline(marks: DataFrame, events: DataFrame, skew: SkewSettings | None = None) -> DataFrame:
    """Every marked user's steps in the total report and in the report of each audience.

    ``first_mark`` is the earliest mark, test first at the same second. ``removed`` is the first export day by which the
    user had been exported as marked in both arms; it has no time and no arm. ``purchase`` is each purchase counted for the
    user, with its revenue in micro-euros; repeated lines count as often as they occur, and removed users have none. An
    audience's report knows only the marks and purchases exported for that audience.
    """
    mark_day = {arm: F.min(F.when(F.col("is_test") == (arm == "test"), F.col("export_date"))).alias(f"{arm}_day") for arm in ("test", "control")}
    per_audience = marks.where(is_mark()).groupBy("audience", *cohorts.USER).agg(
        F.min(cohorts.mark_code(F.col("ts"), F.col("is_test"))).alias("first_mark"), *mark_day.values()
    )
    reports = F.array(
        F.struct(F.lit("total").alias("segment_kind"), F.lit("total").alias("segment")),
        F.struct(F.lit("audience").alias("segment_kind"), F.col("audience").alias("segment")),
    )
    users = (
        per_audience.select("*", F.inline(reports))
        .where("segment is not null")
        .groupBy(*SEGMENT, *cohorts.USER)
        .agg(*(F.min(c).alias(c) for c in ("first_mark", "test_day", "control_day")))
        .withColumns({"mark_ts": cohorts.code_ts(F.col("first_mark")), "is_test": cohorts.code_is_test(F.col("first_mark"))})
    )
    both = F.col("test_day").isNotNull() & F.col("control_day").isNotNull()
    no_time, no_arm, no_revenue = (F.lit(None).cast(t) for t in ("long", "boolean", "long"))

    def step(name: str, day: Column, ts: Column, is_test: Column) -> Column:
        return F.struct(F.lit(name).alias("step"), day.alias("day"), ts.alias("ts"), is_test.alias("is_test"), no_revenue.alias("revenue_eur"))

    marked = step("first_mark", _utc_day(F.col("mark_ts")), F.col("mark_ts"), F.col("is_test"))
    removed = step("removed", F.greatest("test_day", "control_day"), no_time, no_arm)
    steps = users.select(*SEGMENT, "user_id", F.inline(F.when(both, F.array(marked, removed)).otherwise(F.array(marked))))

    bought = events.select(*cohorts.USER, "audience", "ts", "revenue_eur")
    kept = users.where(~both).select(*SEGMENT, *cohorts.USER, "mark_ts", "is_test")
    counted = skew_safe_join(bought, kept, cohorts.USER, "inner", skew).where(
        (F.col("ts") > F.col("mark_ts")) & ((F.col("segment_kind") == "total") | (F.col("segment") == F.col("audience")))
    )
    purchases = counted.withColumns({"step": F.lit("purchase"), "day": _utc_day(F.col("ts"))})
    return steps.select(*TIMELINE_COLUMNS).unionByName(purchases.select(*TIMELINE_COLUMNS))


def effect_on_reached_users(
    marks: DataFrame, events: DataFrame, groups: DataFrame | None, settings: ReportSettings = ReportSettings(), kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """The effect per user the ads really reached, one row per report segment.

    A user is reached in a segment if they saw or clicked one of its ads at or after their first mark there, whatever arm
    the ad row names; so only each user's latest ad matters. The difference between the arms, per user, is divided by the
    difference between their reached shares. Without users in both arms there are no differences, and unless more of the
    test arm was reached, there is no effect per reached user.
    """
    latest = marks.where(F.col("event_type").isin(*AD_EVENTS)).groupBy(*cohorts.USER, "campaign_id").agg(F.max("ts").alias("last_ad"))
    ads = cohorts.expand_segments(latest, groups if "group" in kinds else None, campaigns="campaign" in kinds)
    ads = ads.groupBy(*SEGMENT, *cohorts.USER).agg(F.max("last_ad").alias("last_ad"))
    users = segment_outcomes(marks, events, groups, settings, kinds).join(ads, [*SEGMENT, *cohorts.USER], "left")

    reached = F.col("last_ad") >= cohorts.code_ts(F.col("first_mark"))
    figures = []
    for name, arm in zip(("test", "control"), arm_conditions(), strict=True):
        figures += [
            F.count_if(arm).alias(f"{name}_size"),
            F.count_if(arm & reached).alias(f"{name}_reached"),
            F.count_if(arm & (F.col("conversions") > 0)).alias(f"{name}_converters"),
            F.sum(F.when(arm, F.col("revenue"))).alias(f"{name}_revenue"),
        ]
    rows = with_catalog(users.groupBy(*SEGMENT).agg(*figures), groups, kinds)
    both = (F.col("test_size") > 0) & (F.col("control_size") > 0)

    def difference(figure: str) -> Column:
        return F.when(both, F.col(f"test_{figure}") / F.col("test_size") - F.col(f"control_{figure}") / F.col("control_size"))

    more = F.when(F.col("reach_difference") > 0, F.col("reach_difference"))
    return rows.withColumn("reach_difference", difference("reached")).select(
        *SEGMENT,
        *(F.coalesce(F.col(f"{arm}_reached"), F.lit(0)).cast("long").alias(f"{arm}_reached") for arm in ("test", "control")),
        "reach_difference",
        (difference("converters") / more).alias("converters_per_reached"),
        (difference("revenue") / F.lit(float(MICROS_PER_EURO)) / more).alias("revenue_per_reached"),
    )
