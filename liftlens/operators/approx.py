"""Approximate monitoring: distinct counts from Theta sketches and quantiles from greedy summaries.

Sketches merge map-side, so each task sends one bounded sketch per group through the shuffle whatever the number of
users; the exact versions need a shuffle of every distinct user. A Theta sketch with ``2^lg`` nominal entries keeps
every hash until it holds that many, so small groups are counted exactly; above that its relative standard error is
about ``1 / sqrt(2^lg)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.config import SkewSettings
from liftlens.functions.timestamps import utc_date
from liftlens.operators import cohorts
from liftlens.operators.ingest import MARK_EVENT

#: Sketch sizes: 2^14 entries (error about 0.8%, for a 5% bound) and 2^16 entries (about 0.4%, for a 2% bound).
REACH_LG_ENTRIES = 14
ARM_COUNT_LG_ENTRIES = 16
#: Accuracy of percentile_approx: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(col, lg_entries: int):
    return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_entries)), F.lit(0)).cast("double")


def daily_reach(clean_marks: DataFrame, lg_entries: int = REACH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct users marked or shown an ad, per campaign, UTC day and arm."""
    rows = clean_marks.where(
        F.col("event_type").isin(MARK_EVENT, "impression") & F.col("campaign_id").isNotNull()
    )
    return rows.groupBy("campaign_id", utc_date(F.col("ts")).alias("day"), "is_test").agg(
        _distinct_estimate(F.col("user_id"), lg_entries).alias("reach")
    )


def arm_counts_by_campaign(
    curated_marks: DataFrame, events: DataFrame, skew: SkewSettings | None = None, lg_entries: int = ARM_COUNT_LG_ENTRIES
) -> DataFrame:
    """Arm sizes and estimated converters per campaign segment.

    A cleaned user is marked in one arm only, so a campaign's arm sizes are its users with a mark of that arm. The summary
    has one row for each of them, so these are counted exactly. Converters are estimated over the users of post-mark
    purchases within each campaign, which repeat with every purchase.
    """
    summary = cohorts.clean_user_campaigns(cohorts.user_campaign_summary(curated_marks))
    campaigns = summary.where(F.col("campaign_id").isNotNull())
    firsts = cohorts.first_marks_by_campaign(summary)
    sizes = campaigns.groupBy("campaign_id").agg(
        F.count_if("test_marked").cast("double").alias("test_size"),
        F.count_if("control_marked").cast("double").alias("control_size"),
    )
    purchases = events.select("user_key", "user_id", "ts")
    joined = cohorts.skew_safe_join(purchases, firsts, ["user_key", "user_id"], "inner", skew).where(
        F.col("ts") > F.col("mark_ts")
    )
    converters = joined.groupBy("campaign_id").agg(
        _distinct_estimate(F.when(F.col("is_test"), F.col("user_id")), lg_entries).alias("test_converters"),
        _distinct_estimate(F.when(~F.col("is_test"), F.col("user_id")), lg_entries).alias("control_converters"),
    )
    out = sizes.join(converters, "campaign_id", "left")
    return out.select(
        F.concat(F.lit("c_"), F.col("campaign_id").cast("string")).alias("segment"),
        "test_size",
        "control_size",
        F.coalesce("test_converters", F.lit(0.0)).alias("test_converters"),
        F.coalesce("control_converters", F.lit(0.0)).alias("control_converters"),
    )


def conversion_lag_quantiles(conversions: DataFrame, quantiles: list[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of seconds from first mark to purchase, per arm."""
    lag = (F.col("ts") - F.col("mark_ts")).cast("double")
    per_arm = conversions.groupBy("is_test").agg(F.percentile_approx(lag, quantiles, accuracy).alias("__v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("__v").alias("v"))
    return per_arm.select("is_test", F.explode(pairs).alias("__p")).select(
        "is_test", F.col("__p.q").alias("q"), F.col("__p.v").cast("double").alias("lag_seconds")
    )
