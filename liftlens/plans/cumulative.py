"""The headline report as it stood after each export day, computed from day-by-day changes.

Recomputing the report once per day would read the data once per day. Instead every input row is turned into the
days on which it starts and stops counting, and the report inputs of each day are running sums of those changes:

* a user counts in an arm from the first export day with one of their marks until the export day on which their
  other arm first appears (then they are double-marked and removed with all their rows);
* a user's first mark time can only move earlier as more exports arrive, so a purchase starts counting on the first
  day both it and some earlier mark have been exported, and stops when its user is removed;
* a user is a converter from their earliest counting purchase; test-arm spend counts from its export day until its
  user is removed (never, for users without marks).

Every step is an aggregation or a join keyed by user over already-aggregated rows; the running sums run over one row
per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.config import SkewSettings
from liftlens.operators.ingest import is_mark, is_spend
from liftlens.operators.skew import skew_safe_join
from liftlens.plans.metrics import with_metrics

USER = ["user_key", "user_id"]
_DELTAS = [
    "test_size",
    "control_size",
    "test_conversions",
    "control_conversions",
    "test_converters",
    "control_converters",
    "test_revenue_micros",
    "control_revenue_micros",
    "spend_micros",
]


def _delta_struct(day, **values):
    """A change on ``day`` (NULL: never) to the running totals."""
    return F.struct(day.alias("day"), *[values.get(c, F.lit(0)).cast("long").alias(c) for c in _DELTAS])


def daily_partials(curated_marks: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mergeable per-export-day summaries: marks and spend per (user, export day), purchases per (user, second, day).

    Summaries of different runs can be kept side by side: ``cumulative_from_partials`` merges those of the same key.
    """
    mark_days = curated_marks.groupBy(*USER, "export_date").agg(
        F.bool_or(is_mark() & F.col("is_test")).alias("test_marked"),
        F.bool_or(is_mark() & ~F.col("is_test")).alias("control_marked"),
        F.min(F.when(is_mark(), F.col("ts"))).alias("step_ts"),
        F.sum(F.when(is_spend() & F.col("is_test"), F.coalesce(F.col("cost_eur"), F.lit(0)))).alias("cost"),
    )
    purchase_days = events.groupBy(*USER, "ts", "export_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce(F.col("revenue_eur"), F.lit(0))).alias("revenue")
    )
    return mark_days, purchase_days


def cumulative_report(
    curated_marks: DataFrame,
    events: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    alpha: float = 0.05,
    skew: SkewSettings | None = None,
) -> DataFrame:
    """One row per day D in [first_day, last_day]: the total report over rows exported on or before D."""
    mark_days, purchase_days = daily_partials(curated_marks, events)
    return cumulative_from_partials(mark_days, purchase_days, first_day, last_day, alpha, skew)


def cumulative_from_partials(
    mark_days: DataFrame,
    purchase_days: DataFrame,
    first_day,
    last_day,
    alpha: float = 0.05,
    skew: SkewSettings | None = None,
) -> DataFrame:
    """The cumulative report from per-export-day summaries (see ``daily_partials``).

    A key may have several summaries, from runs told apart by a further column such as ``batch_id``.

    ``first_day`` and ``last_day`` may be dates or date columns, such as scalar subqueries.
    """
    # Ids are never NULL here. Saying so gives every use of ``users`` the same plan, so that their shuffle is shared.
    known = mark_days.where(F.col("user_key").isNotNull() & F.col("user_id").isNotNull())
    users = known.groupBy(*USER).agg(
        F.min(F.when(F.col("test_marked"), F.col("export_date"))).alias("first_test_day"),
        F.min(F.when(F.col("control_marked"), F.col("export_date"))).alias("first_control_day"),
    ).where(F.col("first_test_day").isNotNull() | F.col("first_control_day").isNotNull())
    users = users.select(
        *USER,
        F.least("first_test_day", "first_control_day").alias("enrol_day"),
        F.when(
            F.col("first_test_day").isNotNull() & F.col("first_control_day").isNotNull(),
            F.greatest("first_test_day", "first_control_day"),
        ).alias("removal_day"),
        F.when(F.col("first_control_day").isNull(), F.lit(True))
        .when(F.col("first_test_day").isNull(), F.lit(False))
        .otherwise(F.col("first_test_day") <= F.col("first_control_day"))
        .alias("is_test"),
    )
    test = F.col("is_test")
    removal = F.col("removal_day")
    # Earliest mark time exported on each day, per user: a purchase counts from the first such day before it.
    steps = mark_days.where(F.col("step_ts").isNotNull()).select(*USER, F.col("export_date").alias("step_day"), "step_ts")
    purchases = purchase_days.withColumnRenamed("export_date", "bought_day")
    matched = skew_safe_join(purchases, steps, USER, "inner", skew).where(F.col("step_ts") < F.col("ts"))
    per_purchase = matched.groupBy(*purchases.columns).agg(F.min("step_day").alias("step_day"))
    starts = per_purchase.select(*USER, "n", "revenue", F.greatest("bought_day", "step_day").alias("start_day"))
    # Per user: purchases that ever count, summed by their start day, and the earliest start (the converter day).
    counted = skew_safe_join(starts, users, USER, "inner", skew).where(
        removal.isNull() | (F.col("start_day") < removal)
    )
    per_start = counted.groupBy(*USER, "is_test", "removal_day", "enrol_day", "start_day").agg(
        F.sum("n").alias("n"), F.sum("revenue").alias("revenue")
    )
    # Each user-level row becomes the day it starts counting (+) and, if removed, the day it stops (-).
    n, rev = F.col("n"), F.col("revenue")
    first_start = F.min("start_day").over(Window.partitionBy(*USER))
    conv = per_start.withColumn("first_start", first_start)
    conv_deltas = conv.select(
        F.explode(
            F.array(
                _delta_struct(
                    F.col("start_day"),
                    test_conversions=F.when(test, n).otherwise(0),
                    control_conversions=F.when(test, 0).otherwise(n),
                    test_revenue_micros=F.when(test, rev).otherwise(0),
                    control_revenue_micros=F.when(test, 0).otherwise(rev),
                    test_converters=F.when(test & (F.col("start_day") == F.col("first_start")), 1).otherwise(0),
                    control_converters=F.when(~test & (F.col("start_day") == F.col("first_start")), 1).otherwise(0),
                ),
                _delta_struct(
                    removal,
                    test_conversions=F.when(test, -n).otherwise(0),
                    control_conversions=F.when(test, 0).otherwise(-n),
                    test_revenue_micros=F.when(test, -rev).otherwise(0),
                    control_revenue_micros=F.when(test, 0).otherwise(-rev),
                    test_converters=F.when(test & (F.col("start_day") == F.col("first_start")), -1).otherwise(0),
                    control_converters=F.when(~test & (F.col("start_day") == F.col("first_start")), -1).otherwise(0),
                ),
            )
        ).alias("d")
    ).select("d.*")
    size_deltas = users.select(
        F.explode(
            F.array(
                _delta_struct(
                    F.col("enrol_day"),
                    test_size=F.when(test, 1).otherwise(0),
                    control_size=F.when(test, 0).otherwise(1),
                ),
                _delta_struct(
                    removal,
                    test_size=F.when(test, -1).otherwise(0),
                    control_size=F.when(test, 0).otherwise(-1),
                ),
            )
        ).alias("d")
    ).select("d.*")
    # Test-arm spend per user and export day; it stops counting when the user is removed.
    spend = (
        mark_days.where(F.col("cost").isNotNull())
        .select(*USER, "export_date", "cost")
        .join(users.select(*USER, "removal_day"), USER, "left")
        .where(removal.isNull() | (F.col("export_date") < removal))
    )
    spend_deltas = spend.select(
        F.explode(
            F.array(
                _delta_struct(F.col("export_date"), spend_micros=F.col("cost")),
                _delta_struct(removal, spend_micros=-F.col("cost")),
            )
        ).alias("d")
    ).select("d.*")
    deltas = size_deltas.unionByName(conv_deltas).unionByName(spend_deltas).where(F.col("day").isNotNull())
    per_day = deltas.groupBy("day").agg(*[F.sum(c).alias(c) for c in _DELTAS])
    first = first_day if isinstance(first_day, Column) else F.lit(first_day)
    last = last_day if isinstance(last_day, Column) else F.lit(last_day)
    requested = mark_days.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    days = per_day.join(requested, "day", "full")
    # One row per day: the running sum is a global window over a few hundred rows at most.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select(
        "day", *[F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))).over(running), F.lit(0)).alias(c) for c in _DELTAS]
    ).where(F.col("day").between(first, last))
    out = with_metrics(totals.withColumn("hypotheses", F.lit(1)), ["day"], alpha)
    return out.withColumnRenamed("day", "as_of")
