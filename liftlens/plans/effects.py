"""How the effect builds up over time, and how long the next experiment must run."""

from __future__ import annotations

import datetime as dt
import statistics
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftlens.config import MICROS_PER_EURO
from liftlens.functions.stats import chi2_2x2, chi2_p_value

_DAY = 86400
_MP = float(MICROS_PER_EURO)


def effect_by_days(first_marks: DataFrame, conversions: DataFrame, last_day: dt.date, most_days: int = 28) -> DataFrame:
    """Converters and revenue per user within 1 to ``most_days`` days of the first mark, per arm.

    ``first_marks`` has ``mark_ts`` and ``is_test``; ``conversions`` also ``user_id``, ``ts`` and ``revenue_eur``. A number
    of days covers only users observed that long by the end of ``last_day``. Every user, converter and purchase is turned
    into the day from which it counts and the day from which it no longer does; running sums over these few days give all
    rows at once. An arm without users has no revenue per user, and then there is no difference and no p-value.
    """
    end = (last_day - dt.date(1970, 1, 1)).days * _DAY + _DAY
    observed = F.least(F.floor((F.lit(end) - F.col("mark_ts")) / _DAY), F.lit(most_days)).cast("int").alias("observed")
    users = first_marks.select("is_test", observed, F.lit(1).alias("day"), F.lit(1).alias("users"), F.lit(0).alias("buyers"), F.lit(0).alias("revenue"))
    day = F.greatest(F.ceil((F.col("ts") - F.col("mark_ts")) / _DAY), F.lit(1)).cast("int").alias("day")
    bought = conversions.select("user_id", "is_test", observed, day, F.coalesce("revenue_eur", F.lit(0)).alias("revenue"))
    per_day = bought.where("day <= observed").groupBy("user_id", "is_test", "observed", "day").agg(F.sum("revenue").alias("revenue"))
    first = F.row_number().over(Window.partitionBy("user_id").orderBy("day")) == 1
    buyers = per_day.select("is_test", "observed", "day", F.lit(0).alias("users"), first.cast("int").alias("buyers"), "revenue")

    figures = ["users", "buyers", "revenue"]
    changes = F.explode(F.array(
        F.struct(F.col("day"), *(F.col(c).cast("long").alias(c) for c in figures)),
        F.struct((F.col("observed") + 1).alias("day"), *((-F.col(c)).cast("long").alias(c) for c in figures)),
    )).alias("change")
    changed = users.where("observed >= 1").unionByName(buyers).select("is_test", changes).groupBy("change.day")
    sums = {f"{arm}_{c}": F.sum(F.when(F.col("is_test") == (arm == "test"), F.col(f"change.{c}"))) for arm in ("test", "control") for c in figures}
    daily = changed.agg(*(v.alias(k) for k, v in sums.items()))
    # One row per day, so the running sums are small.
    so_far = Window.orderBy("within_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = first_marks.sparkSession.range(1, most_days + 1).select(F.col("id").cast("int").alias("within_days"))
    rows = days.join(daily, F.col("within_days") == F.col("day"), "left")
    rows = rows.select("within_days", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in sums))
    per_user = {arm: F.when(F.col(f"{arm}_users") > 0, F.col(f"{arm}_revenue") / F.lit(_MP) / F.col(f"{arm}_users")) for arm in ("test", "control")}
    chi2 = chi2_2x2(F.col("test_buyers"), F.col("test_users"), F.col("control_buyers"), F.col("control_users"))
    both = (F.col("test_users") > 0) & (F.col("control_users") > 0)
    return rows.select(
        "within_days",
        F.col("test_users").alias("test_size"),
        F.col("control_users").alias("control_size"),
        F.col("test_buyers").alias("test_converters"),
        F.col("control_buyers").alias("control_converters"),
        per_user["test"].alias("test_revenue_per_user"),
        per_user["control"].alias("control_revenue_per_user"),
        (per_user["test"] - per_user["control"]).alias("incremental_revenue_per_user"),
        F.when(both, chi2_p_value(F.when(both, chi2))).alias("p_value"),
    )


def next_experiment(
    sizes: DataFrame,
    exports: DataFrame,
    control_percents: Sequence[int] = range(5, 55, 5),
    rise: float = 0.1,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Users and days that each audience's next experiment needs to detect a ``rise`` in the share of buyers.

    ``sizes`` has one row per audience with ``test_size``, ``control_size`` and ``control_converters``; ``exports`` are
    the raw rows behind them, whose audiences and export days count. Without users in both arms or without buyers in
    control there is nothing to plan with, and the results are null.
    """
    normal = statistics.NormalDist()
    z = round(normal.inv_cdf(1 - alpha / 2) + normal.inv_cdf(power), 6)
    days = exports.groupBy("audience").agg(F.count_distinct("export_date").alias("days"))
    both = (F.col("test_size") > 0) & (F.col("control_size") > 0)
    rows = days.join(sizes, "audience", "left").select(
        "audience",
        F.explode(F.array(*map(F.lit, control_percents))).alias("control_percent"),
        F.when(both, F.col("control_converters") / F.col("control_size")).alias("base_rate"),
        (F.coalesce(F.col("test_size") + F.col("control_size"), F.lit(0)) / F.col("days")).alias("daily_users"),
    )
    p, share = F.col("base_rate"), F.col("control_percent") / 100
    q = p * (1 + rise)
    needed = F.lit(z**2) * (q * (1 - q) / (1 - share) + p * (1 - p) / share) / F.pow(q - p, F.lit(2.0))
    rows = rows.withColumn("users_needed", F.when((p > 0) & (q <= 1), needed))
    return rows.withColumn("days_needed", F.try_divide("users_needed", "daily_users"))
