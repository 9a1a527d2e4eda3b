"""The 27 report metrics, computed from per-segment counts and sums.

The input has one row per segment with ``hypotheses``, the arm sizes, conversions, converters, revenue and spend
(money in micro-euros). Money is summed as integer micros and divided by 10^6 last. The control arm is scaled to
the size of the test arm with ``k = test_size / control_size``. A segment with an empty arm keeps its row with every
metric NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.config import MICROS_PER_EURO
from liftlens.functions.stats import chi2_2x2, chi2_p_value

#: Report metrics in output order, with their Spark types.
METRICS: list[tuple[str, str]] = [
    ("ad_spend", "double"),
    ("total_revenue", "double"),
    ("test_size", "bigint"),
    ("test_conversions", "bigint"),
    ("test_converters", "bigint"),
    ("test_revenue", "double"),
    ("control_size", "bigint"),
    ("control_conversions", "bigint"),
    ("control_converters", "bigint"),
    ("control_revenue", "double"),
    ("arm_ratio", "double"),
    ("scaled_control_conversions", "double"),
    ("scaled_control_revenue", "double"),
    ("incremental_conversions", "double"),
    ("incremental_converters", "double"),
    ("incremental_revenue", "double"),
    ("test_revenue_per_conversion", "double"),
    ("control_revenue_per_conversion", "double"),
    ("test_cvr", "double"),
    ("control_cvr", "double"),
    ("cvr_lift", "double"),
    ("iroas", "double"),
    ("cost_per_incremental_converter", "double"),
    ("icpa", "double"),
    ("chi2", "double"),
    ("p_value", "double"),
    ("significant", "boolean"),
]
METRIC_NAMES = [m for m, _ in METRICS]

#: Columns the metrics are computed from.
INPUT_COLUMNS = [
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


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _safe_div(num: Column, den: Column) -> Column:
    """NULL for a zero divisor, where a floating-point engine would give inf or NaN."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def metric_columns(
    df: DataFrame, alpha: float = 0.05, converters_for_significance: bool = False
) -> dict[str, Column]:
    """Expressions for the 27 metrics over a table holding ``INPUT_COLUMNS`` and ``hypotheses``."""
    mp = F.lit(float(MICROS_PER_EURO))
    nt, nc = F.col("test_size"), F.col("control_size")
    ct, cc = F.col("test_conversions"), F.col("control_conversions")
    ut, uc = F.col("test_converters"), F.col("control_converters")
    rt, rc = F.col("test_revenue_micros").cast("double"), F.col("control_revenue_micros").cast("double")
    spend = F.col("spend_micros").cast("double") / mp
    k = nt.cast("double") / nc.cast("double")
    test_cvr = ct.cast("double") / nt.cast("double")
    control_cvr = cc.cast("double") / nc.cast("double")
    incremental_conversions = ct - cc * k
    incremental_converters = ut - uc * k
    incremental_revenue = (rt - rc * k) / mp
    if converters_for_significance:
        a, c = ut, uc
    else:
        use_converters = (test_cvr > 1) | (control_cvr > 1)
        a = F.when(use_converters, ut).otherwise(ct)
        c = F.when(use_converters, uc).otherwise(cc)
    chi2 = chi2_2x2(a, nt, c, nc)
    p_value = chi2_p_value(chi2)
    values = {
        "ad_spend": spend,
        "total_revenue": (rt + rc) / mp,
        "test_size": nt,
        "test_conversions": ct,
        "test_converters": ut,
        "test_revenue": rt / mp,
        "control_size": nc,
        "control_conversions": cc,
        "control_converters": uc,
        "control_revenue": rc / mp,
        "arm_ratio": k,
        "scaled_control_conversions": cc * k,
        "scaled_control_revenue": rc * k / mp,
        "incremental_conversions": incremental_conversions,
        "incremental_converters": incremental_converters,
        "incremental_revenue": incremental_revenue,
        "test_revenue_per_conversion": _ratio_or_zero(rt / mp, ct),
        "control_revenue_per_conversion": _ratio_or_zero(rc / mp, cc),
        "test_cvr": test_cvr,
        "control_cvr": control_cvr,
        "cvr_lift": F.when(control_cvr > 0, test_cvr / control_cvr - F.lit(1.0)).otherwise(F.lit(0.0)),
        "iroas": _safe_div(incremental_revenue, spend),
        "cost_per_incremental_converter": _safe_div(spend, incremental_converters),
        "icpa": _safe_div(spend, incremental_conversions),
        "chi2": chi2,
        "p_value": p_value,
        "significant": p_value < F.lit(alpha) / F.col("hypotheses").cast("double"),
    }
    both_arms = (nt > 0) & (nc > 0)
    return {name: F.when(both_arms, values[name]).cast(typ).alias(name) for name, typ in METRICS}


def with_metrics(
    df: DataFrame, keys: list[str], alpha: float = 0.05, converters_for_significance: bool = False
) -> DataFrame:
    """``keys``, ``hypotheses`` and the 27 metrics in report order."""
    cols = metric_columns(df, alpha, converters_for_significance)
    return df.select(*keys, F.col("hypotheses").cast("long").alias("hypotheses"), *cols.values())
