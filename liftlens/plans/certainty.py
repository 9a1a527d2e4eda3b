"""How certain the incremental revenue is: confidence intervals, and a test that redraws everyone's arm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.config import MICROS_PER_EURO, ReportSettings
from liftlens.functions.hashing import assignment_hashes
from liftlens.functions.stats import normal_upper_quantile
from liftlens.plans.report import KINDS, SEGMENT, arm_conditions, segment_outcomes, with_catalog
from liftlens.session import new_run_dir

_MP = float(MICROS_PER_EURO)
#: Users whose redrawn arms are held at once.
BLOCK = 1024


def revenue_intervals(
    marks: DataFrame, events: DataFrame, groups: DataFrame | None, settings: ReportSettings = ReportSettings(), kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Confidence intervals of incremental revenue and of return on ad spend, one row per report segment.

    A user's revenue is that of their conversions in the segment, 0 without any. The difference of the arms' means is
    taken as normal, with each arm's own variance. The level is 1 - ``alpha``, split over the hypotheses of the segment's
    kind. An empty arm makes all figures null; an arm of one user has no variance, so only the estimate is left.
    """
    test, control = arm_conditions()
    euros = F.col("revenue") / F.lit(_MP)
    arms = {"test": F.when(test, euros), "control": F.when(control, euros)}
    figures = [f(arm).alias(f"{name}_{kind}") for name, arm in arms.items() for kind, f in (("n", F.count), ("mean", F.avg), ("variance", F.var_samp))]
    users = segment_outcomes(marks, events, groups, settings, kinds)
    sizes = users.groupBy(*SEGMENT).agg(*figures, (F.sum("spend") / F.lit(_MP)).alias("ad_spend"))
    rows = with_catalog(sizes, groups, kinds)

    n, m = F.col("test_n"), F.col("control_n")
    both = (n > 0) & (m > 0)
    rows = rows.withColumns({
        "incremental_revenue": F.when(both, n * (F.col("test_mean") - F.col("control_mean"))),
        "standard_error": F.when((n > 1) & (m > 1), n * F.sqrt(F.col("test_variance") / n + F.col("control_variance") / m)),
    })
    reach = normal_upper_quantile(F.lit(settings.alpha / 2) / F.col("hypotheses")) * F.col("standard_error")
    rows = rows.withColumns({"revenue_low": F.col("incremental_revenue") - reach, "revenue_high": F.col("incremental_revenue") + reach})
    spend = F.when(F.col("ad_spend") != 0, F.col("ad_spend"))
    return rows.select(
        *SEGMENT,
        "hypotheses",
        "incremental_revenue",
        "standard_error",
        "revenue_low",
        "revenue_high",
        (F.col("revenue_low") / spend).alias("iroas_low"),
        (F.col("revenue_high") / spend).alias("iroas_high"),
        ((F.col("revenue_low") > 0) | (F.col("revenue_high") < 0)).alias("significant"),
    )


def redrawn_control(users: DataFrame, control_share: float, redraws: int) -> DataFrame:
    """For each salt from 1 to ``redraws``, the size and revenue of the control arm if that salt had assigned the users.

    Needs ``user_id`` and ``revenue`` (in micros). Each task adds up its users for all salts at once, as arrays, and sends
    one row per salt; no table of users and salts ever exists.
    """
    whole = 2**32 - 1
    last = min(whole, int(control_share * whole) + 2)
    while last >= 0 and last / whole > control_share:
        last -= 1
    salts = np.arange(1, redraws + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, revenues = np.zeros(redraws, np.int64), np.zeros(redraws, np.int64)
        for batch in batches:
            digests = np.frombuffer(b"".join(batch["digest"].to_pylist()), "<u4").reshape(-1, 5)
            revenue = batch["revenue"].to_numpy()
            for start in range(0, len(revenue), BLOCK):
                control = assignment_hashes(digests[start : start + BLOCK], salts) <= last
                own = revenue[start : start + BLOCK]
                sizes += control.sum(axis=0)
                revenues += own[own != 0] @ control[own != 0]
        yield pa.RecordBatch.from_arrays([pa.array(salts), pa.array(sizes), pa.array(revenues)], ["salt", "size", "revenue"])

    hashed = users.select(F.unhex(F.sha1(F.col("user_id").cast("binary"))).alias("digest"), "revenue")
    added = hashed.mapInArrow(add_up, "salt long, size long, revenue long")
    return added.groupBy("salt").agg(F.sum("size").alias("size"), F.sum("revenue").alias("revenue"))


def reassignment_test(
    marks: DataFrame, events: DataFrame, settings: ReportSettings = ReportSettings(), redraws: int = 999
) -> DataFrame:
    """Compare the incremental revenue of the whole experiment with what chance alone gives, in one row.

    All users are assigned anew ``redraws`` times, by the assignment rule with other salts and the observed share of
    control users. ``p_value`` is the share of redraws, the real one included, with at least as large an effect in either
    direction. Redraws with an empty arm are dropped. If an arm is empty to begin with, only ``redraws`` is set, to 0.
    """
    spark = marks.sparkSession
    test, control = arm_conditions()
    found = segment_outcomes(marks, events, None, settings, ("total",)).where("first_mark is not null")
    target = new_run_dir(spark, "users_with_revenue")
    found.select("user_id", "revenue", test.alias("is_test")).write.parquet(target)
    users = spark.read.schema("user_id string, revenue long, is_test boolean").parquet(target)
    n, sold, size, revenue = users.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("revenue"), F.lit(0)), F.count_if(~F.col("is_test")), F.coalesce(F.sum(F.when(~F.col("is_test"), F.col("revenue"))), F.lit(0))
    ).first()
    columns = "incremental_revenue double, redraws long, as_extreme long, p_value double, significant boolean, lowest double, highest double"
    if size in (0, n):
        return spark.createDataFrame([(None, 0, None, None, None, None, None)], columns)
    observed = (sold - revenue - revenue * ((n - size) / size)) / _MP
    drawn = redrawn_control(users, size / n, redraws).where((F.col("size") > 0) & (F.col("size") < n))
    effect = (F.lit(sold) - F.col("revenue") - F.col("revenue") * ((F.lit(n) - F.col("size")) / F.col("size"))) / F.lit(_MP)
    figures = drawn.select(effect.alias("effect")).agg(
        F.count(F.lit(1)).alias("redraws"),
        F.count_if(F.abs("effect") > abs(observed) - 1e-6).alias("as_extreme"),
        F.min("effect").alias("lowest"),
        F.max("effect").alias("highest"),
    )
    p_value = (F.col("as_extreme") + 1) / (F.col("redraws") + 1)
    return figures.select(
        F.lit(observed).alias("incremental_revenue"), "redraws", "as_extreme", p_value.alias("p_value"), (p_value < settings.alpha).alias("significant"), "lowest", "highest"
    )
