"""Joins on device ids that stay balanced when one id holds a large share of the rows.

Placeholder ids (the all-zero id of users with limited ad tracking) can hold a tenth or more of all rows. A plain
shuffle join sends every row of such an id to one task. Here the hot ids are found first with a partially
aggregated count. A hot id holds at least a fixed share of all rows, so there can only be few, and the list is
broadcast. Rows of a hot id on the large side are spread over as many buckets as their number asks for, and the matching
rows of the other side are copied into every bucket. Other ids keep bucket 0, so they shuffle exactly as in a plain join.

A row's bucket is a hash of its content and of the input task it is read by. A retried task reads the same rows and
so puts them in the same buckets, and identical copies of a row read by different tasks still spread out.

Adaptive execution's skew-join splitting remains on as a second line of defence for keys below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.config import SkewSettings

_SALT = "__salt"
_BUCKETS = "__buckets"


def hot_keys(df: DataFrame, keys: list[str], settings: SkewSettings) -> DataFrame:
    """The hot key values of ``df`` and the number of buckets for each.

    The count is partially aggregated on each task before the shuffle, so a hot key costs one row per task here.
    The result has fewer than ``1 / hot_share`` rows, which bounds the broadcast below.
    """
    # Referencing every column keeps the input plan identical to the join's own input, so when that input ends in
    # a shuffle the shuffle is reused instead of being recomputed from the scan.
    counts = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("count"), F.max(F.hash(*df.columns)).alias("__all"))
        .where(F.col("__all").isNotNull())
    )
    share = settings.hot_share or 1 / (4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    least = counts.agg(F.greatest(F.sum("count") * share, F.lit(float(settings.bucket_rows)))).scalar()
    return counts.where(F.col("count") > least).select(*keys, F.ceil(F.col("count") / settings.bucket_rows).alias(_BUCKETS))


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    settings: SkewSettings | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``left`` (large, possibly skewed) with ``right`` on ``on``.

    Supported joins are those where copying right-side rows into every bucket of a hot key keeps the result
    exact: ``inner``, ``left``, ``left_semi`` and ``left_anti``, with ``right`` holding few rows per key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    settings = settings or SkewSettings()
    if not settings.split_hot_keys:
        return left.join(right, on, how)
    hot = F.broadcast(hot if hot is not None else hot_keys(left, on, settings))
    buckets = F.coalesce(F.col(_BUCKETS), F.lit(1))
    content = F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in left.columns])
    bucket = F.when(F.col(_BUCKETS).isNotNull(), F.pmod(content, buckets)).otherwise(F.lit(0))
    left_salted = left.join(hot, on, "left").withColumn(_SALT, bucket.cast("long")).drop(_BUCKETS)
    every = F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1))
    right_salted = right.join(hot, on, "left").withColumn(_SALT, every).drop(_BUCKETS)
    return left_salted.join(right_salted, [*on, _SALT], how).drop(_SALT)
