"""Removal of repeated revenue events.

The partner sometimes sends a purchase twice. Two rules are offered:

* ``window``, the documented rule: before a cutoff, an unflagged event is a duplicate when the previous event of
  the same user and revenue, kept or not, lies at most ``gap`` seconds earlier. From the cutoff on the partner
  flags its own duplicates, so later events are all kept.
* ``collapse``, the strict rule: per user and revenue amount only the first unflagged
  event survives, however far apart the events are.

Flagged events and events without revenue are always kept, and users never interact.

Both rules first collapse exact copies into one weighted row per (user, revenue, second, flag), so a group of copies
costs one row and a window partition holds at most one row per distinct second and flag of a user and amount.
The result is a weighted table: ``n`` says how many of the copies are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METHODS = ("none", "window", "collapse")

_GROUP = ["user_key", "user_id", "revenue_eur"]


def _flag_rank():
    # Order within one second: unflagged events (NULL first, then false) before flagged ones.
    flag = F.col("appsflyer_deduplicated")
    return F.when(flag.isNull(), 0).when(~flag, 1).otherwise(2)


def event_copies(events: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Weighted revenue events: one row per (user, revenue, ts, flag) with ``copies`` = its number of rows."""
    return events.groupBy(*(scope or []), *_GROUP, "ts", "appsflyer_deduplicated").agg(
        F.count(F.lit(1)).alias("copies")
    )


def weighted_events(
    events: DataFrame,
    method: str = "none",
    gap_seconds: int = 60,
    cutoff_epoch: int = 0,
    scope: list[str] | None = None,
) -> DataFrame:
    """Kept revenue events as (user_key, user_id, revenue_eur, ts, appsflyer_deduplicated, n), n > 0.

    ``scope`` columns split the events into independent groups, as in the report.
    """
    if method not in METHODS:
        raise ValueError(f"dedup method must be one of {METHODS}, not {method!r}")
    scope = scope or []
    if method == "none":
        # Every row is kept; copies are combined later, map-side, by whatever aggregates the weights.
        return events.select(
            *scope, *_GROUP, "ts", "appsflyer_deduplicated", F.lit(1).cast("long").alias("n")
        )
    copies = event_copies(events, scope)
    flag = F.col("appsflyer_deduplicated")
    always_kept = flag.eqNullSafe(True) | F.col("revenue_eur").isNull()
    if method == "collapse":
        ordered = Window.partitionBy(*scope, *_GROUP).orderBy(F.col("ts"), _flag_rank())
        first = F.row_number().over(ordered) == 1
        n = F.when(always_kept, F.col("copies")).when(first, F.lit(1)).otherwise(F.lit(0))
        return copies.withColumn("n", n.cast("long")).where(F.col("n") > 0).drop("copies")
    # window: previous row of the same user and amount among rows before the cutoff.
    before = F.col("ts") < F.lit(cutoff_epoch)
    ordered = Window.partitionBy(*scope, *_GROUP, before).orderBy(F.col("ts"), _flag_rank())
    prev_ts = F.lag("ts").over(ordered)
    first_copy_kept = prev_ts.isNull() | (F.col("ts") - prev_ts > F.lit(gap_seconds))
    n = (
        F.when(~before | always_kept, F.col("copies"))
        .when(first_copy_kept, F.lit(1))
        .otherwise(F.lit(0))
    )
    return copies.withColumn("n", n.cast("long")).where(F.col("n") > 0).drop("copies")


def expand_weighted(weighted: DataFrame) -> DataFrame:
    """One row per kept event: (user_id, ts, revenue_eur, appsflyer_deduplicated)."""
    return weighted.select(
        "user_id",
        "ts",
        "revenue_eur",
        "appsflyer_deduplicated",
        F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("__copy"),
    ).drop("__copy")
