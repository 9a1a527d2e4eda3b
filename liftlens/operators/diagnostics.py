"""Checks of the exports and of the report's inputs.

These answer the questions an analyst asks before trusting a report: which ids dominate, which event names occur,
how late rows arrive, which files repeat lines, how much spend or revenue falls outside the measured window, and
how users overlap between audiences and campaigns. All are aggregations with map-side partial combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.config import MICROS_PER_EURO, SPEND_EVENT, TEST_LABEL, SkewSettings
from liftlens.functions.hashing import user_key
from liftlens.functions.timestamps import parsed_datetime, utc_date
from liftlens.operators.ingest import is_mark, is_spend, marked_users, valid_user_id
from liftlens.operators.skew import skew_safe_join

_MP = float(MICROS_PER_EURO)


def frequent_user_ids(raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` ids with the most rows (ties by id), with their share of all rows, NULL ids included."""
    total = raw.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = raw.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts.orderBy(F.desc("rows"), F.asc("user_id")).limit(top)
    order = Window.orderBy(F.desc("rows"), F.asc("user_id"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def partner_event_counts(raw_events: DataFrame) -> DataFrame:
    """Rows, rows with revenue, revenue and distinct ids per exact event name (NULL is its own name)."""
    return raw_events.groupBy("partner_event").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("revenue_eur").alias("with_revenue"),
        F.coalesce(F.sum("revenue_eur"), F.lit(0)).cast("long").alias("revenue_eur"),
        F.count_distinct("user_id").alias("users"),
    )


def cross_audience_events(events: DataFrame) -> DataFrame:
    """(user, ts, revenue) triples exported under two or more audiences, NULL revenue matching NULL."""
    return (
        events.groupBy("user_id", "ts", "revenue_eur")
        .agg(F.count_distinct("audience").alias("audiences"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("audiences") >= 2)
    )


def user_id_hashes(raw_marks: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Every distinct valid raw id of either export with its 64-bit key."""
    ids = (
        raw_marks.select("user_id")
        .unionByName(raw_events.select("user_id"))
        .where(valid_user_id(F.col("user_id")))
        .distinct()
    )
    return ids.select("user_id", user_key(F.col("user_id")).alias("user_key"))


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, column_type, row_count, non_null) for every column, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    counted = df.agg(*aggs)
    entries = F.explode(
        F.array(
            *(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("column_type"),
                    F.col(f"__nn{i}").alias("non_null"),
                )
                for i, field in enumerate(df.schema.fields)
            )
        )
    ).alias("__e")
    return counted.select(F.col("__rows"), entries).select(
        F.lit(table_name).alias("table_name"),
        "__e.column_name",
        "__e.column_type",
        F.col("__rows").alias("row_count"),
        F.col("__e.non_null").alias("non_null"),
    )


def late_export_rows(raw: DataFrame, source: str) -> DataFrame:
    """Rows per delay in days between the UTC date of ``ts`` and the export day, for rows whose ts parses."""
    parsed = parsed_datetime(F.col("ts"))
    return (
        raw.where(parsed.isNotNull())
        .select(F.date_diff(F.col("export_date"), parsed.cast("date")).cast("int").alias("delay_days"))
        .groupBy("delay_days")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(source).alias("source"), "delay_days", "rows")
    )


def repeated_export_rows(raw: DataFrame, source: str) -> DataFrame:
    """Files (audience, export day) holding identical lines: distinct repeated values and extra rows."""
    counts = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        counts.where(F.col("__n") > 1)
        .groupBy("audience", "export_date")
        .agg(F.count(F.lit(1)).alias("repeated_lines"), F.sum(F.col("__n") - 1).alias("extra_rows"))
        .select(F.lit(source).alias("source"), "audience", "export_date", "repeated_lines", "extra_rows")
    )


def missing_export_days(
    raw: DataFrame, source: str, audiences: list[str], first_day, last_day
) -> DataFrame:
    """Requested (audience, day) pairs of ``source`` without any row."""
    spark = raw.sparkSession
    requested = spark.createDataFrame([(a,) for a in audiences], "audience string").select(
        "audience", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("export_date")
    )
    present = raw.select("audience", "export_date").distinct()
    return requested.join(present, ["audience", "export_date"], "left_anti").select(
        "audience", F.lit(source).alias("source"), "export_date"
    )


def conversion_lag_by_arm(conversions: DataFrame) -> DataFrame:
    """Conversions, converters and revenue per arm and whole days since the first mark."""
    lag = F.floor((F.col("ts") - F.col("mark_ts")) / F.lit(86400)).cast("long")
    return (
        conversions.withColumn("lag_days", lag)
        .groupBy("is_test", "lag_days")
        .agg(
            F.count(F.lit(1)).alias("conversions"),
            F.count_distinct("user_id").alias("converters"),
            (F.coalesce(F.sum("revenue_eur"), F.lit(0)) / F.lit(_MP)).alias("revenue"),
        )
    )


def pre_mark_revenue(first_marks: DataFrame, events: DataFrame, skew: SkewSettings | None = None) -> DataFrame:
    """Purchases at or before the buyer's first mark, per arm: rows, distinct users and revenue."""
    joined = skew_safe_join(
        events.select("user_key", "user_id", "ts", "revenue_eur"),
        first_marks.select("user_key", "user_id", "mark_ts", "is_test"),
        ["user_key", "user_id"],
        "inner",
        skew,
    )
    return (
        joined.where(F.col("ts") <= F.col("mark_ts"))
        .groupBy("is_test")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_distinct("user_id").alias("users"),
            (F.coalesce(F.sum("revenue_eur"), F.lit(0)) / F.lit(_MP)).alias("revenue"),
        )
    )


def daily_ad_spend(clean_marks: DataFrame) -> DataFrame:
    """Test-arm billed clicks and spend per campaign and UTC day."""
    return (
        clean_marks.where(is_spend() & F.col("is_test") & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", utc_date(F.col("ts")).alias("spend_date"))
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            (F.coalesce(F.sum("cost_eur"), F.lit(0)) / F.lit(_MP)).alias("ad_spend"),
        )
    )


def spend_by_audience_day(raw_marks: DataFrame, double_marked: DataFrame) -> DataFrame:
    """Billed test-arm clicks and their cost per audience and export day: what the report counts, and what it leaves out.

    Left out are clicks of invalid ids and of ``double_marked`` users; they may still be billed. Clicks are added up per
    user first, so a placeholder id with many rows is one row per task and day.
    """
    clicks = raw_marks.where((F.col("event_type") == SPEND_EVENT) & (F.col("ab_test_group") == TEST_LABEL))
    users = clicks.groupBy("audience", "export_date", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("cost_eur"), F.lit(0)).alias("cost")
    )
    doubles = double_marked.select("user_id", F.lit(True).alias("double"))
    counted = F.coalesce(valid_user_id(F.col("user_id")), F.lit(False)) & F.col("double").isNull()

    def total(column: str, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0))

    return users.join(doubles, "user_id", "left").groupBy("audience", "export_date").agg(
        total("n", counted).alias("clicks"),
        (total("cost", counted) / F.lit(_MP)).alias("ad_spend"),
        total("n", ~counted).alias("excluded_clicks"),
        (total("cost", ~counted) / F.lit(_MP)).alias("excluded_spend"),
    )


def unmarked_spend(clean_marks: DataFrame, first_marks: DataFrame, skew: SkewSettings | None = None) -> DataFrame:
    """Test-arm spend split by whether the user was never marked, or clicked before or after the first mark."""
    clicks = clean_marks.where(is_spend() & F.col("is_test")).select("user_key", "user_id", "ts", "cost_eur")
    joined = skew_safe_join(
        clicks, first_marks.select("user_key", "user_id", "mark_ts"), ["user_key", "user_id"], "left", skew
    )
    timing = (
        F.when(F.col("mark_ts").isNull(), F.lit("unmarked"))
        .when(F.col("ts") < F.col("mark_ts"), F.lit("before_mark"))
        .otherwise(F.lit("after_mark"))
    )
    return joined.groupBy(timing.alias("timing")).agg(
        F.count(F.lit(1)).alias("clicks"),
        (F.coalesce(F.sum("cost_eur"), F.lit(0)) / F.lit(_MP)).alias("ad_spend"),
    )


def purchase_match_rate(raw_marks_valid: DataFrame, purchases: DataFrame, skew: SkewSettings | None = None) -> DataFrame:
    """Per audience: valid purchases, those of a marked id exactly, and those matching only after lower-casing.

    Marked ids are grouped by their lower-cased form with the set of exact spellings (a handful at most), so one
    join on the lower-cased id answers both questions.
    """
    marked = marked_users(raw_marks_valid).select("user_id")
    spellings = marked.groupBy(F.lower("user_id").alias("__lower")).agg(F.collect_set("user_id").alias("__ids"))
    p = purchases.select("audience", "user_id", F.lower("user_id").alias("__lower"))
    p = skew_safe_join(p, spellings, ["__lower"], "left", skew)
    matched = F.coalesce(F.array_contains(F.col("__ids"), F.col("user_id")), F.lit(False))
    case_only = ~matched & F.col("__ids").isNotNull()
    return p.groupBy("audience").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if(matched).alias("matched"), F.count_if(case_only).alias("case_only")
    )


def _pairs_of(items: Column) -> Column:
    """All (x, y) with x before y in a sorted array of distinct items."""
    idx = F.sequence(F.lit(0), F.size(items) - 1)
    return F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
                lambda y: F.struct(F.element_at(items, i + 1).alias("a"), y.alias("b")),
            ),
        )
    )


def overlap_pairs(clean_marks: DataFrame, item: str, with_arm: bool = False) -> DataFrame:
    """Users marked in both items of each pair of items (audiences or campaigns).

    Users are first reduced to the distinct sorted set of items they were marked in; pairs are then generated once
    per distinct set, weighted by its number of users, instead of once per user.
    """
    marks = clean_marks.where(is_mark() & F.col(item).isNotNull())
    per_user = marks.groupBy("user_key", "user_id").agg(
        F.array_sort(F.collect_set(item)).alias("__items"), F.bool_or("is_test").alias("__test")
    )
    per_user = per_user.where(F.size("__items") >= 2)
    combos = per_user.groupBy("__items").agg(
        F.count(F.lit(1)).alias("__users"), F.count_if(F.col("__test")).alias("__test_users")
    )
    pairs = combos.select(F.explode(_pairs_of(F.col("__items"))).alias("__p"), "__users", "__test_users")
    out = pairs.groupBy(F.col("__p.a").alias(f"{item}_a"), F.col("__p.b").alias(f"{item}_b")).agg(
        F.sum("__users").alias("users"), F.sum("__test_users").alias("test_users")
    )
    return out if with_arm else out.drop("test_users")
