"""Exports that the ad platform delivers again: each replaces the whole export of its audience, source and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlens.config import MICROS_PER_EURO
from liftlens.session import new_run_dir
from liftlens.sources import curated
from liftlens.sources.lines import SOURCE_SCHEMAS, header_names, parse_lines

#: The money column of each source.
AMOUNTS = {"marks_and_spend": "cost_eur", "attributions": "revenue_eur"}


def read_corrections(corrected: DataFrame, source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The corrected days of ``source``, their readable rows, and the lines set aside with the reason.

    ``corrected`` has ``audience``, ``source``, ``export_date``, ``header`` and ``line``. A null line holds nothing, but
    its day counts as corrected. Lines are parsed once and stored in the session's shared folder.
    """
    spark = corrected.sparkSession
    own = corrected.where(F.col("source") == source)
    target = new_run_dir(spark, f"corrected_{source}")
    own.select(*curated.PARTITIONS).distinct().write.parquet(f"{target}/days")
    parsed = parse_lines(own.withColumn("names", header_names(F.col("header"))), source)
    parsed = parsed.withColumn("rejected", F.col("reason").isNotNull())
    parsed.write.partitionBy("rejected").parquet(f"{target}/lines")
    lines = spark.read.schema(parsed.schema).parquet(f"{target}/lines")
    days = spark.read.schema("audience string, export_date date").parquet(f"{target}/days")
    return days, lines.where("not rejected").select(*SOURCE_SCHEMAS[source].fieldNames()), lines.where("rejected").drop("rejected")


def with_corrections(exports: DataFrame, days: DataFrame, rows: DataFrame) -> DataFrame:
    """``exports`` with the rows of the corrected days replaced."""
    return exports.join(days, curated.PARTITIONS, "left_anti").select(*rows.columns).unionByName(rows)


def apply_corrections(target: str, corrected: DataFrame, revenue_event: str = "purchase") -> DataFrame:
    """Replace the corrected days in the curated tables under ``target``, and tell what changed.

    One row per corrected (audience, source, export day): stored rows and their amount in euros before and after, and
    the number of rejected lines. Days without a readable line end up empty; all others stay as they are.
    """
    spark = corrected.sparkSession
    reports = []
    for source, amount in AMOUNTS.items():
        days, rows, rejected = read_corrections(corrected, source)
        keys = curated.PARTITIONS
        folder = new_run_dir(spark, f"corrected_{source}_totals")

        def totals(name: str, source=source, amount=amount, days=days, folder=folder) -> DataFrame:
            stored = curated.read_current(spark, target, source).join(days, curated.PARTITIONS, "left_semi")
            money = F.coalesce(F.sum(amount), F.lit(0)) / F.lit(float(MICROS_PER_EURO))
            found = stored.groupBy(*curated.PARTITIONS).agg(F.count(F.lit(1)).alias(f"{name}_rows"), money.alias(f"{name}_amount"))
            found.write.parquet(f"{folder}/{name}")
            return spark.read.schema(found.schema).parquet(f"{folder}/{name}")

        old = totals("old")
        curated.replace_days(target, source, curated.curate(rows, source, revenue_event), days)
        new = totals("new")
        lost = rejected.groupBy(*keys).agg(F.count(F.lit(1)).alias("rejected"))
        joined = days.join(old, keys, "left").join(new, keys, "left").join(lost, keys, "left")
        counts = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("old_rows", "new_rows", "old_amount", "new_amount", "rejected")}
        reports.append(joined.withColumn("source", F.lit(source)).select("audience", "source", "export_date", *(v.alias(k) for k, v in counts.items())))
    return reports[0].unionByName(reports[1])
