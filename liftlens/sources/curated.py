"""Curated tables: typed rows stored as Parquet, partitioned by audience and export day.

Reading a curated table with a filter on ``audience`` and ``export_date`` only lists and reads the matching
partition folders. Incremental curation never changes stored files. Each run writes its days into a folder of its own,
and a manifest then names the run whose rows count for each (audience, source, day). The manifest entries of a run appear
together, as one file, after its data. A run stopped at any point therefore leaves each day with either its old or its
new rows, and a day redone without valid rows has none. Folders that no manifest entry names any more can be deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liftlens.operators.ingest import CURATED_EVENT_COLUMNS, CURATED_MARKS_COLUMNS, curate_marks_and_spend, curate_revenue_events
from liftlens.sources.tables import CURATED_ATTRIBUTIONS, CURATED_MARKS_AND_SPEND

PARTITIONS = ["audience", "export_date"]
SCHEMAS = {"marks_and_spend": CURATED_MARKS_AND_SPEND, "attributions": CURATED_ATTRIBUTIONS}
COLUMNS = {"marks_and_spend": CURATED_MARKS_COLUMNS, "attributions": CURATED_EVENT_COLUMNS}
MANIFEST = T.StructType(
    [
        T.StructField("audience", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("export_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)
#: Above this many pending (audience, day) pairs the filter of a run is joined by shuffle instead of broadcast.
MAX_BROADCAST_DAYS = 1_000_000


def write_partitioned(df: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Write ``df`` under ``target`` partitioned by audience and export day; only the written days are replaced.

    The rebalance hint lets adaptive execution group rows of one day into few files and split a very large day over
    several tasks, instead of every task writing a small file into every day it touches.
    """
    df.hint("rebalance", *PARTITIONS).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(target)


def read_curated(spark: SparkSession, path: str, kind: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[kind]).parquet(path)


def read_days(
    spark: SparkSession, path: str, kind: str, audiences: list[str], first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Rows of the chosen audiences and export days; other partitions are never listed or read."""
    return read_curated(spark, path, kind).where(
        F.col("audience").isin(*audiences) & F.col("export_date").between(F.lit(first_day), F.lit(last_day))
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def current_versions(spark: SparkSession, target: str) -> DataFrame:
    """For every finished (audience, source, export day), the run whose rows count, and their number."""
    path = f"{target}/_manifest"
    if not _exists(spark, path):
        return spark.createDataFrame([], MANIFEST).select("audience", "source", "export_date", "run", "rows", "version")
    manifest = spark.read.schema(MANIFEST).parquet(path)
    latest = manifest.groupBy("audience", "source", "export_date").agg(F.max(F.struct("version", "run", "rows")).alias("last"))
    return latest.select("audience", "source", "export_date", "last.run", "last.rows", "last.version")


def finished_days(spark: SparkSession, target: str) -> DataFrame:
    """The number of stored rows of every finished (audience, source, export day)."""
    return current_versions(spark, target).select("audience", "source", "export_date", "rows")


def _few_days(days: DataFrame) -> DataFrame:
    """A broadcast of some (audience, day) pairs, if there are few enough."""
    return F.broadcast(days) if days.count() <= MAX_BROADCAST_DAYS else days


def read_current(spark: SparkSession, target: str, source: str) -> DataFrame:
    """The stored rows of ``source``; a filter on ``audience`` and ``export_date`` prunes folders."""
    path = f"{target}/{source}"
    if not _exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[source])
    current = current_versions(spark, target).where(F.col("source") == source).select(*PARTITIONS, "run")
    rows = spark.read.schema(T.StructType([*SCHEMAS[source].fields, T.StructField("run", T.StringType())])).parquet(path)
    return rows.join(_few_days(current), [*PARTITIONS, "run"]).select(*SCHEMAS[source].fieldNames())


def replace_days(target: str, source: str, rows: DataFrame, days: DataFrame) -> None:
    """Make ``rows`` the stored rows of ``days``; a day without any of them has none from then on.

    ``days`` (audience, export_date) must be stored already, and ``rows`` must lie within it.
    """
    spark = rows.sparkSession
    run = f"r{uuid.uuid4().hex}"
    version = (current_versions(spark, target).agg(F.max("version")).first()[0] or 0) + 1
    folder = f"{target}/{source}/run={run}"
    write_partitioned(rows.select(*COLUMNS[source]), folder)
    counts = read_curated(spark, folder, source).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("rows"))
    entries = days.join(counts, PARTITIONS, "left").select(
        "audience",
        F.lit(source).alias("source"),
        "export_date",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.lit(run).alias("run"),
        F.lit(version).cast("long").alias("version"),
        F.current_timestamp().alias("finished_at"),
    )
    # One file, so that all days change at once.
    entries.coalesce(1).write.mode("append").parquet(f"{target}/_manifest")


def curate(raw: DataFrame, source: str, revenue_event: str = "purchase") -> DataFrame:
    """The valid rows of an export of ``source``, typed."""
    if source == "marks_and_spend":
        return curate_marks_and_spend(raw)
    return curate_revenue_events(raw, revenue_event)


def curate_incremental(
    spark: SparkSession,
    raw_marks: DataFrame,
    raw_events: DataFrame,
    target: str,
    overwrite: bool = False,
    revenue_event: str = "purchase",
    only_days: DataFrame | None = None,
) -> DataFrame:
    """Curate every unfinished (audience, source, export day) of both sources into ``target``.

    ``overwrite`` redoes finished days too. ``only_days`` (audience, export_date) limits the run to some days.
    Returns the number of stored rows of every finished day.
    """
    done = finished_days(spark, target)
    for source, raw in (("marks_and_spend", raw_marks), ("attributions", raw_events)):
        present = raw.select(*PARTITIONS).distinct()
        if only_days is not None:
            present = present.join(only_days.select(*PARTITIONS).distinct(), PARTITIONS)
        if not overwrite:
            present = present.join(done.where(F.col("source") == source).select(*PARTITIONS), PARTITIONS, "left_anti")
        pending_path = f"{target}/_pending/{uuid.uuid4().hex}"
        present.write.parquet(pending_path)
        pending = spark.read.schema("audience string, export_date date").parquet(pending_path)
        if not pending.isEmpty():
            chosen = raw.join(_few_days(pending), PARTITIONS, "left_semi")
            replace_days(target, source, curate(chosen, source, revenue_event), pending)
    return finished_days(spark, target)
