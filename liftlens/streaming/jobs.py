"""Structured Streaming versions of curation, double-mark detection, enrolment counts and the headline report.

Daily export files land in a folder per source. Each job reads its folders as file streams with a fixed schema, so a
micro-batch holds whole new files (``files_per_trigger`` per source), and keeps its progress in a checkpoint
folder. Outputs are exactly-once in one of two ways:

* the Parquet file sink, which records committed files in its own log (curation);
* ``foreachBatch`` writing each micro-batch's result into its own ``batch_id`` partition with dynamic overwrite, so a
  micro-batch replayed after a failure replaces its earlier output instead of adding to it (stateful jobs).

Stateful jobs store partial aggregates per micro-batch. They are mergeable (min, or, sum), so the current result is the
merge of all partials, and late rows simply add their partials whenever they arrive: nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from liftlens.config import ReportSettings
from liftlens.functions.timestamps import utc_date
from liftlens.operators import cohorts
from liftlens.operators.ingest import (
    CURATED_EVENT_COLUMNS,
    CURATED_MARKS_COLUMNS,
    curate_marks_and_spend,
    curate_revenue_events,
    is_mark,
    marked_users,
)
from liftlens.operators.skew import skew_safe_join
from liftlens.plans.cumulative import cumulative_from_partials, daily_partials
from liftlens.sources.curated import PARTITIONS, read_curated
from liftlens.sources.tables import ATTRIBUTIONS, CURATED_MARKS_AND_SPEND, MARKS_AND_SPEND

USER = ["user_key", "user_id"]

#: Columns of the streamed headline report.
STREAM_REPORT_COLUMNS = [
    "segment_kind",
    "segment",
    "hypotheses",
    "test_size",
    "control_size",
    "test_conversions",
    "control_conversions",
    "test_revenue",
    "control_revenue",
    "ad_spend",
    "incremental_revenue",
    "iroas",
    "chi2",
    "p_value",
    "significant",
]


def export_stream(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """A file stream over a landing folder of Parquet export files, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _versioned_writer(table: str):
    """foreachBatch function: store the micro-batch result in partition ``batch_id``, replacing a replayed batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    return write


def _keep_summaries(
    rows: DataFrame, summarise: Callable[[DataFrame], DataFrame], table: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Store ``summarise(rows)`` of each micro-batch in ``table``, for a reader that merges them.

    A micro-batch costs what its own rows cost: no per-user state is opened, updated and committed in every shuffle
    partition each time a file lands.
    """
    write = _versioned_writer(table)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write(summarise(batch), batch_id)
    )
    return _run(writer, available_now)


# ---------------------------------------------------------------- curation


def curate_marks_and_spend_stream(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, available_now: bool = True, files_per_trigger: int = 1
) -> StreamingQuery:
    """Validate and type marks-and-spend files as they land; append them to a table partitioned like the batch one."""
    rows = curate_marks_and_spend(export_stream(spark, landing, MARKS_AND_SPEND, files_per_trigger))
    writer = (
        rows.select(*CURATED_MARKS_COLUMNS)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTITIONS)
        .outputMode("append")
    )
    return _run(writer, available_now)


def curate_attributions_stream(
    spark: SparkSession,
    marks_landing: str,
    events_landing: str,
    state: str,
    checkpoint: str,
    revenue_event: str = "purchase",
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> list[StreamingQuery]:
    """Two streams: typed revenue events of any user, and the distinct marked users of each micro-batch.

    A purchase may arrive before its user's first mark; keeping both sides lets ``curated_attributions`` match them
    whatever the order of arrival.
    """
    events = curate_revenue_events(export_stream(spark, events_landing, ATTRIBUTIONS, files_per_trigger), revenue_event)
    q_events = _run(
        events.select(*CURATED_EVENT_COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{state}/events")
        .option("checkpointLocation", f"{checkpoint}/events")
        .partitionBy(*PARTITIONS)
        .outputMode("append"),
        available_now,
    )
    marks = curate_marks_and_spend(export_stream(spark, marks_landing, MARKS_AND_SPEND, files_per_trigger))
    q_marked = _keep_summaries(
        marks, marked_users, f"{state}/marked_users", f"{checkpoint}/marked_users", available_now
    )
    return [q_events, q_marked]


def curated_attributions(spark: SparkSession, state: str) -> DataFrame:
    """The current revenue events of marked users."""
    events = read_curated(spark, f"{state}/events", "attributions")
    marked = spark.read.schema("user_key long, user_id string").parquet(f"{state}/marked_users")
    marked = marked.select(*USER).distinct()
    return skew_safe_join(events, marked, USER, "left_semi").select(*CURATED_EVENT_COLUMNS)


def curated_marks(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(CURATED_MARKS_AND_SPEND).parquet(sink).select(*CURATED_MARKS_COLUMNS)


# ---------------------------------------------------------------- double marks and enrolments


def mark_counts(marks: DataFrame) -> DataFrame:
    """Per user: marks, marks in each arm and the earliest mark's time."""
    return marks.groupBy(*USER).agg(
        F.count(F.lit(1)).alias("marks"),
        F.count_if(F.col("is_test")).alias("test_marks"),
        F.count_if(~F.col("is_test")).alias("control_marks"),
        F.min("ts").alias("first_ts"),
    )


def double_marks_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_trigger: int = 1
) -> StreamingQuery:
    """Per-user mark counts by arm of each micro-batch, for ``double_marked_users`` to add up."""
    marks = curate_marks_and_spend(export_stream(spark, landing, MARKS_AND_SPEND, files_per_trigger)).where(is_mark())
    return _keep_summaries(marks, mark_counts, table, checkpoint, available_now)


def double_marked_users(spark: SparkSession, table: str) -> DataFrame:
    """Users whose marks so far hold both arms."""
    counts = spark.read.parquet(table).groupBy(*USER).agg(
        F.sum("marks").alias("marks"),
        F.sum("test_marks").alias("test_marks"),
        F.sum("control_marks").alias("control_marks"),
        F.min("first_ts").alias("first_ts"),
    )
    return counts.drop("user_key").where((F.col("test_marks") > 0) & (F.col("control_marks") > 0))


def earliest_marks(marks: DataFrame) -> DataFrame:
    """Each user's earliest mark, test first on a tie."""
    code = cohorts.mark_code(F.col("ts"), F.col("is_test"))
    return marks.groupBy(*USER).agg(F.min(code).alias("first_mark"))


def enrolment_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True, files_per_trigger: int = 1
) -> StreamingQuery:
    """Each user's earliest mark within each micro-batch; ``daily_new_marks`` takes the earliest of all, late ones
    included."""
    marks = curate_marks_and_spend(export_stream(spark, landing, MARKS_AND_SPEND, files_per_trigger)).where(is_mark())
    return _keep_summaries(marks, earliest_marks, table, checkpoint, available_now)


def daily_new_marks(spark: SparkSession, table: str) -> DataFrame:
    """New users per UTC day of their earliest mark and arm."""
    first = spark.read.parquet(table).groupBy(*USER).agg(F.min("first_mark").alias("first_mark"))
    return first.groupBy(
        utc_date(cohorts.code_ts(F.col("first_mark"))).alias("mark_date"),
        cohorts.code_is_test(F.col("first_mark")).alias("is_test"),
    ).agg(F.count(F.lit(1)).alias("new_users"))


# ---------------------------------------------------------------- headline report

_ENVELOPE = [
    "source",
    "ts",
    "user_id",
    "ab_test_group",
    "campaign_id",
    "cost_eur",
    "event_type",
    "partner_event",
    "revenue_eur",
    "appsflyer_deduplicated",
    "audience",
    "export_date",
]


def _envelope(df: DataFrame, source: str) -> DataFrame:
    cols = []
    for name in _ENVELOPE:
        if name == "source":
            cols.append(F.lit(source).alias("source"))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            typ = {"campaign_id": "long", "cost_eur": "long", "revenue_eur": "long", "appsflyer_deduplicated": "boolean"}
            cols.append(F.lit(None).cast(typ.get(name, "string")).alias(name))
    return df.select(*cols)


def _add_version(table: str, partials: DataFrame, batch_id: int) -> DataFrame:
    """Store this micro-batch's partials beside those of earlier ones; return all of them, unmerged."""
    _versioned_writer(table)(partials, batch_id)
    schema = StructType([*partials.schema, StructField("batch_id", LongType())])
    return partials.sparkSession.read.schema(schema).parquet(table).where(F.col("batch_id") <= batch_id)


def _report_updater(state: str, settings: ReportSettings, revenue_event: str):
    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            marks = curate_marks_and_spend(batch.where(F.col("source") == "marks_and_spend"))
            events = curate_revenue_events(batch.where(F.col("source") == "attributions"), revenue_event)
            mark_days, purchase_days = daily_partials(marks, events)
            current_marks = _add_version(f"{state}/mark_days", mark_days, batch_id)
            current_purchases = _add_version(f"{state}/purchase_days", purchase_days, batch_id)
            first_day = batch.agg(F.min("export_date")).scalar()
            # Exports may arrive in any order: the newest report covers every day received so far.
            days = batch.select("export_date").unionAll(current_marks.select("export_date"))
            last_day = days.unionAll(current_purchases.select("export_date")).agg(F.max("export_date")).scalar()
            reports = cumulative_from_partials(
                current_marks, current_purchases, first_day, last_day, settings.alpha, settings.skew
            )
            _versioned_writer(f"{state}/reports")(reports, batch_id)
        finally:
            batch.unpersist()

    return update


def report_stream(
    spark: SparkSession,
    marks_landing: str,
    events_landing: str,
    state: str,
    checkpoint: str,
    settings: ReportSettings = ReportSettings(),
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Keep the total report current.

    Each micro-batch stores per-export-day summaries of its own rows beside the earlier ones, which are never written
    again. From all of them it then emits the total report as of each export day from the first one it delivered to
    the last one received so far: a late export renews the reports of all days after it, in one computation.
    """
    marks = _envelope(export_stream(spark, marks_landing, MARKS_AND_SPEND, files_per_trigger), "marks_and_spend")
    events = _envelope(export_stream(spark, events_landing, ATTRIBUTIONS, files_per_trigger), "attributions")
    writer = (
        marks.unionByName(events)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_report_updater(state, settings, settings.revenue_event))
    )
    return _run(writer, available_now)


def emitted_reports(spark: SparkSession, state: str) -> DataFrame:
    """Every emitted report, one per export day, with the micro-batch that emitted it."""
    return spark.read.parquet(f"{state}/reports")


def latest_report(spark: SparkSession, state: str) -> DataFrame:
    """The report as of the latest export day received."""
    reports = emitted_reports(spark, state)
    last = reports.agg(F.max(F.struct("batch_id", "as_of"))).scalar()
    latest = reports.where(F.struct("batch_id", "as_of") == last)
    return latest.select(
        F.lit("total").alias("segment_kind"), F.lit("total").alias("segment"), *STREAM_REPORT_COLUMNS[2:]
    )
