"""Curated tables, incremental curation with restarts, the report CSV and member files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftlens.operators.ingest import curate_marks_and_spend, curate_revenue_events
from liftlens.plans import jobs
from liftlens.session import new_run_dir
from liftlens.sources import curated

from . import builders


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_incremental_curation_survives_a_stop(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    raw_m, raw_a = jobs.raw_marks(spark, root), jobs.raw_attributions(spark, root)
    target = new_run_dir(spark, "test_curation")
    # A first run that stops after a few days: only those days are finished.
    some = raw_m.select("audience", "export_date").distinct().where(F.col("export_date") <= dt.date(2024, 3, 5))
    curated.curate_incremental(spark, raw_m, raw_a, target, only_days=some)
    # A stop between writing the data and recording the day: the data of one more day is already there.
    extra = raw_m.where(F.col("export_date") == dt.date(2024, 3, 6))
    curated.write_partitioned(curate_marks_and_spend(extra), f"{target}/marks_and_spend/run=stopped")
    curated.curate_incremental(spark, raw_m, raw_a, target)
    curated.curate_incremental(spark, raw_m, raw_a, target)
    stored_m = curated.read_current(spark, target, "marks_and_spend").select(*jobs.CURATED_MARKS_COLUMNS)
    assert _multiset(stored_m) == _multiset(jobs.marks(spark, root))
    stored_a = curated.read_current(spark, target, "attributions")
    expected_a = curate_revenue_events(raw_a).select(*stored_a.columns)
    assert _multiset(stored_a) == _multiset(expected_a)
    days = curated.finished_days(spark, target)
    assert days.groupBy("audience", "source", "export_date").count().where("count > 1").count() == 0
    per_day = {(r.audience, r.source, r.export_date): r.rows for r in days.collect()}
    expected_counts = jobs.marks(spark, root).groupBy("audience", "export_date").count().collect()
    for r in expected_counts:
        assert per_day[(r.audience, "marks_and_spend", r.export_date)] == r["count"]


def test_a_day_redone_without_valid_rows_is_empty(spark):
    good = builders.marks(spark, [(100, "A", "test", 1, None, "mark"), (100, "B", "control", 1, None, "mark")])
    other = builders.marks(spark, [(100, "C", "test", 1, None, "mark")], day=dt.date(2019, 1, 2))
    bad = builders.marks(spark, [(100, "short", "test", 1, None, "mark")])
    events = builders.attributions(spark, [(200, "A", "purchase", 1)])
    target = new_run_dir(spark, "test_redone")

    def stored():
        return sorted((r.export_date.day, r.user_id.strip("-")) for r in curated.read_current(spark, target, "marks_and_spend").collect())

    curated.curate_incremental(spark, good.unionByName(other), events, target)
    curated.curate_incremental(spark, bad, events, target)  # Finished days are skipped.
    assert stored() == [(1, "A"), (1, "B"), (2, "C")]
    # A stop halfway through redoing the day leaves new rows without a manifest entry.
    curated.write_partitioned(curate_marks_and_spend(other.withColumn("export_date", F.lit(dt.date(2019, 1, 1)))), f"{target}/marks_and_spend/run=stopped")
    assert stored() == [(1, "A"), (1, "B"), (2, "C")]
    curated.curate_incremental(spark, bad, events, target, overwrite=True)
    assert stored() == [(2, "C")]
    days = {(r.source, r.export_date.day): r["rows"] for r in curated.finished_days(spark, target).collect()}
    assert days == {("marks_and_spend", 1): 0, ("marks_and_spend", 2): 1, ("attributions", 1): 1}


def test_read_days_prunes_partitions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    df = jobs.read_curated_days(spark, root)
    expected = jobs.marks(spark, root).where(
        F.col("audience").isin("lapsed_buyers_7d", "cart_abandoners")
        & F.col("export_date").between(dt.date(2024, 3, 8), dt.date(2024, 3, 14))
    )
    assert _multiset(df) == _multiset(expected)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "audience" in plan
