"""Approximate answers stay within their promised error; the cumulative report equals recomputation per day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftlens.operators import cleaning
from liftlens.plans import jobs
from liftlens.plans.metrics import METRIC_NAMES
from liftlens.plans.report import incrementality_report


def test_reach_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {(r.campaign_id, r.day, r.is_test): r.reach for r in jobs.approx_daily_reach(spark, root).collect()}
    clean = cleaning.remove_double_marked(jobs.marks(spark, root))
    exact = (
        clean.where(F.col("event_type").isin("mark", "impression") & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", F.to_date(F.timestamp_seconds("ts")).alias("day"), "is_test")
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[(r.campaign_id, r.day, r.is_test)] - r.n) <= 0.05 * r.n


def test_arm_counts_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r.segment: r for r in jobs.approx_arm_counts_by_campaign(spark, root).collect()}
    exact = jobs.report_by_campaign(spark, root).collect()
    sizes = {r.segment: r for r in jobs.arm_sizes_by_segment(spark, root).collect()}
    outcomes = {r.segment: r for r in jobs.arm_outcomes_by_segment(spark, root).collect()}
    assert set(approx) == {r.segment for r in exact}
    for seg, a in approx.items():
        for col, src in (("test_size", sizes), ("control_size", sizes), ("test_converters", outcomes), ("control_converters", outcomes)):
            e = getattr(src[seg], col)
            assert abs(getattr(a, col) - e) <= 0.02 * e


def test_lag_quantiles_within_one_percent_of_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lags = {}
    for r in jobs.post_mark_conversions(spark, root).collect():
        lags.setdefault(r.is_test, []).append(r.ts - r.mark_ts)
    for r in jobs.approx_conversion_lag_quantiles(spark, root).collect():
        values = lags[r.is_test]
        n = len(values)
        below = sum(1 for v in values if v <= r.lag_seconds)
        assert r.lag_seconds in values
        assert abs(below - r.q * n) <= max(0.01 * n, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cumulative_equals_recomputation(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    cum = {r.as_of: r for r in jobs.cumulative_daily_report(spark, root).collect()}
    assert sorted(cum) == [dt.date(2024, 3, 1) + dt.timedelta(days=i) for i in range(28)]
    for day in (dt.date(2024, 3, 1), dt.date(2024, 3, 10), dt.date(2024, 3, 28)):
        m = jobs.marks(spark, root).where(F.col("export_date") <= day)
        e = jobs.revenue_events(spark, root).where(F.col("export_date") <= day)
        r = incrementality_report(m, e, None, jobs.SETTINGS, ("total",)).first()
        for k in METRIC_NAMES:
            a, b = r[k], cum[day][k]
            assert (a is None) == (b is None), (day, k)
            if a is not None:
                assert float(b) == pytest.approx(float(a), rel=1e-9, abs=1e-9), (day, k)
