"""Plan checks: everything stays in the JVM, no large cartesian products, scans do not grow with segments."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from liftlens.config import ReportSettings
from liftlens.plans import jobs
from liftlens.plans.report import incrementality_report
from liftlens.sources.tables import CAMPAIGN_GROUPS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["report_total", "report_by_campaign", "report_by_group", "cumulative_daily_report", "assign_arms",
     "ingest_attributions_dedup_window", "reshuffle_arm_changes", "campaign_overlap", "approx_daily_reach"],
)
def test_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_scans_do_not_grow_with_groups(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    m, e = jobs.marks(spark, root), jobs.revenue_events(spark, root)
    campaigns = [r.campaign_id for r in m.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct().collect()]

    def scans(n_groups: int) -> int:
        rows = [(f"g{i}", c) for i in range(n_groups) for c in campaigns[: 1 + i % len(campaigns)]]
        groups = spark.createDataFrame(rows, CAMPAIGN_GROUPS)
        plan = _plan(incrementality_report(m, e, groups, ReportSettings()))
        return len(re.findall(r"FileScan parquet", plan))

    assert scans(2) == scans(30)


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.report_total(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [In(ab_test_group, [control,test])" in plan
    assert "EqualTo(partner_event,purchase)" in plan
    assert "event_value" not in plan


def test_segment_queries_read_no_purchases(spark, data_dir):
    for name in ("segment_catalog", "arm_sizes_by_segment", "ad_spend_by_segment"):
        assert "attributions" not in _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_filters_come_before_the_removal_of_double_marked_users(spark, data_dir):
    plan = _plan(jobs.daily_ad_spend(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"Filter .*event_type#\d+ = buying_conversion", plan)
    assert not re.search(r"ReadSchema: \S*audience", plan)


def test_duplicate_rules_share_one_reading_of_the_exports(spark, data_dir):
    plan = _plan(jobs.dedup_impact(spark, f"{data_dir}/sf0.001"))
    assert "attributions.parquet" not in plan and "marks_and_spend.parquet" not in plan
