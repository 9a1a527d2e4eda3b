"""Laws the results must obey whatever the data: symmetry, idempotence, order and partitioning independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liftlens.config import ReportSettings
from liftlens.operators import cleaning
from liftlens.operators.ingest import curate_marks_and_spend, curate_revenue_events
from liftlens.plans import jobs
from liftlens.plans.report import incrementality_report
from liftlens.sources.tables import CAMPAIGN_GROUPS


def _approx_rows(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9, abs=1e-12)
            else:
                assert x == y


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1]))


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return jobs.raw_marks(spark, root), jobs.raw_attributions(spark, root)


def test_swapping_arms_keeps_chi2(spark, tables):
    raw_m, raw_a = tables
    swapped = raw_m.withColumn(
        "ab_test_group",
        F.when(F.col("ab_test_group") == "test", "control").when(F.col("ab_test_group") == "control", "test").otherwise(
            F.col("ab_test_group")
        ),
    )
    e = curate_revenue_events(raw_a)
    a = {r.segment: r.chi2 for r in incrementality_report(curate_marks_and_spend(raw_m), e, None, ReportSettings(), ("campaign",)).collect()}
    b = {r.segment: r.chi2 for r in incrementality_report(curate_marks_and_spend(swapped), e, None, ReportSettings(), ("campaign",)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k])


def test_group_of_every_campaign_is_the_total(spark, tables):
    raw_m, raw_a = tables
    m = curate_marks_and_spend(raw_m.where(F.col("campaign_id").isNotNull()))
    e = curate_revenue_events(raw_a)
    ids = [r.campaign_id for r in m.select("campaign_id").distinct().collect()]
    every = spark.createDataFrame([("all", c) for c in ids], CAMPAIGN_GROUPS)
    rows = {r.segment_kind: r for r in incrementality_report(m, e, every, ReportSettings(), ("total", "group")).collect()}
    total, group = rows["total"].asDict(), rows["group"].asDict()
    for k, v in total.items():
        if k not in ("segment_kind", "segment", "hypotheses", "significant"):
            assert (v is None and group[k] is None) or group[k] == pytest.approx(v)


def test_partitioning_and_row_order_do_not_matter(spark, tables):
    raw_m, raw_a = tables
    base = incrementality_report(curate_marks_and_spend(raw_m), curate_revenue_events(raw_a), None)
    shuffled = incrementality_report(
        curate_marks_and_spend(raw_m.repartition(13).orderBy(F.rand(3))),
        curate_revenue_events(raw_a.repartition(5).orderBy(F.rand(4))),
        None,
    )
    _approx_rows(_sorted(base), _sorted(shuffled))


def test_removal_is_idempotent_and_leaves_no_double_marks(spark, tables):
    raw_m, _ = tables
    once = cleaning.remove_double_marked(curate_marks_and_spend(raw_m))
    twice = cleaning.remove_double_marked(once)
    assert once.count() == twice.count()
    assert cleaning.double_marked_users(once).count() == 0


def test_counts_are_consistent(spark, data_dir):
    for r in jobs.report(spark, f"{data_dir}/sf0.01").collect():
        if r.test_size is None:
            continue
        assert r.test_converters <= r.test_conversions and r.test_converters <= r.test_size
        assert r.control_converters <= r.control_conversions and r.control_converters <= r.control_size
        assert 0.0 <= r.p_value <= 1.0


def test_dedup_rules_are_nested(spark, data_dir):
    rows = {r.method: r for r in jobs.dedup_impact(spark, f"{data_dir}/sf0.01").collect()}
    assert rows["none"].purchase_rows >= rows["window"].purchase_rows >= rows["collapse"].purchase_rows
    assert rows["none"].test_conversions >= rows["window"].test_conversions >= rows["collapse"].test_conversions
