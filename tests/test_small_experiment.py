"""Exact results on a hand-built experiment covering every boundary of the report rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from liftlens.config import ReportSettings
from liftlens.operators import cleaning
from liftlens.operators.ingest import curate_marks_and_spend, curate_revenue_events
from liftlens.plans.report import incrementality_report

from . import builders as b


@pytest.fixture(scope="module")
def inputs(spark):
    m = curate_marks_and_spend(b.marks(spark, b.SMALL_MARKS))
    e = curate_revenue_events(b.attributions(spark, b.SMALL_EVENTS))
    g = b.groups(spark, {"a": [1], "b": [1, 2, 3], "empty": [9]})
    return m, e, g


def _rows(df):
    return {(r.segment_kind, r.segment): r for r in df.collect()}


def test_total_and_campaigns(inputs):
    m, e, g = inputs
    rows = _rows(incrementality_report(m, e, g, ReportSettings()))
    t = rows[("total", "total")]
    assert (t.test_size, t.test_conversions, t.test_converters, t.test_revenue) == (4, 3, 2, 30.0)
    assert (t.control_size, t.control_conversions, t.control_converters, t.control_revenue) == (2, 1, 1, 4.0)
    assert t.ad_spend == pytest.approx(3.0)
    assert t.incremental_revenue == pytest.approx(22.0)
    assert t.iroas == pytest.approx(22 / 3)
    assert t.icpa == pytest.approx(3.0)
    assert t.cvr_lift == pytest.approx(0.5)
    assert t.chi2 == pytest.approx(0.375)
    assert t.p_value == pytest.approx(math.erfc(math.sqrt(0.375 / 2)), abs=1e-12)
    assert t.hypotheses == 1 and t.significant is False

    c1 = rows[("campaign", "c_1")]
    assert (c1.test_size, c1.test_conversions, c1.test_converters, c1.test_revenue) == (2, 2, 1, 30.0)
    assert (c1.control_size, c1.control_conversions, c1.control_converters, c1.control_revenue) == (1, 1, 1, 4.0)
    assert c1.ad_spend == pytest.approx(2.0) and c1.iroas == pytest.approx(11.0)
    assert c1.icpa is None and c1.cvr_lift == 0.0 and c1.chi2 == 0.0 and c1.p_value == 1.0

    c2 = rows[("campaign", "c_2")]
    assert (c2.test_size, c2.test_conversions, c2.test_converters, c2.test_revenue) == (2, 2, 2, 20.0)
    assert (c2.control_size, c2.control_conversions) == (1, 0)
    assert c2.ad_spend == pytest.approx(1.0) and c2.iroas == pytest.approx(20.0) and c2.icpa == pytest.approx(0.5)
    assert c2.chi2 == pytest.approx(3.0)
    assert c2.p_value == pytest.approx(0.083265, abs=1e-6)

    c3 = rows[("campaign", "c_3")]
    assert c3.hypotheses == 3
    assert all(getattr(c3, k) is None for k in ("ad_spend", "test_size", "chi2", "significant"))


def test_groups_follow_their_campaigns(inputs):
    m, e, g = inputs
    rows = _rows(incrementality_report(m, e, g, ReportSettings()))
    a, whole, empty = rows[("group", "a")], rows[("group", "b")], rows[("group", "empty")]
    c1, total = rows[("campaign", "c_1")], rows[("total", "total")]
    skip = {"hypotheses", "segment_kind", "segment", "significant"}
    for name in a.asDict():
        if name not in skip:
            assert a[name] == pytest.approx(c1[name]) if a[name] is not None else c1[name] is None
            assert whole[name] == pytest.approx(total[name]) if whole[name] is not None else total[name] is None
    assert empty.hypotheses == 3 and empty.test_size is None


def test_double_mark_rate(inputs):
    m, _, _ = inputs
    r = cleaning.double_mark_rate(m).first()
    assert (r.double_marked, r.all_users) == (1, 8)
    assert r.percentage == pytest.approx(12.5)


def test_removal_keeps_unmarked_users_and_drops_all_rows_of_doubles(inputs):
    m, _, _ = inputs
    clean = cleaning.remove_double_marked(m)
    users = {r.user_id.rstrip("-") for r in clean.select("user_id").distinct().collect()}
    assert "X1" not in users and "S1" in users
    assert clean.count() == m.count() - 3


def test_converter_basis_and_automatic_switch(spark):
    from liftlens.plans.metrics import metric_columns

    def stats(nt, ct, ut, nc, cc, uc, converters=False):
        df = spark.createDataFrame(
            [(nt, nc, ct, cc, ut, uc, 0, 0, 0, 1)],
            "test_size long, control_size long, test_conversions long, control_conversions long, "
            "test_converters long, control_converters long, test_revenue_micros long, "
            "control_revenue_micros long, spend_micros long, hypotheses long",
        )
        cols = metric_columns(df, converters_for_significance=converters)
        return df.select(cols["chi2"], cols["p_value"]).first()

    assert stats(100, 60, 60, 100, 40, 40).chi2 == pytest.approx(8.0)
    assert stats(100, 60, 60, 100, 40, 40).p_value == pytest.approx(0.004677735, abs=1e-9)
    assert stats(100, 20, 20, 100, 10, 10).chi2 == pytest.approx(3.921568627)
    assert stats(8000, 300, 300, 2000, 50, 50).chi2 == pytest.approx(7.4019245)
    assert stats(100, 0, 0, 100, 0, 0).chi2 == 0.0 and stats(100, 0, 0, 100, 0, 0).p_value == 1.0
    assert stats(100, 100, 100, 100, 100, 100).p_value == 1.0
    # More conversions than users switches the test to converters.
    assert stats(100, 150, 60, 100, 45, 40).chi2 == pytest.approx(8.0)
    assert stats(100, 50, 60, 100, 45, 40, converters=True).chi2 == pytest.approx(8.0)


def test_significance_uses_bonferroni(spark):
    from liftlens.plans.metrics import metric_columns

    df = spark.createDataFrame(
        [(100, 100, 20, 10, 20, 10, 0, 0, 0, h) for h in (1, 2)],
        "test_size long, control_size long, test_conversions long, control_conversions long, "
        "test_converters long, control_converters long, test_revenue_micros long, "
        "control_revenue_micros long, spend_micros long, hypotheses long",
    )
    cols = metric_columns(df)
    got = [r.significant for r in df.orderBy("hypotheses").select(cols["significant"]).collect()]
    assert got == [True, False]


def test_bad_timestamp_fails_the_load(spark):
    bad = b.marks(spark, [(100, "T1", "test", 1, None, "mark")]).withColumn("ts", F.lit("not a time"))
    with pytest.raises(Exception):
        curate_marks_and_spend(bad).collect()
