"""Users' timelines and the effect on reached users, with hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from liftlens.operators.ingest import curate_marks_and_spend, curate_revenue_events
from liftlens.plans import users
from liftlens.plans.report import incrementality_report

from . import builders
from .builders import EPOCH_SECONDS

NEXT_DAY = builders.DAY + dt.timedelta(days=1)


def test_timeline_of_each_user(spark):
    first = builders.marks(spark, [(100, "A", "test", 1, None, "mark"), (100, "A", "test", 1, None, "mark"), (90, "B", "control", 1, None, "mark"), (100, "D", "control", 1, None, "click")], "one")
    later = builders.marks(spark, [(100, "A", "control", 2, None, "mark"), (86400, "C", "control", 2, None, "mark")], "two", NEXT_DAY)
    events = builders.attributions(spark, [(100, "B", "purchase", 1), (101, "B", "purchase", None), (101, "B", "purchase", None), (200, "A", "purchase", 3), (200, "D", "purchase", 3)], "one")
    elsewhere = builders.attributions(spark, [(90000, "B", "purchase", 2), (90000, "C", "purchase", 4), (86400, "C", "purchase", 5)], "two")
    found = users.user_timeline(curate_marks_and_spend(first.unionByName(later)), curate_revenue_events(events.unionByName(elsewhere)))
    rows = sorted(((r.segment, r.user_id.rstrip("-"), r.step, (r.day - builders.DAY).days, r.ts and r.ts - EPOCH_SECONDS, r.is_test, r.revenue_eur) for r in found.collect()), key=str)
    b = [("first_mark", 0, 90, False, None), ("purchase", 0, 100, False, 10**6), ("purchase", 0, 101, False, None), ("purchase", 0, 101, False, None)]
    c = [("first_mark", 1, 86400, False, None), ("purchase", 1, 90000, False, 4 * 10**6)]
    expected = [("total", "A", "first_mark", 0, 100, True, None), ("total", "A", "removed", 1, None, None, None)]
    expected += [("one", "A", "first_mark", 0, 100, True, None), ("one", "A", "purchase", 0, 200, True, 3 * 10**6), ("two", "A", "first_mark", 0, 100, False, None)]
    expected += [(s, "B", *step) for s in ("total", "one") for step in b] + [("total", "B", "purchase", 1, 90000, False, 2 * 10**6)]
    expected += [(s, "C", *step) for s in ("total", "two") for step in c]
    assert rows == sorted(expected, key=str)


def _report_inputs(spark, ads):
    marks = [(100, u, arm, 1, None, "mark") for u, arm in (("T1", "test"), ("T2", "test"), ("C1", "control"), ("C2", "control"))]
    events = [(200, "T1", "purchase", 10), (200, "C1", "purchase", 4)]
    return curate_marks_and_spend(builders.marks(spark, marks + ads)), curate_revenue_events(builders.attributions(spark, events))


def test_only_ads_after_the_first_mark_reach_a_user(spark):
    ads = [(100, "T1", "control", 1, None, "impression"), (99, "T2", "test", 1, None, "click"), (150, "C1", "control", 1, None, "Impression"), (150, "C2", "control", 2, None, "click")]
    groups = builders.groups(spark, {"unused": [9]})
    rows = {r.segment: tuple(r)[2:] for r in users.effect_on_reached_users(*_report_inputs(spark, ads), groups).collect()}
    assert rows["c_1"] == pytest.approx((1, 0, 0.5, 0.0, 6.0))
    assert rows["total"] == (1, 1, 0.0, None, None)
    assert rows["c_2"] == rows["unused"] == (0, 0, None, None, None)


def test_effect_equals_the_reports_where_exactly_the_test_arm_is_reached(spark):
    inputs = _report_inputs(spark, [(150, u, "test", 1, 1, "buying_conversion") for u in ("T1", "T2")])
    reached = users.effect_on_reached_users(*inputs, None, kinds=("total",)).first()
    report = incrementality_report(*inputs, None, kinds=("total",)).first()
    assert reached.revenue_per_reached * report.test_size == pytest.approx(report.incremental_revenue)
