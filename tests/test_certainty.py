"""Revenue intervals and the reassignment test, against hand-computed rows and brute force."""

from __future__ import annotations

import hashlib
import statistics

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from liftlens.functions.hashing import assignment_hashes
from liftlens.functions.stats import normal_upper_quantile
from liftlens.operators.ingest import curate_marks_and_spend, curate_revenue_events
from liftlens.plans import certainty

from . import builders


def _inputs(spark):
    users = [(f"T{i}", "test") for i in range(5)] + [(f"C{i}", "control") for i in range(4)]
    marks = [(100, u, arm, 1, None, "mark") for u, arm in users] + [(100, "L1", "test", 2, None, "mark"), (100, "L2", "control", 2, None, "mark")]
    marks += [(120, "T0", "test", 1, 2, "buying_conversion"), (100, "O1", "test", 3, None, "mark")]
    events = [(200, "T0", "purchase", 10), (201, "T0", "purchase", 5), (200, "T1", "purchase", 40), (200, "C1", "purchase", 3), (50, "C2", "purchase", 9), (200, "C3", "purchase", None)]
    return curate_marks_and_spend(builders.marks(spark, marks)), curate_revenue_events(builders.attributions(spark, events))


def test_quantiles(spark):
    tails = [0.025 / h for h in (1, 2, 7, 1000, 10**6)]
    rows = spark.createDataFrame([(t,) for t in tails], "t double").select("t", normal_upper_quantile(F.col("t")).alias("z")).collect()
    assert all(r.z == pytest.approx(-statistics.NormalDist().inv_cdf(r.t), rel=1e-9) for r in rows)


def test_intervals_equal_hand_computed_ones(spark):
    rows = {r.segment: r for r in certainty.revenue_intervals(*_inputs(spark), None).collect()}
    test, control = [15.0, 40.0, 0.0, 0.0, 0.0], [0.0, 3.0, 0.0, 0.0]
    error = 5 * (statistics.variance(test) / 5 + statistics.variance(control) / 4) ** 0.5
    reach = -statistics.NormalDist().inv_cdf(0.025 / 3) * error
    first = rows["c_1"]
    assert first.hypotheses == 3 and first.significant is False
    assert first.incremental_revenue == pytest.approx(55 - 3 * 5 / 4) and first.standard_error == pytest.approx(error)
    assert (first.revenue_low, first.revenue_high) == pytest.approx((51.25 - reach, 51.25 + reach))
    assert (first.iroas_low, first.iroas_high) == pytest.approx(((51.25 - reach) / 2, (51.25 + reach) / 2))
    assert rows["c_2"].incremental_revenue == 0 and tuple(rows["c_2"])[4:] == (None,) * 6
    assert tuple(rows["c_3"])[3:] == (None,) * 7


def test_hashes_equal_the_scores_of_single_users():
    ids, salts = [f"user {i}" for i in range(5)], np.array([0, 1, 999, 2**40 + 7])
    digests = [hashlib.sha1(i.encode()).digest() for i in ids]
    got = assignment_hashes(np.frombuffer(b"".join(digests), "<u4").reshape(-1, 5), salts)
    assert got.tolist() == [[xxhash.xxh32(d + int(s).to_bytes(8, "little"), seed=6530).intdigest() for s in salts] for d in digests]


def test_redraws_equal_brute_force(spark):
    marks, events = _inputs(spark)
    row = certainty.reassignment_test(marks, events, redraws=10).first()
    revenue = {"T0": 15, "T1": 40, "C1": 3}
    users = [f"T{i}" for i in range(5)] + [f"C{i}" for i in range(4)] + ["L1", "L2", "O1"]
    effects = []
    for salt in range(1, 11):
        scores = {u: xxhash.xxh32(hashlib.sha1(builders.user(u).encode()).digest() + salt.to_bytes(8, "little"), seed=6530).intdigest() / (2**32 - 1) for u in users}
        control = [u for u in users if scores[u] <= 5 / 12]
        sold = sum(revenue.get(u, 0) for u in control)
        if 0 < len(control) < 12:
            effects.append(58 - sold - sold * (12 - len(control)) / len(control))
    observed = 55 - 3 * 7 / 5
    extreme = sum(abs(e) > observed - 1e-6 for e in effects)
    assert (row.redraws, row.as_extreme) == (len(effects), extreme) and row.incremental_revenue == pytest.approx(observed)
    assert (row.lowest, row.highest, row.p_value) == pytest.approx((min(effects), max(effects), (extreme + 1) / (len(effects) + 1)))
    only_test = certainty.reassignment_test(marks.where("is_test"), events).first()
    assert only_test.redraws == 0 and only_test.p_value is None
