"""Arm assignment: salts, the share rule and its laws, sweeps and reshuffles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from liftlens.operators import assignment
from liftlens.plans import jobs
from liftlens.sources.tables import ASSIGNMENT_REQUESTS, EXPERIMENTS

# Made-up experiments and requests for the tests.
EXPERIMENTS_ROWS = [
    ("dated", "aud", 0.2, dt.date(2021, 5, 17), None),
    ("salted", "aud", 0.2, None, 42),
    ("both", "aud", 0.2, dt.date(2021, 5, 17), 42),
    ("neither", "aud", 0.2, None, None),
    ("too_big", "aud", 1.5, None, 7),
]
IDS = ["3b9d2f4e-71c8-4a05-9e6b-c4f08d17a2e9", "3B9D2F4E-71C8-4A05-9E6B-C4F08D17A2E9", "00000000-0000-0000-0000-000000000000"]


def _tables(spark):
    exps = spark.createDataFrame(EXPERIMENTS_ROWS, EXPERIMENTS)
    ts = dt.datetime(2024, 1, 1)
    reqs = [(i * 10 + j, e, u, ts) for i, e in enumerate(["dated", "salted", "both", "missing"]) for j, u in enumerate(IDS)]
    reqs.append((999, "dated", None, ts))
    return spark.createDataFrame(reqs, ASSIGNMENT_REQUESTS), exps


def test_salts(spark):
    _, exps = _tables(spark)
    got = {r.experiment: (r.valid, r.salt_used) for r in assignment.experiment_salts(exps).collect()}
    assert got == {
        "dated": (True, 1621209600000000000),
        "salted": (True, 42),
        "both": (False, None),
        "neither": (False, None),
        "too_big": (False, None),
    }


def test_arms_and_quarantine(spark):
    reqs, exps = _tables(spark)
    arms = {(r.experiment, r.user_id): (r.arm, r.score) for r in assignment.assign_arms(reqs, exps).collect()}
    assert arms[("dated", IDS[0])] == ("test", 0.6260941172079403)
    assert arms[("salted", IDS[0])] == ("test", 0.7094525943299412)
    assert arms[("dated", IDS[1])] == ("control", 0.06192802848804929)
    assert arms[("dated", IDS[2])][0] == "control"
    assert len(arms) == 6
    reasons = {r.request_id: r.reason for r in assignment.unassignable_requests(reqs, exps).collect()}
    assert reasons[999] == "null user_id"
    assert reasons[20] == "invalid experiment" and reasons[30] == "unknown experiment"


def test_raising_the_share_never_moves_users_to_test(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    reqs, exps = jobs._requests(spark, root), jobs._experiments(spark, root)
    low = assignment.assign_arms(reqs, exps).select("request_id", F.col("arm").alias("low"))
    high = assignment.assign_arms(reqs, exps.withColumn("control_share", F.least(F.col("control_share") + 0.2, F.lit(1.0))))
    moved = low.join(high, "request_id").where((F.col("low") == "control") & (F.col("arm") == "test"))
    assert moved.count() == 0


def test_sweep_laws(spark, data_dir):
    rows = jobs.control_share_sweep(spark, f"{data_dir}/sf0.01").collect()
    by_exp = {}
    for r in rows:
        by_exp.setdefault(r.experiment, []).append(r)
    for exp_rows in by_exp.values():
        exp_rows.sort(key=lambda r: r.share)
        assert len(exp_rows) == 10
        counts = [r.control_users for r in exp_rows]
        assert counts == sorted(counts) and all(c <= exp_rows[0].users for c in counts)


def test_reshuffle_pairs_cover_every_user(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    users = jobs._requests(spark, root).where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    totals = jobs.reshuffle_arm_changes(spark, root).groupBy("experiment_a", "experiment_b").agg(F.sum("users").alias("n"))
    assert totals.count() > 0
    assert {r.n for r in totals.collect()} == {users}
