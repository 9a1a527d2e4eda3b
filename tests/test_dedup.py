"""The two duplicate rules on a hand-built sequence of purchases (cutoff at t = 1000, gap 60 s)."""

from __future__ import annotations

from liftlens.operators.dedup import expand_weighted, weighted_events

# (row, user, t, revenue, flag, kept by window, kept by collapse); the users and amounts are made up.
ROWS = [
    (1, "A", 0, 5, False, True, True),
    (2, "A", 30, 5, False, False, False),
    (3, "A", 90, 5, False, False, False),
    (4, "A", 151, 5, False, True, False),
    (5, "A", 160, 5, True, True, True),
    (6, "A", 10, 6, False, True, True),
    (7, "A", 20, None, False, True, True),
    (8, "A", 21, None, False, True, True),
    (9, "B", 5, 5, False, True, True),
    (10, "A", 1000, 5, False, True, False),
    (11, "A", 1001, 5, False, True, False),
]


def _events(spark):
    data = [(hash(u), u, rev, t, flag) for _, u, t, rev, flag, _, _ in ROWS]
    return spark.createDataFrame(data, "user_key long, user_id string, revenue_eur long, ts long, appsflyer_deduplicated boolean")


def _kept(df):
    return sorted((r.user_id, r.ts, r.revenue_eur) for r in expand_weighted(df).collect())


def test_window_rule(spark):
    got = _kept(weighted_events(_events(spark), "window", gap_seconds=60, cutoff_epoch=1000))
    expected = sorted((u, t, rev) for _, u, t, rev, _, w, _ in ROWS if w)
    assert got == expected


def test_collapse_rule(spark):
    got = _kept(weighted_events(_events(spark), "collapse"))
    expected = sorted((u, t, rev) for _, u, t, rev, _, _, c in ROWS if c)
    assert got == expected


def test_exact_copies_keep_only_the_first_unflagged(spark):
    data = [(1, "A", 5, 0, None)] * 4 + [(1, "A", 5, 0, True)] * 2
    df = spark.createDataFrame(data, "user_key long, user_id string, revenue_eur long, ts long, appsflyer_deduplicated boolean")
    for method in ("window", "collapse"):
        rows = expand_weighted(weighted_events(df, method, 60, 1000)).collect()
        assert sorted(str(r.appsflyer_deduplicated) for r in rows) == ["None", "True", "True"]
    assert expand_weighted(weighted_events(df, "none")).count() == 6
