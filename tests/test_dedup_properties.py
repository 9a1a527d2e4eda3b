"""The duplicate rules against a direct Python statement of them, on random small event lists."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from liftlens.operators.dedup import expand_weighted, weighted_events

CUTOFF = 100
GAP = 10

# Made-up events: few users, amounts and seconds, so that repeats, ties and flags collide often.
events = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2"]),
        st.integers(min_value=0, max_value=130),
        st.sampled_from([5, 6, None]),
        st.sampled_from([None, False, True]),
    ),
    max_size=25,
)


def _rank(flag):
    return 0 if flag is None else (1 if flag is False else 2)


def brute_window(rows):
    kept = []
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[2], r[1] < CUTOFF), []).append(r)
    for (_, rev, before), group in groups.items():
        group.sort(key=lambda r: (r[1], _rank(r[3])))
        for i, r in enumerate(group):
            drop = before and rev is not None and r[3] is not True and i > 0 and r[1] - group[i - 1][1] <= GAP
            if not drop:
                kept.append(r)
    return Counter(kept)


def brute_collapse(rows):
    kept = []
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[2]), []).append(r)
    for (_, rev), group in groups.items():
        group.sort(key=lambda r: (r[1], _rank(r[3])))
        for i, r in enumerate(group):
            if i == 0 or r[3] is True or rev is None:
                kept.append(r)
    return Counter(kept)


def _run(spark, rows, method):
    data = [(hash(u) % 1000, u, rev, t, flag) for u, t, rev, flag in rows]
    df = spark.createDataFrame(
        data, "user_key long, user_id string, revenue_eur long, ts long, appsflyer_deduplicated boolean"
    )
    out = expand_weighted(weighted_events(df, method, GAP, CUTOFF)).collect()
    return Counter((r.user_id, r.ts, r.revenue_eur, r.appsflyer_deduplicated) for r in out)


def _comparable(counter):
    # Rows equal in every column but the flag's NULL-or-false are interchangeable within one second.
    out = Counter()
    for (u, t, rev, flag), n in counter.items():
        out[(u, t, rev, flag is True)] += n
    return out


@settings(max_examples=20, deadline=None)
@given(events)
def test_window_rule_matches_its_statement(spark, rows):
    assert _comparable(_run(spark, rows, "window")) == _comparable(brute_window(rows))


@settings(max_examples=20, deadline=None)
@given(events)
def test_collapse_rule_matches_its_statement(spark, rows):
    assert _comparable(_run(spark, rows, "collapse")) == _comparable(brute_collapse(rows))
