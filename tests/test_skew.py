"""Salted joins give the same rows as plain joins, also when keys are hot."""

from __future__ import annotations

import pytest

from liftlens.config import ReportSettings, SkewSettings
from liftlens.operators.skew import hot_keys, skew_safe_join
from liftlens.plans import jobs
from liftlens.plans.report import incrementality_report

FORCED = SkewSettings(bucket_rows=6, hot_share=0.05)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up keys: key 1 is hot on the left and has copies of the same row.
    left = spark.createDataFrame(
        [(1, "a", i % 3) for i in range(40)] + [(2, "b", 0)] * 5 + [(3, "c", 9), (None, "d", 1)],
        "k long, s string, v long",
    )
    right = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (3, "c", 30), (4, "e", 40)], "k long, s string, w long")
    salted = skew_safe_join(left, right, ["k", "s"], how, FORCED)
    plain = left.join(right, ["k", "s"], how)
    assert _rows(salted) == _rows(plain)


def test_buckets_grow_with_the_rows_of_a_key(spark):
    df = spark.createDataFrame([(k,) for k in range(10) for _ in range(k * k)], "k long")
    got = {r.k: r["__buckets"] for r in hot_keys(df, ["k"], SkewSettings(bucket_rows=10, hot_share=0.1)).collect()}
    assert got == {6: 4, 7: 5, 8: 7, 9: 9}  # A tenth of all 285 rows is 28.5.


def test_report_is_the_same_with_every_join_salted(spark, data_dir):
    root = f"{data_dir}/odd"
    m, e, g = jobs.marks(spark, root), jobs.revenue_events(spark, root), jobs.groups(spark, root)
    plain = incrementality_report(m, e, g, ReportSettings(skew=SkewSettings(split_hot_keys=False)))
    salted = incrementality_report(m, e, g, ReportSettings(skew=SkewSettings(bucket_rows=2, hot_share=1e-9)))
    a, b = _rows(plain), _rows(salted)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert (x == pytest.approx(y)) if isinstance(x, float) else x == y
