"""Streams keep one summary per micro-batch and count late and repeated rows as a single read would."""

from __future__ import annotations

import datetime as dt

from liftlens.config import ReportSettings
from liftlens.sources.tables import ATTRIBUTIONS, MARKS_AND_SPEND
from liftlens.streaming import jobs as stream

# Ids made up for the test.
ANN, BOB = "a" * 36, "b" * 36


def _land(spark, landing, day, rows):
    rows = [(ts, user, arm, 1, None, "mark", "shop", dt.date(2024, 3, day)) for ts, user, arm in rows]
    spark.createDataFrame(rows, MARKS_AND_SPEND).coalesce(1).write.mode("append").parquet(landing)


def _run_over_late_marks(spark, tmp_path, start):
    """Two files with a restart between them; the second holds a repeated row and a late, earlier one."""
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    first = [("2024-03-02 10:00:00", ANN, "test"), ("2024-03-02 11:00:00", BOB, "test")]
    for day, rows in ((2, first), (3, [first[1], ("2024-03-01 09:00:00", ANN, "control")])):
        _land(spark, landing, day, rows)
        query = start(spark, landing, table, checkpoint)
        query.awaitTermination()
        # State per user would be opened and stored in every shuffle partition for each file that lands.
        assert not any(progress["stateOperators"] for progress in query.recentProgress)
    return table


def test_late_marks_move_their_user(spark, tmp_path):
    table = _run_over_late_marks(spark, tmp_path, stream.enrolment_stream)
    got = {(r.mark_date, r.is_test, r.new_users) for r in stream.daily_new_marks(spark, table).collect()}
    assert got == {(dt.date(2024, 3, 1), False, 1), (dt.date(2024, 3, 2), True, 1)}


def test_marks_in_both_arms_add_up(spark, tmp_path):
    table = _run_over_late_marks(spark, tmp_path, stream.double_marks_stream)
    (user,) = stream.double_marked_users(spark, table).collect()
    first = dt.datetime(2024, 3, 1, 9, tzinfo=dt.timezone.utc)
    assert tuple(user) == (ANN, 2, 1, 1, int(first.timestamp()))


def test_report_stores_each_batch_once_and_adds_equal_purchases(spark, tmp_path):
    update = stream._report_updater(str(tmp_path), ReportSettings(), "purchase")
    for batch_id, day in enumerate((2, 3)):
        exported = dt.date(2024, 3, day)
        arms = ((ANN, "test"), (BOB, "control"))
        marks = [(f"2024-03-0{day} 08:00:00", user, arm, 1, None, "mark", "shop", exported) for user, arm in arms]
        # The same purchase, with the same export day, arrives in both batches.
        bought = [("2024-03-04 12:00:00", ANN, "purchase", 5_000_000, None, None, "shop", dt.date(2024, 3, 4))]
        rows = stream._envelope(spark.createDataFrame(marks, MARKS_AND_SPEND), "marks_and_spend").unionByName(
            stream._envelope(spark.createDataFrame(bought, ATTRIBUTIONS), "attributions")
        )
        update(rows, batch_id)
    stored = spark.read.parquet(str(tmp_path / "mark_days"))
    assert sorted((r.batch_id, r.export_date.day) for r in stored.collect()) == [(0, 2), (0, 2), (1, 3), (1, 3)]
    report = stream.latest_report(spark, str(tmp_path)).first()
    assert (report.test_size, report.test_conversions, report.test_revenue) == (1, 2, 10.0)
