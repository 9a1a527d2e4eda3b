"""Small hand-built export tables for exact tests.

Every id and row here is made up for the tests. Times are given as seconds after 2019-01-01 00:00:00 UTC and written
as export text; money is given in euros and stored in micro-euros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from liftlens.sources.tables import ATTRIBUTIONS, CAMPAIGN_GROUPS, MARKS_AND_SPEND

EPOCH = dt.datetime(2019, 1, 1)
EPOCH_SECONDS = 1546300800
DAY = dt.date(2019, 1, 1)


def user(name: str) -> str:
    """A made-up device id: the name padded to 36 characters, except the deliberately short one."""
    return name if name == "short" else name.ljust(36, "-")


def ts_text(t: int) -> str:
    return (EPOCH + dt.timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S")


def micros(euros):
    return None if euros is None else int(round(euros * 1_000_000))


def marks(spark: SparkSession, rows, audience: str = "aud", day: dt.date = DAY) -> DataFrame:
    """rows: (t, user, arm, campaign, cost in euros, event_type)."""
    data = [
        (ts_text(t), user(u), arm, camp, micros(cost), ev, audience, day) for t, u, arm, camp, cost, ev in rows
    ]
    return spark.createDataFrame(data, MARKS_AND_SPEND)


def attributions(spark: SparkSession, rows, audience: str = "aud", day: dt.date = DAY) -> DataFrame:
    """rows: (t, user, partner_event, revenue in euros[, flag])."""
    data = []
    for r in rows:
        t, u, ev, rev = r[:4]
        flag = r[4] if len(r) > 4 else None
        data.append((ts_text(t), user(u), ev, micros(rev), flag, None, audience, day))
    return spark.createDataFrame(data, ATTRIBUTIONS)


def groups(spark: SparkSession, mapping: dict[str, list[int]]) -> DataFrame:
    return spark.createDataFrame([(g, c) for g, cs in mapping.items() for c in cs], CAMPAIGN_GROUPS)


# A small experiment with one double-marked user, an invalid arm and an invalid id.
SMALL_MARKS = [
    (100, "T1", "test", 1, None, "mark"),
    (500, "T1", "test", 2, None, "mark"),
    (100, "T2", "test", 1, None, "mark"),
    (100, "T3", "test", 2, None, "mark"),
    (100, "T4", "test", 3, None, "mark"),
    (100, "C1", "control", 1, None, "mark"),
    (100, "C2", "control", 2, None, "mark"),
    (100, "X1", "test", 1, None, "mark"),
    (110, "X1", "control", 1, None, "mark"),
    (150, "T1", "test", 1, 2, "buying_conversion"),
    (150, "S1", "test", 2, 1, "buying_conversion"),
    (150, "C1", "control", 1, 7, "buying_conversion"),
    (150, "X1", "test", 1, 9, "buying_conversion"),
    (100, "N1", "none", 1, None, "mark"),
    (100, "short", "test", 1, None, "mark"),
]

SMALL_EVENTS = [
    (200, "T1", "purchase", 10),
    (600, "T1", "purchase", 20),
    (100, "T2", "purchase", 5),
    (300, "T3", "purchase", None),
    (300, "C1", "purchase", 4),
    (50, "C2", "purchase", 8),
    (300, "X1", "purchase", 99),
    (300, "S1", "purchase", 50),
    (300, "T2", "app_open", 1),
]
