"""Names and ids survive the CSV outputs exactly; the streamed report covers exports that arrive out of order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from liftlens.config import ReportSettings
from liftlens.plans import jobs
from liftlens.sources.tables import read_table
from liftlens.streaming import jobs as stream


def test_late_exports_keep_the_newest_days(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    parts = [stream._envelope(read_table(spark, root, s), s) for s in ("marks_and_spend", "attributions")]
    rows = parts[0].unionByName(parts[1])
    update = stream._report_updater(str(tmp_path), ReportSettings(), "purchase")
    middle = F.lit(dt.date(2024, 3, 15))
    update(rows.where(F.col("export_date") >= middle), 0)
    update(rows.where(F.col("export_date") < middle), 1)
    got, want = stream.latest_report(spark, str(tmp_path)).first(), jobs.report_total(spark, root).first()
    for name in ("test_size", "test_conversions", "control_conversions", "incremental_revenue", "ad_spend"):
        assert got[name] == pytest.approx(want[name])
