"""The report over the last 13 weeks against the postings themselves."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from mizan.operators import trailing
from mizan.plans.reporting import trailing_quarter_report_job
from mizan.sources.tables import read_table
from tests.compare import rows_of_spark


def _week(t: dt.datetime) -> dt.date:
    return t.date() - dt.timedelta(days=t.weekday())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_figures_stay_within_their_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    jobs = read_table(spark, data_dir, "jobs").filter("posted_at IS NOT NULL").select(
        "sector", F.date_format("posted_at", "yyyy-MM-dd").alias("day"), F.lower(F.trim("company")).alias("company"), "salary_aed_monthly"
    )
    rows = [(r[0], _week(dt.datetime.fromisoformat(r[1])), r[2], r[3]) for r in jobs.collect()]
    got = trailing_quarter_report_job(spark, data_dir).withColumn("week", F.date_format("week_start", "yyyy-MM-dd")).collect()
    report = {(r["sector"], dt.date.fromisoformat(r["week"])): r for r in got}
    assert len(got) == len(report)
    assert report.keys() == {(sector, week) for sector, week, _, _ in rows}
    for (sector, week), r in report.items():
        own = [x for x in rows if x[0] == sector and week - dt.timedelta(weeks=12) <= x[1] <= week]
        assert r["postings"] == len(own)
        employers = len({x[2] for x in own if x[2]})
        assert abs(r["employers"] - employers) <= max(1, 0.05 * employers)
        paid = sorted(x[3] for x in own if x[3] is not None and 2000 <= x[3] <= 200000)
        assert r["paid_postings"] == len(paid)
        if not paid:
            assert r["median_salary_aed"] is None
            continue
        low, high = (paid[math.ceil(share * len(paid)) - 1] for share in (0.48, 0.52))
        assert r["median_salary_aed"] in paid and low <= r["median_salary_aed"] <= high


def test_a_new_week_needs_only_its_own_postings_and_stored_summaries(spark, sf001):
    jobs = read_table(spark, sf001, "jobs").filter("posted_at IS NOT NULL")
    newest = "2026-06-01"
    folder = tempfile.mkdtemp(prefix="mizan-summaries-") + "/weeks"
    trailing.store_summaries(trailing.weekly_summaries(jobs.filter(F.col("posted_at") < newest)), folder)
    week = jobs.filter((F.col("posted_at") >= newest) & (F.col("posted_at") < "2026-06-08"))
    for _ in range(2):  # a repeated week replaces itself
        trailing.store_summaries(trailing.weekly_summaries(week), folder)
    got = trailing.trailing_report(trailing.read_summaries(spark, folder, since=newest), since=newest)
    whole = trailing.trailing_report(trailing.weekly_summaries(jobs)).filter(F.col("week_start") == newest)
    columns = ["sector", "week_start", "postings", "paid_postings", "employers", "median_salary_aed"]
    rows = rows_of_spark(got.select(columns))
    assert rows and rows == rows_of_spark(whole.select(columns))
