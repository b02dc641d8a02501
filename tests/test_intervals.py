"""Pay ranges hold the salaries that they promise to hold."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mizan.operators.intervals import salary_intervals
from mizan.sources.tables import read_table

SCHEMA = "job_id string, salary_source string, salary_aed_monthly double, sector string, seniority_band string, emirate string"


def _measured(jobs):
    """(share of known salaries inside their range, mean width, distance from the 5th to the 95th percentile)."""
    known = jobs.select("job_id", F.col("salary_aed_monthly").alias("salary"))
    row = salary_intervals(jobs).filter("role = 'train'").join(known, "job_id").agg(
        F.avg(F.col("salary").between(F.col("low_aed"), F.col("high_aed")).cast("int")), F.avg(F.col("high_aed") - F.col("low_aed")),
        F.expr("percentile(salary, 0.95) - percentile(salary, 0.05)"),
    ).first()
    return tuple(row)


def test_nine_in_ten_stored_salaries_are_held(spark, sf001):
    jobs = read_table(spark, sf001, "jobs")
    share, width, spread = _measured(jobs)
    assert 0.87 <= share <= 0.93
    assert width <= 1.1 * spread
    rows = salary_intervals(jobs).collect()
    assert len({r["job_id"] for r in rows}) == len(rows)
    assert {r["role"] for r in rows} == {"train", "target"}
    assert all(2000 <= r["low_aed"] <= r["high_aed"] <= 200000 and r["low_aed"] % 1 == r["high_aed"] % 1 == 0 for r in rows)


@pytest.mark.parametrize("by_sector", [False, True])
def test_made_up_salaries(spark, by_sector):
    rng = random.Random(11)
    rows = []
    for i in range(500):
        sector = rng.randrange(8)
        salary = 5000.0 + 4000 * sector if by_sector else float(round(rng.lognormvariate(9.5, 0.5)))
        rows.append((f"job{i}", "reported", salary, f"sector {sector}", rng.choice(["Senior", None]), rng.choice("abc")))
    share, width, spread = _measured(spark.createDataFrame(rows, SCHEMA))
    if by_sector:
        assert share >= 0.87 and width <= spread / 2
    else:
        assert 0.87 <= share <= 0.93 and width <= 1.1 * spread


def test_own_salary_does_not_matter_and_few_rows_give_none(spark):
    rows = [(f"job{i}", "reported", 5000.0 + 37 * i, "Tech", "Senior", "a") for i in range(60)]
    changed = [(*rows[0][:2], 150_000.0, *rows[0][3:]), *rows[1:]]
    ranges = [
        {r["job_id"]: (r["low_aed"], r["high_aed"]) for r in salary_intervals(spark.createDataFrame(own, SCHEMA)).collect()}
        for own in (rows, changed)
    ]
    assert ranges[0]["job0"] == ranges[1]["job0"]
    assert salary_intervals(spark.createDataFrame(rows[:29], SCHEMA)).count() == 0


def test_rows_with_nulls_and_repeated_values(spark, odd_dir):
    jobs = read_table(spark, odd_dir, "jobs")
    rows = salary_intervals(jobs).collect()
    known = jobs.filter("salary_source = 'reported' AND salary_aed_monthly BETWEEN 2000 AND 200000").count()
    assert sum(r["role"] == "train" for r in rows) == (known if known >= 30 else 0)
    assert all(2000 <= r["low_aed"] <= r["high_aed"] <= 200000 for r in rows)
