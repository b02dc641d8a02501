"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mizan.functions.text import trim_or_empty
from mizan.plans import reporting
from mizan.sources.tables import read_table


def test_quartiles_within_one_percent_rank(spark, sf001):
    got = {r["sector"]: r for r in reporting.approx_salary_quartiles_job(spark, sf001).collect()}
    jobs = read_table(spark, sf001, "jobs").filter(F.col("salary_aed_monthly").between(2000, 200000))
    values = {}
    for r in jobs.select("sector", "salary_aed_monthly").collect():
        values.setdefault(r["sector"], []).append(r["salary_aed_monthly"])
    assert set(got) == set(values)
    for sector, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[sector]["n"] == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            lo = max(1, math.ceil((p - 0.01) * n))
            hi = min(n, math.ceil((p + 0.01) * n))
            v = got[sector][col]
            assert v in vals and vals[lo - 1] <= v <= vals[hi - 1]


def test_distinct_employers_within_five_percent(spark, sf001):
    got = {(r["emirate"], r["week_start"]): r for r in reporting.approx_distinct_employers_job(spark, sf001).collect()}
    jobs = read_table(spark, sf001, "jobs")
    company = F.lower(trim_or_empty(F.col("company")))
    exact = (
        jobs.filter(F.col("posted_at").isNotNull() & (company != ""))
        .groupBy("emirate", F.date_trunc("week", "posted_at").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("postings"), F.count_distinct(company).alias("employers"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r["emirate"], r["week_start"])]
        assert g["postings"] == r["postings"]
        assert abs(g["employers"] - r["employers"]) <= max(1, 0.05 * r["employers"])
