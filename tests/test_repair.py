"""Repaired skill tags and what their report counts."""

from __future__ import annotations

from mizan.operators import warehouse


def test_repair_reports_what_it_drops(spark):
    attributes = "title string, company string, emirate string, sector string, seniority_band string, " \
        "salary_aed_monthly double, salary_source string, posted_at timestamp"
    jobs = spark.createDataFrame([("a", "Cook", *[None] * 7)], f"job_id string, {attributes}")
    tags = [(5, "a", " PYTHON"), (3, "a", "py"), (4, "a", "Knives"), (6, "a", " "), (7, "a", None), (8, "gone", "py"), (9, None, "py")]
    terms = [(1, 2, "py", "Python"), (2, 1, "python", "Python"), (3, 9, "python", "Snake")]
    repaired, report = warehouse.repair_skill_tags(
        spark.createDataFrame(tags, "id long, job_id string, skill string"),
        jobs,
        spark.createDataFrame(terms, "rule_id int, priority int, term string, label string"),
    )
    assert sorted((r["id"], r["skill"], r["title"]) for r in repaired.collect()) == [(3, "Python", "Cook"), (4, "Knives", "Cook")]
    assert tuple(report.first()) == (2, 2, 1)
