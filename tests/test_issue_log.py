"""Issue log rows carry each check's count; error and warning totals follow from them."""

from __future__ import annotations

from mizan.operators import quality
from mizan.plans import loading
from mizan.sources.tables import read_table


def test_issue_log_matches_the_checks(spark, sf001):
    log = {r["check_name"]: r for r in loading.dq_issue_log_job(spark, sf001).collect()}
    jobs = read_table(spark, sf001, "jobs")
    expected = {}
    for frame in (
        loading.validation_issues_job(spark, sf001),
        quality.dq_null_checks(jobs),
        quality.dq_salary_outliers(jobs),
        quality.dq_duplicate_groups(jobs),
    ):
        value = [c for c in frame.columns if c not in ("check_name", "severity", "field_name")][0]
        for r in frame.collect():
            expected[r["check_name"]] = (r["severity"], r[value])
    assert {k: (v["severity"], v["issue_count"]) for k, v in log.items()} == expected
    assert all(v["job_id"] is None and v["run_id"] == "run-2026-07-01" and v["message"] for v in log.values())
    counts = quality.issue_counts(loading.dq_issue_log_job(spark, sf001)).first()
    assert counts["error_count"] == sum(1 for s, _ in expected.values() if s == "error")
    assert counts["warning_count"] == sum(1 for s, _ in expected.values() if s == "warning")
