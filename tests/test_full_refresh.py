"""The weekly run with the salary model: its salaries reach the warehouse, the views and the profile."""

from __future__ import annotations

import tempfile

from mizan.operators import salary
from mizan.operators.model import ModelParams
from mizan.plans import loading, pipeline
from mizan.plans.params import REPORT_AS_OF, RUN_ID

CTX = pipeline.RunContext(run_id=RUN_ID, ingestion_timestamp=REPORT_AS_OF, as_of=REPORT_AS_OF)


def _no_peers(jobs, benchmarks, **_):
    return salary.CascadeResult(salary.with_salary_basis(jobs))


def test_model_salaries_reach_the_warehouse_and_its_views(spark, sf0001, monkeypatch):
    monkeypatch.setattr(salary, "peer_median_cascade", _no_peers)
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"))
    options = loading.RefreshOptions(model=True, params=ModelParams(trees=2))
    outcome = loading.weekly_refresh(spark, sf0001, wh, CTX, options)
    assert outcome.status == "success" and outcome.salary_coverage == 100.0
    status = loading.register_warehouse_views(spark, wh)
    assert status.filter("status <> 'registered'").isEmpty()
    seen = spark.table("vw_jobs_detail").filter(f"run_id = '{RUN_ID}' AND salary_source = 'imputed_model'")
    salaries = [r["salary_aed_monthly"] for r in seen.collect()]
    assert salaries and all(2_000 <= s <= 200_000 and s == int(s) for s in salaries)
    assert seen.select("confidence_score").distinct().count() == 1
    tagged = pipeline.read_tags(spark, wh).join(seen.select("job_id"), "job_id")
    assert tagged.filter("salary_source <> 'imputed_model'").isEmpty()
    profile = spark.read.json(f"{wh.profiles}/run_id={RUN_ID}").first()
    assert profile["salary_model_mode"] == "impute" and profile["salary_model_cv_mae"] > 0
    assert profile["duplicates_removed"] >= 0


def test_a_run_can_stop_before_the_load(spark, sf0001):
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"))
    outcome = loading.weekly_refresh(spark, sf0001, wh, CTX, loading.RefreshOptions(load=False))
    assert outcome.status == "not_loaded" and outcome.jobs_total > 0
    assert pipeline.read_jobs(spark, wh).filter(f"run_id = '{RUN_ID}'").isEmpty()
