"""The fourteen KPI views register and answer SQL; a failing view does not stop the rest."""

from __future__ import annotations

from mizan.plans import loading
from mizan.sources.tables import read_table


def test_all_views_register_and_answer_sql(spark, sf001):
    status = {r["view_name"]: r["status"] for r in loading.register_views_job(spark, sf001).collect()}
    assert len(status) == 14 and set(status.values()) == {"registered"}
    assert spark.sql("SELECT count(*) AS n FROM vw_top_skills").first()["n"] == 50
    assert spark.sql("SELECT count(*) AS n FROM vw_field_coverage").first()["n"] == 10


def test_one_failing_view_does_not_stop_the_others(spark, sf001):
    tables = {name: read_table(spark, sf001, name) for name in ("jobs", "job_skills", "run_ledger")}
    views = dict(loading.KPI_VIEWS)
    views["vw_broken"] = lambda t: t["jobs"].select("no_such_column")
    status = {r["view_name"]: r["status"] for r in loading.register_views(tables, views).collect()}
    assert status["vw_broken"] == "failed"
    assert sum(1 for s in status.values() if s == "registered") == 14
