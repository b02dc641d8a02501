"""Rebuilding all weeks at once against a plain loop of weekly runs, and runs that overlap."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from mizan.operators import warehouse
from mizan.plans import backfill, loading, pipeline
from mizan.plans.params import REPORT_AS_OF, RUN_ID
from mizan.sources.tables import read_table


def _three_weeks(spark, data_dir, folder):
    """A data folder whose feeds hold the three weeks with the most returning postings."""
    weeks = [dt.date(2026, 6, 15), dt.date(2026, 6, 22), dt.date(2026, 6, 29)]
    for name in ("feed_flat", "feed_nested"):
        rows = read_table(spark, data_dir, name)
        rows.filter(backfill.landing_week(F.col("fetched_at")).isin(weeks)).write.parquet(f"{folder}/{name}.parquet")
    for name in ("fx_rates", "rule_terms", "company_profiles", "registry_hits", "company_cache", "salary_benchmarks"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return weeks


def test_equals_a_loop_of_weekly_runs(spark, sf001, tmp_path):
    data = str(tmp_path)
    weeks = _three_weeks(spark, sf001, data)
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"))
    figures = [tuple(r) for r in backfill.rebuild_from_landings(spark, data, wh).orderBy("week_start").collect()]

    loop = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"))
    warehouse.append_ledger_event(spark.createDataFrame([], loading.warehouse_ledger_schema()), loop.ledger)
    want = []
    for week in weeks:
        inputs = pipeline.load_inputs(spark, data)
        own = backfill.landing_week(F.col("fetched_at")) == F.lit(week)
        inputs.flat, inputs.nested = inputs.flat.filter(own), inputs.nested.filter(own)
        end = f"{week + dt.timedelta(7)} 00:00:00"
        ctx = pipeline.RunContext(f"run-{week}", end, end)
        batch = pipeline.transform_batch(spark, inputs, ctx).batch.drop("description").checkpoint()
        done = pipeline.load_batch(spark, loop, batch.drop("skills"), pipeline.explode_tags(batch), ctx)
        want.append((week, done.jobs_total, done.rows_inserted, done.rows_updated, pipeline.read_jobs(spark, loop).count(), done.salary_coverage))
    assert figures == want
    assert any(r[3] for r in want)

    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(pipeline.read_jobs(spark, wh)) == rows(pipeline.read_jobs(spark, loop))
    assert rows(pipeline.read_tags(spark, wh).drop("id")) == rows(pipeline.read_tags(spark, loop).drop("id"))
    entry = ["run_id", "status", "jobs_total", "skill_tags", "rows_inserted", "rows_updated", "salary_coverage"]
    assert rows(pipeline.read_ledger(spark, wh).select(entry)) == rows(pipeline.read_ledger(spark, loop).select(entry))


def test_overlapping_runs_equal_loads_one_after_the_other(spark, sf0001):
    got = {r["job_id"]: tuple(r) for r in backfill.overlapping_loads_job(spark, sf0001).collect()}
    ctx = pipeline.RunContext(RUN_ID, REPORT_AS_OF, REPORT_AS_OF)
    batch = pipeline.transform_batch(spark, pipeline.load_inputs(spark, sf0001), ctx).batch
    run = F.when(F.col("source") == "jsearch", "run-a").otherwise("run-b")
    batch = batch.withColumn("run_id", run).filter("trim(job_id) <> ''")
    columns = ["job_id", "title", "company", "salary_aed_monthly", "salary_source", "run_id"]
    merged = warehouse.merge_postings(read_table(spark, sf0001, "jobs").select(columns), batch.select(columns)).select(columns)
    assert got == {r["job_id"]: tuple(r) for r in merged.collect()}
    assert {"run-a", "run-b"} <= {r[-1] for r in got.values()}
