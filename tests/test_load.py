"""Loading laws: merges are idempotent, reruns do not double count, frozen columns stay."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from mizan.operators import quality, warehouse
from mizan.plans import loading, pipeline
from mizan.plans.params import REPORT_AS_OF, RUN_ID
from mizan.sources.tables import read_table


def test_merge_refreshes_only_refreshable_columns(spark):
    current = spark.createDataFrame(
        [("a", "Old title", 1000.0, "reported", "r0"), ("b", "Kept", 2000.0, "reported", "r0")],
        "job_id string, title string, salary_aed_monthly double, salary_source string, run_id string",
    )
    batch = spark.createDataFrame(
        [("a", "New title", 3000.0, "reported", "r1"), ("c", "Fresh", None, "missing", "r1")],
        "job_id string, title string, salary_aed_monthly double, salary_source string, run_id string",
    )
    merged = {r["job_id"]: r for r in warehouse.merge_postings(current, batch).collect()}
    assert merged["a"]["title"] == "Old title" and merged["a"]["salary_aed_monthly"] == 3000.0
    assert merged["a"]["run_id"] == "r1" and merged["a"]["merge_action"] == "updated"
    assert merged["b"]["merge_action"] == "kept" and merged["b"]["run_id"] == "r0"
    assert merged["c"]["merge_action"] == "inserted" and merged["c"]["salary_aed_monthly"] is None


def test_upsert_twice_inserts_nothing(spark, sf001):
    batch = loading._upsert_batch(spark, sf001)
    once = warehouse.merge_postings(read_table(spark, sf001, "jobs"), batch).drop("merge_action")
    twice = warehouse.merge_postings(once, batch)
    counts = warehouse.merge_counts(twice).first()
    assert counts["inserted"] == 0 and counts["updated"] == batch.count()


def test_rerun_after_stop_equals_one_clean_run(spark, sf001):
    rerun = {r["job_id"]: r for r in loading.rerun_load_after_stop_job(spark, sf001).collect()}
    single = {r["job_id"]: r for r in loading.upsert_postings_job(spark, sf001).collect()}
    assert set(rerun) == set(single)
    for job_id, r in single.items():
        assert rerun[job_id]["salary_aed_monthly"] == r["salary_aed_monthly"]
        assert rerun[job_id]["run_id"] == r["run_id"]
        assert rerun[job_id]["staging_rows"] == (1 if r["merge_action"] != "kept" else 0)


def test_staging_keeps_one_row_per_id(spark, sf001):
    staged = loading.stage_batch_job(spark, sf001)
    assert staged.count() == staged.select("job_id").distinct().count() == loading.validate_postings_job(spark, sf001).count()


def test_staging_again_replaces_a_runs_rows(spark):
    """Also by none, with a run id that looks like a date, and with other columns."""
    folder = tempfile.mkdtemp(prefix="mizan-staging-")
    rows = spark.createDataFrame([("a", "2026-07-01"), ("b", "2026-07-01")], "job_id string, run_id string")
    warehouse.write_run_rows(rows, folder, "2026-07-01")
    warehouse.write_run_rows(rows.withColumn("extra", F.lit(1)), folder, "other")
    assert warehouse.read_run_rows(spark, folder, "2026-07-01").first()["run_id"] == "2026-07-01"
    warehouse.write_run_rows(rows.limit(0), folder, "2026-07-01")
    assert warehouse.read_run_rows(spark, folder, "2026-07-01").count() == 0
    assert warehouse.read_run_rows(spark, folder, "other").columns == ["job_id", "run_id", "extra"]


@pytest.mark.parametrize("table", ["jobs", "job_skills"])
def test_failed_write_changes_no_table_and_blocks_no_rerun(spark, sf0001, monkeypatch, table):
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"))
    ctx = pipeline.RunContext(run_id="2026-07-01", ingestion_timestamp=REPORT_AS_OF, as_of=REPORT_AS_OF)
    pipeline.seed_warehouse(spark, sf0001, wh)
    jobs, tags = pipeline.read_jobs(spark, wh).count(), pipeline.read_tags(spark, wh).count()
    batch = pipeline.read_jobs(spark, wh).limit(1).withColumn("job_id", F.lit("new-1"))
    new_tags = pipeline.read_tags(spark, wh).limit(1).drop("id").withColumn("job_id", F.lit("new-1"))
    write = warehouse.write_unpublished

    def failing(df, folder):
        if folder.endswith(f"/{table}"):
            df.limit(1).write.parquet(f"{folder}/data-unfinished")
            raise OSError("disk full")
        return write(df, folder)

    monkeypatch.setattr(warehouse, "write_unpublished", failing)
    with pytest.raises(OSError):
        pipeline.load_batch(spark, wh, batch, new_tags, ctx)
    assert (pipeline.read_jobs(spark, wh).count(), pipeline.read_tags(spark, wh).count()) == (jobs, tags)
    monkeypatch.setattr(warehouse, "write_unpublished", write)
    done = pipeline.load_batch(spark, wh, batch, new_tags, ctx)
    assert (done.status, done.rows_inserted, done.rows_updated, done.skill_tags) == ("success", 1, 0, 1)
    assert pipeline.read_jobs(spark, wh).count() == jobs + 1


def test_missing_required_column_fails(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/feed_flat.parquet").drop("job_id").write.parquet(f"{tmp_path}/feed_flat.parquet")
    with pytest.raises(quality.MissingColumnsError):
        loading.validate_postings_job(spark, str(tmp_path))


def test_posting_without_an_id_gets_its_peers_salary(spark, odd_dir):
    ctx = pipeline.RunContext(run_id=RUN_ID, ingestion_timestamp=REPORT_AS_OF, as_of=REPORT_AS_OF)
    batch = pipeline.transform_batch(spark, pipeline.load_inputs(spark, odd_dir), ctx).batch.checkpoint()
    donors = batch.filter("salary_aed_monthly > 0").select("sector").distinct()
    unfilled = batch.filter("job_id IS NULL AND salary_aed_monthly = 0").join(donors, "sector", "left_semi")
    assert batch.filter("job_id IS NULL").count() <= 1 and unfilled.count() == 0


def test_weekly_refresh_twice_inserts_nothing_the_second_time(spark, sf0001):
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"))
    ctx = pipeline.RunContext(run_id=RUN_ID, ingestion_timestamp=REPORT_AS_OF, as_of=REPORT_AS_OF)
    first = loading.weekly_refresh(spark, sf0001, wh, ctx)
    second = loading.weekly_refresh(spark, sf0001, wh, ctx)
    assert first.status == second.status == "success"
    assert first.jobs_total == second.jobs_total > 0
    assert second.rows_inserted == 0 and second.rows_updated == second.jobs_total
    assert first.skill_tags == second.skill_tags
    ledger = pipeline.read_ledger(spark, wh).filter(F.col("run_id") == RUN_ID).collect()
    assert len(ledger) == 1 and ledger[0]["status"] == "success"
    staged = warehouse.read_run_rows(spark, wh.staging, RUN_ID)
    assert staged.count() == first.jobs_total


def test_failed_step_records_failed_run(spark, sf0001):
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"))
    ctx = pipeline.RunContext(run_id="run-broken", ingestion_timestamp=REPORT_AS_OF, as_of=REPORT_AS_OF)
    pipeline.seed_warehouse(spark, sf0001, wh)
    before = pipeline.read_jobs(spark, wh).count()
    broken = spark.createDataFrame([("x",)], "job_id string")
    try:
        pipeline.load_batch(spark, wh, broken, None, ctx)
        raised = False
    except Exception:
        raised = True
    assert raised
    row = pipeline.read_ledger(spark, wh).filter(F.col("run_id") == "run-broken").first()
    assert row["status"] == "failed" and row["error_message"]
    assert pipeline.read_jobs(spark, wh).count() == before


def test_evolve_is_idempotent(spark, sf001):
    ledger = spark.read.parquet(f"{sf001}/run_ledger.parquet").drop("rows_updated")
    once = warehouse.evolve_ledger(ledger)
    twice = warehouse.evolve_ledger(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.filter(F.col("rows_inserted").isNull()).count() == 0


def test_sync_copies_every_non_blank_posting(spark, sf001):
    out = loading.sync_tables_job(spark, sf001)
    source = read_table(spark, sf001, "jobs").filter(F.trim(F.coalesce("job_id", F.lit(""))) != "")
    assert out.count() == source.count()
    assert out.filter(F.col("run_id") != "sync-2026-07-01").count() == 0


def test_sync_copies_every_tag(spark, sf0001):
    target = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-sync-"))
    ctx = pipeline.RunContext(run_id="sync-1", ingestion_timestamp=REPORT_AS_OF, as_of=REPORT_AS_OF)
    loading.sync_tables(spark, sf0001, target, ctx)
    assert pipeline.read_tags(spark, target).count() == read_table(spark, sf0001, "job_skills").count()


def _new_posting(spark, wh, job_id, salary=1.0):
    row = pipeline.read_jobs(spark, wh).limit(1)
    return row.withColumns({"job_id": F.lit(job_id), "salary_aed_monthly": F.lit(salary)})


def _new_tag(spark, wh, job_id, skill="SQL"):
    return pipeline.read_tags(spark, wh).limit(1).drop("id").withColumns({"job_id": F.lit(job_id), "skill": F.lit(skill)})


def _ctx(run_id):
    return pipeline.RunContext(run_id=run_id, ingestion_timestamp=REPORT_AS_OF, as_of=REPORT_AS_OF)


def test_small_batch_leaves_other_parts_untouched(spark, sf0001):
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"), parts=64)
    pipeline.seed_warehouse(spark, sf0001, wh)
    before, jobs = warehouse.published(spark, wh.root), pipeline.read_jobs(spark, wh)
    ids = jobs.select("job_id").orderBy("job_id").limit(5)
    batch = jobs.join(ids, "job_id", "left_semi").withColumn("salary_aed_monthly", F.lit(7.0)).unionByName(_new_posting(spark, wh, "new-1"))
    batch = batch.checkpoint()
    want = sorted(map(str, warehouse.merge_postings(jobs.select("job_id", "title", "salary_aed_monthly"), batch.select("job_id", "title", "salary_aed_monthly")).drop("merge_action").collect()))
    done = pipeline.load_batch(spark, wh, batch, _new_tag(spark, wh, "new-1"), _ctx("r1"))
    after = warehouse.published(spark, wh.root)
    assert (done.rows_inserted, done.rows_updated, done.skill_tags) == (1, 5, 1)
    for table in ("jobs", "job_skills"):
        old, new = before.tables[table].folders, after.tables[table].folders
        assert 1 <= sum(new[part] != old.get(part) for part in new) <= 6
        assert set(old) <= set(new) or table == "job_skills"
    assert sorted(map(str, pipeline.read_jobs(spark, wh).select("job_id", "title", "salary_aed_monthly").collect())) == want
    tags = pipeline.read_tags(spark, wh)
    assert tags.select("id").distinct().count() == tags.count()


def test_overlapping_loads_keep_both_batches(spark, sf0001):
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"), parts=2)
    pipeline.seed_warehouse(spark, sf0001, wh)
    jobs, tags = pipeline.read_jobs(spark, wh).count(), pipeline.read_tags(spark, wh).count()
    pending = [
        pipeline.begin_load(spark, wh, _new_posting(spark, wh, f"new-{i}"), _new_tag(spark, wh, f"new-{i}"), _ctx(f"run-{i}"))
        for i in range(2)
    ]
    assert pipeline.read_jobs(spark, wh).count() == jobs
    for load in pending:
        done = pipeline.finish_load(spark, load)
        assert (done.status, done.rows_inserted, done.rows_updated, done.skill_tags) == ("success", 1, 0, 1)
    assert pipeline.read_jobs(spark, wh).filter("job_id LIKE 'new-%'").count() == 2
    assert pipeline.read_jobs(spark, wh).count() == jobs + 2
    after = pipeline.read_tags(spark, wh)
    assert after.count() == tags + 2 == after.select("id").distinct().count()


def test_load_that_fails_after_its_merge_counts_no_rows(spark, sf0001, monkeypatch):
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"))
    pipeline.seed_warehouse(spark, sf0001, wh)
    load = pipeline.begin_load(spark, wh, _new_posting(spark, wh, "new-1"), None, _ctx("run-1"))
    assert load.outcome.rows_inserted == 1

    def full(*args):
        raise OSError("disk full")

    monkeypatch.setattr(warehouse, "publish", full)
    with pytest.raises(OSError):
        pipeline.finish_load(spark, load)
    row = pipeline.read_ledger(spark, wh).filter("run_id = 'run-1'").first()
    assert (row["status"], row["rows_inserted"], row["rows_updated"], row["jobs_total"]) == ("failed", 0, 0, 0)
    assert pipeline.read_jobs(spark, wh).filter("job_id = 'new-1'").isEmpty()


def test_landings_are_classified_once(spark, sf0001):
    """Saving the resolved employers starts from the stored postings, not from the landed descriptions."""
    ctx = pipeline.RunContext(RUN_ID, REPORT_AS_OF, REPORT_AS_OF)
    result = pipeline.transform_batch(spark, pipeline.load_inputs(spark, sf0001), ctx)
    assert "job_description" not in result.resolved_companies._jdf.queryExecution().optimizedPlan().toString()
    companies = {(r["company"] or "").strip() for r in result.batch.select("company").collect()}
    assert {r["company"] for r in result.resolved_companies.select("company").collect()} == companies
