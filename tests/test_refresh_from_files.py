"""Weekly runs over raw files: each file is taken in once, and the result equals runs over the parsed feeds. All bodies are made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import tempfile

from mizan.operators import warehouse
from mizan.plans import loading, pipeline
from mizan.sources import landing_files
from mizan.sources.tables import read_table

SCHEMA = "file_id long, file_name string, feed string, format string, landed_at timestamp, body string"


def _day(day):
    return dt.datetime(2026, 6, day, tzinfo=dt.timezone.utc)


def _csv(rows):
    out = io.StringIO()
    writer = csv.DictWriter(out, list(rows[0]))
    writer.writeheader()
    writer.writerows(rows)
    return out.getvalue()


def _folder(spark, source, files, path):
    for name in ("fx_rates", "rule_terms", "company_profiles", "registry_hits", "company_cache", "salary_benchmarks", "jobs", "job_skills", "run_ledger"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame(files, SCHEMA).write.parquet(f"{path}/landing_files.parquet")


def _ctx(day):
    return pipeline.RunContext(f"run-{day}", f"2026-06-{day:02} 00:00:00", f"2026-06-{day:02} 00:00:00")


def test_each_file_is_taken_in_once(spark, sf0001, tmp_path, monkeypatch):
    cook = {"job_id": "f1", "job_title": "Cook", "employer_name": "Made Up LLC", "job_city": "Dubai", "job_min_salary": 5000, "job_max_salary": "7000",
            "job_salary_currency": "AED", "job_is_remote": True, "job_description": "SQL and more", "job_posted_at_datetime_utc": "2026-05-30T00:00:00Z"}
    chef = {"id": 7, "title": "Chef", "company": {"display_name": "B"}, "location": {"display_name": "Sharjah", "area": ["UAE"]}, "salary_min": "9000"}
    files = [
        (1, "a", "jsearch", "json", _day(1), json.dumps([cook, cook | {"job_id": " ", "job_title": "Waiter"}])),
        (2, "b", "adzuna", "json", _day(2), json.dumps([chef])),
        (3, "c", "jsearch", "json", _day(2), json.dumps([cook])[:-9]),
        (4, "d", "jsearch", "csv", _day(10), _csv([cook | {"job_title": "Head cook", "job_max_salary": 9000}, cook | {"job_id": "f2", "job_title": "Baker"}])),
    ]
    _folder(spark, sf0001, files, tmp_path)
    wh = pipeline.Warehouse(tempfile.mkdtemp(prefix="mizan-wh-"))
    stored = read_table(spark, sf0001, "jobs").count()

    load = pipeline.load_batch
    monkeypatch.setattr(pipeline, "load_batch", lambda *a, **b: 1 / 0)
    assert loading.refresh_from_files(spark, str(tmp_path), wh, _ctx(5)).status == "failed"
    assert pipeline.read_jobs(spark, wh).count() == stored
    monkeypatch.setattr(pipeline, "load_batch", load)

    first = loading.refresh_from_files(spark, str(tmp_path), wh, _ctx(5))
    assert (first.status, first.jobs_total, first.rows_inserted) == ("success", 2, 2)
    taken = warehouse.read_published(spark, wh.root, loading.TAKEN_FILES, "file_id long, reason string")
    assert {tuple(r) for r in taken.collect()} == {(1, None), (2, None), (3, "not a whole list of postings")}

    second = loading.refresh_from_files(spark, str(tmp_path), wh, _ctx(12))
    assert (second.status, second.jobs_total, second.rows_inserted, second.rows_updated) == ("success", 2, 1, 1)
    rows = lambda: {r.job_id: (r.title, r.emirate, r.salary_aed_monthly, r.run_id, r.remote) for r in pipeline.read_jobs(spark, wh).collect()}
    after = rows()
    assert after["f1"] == ("Cook", "Dubai", 7000.0, "run-12", True)
    assert after["f2"][0] == "Baker" and after["adzuna_7"][:2] == ("Chef", "Sharjah") and len(after) == stored + 3
    assert pipeline.read_tags(spark, wh).filter("job_id = 'f2'").count() >= 1

    third = loading.refresh_from_files(spark, str(tmp_path), wh, _ctx(19))
    assert (third.status, third.jobs_total, third.rows_inserted) == ("success", 0, 0)
    assert rows() == after


def test_parsed_files_have_the_shape_of_the_feed_tables(spark, sf0001):
    read = landing_files.read_landing_files(read_table(spark, sf0001, "landing_files"), landing_files.RUN_FIELDS, "landed_at")
    flat, nested = landing_files.landed_feeds(read)
    assert set(flat.columns) <= set(read_table(spark, sf0001, "feed_flat").columns)
    assert set(nested.columns) <= set(read_table(spark, sf0001, "feed_nested").columns)
    assert flat.count() > 0 and nested.count() > 0
