"""Raw files of both feeds: whole files are read, all others are set aside. All bodies are made up."""

from __future__ import annotations

import json

from mizan.plans import loading
from mizan.sources import landing_files
from mizan.sources.tables import read_table

FLAT = [
    {"job_id": 12345678901234567890, "job_title": " Cook ", "employer_name": "A", "job_min_salary": "1,000", "extra": [1]},
    {"job_id": "b", "job_min_salary": " 1e3 ", "job_max_salary": 2000.5, "job_posted_at_datetime_utc": "2026-01-04"},
]
NESTED = [{"id": 7, "title": "Chef", "company": {"display_name": "B \"x\""}, "salary_min": True, "created": None}, {"id": "8", "company": "C"}]
CSV = 'job_title,job_id,job_max_salary\r\n"Cook, ""head""\nline",1,5000\r\n,2,\r\n'


def test_whole_files_are_read_and_others_set_aside(spark):
    files = [
        (1, "jsearch", "json", json.dumps(FLAT)),
        (2, "adzuna", "json", json.dumps(NESTED, indent=1)),
        (3, "jsearch", "csv", CSV),
        (4, "adzuna", "json", " [] "),
        (5, "jsearch", "json", json.dumps(FLAT)[:-20]),
        (6, "jsearch", "json", json.dumps(FLAT)[:-1]),
        (7, "jsearch", "json", '{"status": "ERROR"}'),
        (8, "jsearch", "json", "[1, 2]"),
        (9, "jsearch", "json", ""),
        (10, "jsearch", "json", None),
        (11, "jsearch", "xml", "<a/>"),
        (12, "jsearch", "csv", 'job_id\n"cut off'),
        (13, "jsearch", "csv", " "),
        (14, None, "json", "[]"),
        (15, "jsearch", None, "[]"),
        (16, "jsearch", "json", '[{"job_id": "a"}, null]'),
        (17, "jsearch", "csv", "job_id,job_title\n1,x\n2"),
        (18, "jsearch", "json", '[{"job_id": "a"}][{"job_id": "b"}]'),
        (19, "jsearch", "json", '[{"job_id": "a"}] and more'),
        (20, "jsearch", "csv", "\ufeffjob_id,job_title\n3,y\n"),
        (21, "jsearch", "json", '\ufeff[{"job_id": "c"}]'),
    ]
    read = landing_files.read_landing_files(spark.createDataFrame(files, "file_id long, feed string, format string, body string"))
    got = sorted(map(tuple, landing_files.file_postings(read).collect()))
    assert got == [
        (1, 0, "jsearch", "12345678901234567890", " Cook ", "A", None, None, None),
        (1, 1, "jsearch", "b", None, None, 1000.0, 2000.5, "2026-01-04"),
        (2, 0, "adzuna", "7", "Chef", 'B "x"', None, None, None),
        (2, 1, "adzuna", "8", None, None, None, None, None),
        (3, 0, "jsearch", "1", 'Cook, "head"\nline', None, None, 5000.0, None),
        (3, 1, "jsearch", "2", None, None, None, None, None),
        (20, 0, "jsearch", "3", "y", None, None, None, None),
        (21, 0, "jsearch", "c", None, None, None, None, None),
    ]
    assert {r["file_id"] for r in landing_files.rejected_files(read).collect()} == set(range(5, 20))


def test_every_landed_json_file_is_read_as_a_plain_parser_reads_it(spark, sf001):
    def postings(body):
        try:
            rows = json.loads(body or "")
        except ValueError:
            return 0
        return len(rows) if isinstance(rows, list) else 0

    files = read_table(spark, sf001, "landing_files").filter("format = 'json'")
    want = {r["file_id"]: n for r in files.collect() if (n := postings(r["body"]))}
    got = loading.ingest_landing_files_job(spark, sf001).join(files.select("file_id"), "file_id").groupBy("file_id").count()
    assert {r["file_id"]: r["count"] for r in got.collect()} == want
