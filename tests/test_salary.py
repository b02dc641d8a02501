"""Salary normalisation, completeness and imputation on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from mizan.functions.rules import RuleSet
from mizan.operators import salary


def test_normalize_salary_cases(spark):
    rates = F.create_map(F.lit("AED"), F.lit(1.0), F.lit("USD"), F.lit(0.272), F.lit("ZZZ"), F.lit(0.0))
    rows = [
        (1, "10000", "20000", "AED"), (2, None, "20000", "AED"), (3, "8000", None, "AED"),
        (4, "50000", "50000", "AED"), (5, "50001", "50001", "AED"), (6, "1000", "1001", "AED"),
        (7, "60000", "80000", "USD"), (8, "500", "900", "AED"), (9, "3600000", "3600000", "AED"),
        (10, "10000", "10000", "XYZ"), (11, "10000", "10000", "ZZZ"), (12, "NaN", "12,000", "AED"),
        (13, " 9000 ", "-1", "AED"), (14, "competitive", None, "AED"),
    ]
    df = spark.createDataFrame(rows, "id int, lo string, hi string, cur string")
    out = salary.with_monthly_salary(df, "lo", "hi", "cur", rates)
    got = {r["id"]: r["salary_aed_monthly"] for r in out.collect()}
    assert got == {
        1: 15000.0, 2: 10000.0, 3: 8000.0, 4: 50000.0, 5: 4167.0, 6: 1000.0, 7: 21446.0, 8: 0.0, 9: 0.0,
        10: 0.0, 11: 0.0, 12: 0.0, 13: 9000.0, 14: 0.0,
    }


def test_completeness_cases(spark):
    rows = [
        (1, 15000.0, "city_field", "FULLTIME", "Acme", True, "Finance", 2),
        (2, 15000.0, "fallback_default", "FULLTIME", "Acme", True, "Finance", 2),
        (3, 0.0, "city_field", "FULLTIME", "Acme", True, "Finance", 0),
    ]
    df = spark.createDataFrame(rows, "id int, s double, src string, et string, co string, dated boolean, sector string, n int")
    score = salary.completeness_score(
        F.col("s"), F.col("src"), F.col("et"), F.col("co"), F.when(F.col("dated"), F.current_timestamp()),
        F.col("sector"), F.col("n"),
    )
    got = {r["id"]: r["c"] for r in df.select("id", score.alias("c")).collect()}
    assert got == {1: 100, 2: 93, 3: 71}


def test_cascade_uses_earlier_fills_as_donors(spark):
    rows = [
        ("a1", "A", "S", "E", "B", 10000.0), ("a2", "A", "S", "E", "B", 0.0), ("a3", "A", "S", "E", "B", 0.0),
        ("b1", "B", "S", "E", "B", 20000.0), ("c1", "C", "S", "E", "B", 0.0),
    ]
    jobs = spark.createDataFrame(
        rows, "job_id string, title_normalized string, sector string, emirate string, seniority_band string, salary_aed_monthly double"
    )
    out = {r["job_id"]: (r["salary_aed_monthly"], r["salary_source"]) for r in salary.peer_median_cascade(jobs).postings.collect()}
    assert out["a2"] == (10000.0, "imputed_peer_L1") and out["a3"] == (10000.0, "imputed_peer_L1")
    assert out["c1"] == (10000.0, "imputed_peer_L2")
    assert out["a1"] == (10000.0, "reported") and out["b1"] == (20000.0, "reported")


def test_benchmark_fill_exact_then_fuzzy(spark):
    bench = spark.createDataFrame(
        [(1, "Data Analyst", "Senior", 26000), (2, "data analyst ", "Junior", 9000), (3, "Accountant", "Junior", 8000)],
        "bench_id int, title_normalized string, seniority_band string, median_aed_monthly int",
    )
    work = spark.createDataFrame(
        [("j1", "Data Analyst", "Senior", "Senior Data Analyst", 0.0, "missing"),
         ("j2", "Data Analystt", "Junior", "data analystt", 0.0, "missing"),
         ("j3", "Zookeeper", "Junior", "zookeeper", 0.0, "missing"),
         ("j4", "Data Analyst", "Lead", "Lead data analyst", 0.0, "missing")],
        "job_id string, title_normalized string, seniority_band string, title string, salary_aed_monthly double, salary_source string",
    )
    got = {r["job_id"]: (r["salary_aed_monthly"], r["salary_source"]) for r in salary.benchmark_fill(work, bench).collect()}
    assert got["j1"] == (26000.0, "imputed_benchmark")
    assert got["j2"] == (9000.0, "imputed_benchmark")
    assert got["j3"] == (0.0, "missing")
    assert got["j4"] == (26000.0, "imputed_benchmark")


def test_reconcile_is_idempotent(spark):
    df = spark.createDataFrame(
        [("a", 0.0, "reported"), ("b", 5000.0, "missing"), ("c", None, None), ("d", float("nan"), "imputed_peer_L1")],
        "job_id string, s double, src string",
    )
    once = df.withColumn("src", salary.reconcile_salary_source(F.col("s"), F.col("src")))
    twice = once.withColumn("src", salary.reconcile_salary_source(F.col("s"), F.col("src")))
    got = {r["job_id"]: r["src"] for r in once.collect()}
    assert got == {"a": "missing", "b": "imputed_unknown", "c": "missing", "d": "missing"}
    assert {r["job_id"]: r["src"] for r in twice.collect()} == got


def test_rule_set_refuses_oversized_vocabulary(spark):
    import pytest

    big = spark.range(30).selectExpr("'skill' as vocabulary", "int(id) as priority", "'L' as label", "'t' as term", "false as whole_word")
    with pytest.raises(ValueError):
        RuleSet.from_table(big, max_rules=10)
