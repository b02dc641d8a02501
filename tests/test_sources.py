"""Readers: rate fallback, incomplete benchmarks, declared schemas."""

from __future__ import annotations

from mizan.sources import schemas
from mizan.sources.tables import benchmark_table, fx_rate_table, read_table


def test_empty_rates_fall_back_to_built_in_table(spark):
    empty = spark.createDataFrame([], schemas.FX_RATES)
    rates = {r["currency"]: r["rate"] for r in fx_rate_table(spark, empty).collect()}
    assert rates["AED"] == 1.0 and "USD" in rates


def test_landed_rates_keep_nulls_and_force_aed(spark):
    landed = spark.createDataFrame(
        [(" usd ", 0.27, None), ("JPY", None, None), ("CHF", 0.0, None), ("AED", 2.0, None)],
        "currency string, rate double, fetched_at timestamp",
    )
    rates = {r["currency"]: r["rate"] for r in fx_rate_table(spark, landed).collect()}
    assert rates == {"USD": 0.27, "JPY": None, "CHF": 0.0, "AED": 1.0}


def test_benchmarks_without_a_required_column_disable_filling(spark):
    raw = spark.createDataFrame([(1, "Data Analyst", "Senior")], "bench_id int, title_normalized string, seniority_band string")
    assert benchmark_table(raw).count() == 0


def test_benchmarks_keep_rows_with_null_median(spark):
    raw = spark.createDataFrame(
        [(1, "Data Analyst", "Senior", None), (2, "Accountant", "Junior", 8000)],
        "bench_id int, title_normalized string, seniority_band string, median_aed_monthly int",
    )
    assert benchmark_table(raw).count() == 2


def test_declared_schema_reads_missing_fields_as_null(spark, tmp_path):
    spark.createDataFrame([("j1", 5)], "job_id string, landing_seq long").write.parquet(str(tmp_path / "feed_flat.parquet"))
    df = read_table(spark, str(tmp_path), "feed_flat")
    assert df.schema == schemas.FEED_FLAT
    row = df.first()
    assert row["job_id"] == "j1" and row["job_title"] is None
