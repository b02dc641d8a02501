"""Jobs over the landed feeds: reading, conforming, classifying and de-duplicating postings.

Per-landing jobs first collapse re-delivered copies (one row per
landing_seq), then apply the operator as a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.functions.rules import RuleSet
from mizan.functions.text import parse_posting_time, trim_or_empty, trim_ws
from mizan.operators import classify, conform, salary
from mizan.operators.reports import as_of_literal
from mizan.plans import pipeline
from mizan.plans.params import REPORT_AS_OF, RUN_ID
from mizan.sources import tables
from mizan.sources.tables import read_table


def _rules(spark: SparkSession, data_dir: str) -> RuleSet:
    return RuleSet.from_table(read_table(spark, data_dir, "rule_terms"))


def _landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.distinct_landings(read_table(spark, data_dir, "feed_flat"))


def _rates(spark: SparkSession, data_dir: str):
    return salary.fx_rate_map(tables.fx_rate_table(spark, read_table(spark, data_dir, "fx_rates")))


def read_flat_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_flat_feed(spark, tables.table_path(data_dir, "feed_flat")).select(
        "landing_seq", "job_id", "job_title", "employer_name", "job_min_salary", "job_max_salary",
        "job_salary_currency", "job_posted_at_datetime_utc", "job_is_remote", "fetched_at",
    )


def read_nested_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_nested_feed(spark, tables.table_path(data_dir, "feed_nested")).select(
        "landing_seq", "id", "title", "company_name", "city", "area", "category", "salary_min", "salary_max", "created",
    )


def read_fx_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_fx_rates(spark, tables.table_path(data_dir, "fx_rates"))


def read_salary_benchmarks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_salary_benchmarks(spark, tables.table_path(data_dir, "salary_benchmarks"))


def conform_flat_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_flat_feed(read_table(spark, data_dir, "feed_flat"), _rules(spark, data_dir)).select(
        "job_id", "source", "title", "company", "city", "employment_type", "remote", "salary_min", "salary_max",
        "salary_currency", "posted_at", "emirate", "emirate_source", "landing_seq",
    )


def conform_nested_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_nested_feed(read_table(spark, data_dir, "feed_nested"), _rules(spark, data_dir)).select(
        "job_id", "source", "title", "company", "city", "employment_type", "remote", "salary_min", "salary_max",
        "salary_currency", "posted_at", "apply_link", "emirate", "emirate_source", "landing_seq",
    )


def _narrow_by_id(spark: SparkSession, data_dir: str, rules: RuleSet) -> DataFrame:
    """Both feeds classified per landing, description dropped, one row per job_id."""
    shaped = conform.flat_shape(read_table(spark, data_dir, "feed_flat")).unionByName(
        conform.nested_shape(read_table(spark, data_dir, "feed_nested"))
    )
    narrow = classify.classify_frame(shaped, rules, "title", "description", "city").drop("description")
    return conform.first_row_per_key(narrow, ["job_id"], [conform.source_rank(F.col("source")), F.col("landing_seq")])


def union_dedup_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = conform.flat_shape(read_table(spark, data_dir, "feed_flat")).unionByName(
        conform.nested_shape(read_table(spark, data_dir, "feed_nested"))
    ).select("job_id", "source", "landing_seq")
    return conform.first_row_per_key(ids, ["job_id"], [conform.source_rank(F.col("source")), F.col("landing_seq")])


def dedup_by_content_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = conform.dedup_by_content(_narrow_by_id(spark, data_dir, _rules(spark, data_dir)))
    return kept.select("job_id", "source", "dropped_in_key")


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landing with its classes; texts are scanned and dropped before copies are removed."""
    feed = read_table(spark, data_dir, "feed_flat").withColumn("_city", trim_or_empty(F.col("job_city")))
    classified = classify.classify_frame(feed, _rules(spark, data_dir), "job_title", "job_description", "_city")
    return conform.distinct_landings(classified.drop("job_description"))


def resolve_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified(spark, data_dir).select("landing_seq", "emirate", "emirate_source")


def classify_sector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified(spark, data_dir).select("landing_seq", "sector")


def classify_seniority_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = _rules(spark, data_dir)
    return _landings(spark, data_dir).select(
        "landing_seq", classify.classify_seniority(F.col("job_title"), rules).alias("seniority_band")
    )


def normalize_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = _rules(spark, data_dir)
    return _landings(spark, data_dir).select(
        "landing_seq", classify.normalize_title(F.col("job_title"), rules).alias("title_normalized")
    )


def extract_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified(spark, data_dir).select(
        "landing_seq", "skills", F.size("skills").cast("int").alias("skills_count")
    )


def _with_salary(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    return salary.with_monthly_salary(
        df.withColumn("_currency", conform.posting_currency(F.col("job_salary_currency"))),
        "job_min_salary", "job_max_salary", "_currency", _rates(spark, data_dir),
    )


def normalize_salary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_salary(spark, data_dir, _landings(spark, data_dir)).select("landing_seq", "salary_aed_monthly")


def posting_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    posted = parse_posting_time(F.col("job_posted_at_datetime_utc"))
    return _landings(spark, data_dir).select("landing_seq", posted.alias("posted_at")).withColumn(
        "days_since_posted", salary.posting_age_days(F.col("posted_at"), as_of_literal(REPORT_AS_OF))
    )


def completeness_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _with_salary(spark, data_dir, _classified(spark, data_dir))
    score = salary.completeness_score(
        F.col("salary_aed_monthly"),
        F.col("emirate_source"),
        F.col("job_employment_type"),
        F.col("employer_name"),
        parse_posting_time(F.col("job_posted_at_datetime_utc")),
        F.col("sector"),
        F.size("skills"),
    )
    return frame.select("landing_seq", score.alias("completeness_score"))


def stamp_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = pipeline.RunContext(run_id=RUN_ID, ingestion_timestamp=REPORT_AS_OF)
    return pipeline.stamp_lineage(_landings(spark, data_dir).select("landing_seq"), ctx)


def label_salary_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = _with_salary(spark, data_dir, _landings(spark, data_dir))
    return frame.select(
        "landing_seq", "salary_aed_monthly", salary.label_salary_source(F.col("salary_aed_monthly")).alias("salary_source")
    )


def explode_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = conform.dedup_by_content(_narrow_by_id(spark, data_dir, _rules(spark, data_dir)))
    return (
        kept.select("job_id", "title", "company", "emirate", "sector", F.explode("skills").alias("skill"))
        .filter(trim_ws(F.col("skill")) != "")
        .select("job_id", "skill", "title", "company", "emirate", "sector")
    )
