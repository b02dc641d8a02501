"""Figures over the last weeks, kept current from one stored summary per sector and week.

A summary holds counts and two mergeable sketches of fixed size: one estimates
distinct employers, the other the median salary. A report merges the summaries of
its weeks and never reads older postings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.functions.text import trim_or_empty, utc_week_start
from mizan.operators.salary import PLAUSIBLE_MAX, PLAUSIBLE_MIN

WEEKS = 13
# Standard error of 0.8 % for distinct employers; rank error of the median well below 1 %.
EMPLOYER_SKETCH_LOG_SIZE = 14
SALARY_SKETCH_SIZE = 1000


def weekly_summaries(jobs: DataFrame) -> DataFrame:
    """One row per sector and week of posting: postings, paid_postings, employers and salaries (sketches).

    Postings without a time of posting are left out.
    """
    salary = F.col("salary_aed_monthly")
    paid = F.when(salary.between(PLAUSIBLE_MIN, PLAUSIBLE_MAX), salary.cast("double"))
    employer = F.nullif(F.lower(trim_or_empty(F.col("company"))), F.lit(""))
    dated = jobs.filter("posted_at IS NOT NULL").select(
        "sector", utc_week_start(F.col("posted_at")).alias("week_start"), paid.alias("paid"), employer.alias("employer")
    )
    return dated.groupBy("sector", "week_start").agg(
        F.count(F.lit(1)).alias("postings"), F.count("paid").alias("paid_postings"),
        F.hll_sketch_agg("employer", F.lit(EMPLOYER_SKETCH_LOG_SIZE)).alias("employers"),
        F.kll_sketch_agg_double("paid", F.lit(SALARY_SKETCH_SIZE)).alias("salaries"),
    )


def store_summaries(summaries: DataFrame, folder: str) -> None:
    """Write summaries, replacing only those of the same weeks, so that a week can be repeated."""
    by_week = summaries.withColumn("week", F.date_format("week_start", "yyyy-MM-dd"))
    by_week.repartition("week").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(folder)


def read_summaries(spark: SparkSession, folder: str, since: str | None = None, weeks: int = WEEKS) -> DataFrame:
    """Stored summaries; with `since` (a Monday, yyyy-MM-dd) only those that reports from that week on need."""
    stored = spark.read.parquet(folder).withColumn("week", F.col("week").cast("date"))
    if since:
        stored = stored.filter(F.col("week") >= F.date_sub(F.lit(since).cast("date"), 7 * (weeks - 1)))
    return stored.drop("week")


def trailing_report(summaries: DataFrame, since: str | None = None, weeks: int = WEEKS) -> DataFrame:
    """Per sector and week with postings: figures over that week and the `weeks` - 1 before it.

    Returns sector, week_start, postings, employers (estimated), paid_postings and
    median_salary_aed (one of the salaries, near the middle). With `since`, only
    weeks from that Monday on are reported.
    """
    # Each summary counts towards its own week and the following ones.
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    spread = summaries.withColumn("later", later).withColumn("report_week", F.col("week_start") + F.make_dt_interval(F.col("later") * 7))
    if since:
        spread = spread.filter(F.col("report_week") >= F.lit(since).cast("timestamp"))
    merged = spread.groupBy("sector", "report_week").agg(
        F.min("later").alias("newest"), F.sum("postings").alias("postings"), F.sum("paid_postings").alias("paid_postings"),
        F.hll_union_agg("employers").alias("employers"),
        F.kll_merge_agg_double(F.when(F.col("paid_postings") > 0, F.col("salaries"))).alias("salaries"),
    )
    median = F.when(F.col("paid_postings") > 0, F.kll_sketch_get_quantile_double("salaries", F.lit(0.5)))
    return merged.filter("newest = 0").select(
        "sector", F.col("report_week").alias("week_start"), "postings", F.hll_sketch_estimate("employers").alias("employers"),
        "paid_postings", median.alias("median_salary_aed"),
    )
