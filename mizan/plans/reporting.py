"""Reporting jobs over the warehouse tables (jobs, job_skills, run_ledger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mizan.operators import reports, trailing
from mizan.plans.params import REPORT_AS_OF
from mizan.session import new_run_dir
from mizan.sources.tables import read_table


def top_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_skills(read_table(spark, data_dir, "job_skills"), REPORT_AS_OF)


def hiring_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hiring_velocity(read_table(spark, data_dir, "jobs"))


def remote_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.remote_analysis(read_table(spark, data_dir, "jobs"))


def salary_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.salary_bands(read_table(spark, data_dir, "jobs"))


def skill_salary_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.skill_salary_premium(read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "job_skills"))


def skill_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.skill_heatmap(read_table(spark, data_dir, "job_skills"))


def skill_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.skill_cooccurrence(read_table(spark, data_dir, "job_skills"))


def emerging_skills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.emerging_skills(read_table(spark, data_dir, "job_skills"), REPORT_AS_OF)


def company_radar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.company_radar(read_table(spark, data_dir, "jobs"))


def mnc_vs_local_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mnc_vs_local(read_table(spark, data_dir, "jobs"))


def warehouse_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.warehouse_health(read_table(spark, data_dir, "jobs"), REPORT_AS_OF)


def field_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.field_coverage(read_table(spark, data_dir, "jobs"))


def run_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.run_history(read_table(spark, data_dir, "run_ledger"))


def jobs_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.jobs_detail(read_table(spark, data_dir, "jobs"), REPORT_AS_OF)


def approx_salary_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_salary_quartiles(read_table(spark, data_dir, "jobs"))


def approx_distinct_employers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_employers(read_table(spark, data_dir, "jobs"))


def trailing_quarter_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hiring employers and median pay of the last 13 weeks, from stored weekly summaries."""
    folder = new_run_dir(spark, "weekly_summaries")
    trailing.store_summaries(trailing.weekly_summaries(read_table(spark, data_dir, "jobs")), folder)
    return trailing.trailing_report(trailing.read_summaries(spark, folder))
