"""KPI reports over the warehouse tables.

Each report is one declarative plan: filters and column choices reach the
Parquet scan, aggregations combine map-side before their shuffle, and
windows only ever run over already-aggregated rows. Top-k reports use a
total order so ties resolve the same way on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizan.functions.numeric import exact_mean, mean_of_positive, pct, round_half_even, round_half_up
from mizan.functions.text import trim_or_empty, utc_week_start

PLAUSIBLE_MIN, PLAUSIBLE_MAX = 2_000, 200_000
DAY_MICROS = 86_400_000_000


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """A fixed reporting instant (UTC) as a timestamp literal."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(str(as_of)))


def _days_before(as_of: Column, days: int) -> Column:
    return as_of - F.expr(f"INTERVAL {days} DAYS")


def _utc_date_diff(as_of: Column, ts: Column) -> Column:
    return F.datediff(F.to_date(as_of), F.to_date(ts))


def _non_blank_skill(df: DataFrame) -> DataFrame:
    return df.filter(F.col("skill").isNotNull() & (F.col("skill") != ""))


def top_skills(job_skills: DataFrame, as_of: str | dt.datetime, limit: int = 50) -> DataFrame:
    """Most demanded skills with spread, pay, 30-day demand and trend.

    A tag exactly 30 days old counts in both periods; future tags count as
    recent. The tags are pre-aggregated per (skill, emirate, sector, band),
    a table bounded by the vocabularies, and both the per-skill figures and
    the most frequent emirate are derived from it, so the raw tags are only
    read by partial aggregations.
    """
    now = as_of_literal(as_of)
    last_start, prior_start = _days_before(now, 30), _days_before(now, 60)
    tags = _non_blank_skill(job_skills)
    pay = F.when(F.col("salary_aed_monthly") > 0, F.col("salary_aed_monthly").cast("decimal(28,6)"))
    fine = tags.groupBy("skill", "emirate", "sector", "seniority_band").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(pay).alias("pay_sum"),
        F.count(pay).alias("pay_n"),
        F.count_if(F.col("posted_at") >= last_start).alias("last_n"),
        F.count_if((F.col("posted_at") >= prior_start) & (F.col("posted_at") <= last_start)).alias("prior_n"),
    )
    stats = fine.groupBy("skill").agg(
        F.sum("n").alias("demand_count"),
        F.count_distinct("emirate").alias("emirate_spread"),
        F.count_distinct("sector").alias("sector_spread"),
        F.count_distinct("seniority_band").alias("seniority_spread"),
        round_half_up(F.try_divide(F.sum("pay_sum"), F.sum("pay_n").cast("decimal(20,0)"))).alias("avg_salary_aed"),
        F.sum("last_n").alias("demand_last_30d"),
        F.sum("prior_n").alias("demand_prior_30d"),
    )
    # NULL emirates get a NULL ordering value, which max_by skips.
    top_emirate = (
        fine.groupBy("skill", "emirate")
        .agg(F.sum("n").alias("n"))
        .groupBy("skill")
        .agg(
            F.max_by("emirate", F.when(F.col("emirate").isNotNull(), F.struct("n", F.col("emirate")))).alias("emirate")
        )
    )
    trend = (
        F.when(F.col("demand_last_30d") > F.col("demand_prior_30d"), "Rising")
        .when(F.col("demand_last_30d") < F.col("demand_prior_30d"), "Falling")
        .otherwise("Stable")
    )
    top = stats.orderBy(F.col("demand_count").desc(), F.col("skill").asc()).limit(limit)
    return top.join(top_emirate, "skill", "left").select(
        "skill", "demand_count", "emirate_spread", "sector_spread", "seniority_spread", "avg_salary_aed",
        "demand_last_30d", "demand_prior_30d", trend.alias("trend_direction"), "emirate",
    ).orderBy(F.col("demand_count").desc(), F.col("skill").asc())


def hiring_velocity(jobs: DataFrame) -> DataFrame:
    """Weekly postings and pay per emirate, sector and band, with a rolling 4-row mean.

    The window runs over the weekly aggregate (one row per group and week),
    never over raw postings.
    """
    weekly = (
        jobs.filter(F.col("posted_at").isNotNull())
        .groupBy(
            utc_week_start(F.col("posted_at")).alias("week_start"), "emirate", "sector", "seniority_band"
        )
        .agg(
            F.count(F.lit(1)).alias("jobs_posted"),
            round_half_up(mean_of_positive(F.col("salary_aed_monthly"))).alias("avg_salary_aed"),
        )
    )
    w = (
        Window.partitionBy("emirate", "sector")
        .orderBy(F.col("week_start").asc(), F.col("seniority_band").asc_nulls_first())
        .rowsBetween(-3, 0)
    )
    return weekly.withColumn(
        "rolling_4w_avg", round_half_up(F.avg(F.col("jobs_posted").cast("decimal(20,0)")).over(w))
    ).orderBy(F.col("week_start").desc(), "emirate", "sector", "seniority_band")


def remote_analysis(jobs: DataFrame) -> DataFrame:
    """Counts and pay by sector, emirate, band and remote flag, with share of sector+emirate."""
    groups = jobs.groupBy("sector", "emirate", "seniority_band", "remote").agg(
        F.count(F.lit(1)).alias("job_count"),
        round_half_up(mean_of_positive(F.col("salary_aed_monthly"))).alias("avg_salary_aed"),
    )
    w = Window.partitionBy("sector", "emirate")
    return groups.withColumn(
        "pct_of_sector_emirate", pct(F.col("job_count"), F.sum("job_count").over(w))
    ).select("sector", "emirate", "seniority_band", "remote", "job_count", "avg_salary_aed", "pct_of_sector_emirate")


def _plausible(col: Column) -> Column:
    return (col >= PLAUSIBLE_MIN) & (col <= PLAUSIBLE_MAX)


def salary_bands(jobs: DataFrame) -> DataFrame:
    """Mean and exact interpolated quartiles of plausible salaries per group of at least two."""
    keys = ["title_normalized", "emirate", "sector", "seniority_band", "salary_source"]
    q = F.percentile("salary_aed_monthly", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        jobs.filter(_plausible(F.col("salary_aed_monthly")))
        .groupBy(*keys)
        .agg(
            round_half_up(exact_mean(F.col("salary_aed_monthly"))).alias("avg_salary_aed"),
            q.alias("_q"),
            F.count(F.lit(1)).alias("sample_size"),
            F.count_if(F.col("salary_source") == "reported").alias("_reported"),
        )
        .filter(F.col("sample_size") >= 2)
        .select(
            *keys,
            "avg_salary_aed",
            round_half_even(F.col("_q")[0]).alias("p25_aed"),
            round_half_even(F.col("_q")[1]).alias("median_aed"),
            round_half_even(F.col("_q")[2]).alias("p75_aed"),
            "sample_size",
            pct(F.col("_reported"), F.col("sample_size"), digits=0).alias("pct_reported"),
        )
        .orderBy(F.col("avg_salary_aed").desc_nulls_last(), *keys)
    )


def skill_salary_premium(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Percent by which pay of jobs tagged with a skill exceeds pay of all plausible jobs.

    The baseline is a one-row global aggregate attached by a broadcast join
    of that single row.
    """
    plausible_jobs = jobs.filter(_plausible(F.col("salary_aed_monthly"))).select("job_id", "salary_aed_monthly")
    baseline = plausible_jobs.agg(exact_mean(F.col("salary_aed_monthly")).alias("_baseline"))
    pairs = job_skills.select("job_id", "skill", "sector", "emirate").join(plausible_jobs, "job_id", "inner")
    groups = (
        pairs.groupBy("skill", "sector", "emirate")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            round_half_up(exact_mean(F.col("salary_aed_monthly"))).alias("avg_salary_aed"),
        )
        .filter(F.col("job_count") >= 3)
    )
    premium = F.try_divide(
        (F.col("avg_salary_aed").cast("decimal(20,2)") - F.col("_baseline")) * 100, F.col("_baseline")
    )
    return (
        groups.join(F.broadcast(baseline), how="cross")
        .select(
            "skill", "sector", "emirate", "avg_salary_aed", "job_count",
            round_half_up(premium, 1).alias("salary_premium_pct"),
        )
        .orderBy(F.col("salary_premium_pct").desc_nulls_last(), "skill", "sector", "emirate")
    )


def skill_heatmap(job_skills: DataFrame) -> DataFrame:
    """Tag counts and pay per job, skill, emirate, sector and band."""
    return _non_blank_skill(job_skills).groupBy("job_id", "skill", "emirate", "sector", "seniority_band").agg(
        F.count(F.lit(1)).alias("count"),
        round_half_up(mean_of_positive(F.col("salary_aed_monthly"))).alias("avg_salary_aed"),
    )


def skill_cooccurrence(job_skills: DataFrame, min_jobs: int = 5, limit: int = 200) -> DataFrame:
    """Top skill pairs sharing a job, with the distinct emirates of the first skill's tags.

    Tags are first collapsed to (job, skill, emirate) with a multiplicity,
    so the self-join on job_id emits at most one row per pair of distinct
    skill strings of a job, however often a tag repeats; pair counts are the
    products of multiplicities. A job's distinct skills are bounded by the
    skill vocabulary, which bounds the pairs per job.
    """
    tags = job_skills.filter(F.col("skill").isNotNull()).select("job_id", "skill", "emirate")
    a = tags.groupBy("job_id", "skill", "emirate").agg(F.count(F.lit(1)).alias("na"))
    b = tags.groupBy("job_id", "skill").agg(F.count(F.lit(1)).alias("nb"))
    pairs = (
        a.alias("a")
        .join(b.alias("b"), (F.col("a.job_id") == F.col("b.job_id")) & (F.col("a.skill") < F.col("b.skill")))
        .select(
            F.col("a.skill").alias("skill_a"),
            F.col("b.skill").alias("skill_b"),
            F.col("a.emirate").alias("emirate"),
            (F.col("a.na") * F.col("b.nb")).alias("n"),
        )
    )
    return (
        pairs.groupBy("skill_a", "skill_b")
        .agg(F.sum("n").alias("cooccurrence_count"), F.count_distinct("emirate").alias("emirate_spread"))
        .filter(F.col("cooccurrence_count") >= min_jobs)
        .orderBy(F.col("cooccurrence_count").desc(), "skill_a", "skill_b")
        .limit(limit)
    )


def emerging_skills(job_skills: DataFrame, as_of: str | dt.datetime, min_recent: int = 5) -> DataFrame:
    """Skills with enough recent tags, compared with the prior 30 days."""
    now = as_of_literal(as_of)
    last_start, prior_start = _days_before(now, 30), _days_before(now, 60)
    counts = job_skills.groupBy("skill").agg(
        F.count_if(F.col("posted_at") >= last_start).alias("current_count"),
        F.count_if((F.col("posted_at") >= prior_start) & (F.col("posted_at") <= last_start)).alias("prior_count"),
    )
    growth = F.try_divide(
        (F.col("current_count") - F.col("prior_count")).cast("decimal(20,0)") * 100,
        F.col("prior_count").cast("decimal(20,0)"),
    )
    return (
        counts.filter(F.col("current_count") >= min_recent)
        .select(
            "skill",
            "current_count",
            "prior_count",
            (F.col("current_count") - F.col("prior_count")).alias("absolute_growth"),
            F.when(F.col("prior_count") > 0, round_half_up(growth, 1)).alias("growth_pct"),
        )
        .orderBy(F.col("absolute_growth").desc(), F.col("skill").asc_nulls_first())
    )


COMPANY_GROUP = ["company", "emirate", "sector", "company_size_band", "is_mnc", "company_hq_country"]


def company_radar(jobs: DataFrame, limit: int = 100) -> DataFrame:
    """Top employer groups by open roles, with pay, active weeks, rating and intensity."""
    groups = (
        jobs.filter(F.col("company").isNotNull() & (F.col("company") != ""))
        .groupBy(*COMPANY_GROUP)
        .agg(
            F.count(F.lit(1)).alias("open_roles"),
            round_half_up(mean_of_positive(F.col("salary_aed_monthly"))).alias("avg_salary_aed"),
            F.count_distinct(utc_week_start(F.col("posted_at"))).alias("active_weeks"),
            round_half_up(exact_mean(F.col("glassdoor_rating")), 1).alias("avg_glassdoor_rating"),
        )
    )
    intensity = F.try_divide(F.col("open_roles").cast("decimal(20,0)"), F.col("active_weeks").cast("decimal(20,0)"))
    return (
        groups.withColumn(
            "hiring_intensity", F.when(F.col("active_weeks") > 0, round_half_up(intensity, 1))
        )
        .orderBy(F.col("open_roles").desc(), *[F.col(c).asc_nulls_first() for c in COMPANY_GROUP])
        .limit(limit)
    )


def mnc_vs_local(jobs: DataFrame) -> DataFrame:
    """Multinational against local employers per sector and emirate."""
    company_type = F.when(F.col("is_mnc"), "MNC").otherwise("Local / Regional")
    return (
        jobs.filter(F.col("is_mnc").isNotNull())
        .groupBy(company_type.alias("company_type"), "sector", "emirate")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            round_half_up(mean_of_positive(F.col("salary_aed_monthly"))).alias("avg_salary_aed"),
            round_half_up(exact_mean(F.col("skills_count")), 1).alias("avg_skills_required"),
        )
    )


def warehouse_health(jobs: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row of warehouse totals; percentages are NULL on an empty table."""
    now = as_of_literal(as_of)
    total = F.count(F.lit(1))
    agg = jobs.agg(
        total.alias("total_jobs"),
        F.count_if(F.col("source") == "jsearch").alias("jsearch_jobs"),
        F.count_if(F.col("source") == "adzuna").alias("adzuna_jobs"),
        pct(F.count_if(F.col("salary_aed_monthly") > 0), total).alias("pct_salary_filled"),
        pct(F.count_if(F.col("salary_source") == "reported"), total).alias("pct_salary_reported"),
        pct(F.count_if(F.col("salary_source").startswith("imputed")), total).alias("pct_salary_imputed"),
        round_half_up(exact_mean(F.col("completeness_score")), 1).alias("avg_completeness_score"),
        round_half_up(exact_mean(F.col("skills_count")), 1).alias("avg_skills_per_job"),
        F.max("posted_at").alias("newest_posting"),
        F.min("posted_at").alias("oldest_posting"),
        round_half_up(exact_mean(_utc_date_diff(now, F.col("posted_at")))).alias("avg_days_since_posted"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("emirate").alias("unique_emirates"),
    )
    return agg


FIELD_TESTS = [
    ("title", lambda: F.col("title").isNotNull() & (F.col("title") != "")),
    ("company", lambda: F.col("company").isNotNull() & (F.col("company") != "")),
    ("emirate", lambda: F.col("emirate").isNotNull()),
    ("sector", lambda: F.col("sector").isNotNull() & (F.col("sector") != "Other")),
    ("salary_aed_monthly", lambda: F.col("salary_aed_monthly") > 0),
    ("salary_reported", lambda: F.col("salary_source") == "reported"),
    ("seniority_band", lambda: F.col("seniority_band").isNotNull() & (F.col("seniority_band") != "Mid-Level")),
    ("company_size_band", lambda: F.col("company_size_band").isNotNull() & (F.col("company_size_band") != "Unknown")),
    ("posted_at", lambda: F.col("posted_at").isNotNull()),
    ("skills_count >= 1", lambda: F.col("skills_count") >= 1),
]


def field_coverage(jobs: DataFrame) -> DataFrame:
    """Percent of postings passing each of ten usefulness tests, from one scan."""
    total = F.count(F.lit(1))
    wide = jobs.agg(
        *[pct(F.count_if(test()), total).alias(f"_f{i}") for i, (_, test) in enumerate(FIELD_TESTS)]
    )
    stack_args = ", ".join(f"'{name}', _f{i}" for i, (name, _) in enumerate(FIELD_TESTS))
    return wide.selectExpr(f"stack({len(FIELD_TESTS)}, {stack_args}) as (field, pct_filled)")


def run_history(run_ledger: DataFrame) -> DataFrame:
    """Ledger rows newest first, preferring new-style columns over legacy ones."""
    return run_ledger.select(
        "id",
        F.coalesce("start_time", "run_at").alias("run_at"),
        "db_target",
        "jobs_total",
        F.coalesce("rows_inserted", "jobs_inserted").alias("jobs_inserted"),
        "skill_tags",
        round_half_up(F.col("salary_coverage").cast("decimal(20,6)"), 1).alias("salary_coverage_pct"),
        round_half_up(F.col("avg_completeness").cast("decimal(20,6)"), 1).alias("avg_completeness_score"),
        "status", "notes", "run_id", "start_time", "end_time", "rows_inserted", "rows_updated", "error_message",
    ).orderBy(F.col("run_at").desc_nulls_last(), F.col("id").desc())


JOBS_DETAIL_COLUMNS = [
    "job_id", "source", "title", "title_normalized", "company", "city", "emirate", "sector", "seniority_band",
    "employment_type", "remote", "salary_aed_monthly", "salary_source", "company_size_band", "is_mnc",
    "company_hq_country", "skills_count", "completeness_score", "posted_at", "days_since_posted", "apply_link",
    "salary_imputed_flag", "confidence_score", "run_id", "ingestion_timestamp", "last_seen_at",
]


def jobs_detail(jobs: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Every posting with its age recomputed in calendar days, newest first, undated last."""
    now = as_of_literal(as_of)
    return (
        jobs.withColumn("days_since_posted", _utc_date_diff(now, F.col("posted_at")))
        .select(*JOBS_DETAIL_COLUMNS)
        .orderBy(F.col("posted_at").desc_nulls_last(), "job_id")
    )


def approx_salary_quartiles(jobs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of plausible salaries per sector with bounded rank error.

    percentile_approx keeps a fixed-size sketch per group (relative rank
    error 1 / accuracy), so memory does not grow with the history.
    """
    q = F.percentile_approx("salary_aed_monthly", [0.25, 0.5, 0.75], accuracy)
    return (
        jobs.filter(_plausible(F.col("salary_aed_monthly")))
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("sector", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def approx_distinct_employers(jobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employers per emirate and posting week (HyperLogLog++)."""
    company = F.lower(trim_or_empty(F.col("company")))
    return (
        jobs.filter(F.col("posted_at").isNotNull() & (company != ""))
        .groupBy("emirate", utc_week_start(F.col("posted_at")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("postings"), F.approx_count_distinct(company, rsd).alias("employers"))
    )
