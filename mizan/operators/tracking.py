"""Postings across landings, and skills that occur together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizan.functions.text import collapse_ws, trim_ws
from mizan.operators.graph import component_sizes, connected_components


def posting_lifecycle(landings_with_salary: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per flat-feed job id: first and last fetch, landings, searches, pay values, warehouse presence.

    Input rows carry job_id, landing_seq, search_query, fetched_at and
    salary_aed_monthly (whole AED per month, 0 when unusable).
    """
    rows = landings_with_salary.filter(F.coalesce(trim_ws(F.col("job_id")), F.lit("")) != "")
    per_id = rows.groupBy("job_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count_distinct("landing_seq").alias("landings"),
        F.count_distinct("search_query").alias("searches"),
        F.count_distinct(F.when(F.col("salary_aed_monthly") > 0, F.col("salary_aed_monthly"))).alias("salary_values"),
    )
    known = jobs.select("job_id").distinct().withColumn("in_warehouse", F.lit(True))
    return per_id.join(known, "job_id", "left").withColumn(
        "in_warehouse", F.coalesce(F.col("in_warehouse"), F.lit(False))
    )


def stale_postings(jobs: DataFrame, landings: DataFrame, as_of: Column, weeks: int = 4) -> DataFrame:
    """Warehouse postings that no fetch has returned for more than `weeks` weeks before `as_of`.

    `landings` holds (job_id, fetched_at) of every landed row. Postings without
    any fetch time are left out.
    """
    latest = landings.groupBy("job_id").agg(F.max("fetched_at").alias("_landed_at"))
    last = F.greatest("fetched_at", "last_seen_at", "_landed_at")
    unseen = F.unix_micros(as_of) - F.unix_micros("last_fetched_at")
    week = 7 * 24 * 3600 * 1_000_000
    return (
        jobs.join(latest, "job_id", "left")
        .select("job_id", "title", "company", last.alias("last_fetched_at"))
        .filter(unseen > weeks * week)
        .withColumn("weeks_unseen", F.floor(unseen / week).cast("int"))
    )


def open_spans(jobs: DataFrame) -> DataFrame:
    """(employer, title_normalized, emirate, sector, start, end): from when until when each posting is open, in microseconds.

    Employers are compared by their tidied name. Postings without a company or either time are left out.
    """
    return jobs.filter(F.col("posted_at").isNotNull() & F.col("last_seen_at").isNotNull()).select(
        F.lower(collapse_ws(trim_ws(F.col("company")))).alias("employer"), "title_normalized", "emirate", "sector",
        F.unix_micros("posted_at").alias("start"), F.unix_micros(F.greatest("posted_at", "last_seen_at")).alias("end"),
    ).filter(F.col("employer") != "")


def vacancy_episodes(jobs: DataFrame, gap_days: int = 30) -> DataFrame:
    """Postings of one role joined into vacancies if at most `gap_days` days lie between them.

    A posting is open from posted_at until last_seen_at. Postings that start in
    the same stretch of `gap_days` days always belong together, so each role is
    first reduced to one row per stretch; only those rows, bounded by the length
    of the history, are put in order. Postings without a company or either time
    are left out.
    """
    gap = gap_days * 24 * 3600 * 1_000_000
    role = ["employer", "title_normalized", "emirate"]
    spans = open_spans(jobs)
    stretches = spans.groupBy(*role, F.floor(F.col("start") / gap).alias("stretch")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("postings")
    )
    ordered = Window.partitionBy(*role).orderBy("stretch")
    open_until = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") - open_until <= gap, 0).otherwise(1)
    numbered = stretches.withColumn("opens", opens).withColumn("vacancy", F.sum("opens").over(ordered))
    return (
        numbered.groupBy(*role, "vacancy")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("postings").alias("postings"))
        .select(
            *role, F.timestamp_micros("start").alias("opened_at"), F.timestamp_micros("end").alias("last_open_at"), "postings",
            F.floor((F.col("end") - F.col("start")) / (24 * 3600 * 1_000_000)).cast("int").alias("days_open"),
        )
    )


def employer_growth(jobs: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Employers of each sector by how many more roles they have open at `as_of` than `days` days before.

    A role is a title in an emirate, however often it is advertised. Equal growth
    shares a rank. Ranks come from counts per growth value, so no sector is sorted as a whole.
    """
    now = F.unix_micros(as_of)
    before = now - days * 24 * 3600 * 1_000_000
    employer = ["sector", "employer"]
    roles = open_spans(jobs).groupBy(*employer, "title_normalized", "emirate").agg(
        F.max(now.between(F.col("start"), F.col("end"))).alias("open"),
        F.max(before.between(F.col("start"), F.col("end"))).alias("was_open"),
    )
    grown = (
        roles.filter("open OR was_open")
        .groupBy(*employer)
        .agg(F.count_if("open").alias("open_roles"), F.count_if("was_open").alias("open_roles_before"))
        .withColumn("growth", F.col("open_roles") - F.col("open_roles_before"))
    )
    higher = F.sum("n").over(Window.partitionBy("sector").orderBy(F.desc("growth")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = grown.groupBy("sector", "growth").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("sector").alias("ranked_sector"), F.col("growth").alias("ranked_growth"), (1 + F.coalesce(higher, F.lit(0))).alias("growth_rank")
    )
    same = F.col("sector").eqNullSafe(F.col("ranked_sector")) & (F.col("growth") == F.col("ranked_growth"))
    return grown.join(ranks, same).select(*employer, "open_roles", "open_roles_before", "growth", "growth_rank")


def _distinct_skills(job_skills: DataFrame) -> DataFrame:
    """Each job's distinct trimmed skills."""
    return (
        job_skills.select("job_id", trim_ws(F.col("skill")).alias("skill"))
        .filter(F.col("skill").isNotNull() & (F.col("skill") != "") & F.col("job_id").isNotNull())
        .distinct()
    )


def _pair_counts(tags: DataFrame, min_jobs: int) -> DataFrame:
    """(skill_a, skill_b, pair_jobs) of skills that at least `min_jobs` jobs share.

    Each job contributes one row per pair of its distinct skills, which the
    skill vocabulary bounds.
    """
    a, b = tags.alias("a"), tags.alias("b")
    return (
        a.join(b, (F.col("a.job_id") == F.col("b.job_id")) & (F.col("a.skill") < F.col("b.skill")))
        .groupBy(F.col("a.skill").alias("skill_a"), F.col("b.skill").alias("skill_b"))
        .agg(F.count(F.lit(1)).alias("pair_jobs"))
        .filter(F.col("pair_jobs") >= min_jobs)
    )


def skill_links(job_skills: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Pairs (src, dst) of different skills carried together by at least min_jobs distinct jobs."""
    pairs = _pair_counts(_distinct_skills(job_skills), min_jobs)
    return pairs.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"))


def skill_pair_lift(job_skills: DataFrame, min_jobs: int = 5) -> DataFrame:
    """How much more often two skills share a job than independent skills would.

    A lift of 1 means independent. Repeated tags count once.
    """
    tags = _distinct_skills(job_skills)
    per_skill = tags.groupBy("skill").agg(F.count(F.lit(1)).alias("jobs"))
    total = tags.agg(F.count_distinct("job_id").alias("all_jobs"))
    lift = F.col("pair_jobs").cast("double") * F.col("all_jobs") / (F.col("jobs_a").cast("double") * F.col("jobs_b"))
    return (
        _pair_counts(tags, min_jobs)
        .join(per_skill.select(F.col("skill").alias("skill_a"), F.col("jobs").alias("jobs_a")), "skill_a")
        .join(per_skill.select(F.col("skill").alias("skill_b"), F.col("jobs").alias("jobs_b")), "skill_b")
        .crossJoin(F.broadcast(total))  # one row
        .select("skill_a", "skill_b", "jobs_a", "jobs_b", "pair_jobs", lift.alias("lift"))
    )


def skill_communities(job_skills: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Connected components of the skill network; one row per linked skill."""
    comps = component_sizes(connected_components(skill_links(job_skills, min_jobs)))
    return comps.select(
        F.col("vertex").alias("skill"), F.col("component").alias("community"),
        F.col("component_size").cast("bigint").alias("community_size"),
    )
