"""Jobs validating, checking and loading batches, and the whole weekly run.

Jobs that write take a fresh warehouse folder under the session's shared
storage (see mizan.session.warehouse_dir), seeded from the data folder's
warehouse tables, so they never write over their inputs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.functions.rules import RuleSet
from mizan.functions.text import trim_or_empty, trim_ws
from mizan.operators import classify, conform, enrich, quality, reports, salary, warehouse
from mizan.operators.model import ModelParams
from mizan.operators.reports import as_of_literal
from mizan.plans import pipeline, salaries
from mizan.plans.params import REPORT_AS_OF, RUN_ID, SYNC_RUN_ID
from mizan.session import new_run_dir
from mizan.sources import landing_files, schemas
from mizan.sources.tables import fx_rate_table, read_table, table_path


def _ctx(run_id: str = RUN_ID) -> pipeline.RunContext:
    return pipeline.RunContext(run_id=run_id, ingestion_timestamp=REPORT_AS_OF, as_of=REPORT_AS_OF)


def _validated_flat(spark: SparkSession, data_dir: str) -> quality.Validated:
    return quality.validate_landings(read_table(spark, data_dir, "feed_flat").drop("job_description"))


def validate_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed postings of the flat feed; fails if its files lack a required column."""
    # The declared schema would read a column that the files lack as NULL.
    quality.require_columns(spark.read.parquet(table_path(data_dir, "feed_flat")), quality.REQUIRED_FLAT_COLUMNS)
    v = _validated_flat(spark, data_dir)
    return quality.coerce_landings(v.rows).select("job_id", "landing_seq", "remote", "posted_at", "salary_min_num")


def validation_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validated_flat(spark, data_dir).issues


def quarantine_rejected_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rejected rows beside the run's staging and returns them as written."""
    rejected = quality.quarantine_rejected(read_table(spark, data_dir, "feed_flat"))
    root = new_run_dir(spark, "quarantine")
    rejected.withColumn("run_id", F.lit(RUN_ID)).write.partitionBy("run_id").parquet(root)
    return spark.read.parquet(root).filter(F.col("run_id") == RUN_ID).select("landing_seq", "job_id", "reason")


def flat_feed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A loadable batch from flat-feed landings: validated, typed, classified, salaried."""
    rules = RuleSet.from_table(read_table(spark, data_dir, "rule_terms"))
    rates = salary.fx_rate_map(fx_rate_table(spark, read_table(spark, data_dir, "fx_rates")))
    feed = read_table(spark, data_dir, "feed_flat").withColumn("_city", trim_or_empty(F.col("job_city")))
    # Texts are scanned where they are read and dropped before validation shuffles the rows.
    classified = classify.classify_frame(feed, rules, "job_title", "job_description", "_city").drop("job_description")
    rows = quality.coerce_landings(quality.validate_landings(classified).rows).withColumns(
        {
            "source": F.lit(conform.FLAT_SOURCE),
            "title": trim_or_empty(F.col("job_title")),
            "company": trim_ws(F.col("employer_name")),
            "_currency": conform.posting_currency(F.col("job_salary_currency")),
        }
    )
    rows = salary.with_monthly_salary(rows, "job_min_salary", "job_max_salary", "_currency", rates)
    return rows.withColumns(
        {
            "salary_source": salary.label_salary_source(F.col("salary_aed_monthly")),
            "skills_count": F.size("skills").cast("int"),
            "city": F.col("_city"),
        }
    ).drop("_city", "_currency")


def dq_null_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_null_checks(read_table(spark, data_dir, "jobs"))


def dq_salary_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_salary_outliers(read_table(spark, data_dir, "jobs"))


def dq_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_duplicate_groups(read_table(spark, data_dir, "jobs"))


def dq_stamp_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_stamp_status(read_table(spark, data_dir, "jobs")).select("job_id", "dq_status", "dq_notes")


def dq_issue_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends this run's issues to an issue log and returns the run's rows as stored."""
    jobs = read_table(spark, data_dir, "jobs")
    rows = quality.issue_log_rows(
        RUN_ID,
        as_of_literal(REPORT_AS_OF),
        _validated_flat(spark, data_dir).issues,
        quality.dq_null_checks(jobs),
        quality.dq_salary_outliers(jobs),
        quality.dq_duplicate_groups(jobs),
    )
    log_dir = new_run_dir(spark, "data_quality_log")
    rows.write.mode("append").partitionBy("run_id").parquet(log_dir)
    return spark.read.parquet(log_dir).filter(F.col("run_id") == RUN_ID).select(
        "run_id", "check_name", "severity", "field_name", "issue_count", "job_id", "message"
    )


def stage_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages the validated flat feed under the run id."""
    staging = new_run_dir(spark, "jobs_staging")
    staged = warehouse.stage_rows(_validated_flat(spark, data_dir).rows, RUN_ID, as_of_literal(REPORT_AS_OF))
    warehouse.write_run_rows(staged, staging, RUN_ID)
    return warehouse.read_run_rows(spark, staging, RUN_ID).select("job_id", "run_id", "dq_status", "staging_loaded_at")


def _upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = flat_feed_batch(spark, data_dir)
    stamped = quality.dq_stamp_status(batch).filter(F.col("dq_status").isin("valid", "warning"))
    return stamped.select(
        "job_id", "title", "company", "salary_aed_monthly", "salary_source",
        F.lit(RUN_ID).alias("run_id"), as_of_literal(REPORT_AS_OF).alias("last_seen_at"),
    )


def upsert_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the flat-feed batch into jobs, writes the new version and returns it."""
    current = read_table(spark, data_dir, "jobs")
    merged = warehouse.merge_postings(current, _upsert_batch(spark, data_dir))
    path = warehouse.write_new_version(merged, new_run_dir(spark, "jobs"))
    return spark.read.parquet(path).select(
        "job_id", "title", "company", "salary_aed_monthly", "salary_source", "run_id", "last_seen_at", "merge_action"
    )


def replace_skill_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = RuleSet.from_table(read_table(spark, data_dir, "rule_terms"))
    found = classify.skills_frame(read_table(spark, data_dir, "feed_flat"), "job_description", rules).drop("job_description")
    incoming = quality.validate_landings(found).rows.select("job_id", F.explode("skills").alias("skill"))
    existing = read_table(spark, data_dir, "job_skills").select("job_id", "skill")
    replaced = warehouse.replace_skill_tags(existing, incoming)
    path = warehouse.write_new_version(replaced, new_run_dir(spark, "job_skills"))
    return spark.read.parquet(path).select("job_id", "skill", "origin")


def repair_skill_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the repaired tags as a new version, with a report of what was dropped, and returns them."""
    terms = read_table(spark, data_dir, "rule_terms").filter("vocabulary = 'skill'")
    repaired, report = warehouse.repair_skill_tags(
        read_table(spark, data_dir, "job_skills"), read_table(spark, data_dir, "jobs"), terms
    )
    root = new_run_dir(spark, "repaired_tags")
    path = warehouse.write_new_version(repaired, f"{root}/job_skills")
    report.write.json(f"{root}/report")
    return spark.read.schema(repaired.schema).parquet(path)


def ingest_landing_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of all readable landed files; the others are written to a quarantine with their reason."""
    read = landing_files.read_landing_files(read_table(spark, data_dir, "landing_files"))
    landing_files.rejected_files(read).write.parquet(new_run_dir(spark, "rejected_files"))
    return landing_files.file_postings(read)


def latest_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.latest_run(read_table(spark, data_dir, "run_ledger"))


def evolve_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    evolved = warehouse.evolve_ledger(spark.read.parquet(f"{data_dir.rstrip('/')}/run_ledger.parquet"))
    return evolved.select("id", "run_id", "start_time", "jobs_inserted", "rows_inserted", "rows_updated", "error_message")


def run_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles the warehouse postings as one batch and writes it as one JSON document."""
    profile = pipeline.run_profile(
        read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "job_skills"), RUN_ID, as_of_literal(REPORT_AS_OF)
    )
    path = new_run_dir(spark, "run_profile")
    profile.coalesce(1).write.json(path)
    return profile


KPI_VIEWS = {
    "vw_top_skills": lambda t: reports.top_skills(t["job_skills"], REPORT_AS_OF),
    "vw_hiring_velocity": lambda t: reports.hiring_velocity(t["jobs"]),
    "vw_remote_analysis": lambda t: reports.remote_analysis(t["jobs"]),
    "vw_salary_bands": lambda t: reports.salary_bands(t["jobs"]),
    "vw_skill_salary_premium": lambda t: reports.skill_salary_premium(t["jobs"], t["job_skills"]),
    "vw_skill_heatmap": lambda t: reports.skill_heatmap(t["job_skills"]),
    "vw_skill_cooccurrence": lambda t: reports.skill_cooccurrence(t["job_skills"]),
    "vw_emerging_skills": lambda t: reports.emerging_skills(t["job_skills"], REPORT_AS_OF),
    "vw_company_radar": lambda t: reports.company_radar(t["jobs"]),
    "vw_mnc_vs_local": lambda t: reports.mnc_vs_local(t["jobs"]),
    "vw_pipeline_health": lambda t: reports.warehouse_health(t["jobs"], REPORT_AS_OF),
    "vw_field_coverage": lambda t: reports.field_coverage(t["jobs"]),
    "vw_pipeline_runs": lambda t: reports.run_history(t["run_ledger"]),
    "vw_jobs_detail": lambda t: reports.jobs_detail(t["jobs"], REPORT_AS_OF),
}


def register_views(tables: dict[str, DataFrame], views=None) -> DataFrame:
    """Register the KPI views as temporary views; one failure does not stop the rest.

    Returns one row per view with its status and any error.
    """
    spark = next(iter(tables.values())).sparkSession
    results = []
    for name, build in (views or KPI_VIEWS).items():
        try:
            build(tables).createOrReplaceTempView(name)
            results.append((name, "registered", None))
        except Exception as exc:  # reported per view, the rest still register
            results.append((name, "failed", f"{type(exc).__name__}: {exc}"[:1000]))
    return spark.createDataFrame(results, "view_name string, status string, error string")


def register_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in ("jobs", "job_skills", "run_ledger")}
    return register_views(tables)


def _transform(spark: SparkSession, data_dir: str, ctx: pipeline.RunContext) -> pipeline.TransformResult:
    return pipeline.transform_batch(spark, pipeline.load_inputs(spark, data_dir), ctx)


TRANSFORM_COLUMNS = [
    "job_id", "source", "title", "title_normalized", "company", "emirate", "sector", "seniority_band",
    "skills_count", "salary_aed_monthly", "salary_source", "confidence_score", "company_size_band",
    "enrichment_source", "completeness_score", "run_id",
]


def transform_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the transform stage, writes its outputs and the refreshed cache, returns the clean batch."""
    ctx = _ctx()
    inputs = pipeline.load_inputs(spark, data_dir)
    result = pipeline.transform_batch(spark, inputs, ctx)
    out = new_run_dir(spark, "transform")
    paths = pipeline.write_clean_outputs(result, out, ctx)
    cache = enrich.refresh_company_cache(inputs.cache, result.resolved_companies, as_of_literal(ctx.ingestion_timestamp))
    warehouse.write_new_version(cache, f"{out}/company_cache")
    return spark.read.schema(schemas.JOBS).parquet(paths["clean_batch"]).select(*TRANSFORM_COLUMNS)


def write_clean_outputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the transform outputs and lists what was written."""
    ctx = _ctx()
    out = new_run_dir(spark, "transform")
    paths = pipeline.write_clean_outputs(_transform(spark, data_dir, ctx), out, ctx)
    rows = [
        ("clean_batch", paths["clean_batch"], spark.read.parquet(paths["clean_batch"]).count()),
        ("skill_tags", paths["skill_tags"], spark.read.parquet(paths["skill_tags"]).count()),
        ("run_profile", paths["run_profile"], spark.read.json(paths["run_profile"]).count()),
    ]
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


OUTCOME_SCHEMA = (
    "run_id string, status string, jobs_total bigint, skill_tags bigint, rows_inserted bigint, "
    "rows_updated bigint, salary_coverage double, avg_completeness double, error_message string"
)


def outcome_frame(spark: SparkSession, o: pipeline.LoadOutcome) -> DataFrame:
    return spark.createDataFrame(
        [(o.run_id, o.status, o.jobs_total, o.skill_tags, o.rows_inserted, o.rows_updated,
          o.salary_coverage, o.avg_completeness, o.error_message)],
        OUTCOME_SCHEMA,
    )


@dataclass(frozen=True)
class RefreshOptions:
    """What a weekly run does besides transform and load.

    `model` fills salaries that peers and benchmarks left empty; `load=False`
    stops before the warehouse is touched, leaving the batch for inspection.
    """

    model: bool = False
    override: bool = False
    load: bool = True
    params: ModelParams = ModelParams()


def transformed_batch(
    spark: SparkSession,
    data_dir: str,
    wh: pipeline.Warehouse,
    ctx: pipeline.RunContext,
    options: RefreshOptions = RefreshOptions(),
    feeds: tuple[DataFrame, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The run's postings and tags as written, with its profile and the refreshed company cache."""
    inputs = pipeline.load_inputs(spark, data_dir, feeds)
    inputs.cache = warehouse.read_latest(spark, wh.company_cache, schemas.COMPANY_CACHE)
    result = pipeline.transform_batch(spark, inputs, ctx)
    batch_dir = f"{wh.root}/_batches/{ctx.run_id}"
    result.batch.drop("description").write.mode("overwrite").parquet(f"{batch_dir}/postings")
    postings = spark.read.parquet(f"{batch_dir}/postings")
    summary = None
    if options.model:
        modelled, summary = salaries.model_stage(postings, options.override, options.params)
        modelled.write.mode("overwrite").parquet(f"{batch_dir}/modelled")
        postings = spark.read.parquet(f"{batch_dir}/modelled")
    pipeline.explode_tags(postings).write.mode("overwrite").parquet(f"{batch_dir}/tags")
    tags = spark.read.parquet(f"{batch_dir}/tags")
    run_time = as_of_literal(ctx.ingestion_timestamp)
    profile = pipeline.with_run_figures(pipeline.run_profile(postings, tags, ctx.run_id, run_time), postings, summary)
    profile.coalesce(1).write.mode("overwrite").json(f"{wh.profiles}/run_id={ctx.run_id}")
    warehouse.write_new_version(enrich.refresh_company_cache(inputs.cache, result.resolved_companies, run_time), wh.company_cache)
    return postings.drop("skills"), tags


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    wh: pipeline.Warehouse,
    ctx: pipeline.RunContext,
    options: RefreshOptions = RefreshOptions(),
    feeds: tuple[DataFrame, DataFrame] | None = None,
    also: dict[str, dict[str, str]] | None = None,
) -> pipeline.LoadOutcome:
    """Transform then load one weekly run into a warehouse; failures are recorded, not raised.

    `feeds` replaces the feed tables of the data folder; `also` is published with the postings (see `begin_load`).
    """
    pipeline.seed_warehouse(spark, data_dir, wh)
    ledger_id = pipeline.start_run(spark, wh, ctx.run_id, ctx.as_of_value)
    try:
        postings, tags = transformed_batch(spark, data_dir, wh, ctx, options, feeds)
    except Exception as exc:  # recorded in the ledger as a failed run
        failed = pipeline.LoadOutcome(ctx.run_id, "failed", error_message=f"{type(exc).__name__}: {exc}"[:1000])
        pipeline.finish_run(spark, wh, ledger_id, failed, ctx.as_of_value)
        return failed
    if not options.load:
        stopped = pipeline.LoadOutcome(ctx.run_id, "not_loaded", jobs_total=postings.count())
        pipeline.finish_run(spark, wh, ledger_id, stopped, ctx.as_of_value)
        return stopped
    try:
        return pipeline.load_batch(spark, wh, postings, tags, ctx, also=also)
    except Exception as exc:  # load_batch has already recorded the failure
        return pipeline.LoadOutcome(ctx.run_id, "failed", error_message=f"{type(exc).__name__}: {exc}"[:1000])


TAKEN_FILES = "landing_files"


def refresh_from_files(spark: SparkSession, data_dir: str, wh: pipeline.Warehouse, ctx: pipeline.RunContext) -> pipeline.LoadOutcome:
    """A weekly run over the raw files that landed before it and that no earlier run has taken in.

    What was read, with the reason for each rejected file, is published together with
    the postings: a failed run leaves its files to the next one.
    """
    known = warehouse.read_published(spark, wh.root, TAKEN_FILES, "file_id long")
    files = read_table(spark, data_dir, "landing_files").filter(F.col("landed_at") < as_of_literal(ctx.as_of_value))
    new = files.join(known, "file_id", "left_anti")
    read = landing_files.read_landing_files(new, landing_files.RUN_FIELDS, "landed_at")
    # One write under a fresh name: the run reads it several times, and a rerun never writes over it.
    path = f"{wh.root}/{TAKEN_FILES}/{uuid.uuid4().hex}"
    read.write.parquet(path)
    feeds = landing_files.landed_feeds(spark.read.parquet(path))
    return weekly_refresh(spark, data_dir, wh, ctx, feeds=feeds, also={TAKEN_FILES: {path.rsplit("/", 1)[1]: path}})


def refresh_from_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two weekly runs in a row over raw files; returns the postings that stand in the warehouse afterwards."""
    wh = pipeline.Warehouse(new_run_dir(spark, "warehouse"))
    for day in ("2026-04-01", "2026-07-01"):
        ctx = pipeline.RunContext(f"run-{day}", f"{day} 00:00:00", f"{day} 00:00:00")
        outcome = refresh_from_files(spark, data_dir, wh, ctx)
        if outcome.status != "success":
            raise RuntimeError(f"run {outcome.run_id} failed: {outcome.error_message}")
    return pipeline.read_jobs(spark, wh).select(
        "job_id", "title", "company", "emirate", "sector", "salary_aed_monthly", "salary_source", "run_id"
    )


def register_warehouse_views(spark: SparkSession, wh: pipeline.Warehouse) -> DataFrame:
    """Register the KPI views over the tables that a warehouse publishes now."""
    return register_views(
        {"jobs": pipeline.read_jobs(spark, wh), "job_skills": pipeline.read_tags(spark, wh), "run_ledger": pipeline.read_ledger(spark, wh)}
    )


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly run with the salary model, then the KPI views; returns the postings that reports now see."""
    wh = pipeline.Warehouse(new_run_dir(spark, "warehouse"))
    outcome = weekly_refresh(spark, data_dir, wh, _ctx(), RefreshOptions(model=True))
    if outcome.status != "success":
        raise RuntimeError(f"run {outcome.run_id} failed: {outcome.error_message}")
    register_warehouse_views(spark, wh)
    return spark.table("vw_jobs_detail").select("job_id", "salary_aed_monthly", "salary_source", "confidence_score", "run_id")


def weekly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = pipeline.Warehouse(new_run_dir(spark, "warehouse"))
    return outcome_frame(spark, weekly_refresh(spark, data_dir, wh, _ctx()))


def load_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the flat-feed batch (with its skill tags) into a fresh warehouse."""
    wh = pipeline.Warehouse(new_run_dir(spark, "warehouse"))
    pipeline.seed_warehouse(spark, data_dir, wh)
    batch = flat_feed_batch(spark, data_dir)
    tags = batch.select(
        *[c for c in pipeline.TAG_COLUMNS if c != "skill"], F.explode("skills").alias("skill")
    ).select(*pipeline.TAG_COLUMNS)
    outcome = pipeline.load_batch(spark, wh, batch.drop("skills"), tags, _ctx())
    return outcome_frame(spark, outcome)


def sync_tables(spark: SparkSession, data_dir: str, target: pipeline.Warehouse, ctx: pipeline.RunContext) -> pipeline.LoadOutcome | None:
    """Copy warehouse postings and tags to another, empty store under a sync run id.

    Returns None and records nothing when the source holds no postings.
    """
    source = read_table(spark, data_dir, "jobs").drop("fetched_at")
    if source.isEmpty():
        return None
    spark.createDataFrame([], warehouse_ledger_schema()).write.mode("append").parquet(target.ledger)
    tags = read_table(spark, data_dir, "job_skills").drop("id")
    batch = source.withColumn("landing_seq", F.lit(0).cast("bigint"))
    return pipeline.load_batch(
        spark, target, batch, tags, ctx, db_target="sync", success_status="sync", failure_status="sync_failed",
        tags_of_other_jobs=True,
    )


def warehouse_ledger_schema():
    from pyspark.sql import types as T

    return T.StructType(list(schemas.RUN_LEDGER.fields) + [T.StructField("event_time", schemas.TS)])


def sync_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = pipeline.Warehouse(new_run_dir(spark, "sync_target"))
    sync_tables(spark, data_dir, target, _ctx(SYNC_RUN_ID))
    jobs = pipeline.read_jobs(spark, target)
    return jobs.select("job_id", "title", "company", "salary_aed_monthly", "salary_source", "run_id")


def rerun_load_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load stopped after staging, then rerun with the same run id to completion."""
    wh = pipeline.Warehouse(new_run_dir(spark, "warehouse"))
    pipeline.seed_warehouse(spark, data_dir, wh)
    batch = flat_feed_batch(spark, data_dir).drop("skills")
    ctx = _ctx()
    try:
        pipeline.load_batch(spark, wh, batch, None, ctx, stop_after_staging=True)
    except RuntimeError:
        pass
    pipeline.load_batch(spark, wh, batch, None, ctx)
    jobs = pipeline.read_jobs(spark, wh)
    staged = (
        warehouse.read_run_rows(spark, wh.staging, ctx.run_id)
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("staging_rows"))
    )
    return jobs.join(staged, "job_id", "left").select(
        "job_id", "salary_aed_monthly", "run_id", F.coalesce("staging_rows", F.lit(0)).cast("bigint").alias("staging_rows")
    )

