"""The weekly run: landed feeds to a clean batch, then the batch into the warehouse.

transform_batch turns both landed feeds into one clean batch of postings
(classes, skills, salary, enrichment, lineage), with skill tags and a run
profile. load_batch validates the batch, stages it under its run id, runs
the quality checks, merges it into the jobs table, replaces the batch's
tags and records the run in the ledger. weekly_refresh does both.

Warehouse tables live in one folder: 'jobs' and 'job_skills' in parts by job
id, of which a run rewrites those that it touches, versioned 'company_cache'
(nothing is ever written over its input), 'jobs_staging' partitioned by run, and append-only
'data_quality_log', 'pipeline_runs' and 'run_profiles'.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.functions.numeric import exact_mean, pct, round_half_up
from mizan.functions.rules import RuleSet
from mizan.functions.text import parse_posting_time, trim_or_empty
from mizan.operators import classify, conform, enrich, quality, salary, warehouse
from mizan.operators.reports import as_of_literal
from mizan.sources import schemas
from mizan.sources.tables import benchmark_table, fx_rate_table, read_table

log = logging.getLogger(__name__)

TAG_COLUMNS = [
    "job_id", "title", "title_normalized", "company", "emirate", "sector", "seniority_band", "skill",
    "salary_aed_monthly", "salary_source", "posted_at",
]


@dataclass
class RunContext:
    """Identity of one run: id and the instants it is stamped with."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    ingestion_timestamp: str = field(
        default_factory=lambda: dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    )
    as_of: str | None = None
    # Columns of the landings that tell runs apart: none, as all belong to this one.
    within: ClassVar[list[str]] = []

    @property
    def as_of_value(self) -> str:
        return self.as_of or self.ingestion_timestamp

    def as_of_column(self) -> Column:
        return as_of_literal(self.as_of_value)

    def lineage(self) -> dict[str, Column]:
        """The run id and ingestion time of a posting."""
        return {"run_id": F.lit(self.run_id), "ingestion_timestamp": as_of_literal(self.ingestion_timestamp)}


class WeeklyRuns:
    """Many runs at once, one for each value of the landings' `week` column, as if each ran when its week was over."""

    within: ClassVar[list[str]] = ["week"]

    def as_of_column(self) -> Column:
        return (F.col("week") + F.expr("INTERVAL 7 DAYS")).cast("timestamp")

    def lineage(self) -> dict[str, Column]:
        return {"run_id": F.concat(F.lit("run-"), F.col("week").cast("string")), "ingestion_timestamp": self.as_of_column()}


def stamp_lineage(df: DataFrame, ctx: RunContext | WeeklyRuns) -> DataFrame:
    """Every row of a run gets the same run id and ingestion time."""
    return df.withColumns(ctx.lineage())


@dataclass
class Inputs:
    flat: DataFrame
    nested: DataFrame
    fx: DataFrame
    rules: RuleSet
    profiles: DataFrame
    registry: DataFrame
    cache: DataFrame
    benchmarks: DataFrame


def load_inputs(spark: SparkSession, data_dir: str, feeds: tuple[DataFrame, DataFrame] | None = None) -> Inputs:
    """Landed feeds and dimensions of one weekly run from a folder of tables; `feeds` replaces the two feed tables."""
    flat, nested = feeds or (read_table(spark, data_dir, "feed_flat"), read_table(spark, data_dir, "feed_nested"))
    return Inputs(
        flat=flat,
        nested=nested,
        fx=fx_rate_table(spark, read_table(spark, data_dir, "fx_rates")),
        rules=RuleSet.from_table(read_table(spark, data_dir, "rule_terms")),
        profiles=read_table(spark, data_dir, "company_profiles"),
        registry=read_table(spark, data_dir, "registry_hits"),
        cache=read_table(spark, data_dir, "company_cache"),
        benchmarks=benchmark_table(spark.read.parquet(f"{data_dir.rstrip('/')}/salary_benchmarks.parquet")),
    )


def surviving_postings(inputs: Inputs, as_of: Column, within: list[str]) -> DataFrame:
    """Both feeds classified per landing, then de-duplicated on narrow rows, for each value of the columns in `within`.

    Everything that needs the long description (region, sector, skills) is
    computed map-side on each landing, and the description is dropped before
    the first shuffle, so the two de-duplications move only short rows. The
    id de-duplication picks, per job_id, the flat-feed row with the smallest
    landing order, else the nested one: the same row as conforming each feed
    and then preferring the flat feed.
    """
    shaped = conform.flat_shape(inputs.flat, *within).unionByName(conform.nested_shape(inputs.nested, *within))
    classified = classify.classify_frame(shaped, inputs.rules, "title", "description", "city")
    rates = salary.fx_rate_map(inputs.fx)
    narrow = salary.with_monthly_salary(
        classified, "salary_min", "salary_max", "salary_currency", rates, parsed=True
    ).drop("description")
    by_id = conform.first_row_per_key(
        narrow, ["job_id", *within], [conform.source_rank(F.col("source")), F.col("landing_seq")]
    )
    kept = conform.dedup_by_content(by_id, within=within)
    posted = parse_posting_time(F.col("posted_at"))
    return kept.withColumn("posted_at", posted).withColumns(
        {
            "skills_count": F.size("skills").cast("int"),
            "days_since_posted": salary.posting_age_days(F.col("posted_at"), as_of),
            "salary_source": salary.label_salary_source(F.col("salary_aed_monthly")),
        }
    )


def enrich_postings(postings: DataFrame, inputs: Inputs, named: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Employer profile columns joined onto postings; also the resolved names.

    Names are taken from `named` if given, which must hold every company of the postings.
    """
    names = (postings if named is None else named).select(trim_or_empty(F.col("company")).alias("company")).distinct()
    resolved = enrich.enrich_companies(names, inputs.cache, inputs.profiles, inputs.registry, inputs.rules)
    joined = postings.join(resolved, "company", "left")
    return joined, resolved


@dataclass
class TransformResult:
    batch: DataFrame
    tags: DataFrame
    resolved_companies: DataFrame
    fill_counts: dict[str, int]


def transform_batch(
    spark: SparkSession, inputs: Inputs, ctx: RunContext | WeeklyRuns, count_fills: bool = False
) -> TransformResult:
    """Both landed feeds to one clean batch of postings for each run, with tags.

    The clean batch keeps description, skills and emirate_source as working
    columns; write_clean_outputs drops them.
    """
    classified = surviving_postings(inputs, ctx.as_of_column(), ctx.within)
    # Names of all landings are read on their own; those of the surviving postings would need a second de-duplication.
    landed = conform.flat_shape(inputs.flat).select("company").unionByName(conform.nested_shape(inputs.nested).select("company"))
    enriched = enrich_postings(classified, inputs, landed)[0].checkpoint(eager=True)
    # From the stored postings, so that saving the names does not read and classify all landings again.
    resolved = enrich_postings(enriched.select("company"), inputs)[1]
    cascade = salary.peer_median_cascade(enriched, inputs.benchmarks, count_fills=count_fills, within=ctx.within)
    keys = ["job_id", *ctx.within]
    filled = cascade.postings.select(
        *[F.col(c).alias(f"_{c}") for c in keys], F.col("salary_aed_monthly").alias("_salary"), F.col("salary_source").alias("_source")
    )
    batch = (
        enriched.join(filled, reduce(and_, [enriched[c].eqNullSafe(filled[f"_{c}"]) for c in keys]), "left")
        .withColumn("salary_aed_monthly", F.coalesce("_salary", "salary_aed_monthly"))
        .withColumn("salary_source", F.coalesce("_source", "salary_source"))
        .drop(*[f"_{c}" for c in keys], "_salary", "_source")
    )
    batch = batch.withColumns(
        {
            "salary_imputed_flag": salary.salary_imputed_flag(F.col("salary_source")),
            "confidence_score": salary.salary_confidence(F.col("salary_source")),
            # Imputed salaries count as present.
            "completeness_score": salary.completeness_score(
                F.col("salary_aed_monthly"), F.col("emirate_source"), F.col("employment_type"), F.col("company"),
                F.col("posted_at"), F.col("sector"), F.col("skills_count"),
            ),
        }
    )
    batch = stamp_lineage(batch, ctx)
    tags = explode_tags(batch)
    return TransformResult(batch, tags, resolved, cascade.filled_per_level)


def explode_tags(postings: DataFrame, *kept: str) -> DataFrame:
    """One tag row per (posting, non-blank skill) with job attributes, and the columns named in `kept`, copied in."""
    return (
        postings.select(*kept, *[c for c in TAG_COLUMNS if c != "skill"], F.explode("skills").alias("skill"))
        .filter(F.col("skill").isNotNull() & (trim_or_empty(F.col("skill")) != ""))
        .select(*kept, *TAG_COLUMNS)
    )


def clean_batch_columns(batch: DataFrame) -> DataFrame:
    """The stored posting columns of a clean batch (working columns dropped)."""
    present = [c for c in schemas.CLEAN_BATCH_COLUMNS if c in batch.columns]
    missing = [f for f in schemas.JOBS.fields if f.name in schemas.CLEAN_BATCH_COLUMNS and f.name not in batch.columns]
    out = batch.select(*present)
    for f in missing:
        out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*[F.col(c).cast(schemas.JOBS[c].dataType) for c in schemas.CLEAN_BATCH_COLUMNS])


def run_profile(jobs: DataFrame, tags: DataFrame, run_id: str, transformed_at: Column) -> DataFrame:
    """One-row profile of a batch: totals, coverage, means and value counts.

    The five value-count maps come from one pass: each posting is unpivoted
    into (dimension, value) pairs that are counted together.
    """
    total = F.count(F.lit(1))
    head = jobs.agg(
        total.alias("total_jobs"),
        pct(F.count_if(F.col("salary_aed_monthly") > 0), total, half_even=True).alias("salary_coverage_pct"),
        pct(F.count_if(F.coalesce(F.col("salary_imputed_flag"), F.lit(False))), total, half_even=True).alias(
            "imputed_flag_pct"
        ),
        F.bround(exact_mean(F.col("completeness_score")), 1).cast("double").alias("avg_completeness"),
        F.bround(exact_mean(F.col("confidence_score")), 1).cast("double").alias("avg_confidence"),
    )
    tag_count = tags.agg(
        F.count_if(F.col("skill").isNotNull() & (F.col("skill") != "")).alias("total_skill_tags")
    )
    dims = {
        "salary_source_split": "salary_source",
        "emirate_breakdown": "emirate",
        "sector_breakdown": "sector",
        "seniority_breakdown": "seniority_band",
        "sources": "source",
    }
    pairs = jobs.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("dim"), F.col(v).alias("value")) for k, v in dims.items()]))
    ).filter(F.col("value").isNotNull())
    counted = pairs.groupBy("dim", "value").agg(F.count(F.lit(1)).alias("n"))
    maps = counted.groupBy("dim").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("value", "n")))).alias("m")
    )
    empty_map = F.create_map().cast("map<string,bigint>")
    wide = maps.groupBy().pivot("dim", list(dims)).agg(F.first("m"))
    return (
        head.crossJoin(tag_count)
        .crossJoin(wide)
        .select(
            F.lit(run_id).alias("run_id"),
            transformed_at.alias("transformed_at"),
            "total_jobs",
            "total_skill_tags",
            "salary_coverage_pct",
            "imputed_flag_pct",
            "avg_completeness",
            "avg_confidence",
            *[F.coalesce(F.col(k), empty_map).alias(k) for k in dims],
        )
    )


def with_run_figures(profile: DataFrame, batch: DataFrame, model: dict | None = None) -> DataFrame:
    """A run profile with the postings that content de-duplication removed and the salary model's figures.

    `model` is the summary of the model stage; without it the model was not asked for.
    """
    removed = batch.agg(F.coalesce(F.sum("dropped_in_key"), F.lit(0)).alias("duplicates_removed"))
    return profile.crossJoin(removed).withColumns(model_figures(model))  # one row each


def model_figures(model: dict | None) -> dict[str, Column]:
    """Mode ('off', 'skipped', 'impute' or 'override'), error and confidence of a salary model stage."""
    model = model or {"mode": "off"}
    return {
        "salary_model_mode": F.lit(model["mode"]),
        "salary_model_cv_mae": F.lit(model.get("cv_mae")).cast("double"),
        "salary_model_confidence": F.lit(model.get("model_confidence")).cast("double"),
    }


def write_clean_outputs(result: TransformResult, out_dir: str, ctx: RunContext) -> dict[str, str]:
    """Write the clean batch, its tags and its profile, replacing earlier outputs."""
    paths = {
        "clean_batch": f"{out_dir}/clean_batch",
        "skill_tags": f"{out_dir}/skill_tags",
        "run_profile": f"{out_dir}/run_profile",
    }
    clean_batch_columns(result.batch).write.mode("overwrite").parquet(paths["clean_batch"])
    result.tags.write.mode("overwrite").parquet(paths["skill_tags"])
    run_profile(result.batch, result.tags, ctx.run_id, as_of_literal(ctx.ingestion_timestamp)).coalesce(1).write.mode(
        "overwrite"
    ).json(paths["run_profile"])
    return paths


# Load ------------------------------------------------------------------------


@dataclass
class Warehouse:
    """Locations of the warehouse tables under one root folder.

    A new warehouse cuts its postings and tags into `parts`; a run rewrites only
    those that its batch touches. Choose so many that a part takes a few tasks.
    """

    root: str
    parts: int = 16

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    @property
    def jobs(self) -> str:
        return f"{self.root}/jobs"

    @property
    def job_skills(self) -> str:
        return f"{self.root}/job_skills"

    @property
    def staging(self) -> str:
        return f"{self.root}/jobs_staging"

    @property
    def dq_log(self) -> str:
        return f"{self.root}/data_quality_log"

    @property
    def ledger(self) -> str:
        return f"{self.root}/pipeline_runs"

    @property
    def profiles(self) -> str:
        return f"{self.root}/run_profiles"

    @property
    def company_cache(self) -> str:
        return f"{self.root}/company_cache"


TAG_TABLE_COLUMNS = ["id"] + TAG_COLUMNS


def seed_warehouse(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Start a warehouse from the tables of a data folder, unless it has tables already."""
    base = warehouse.published(spark, wh.root)
    if not base.tables:
        jobs, tags = read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "job_skills")
        publish_whole(spark, wh, base, jobs, tags)
    if not warehouse.list_versions(spark, wh.company_cache):
        warehouse.write_new_version(read_table(spark, data_dir, "company_cache"), wh.company_cache)
    if not warehouse.path_exists(spark, wh.ledger):
        ledger = read_table(spark, data_dir, "run_ledger").withColumn("event_time", F.coalesce("end_time", "start_time", "run_at"))
        ledger.write.mode("append").parquet(wh.ledger)


def publish_whole(spark: SparkSession, wh: Warehouse, base: warehouse.Snapshot, jobs: DataFrame, tags: DataFrame) -> None:
    """Write and publish both tables from nothing."""
    parted = lambda rows: rows.withColumn("_part", warehouse.part_of("job_id", wh.parts))
    largest = tags.agg(F.max("id").alias("m")).first()["m"] or 0
    tables = {
        "jobs": warehouse.PublishedTable(wh.parts, warehouse.write_unpublished(parted(jobs), wh.jobs)),
        "job_skills": warehouse.PublishedTable(wh.parts, warehouse.write_unpublished(parted(tags), wh.job_skills), largest),
    }
    warehouse.publish(spark, wh.root, base, tables)


def read_jobs(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return warehouse.read_published(spark, wh.root, "jobs", schemas.JOBS)


def read_tags(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return warehouse.read_published(spark, wh.root, "job_skills", schemas.JOB_SKILLS)


def read_ledger(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Ledger as one row per run (latest event of each run; legacy rows by id)."""
    events = spark.read.parquet(wh.ledger)
    with_key = events.withColumn("_run", F.coalesce(F.col("run_id"), F.concat(F.lit("#"), F.col("id").cast("string"))))
    payload = [c for c in events.columns]
    return (
        with_key.groupBy("_run")
        .agg(F.max_by(F.struct(*payload), F.struct("event_time", "status")).alias("_e"))
        .select("_e.*")
        .drop("event_time")
    )


@dataclass
class LoadOutcome:
    run_id: str
    status: str
    jobs_total: int = 0
    skill_tags: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    salary_coverage: float | None = None
    avg_completeness: float | None = None
    error_message: str | None = None
    errors: int = 0
    warnings: int = 0


def _next_ledger_id(spark: SparkSession, wh: Warehouse) -> int:
    row = spark.read.parquet(wh.ledger).agg(F.max("id").alias("m")).first()
    return int(row["m"] or 0) + 1


def ledger_id_for(spark: SparkSession, wh: Warehouse, run_id: str) -> int:
    row = spark.read.parquet(wh.ledger).filter(F.col("run_id") == run_id).agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row["m"] is not None else _next_ledger_id(spark, wh)


def _utc(text: str | None = None) -> dt.datetime:
    """A UTC time with its zone: the given one, or now."""
    if text is None:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)


def start_run(spark: SparkSession, wh: Warehouse, run_id: str, start: str, db_target: str = "warehouse") -> int:
    """Record a run as running; a rerun of the same run id keeps its ledger id."""
    ledger_id = ledger_id_for(spark, wh, run_id)
    ts = _utc(start)
    warehouse.append_ledger_event(
        warehouse.ledger_event(
            spark, id=ledger_id, run_at=ts, db_target=db_target, status="running", run_id=run_id,
            start_time=ts, event_time=_utc(),
        ),
        wh.ledger,
    )
    return ledger_id


def finish_run(
    spark: SparkSession, wh: Warehouse, ledger_id: int, outcome: LoadOutcome, start: str, db_target: str = "warehouse"
) -> None:
    """Close a run as success, failed, sync or sync_failed with its figures."""
    import json

    ts = _utc(start)
    notes = json.dumps({"dq_errors": outcome.errors, "dq_warnings": outcome.warnings})
    warehouse.append_ledger_event(
        warehouse.ledger_event(
            spark, id=ledger_id, run_at=ts, db_target=db_target, jobs_total=outcome.jobs_total,
            jobs_inserted=outcome.rows_inserted, skill_tags=outcome.skill_tags,
            salary_coverage=outcome.salary_coverage, avg_completeness=outcome.avg_completeness,
            status=outcome.status, notes=notes, run_id=outcome.run_id, start_time=ts,
            end_time=_utc(), rows_inserted=outcome.rows_inserted,
            rows_updated=outcome.rows_updated, error_message=outcome.error_message, event_time=_utc(),
        ),
        wh.ledger,
    )


def validate_batch(batch: DataFrame) -> quality.Validated:
    """Validate a clean batch: required columns, blank ids dropped, last row per id kept.

    Values are loaded as they are; a batch built by transform_batch has no
    NULL salaries, and copies between stores keep every stored value.
    """
    quality.require_columns(batch, quality.REQUIRED_POSTING_COLUMNS)
    order = "landing_seq" if "landing_seq" in batch.columns else "job_id"
    blank = F.coalesce(trim_or_empty(F.col("job_id")), F.lit("")) == ""
    counts = batch.agg(
        F.count_if(blank).alias("null_job_id"),
        F.count_if(~blank).alias("_rows"),
        F.count_distinct(F.when(~blank, F.col("job_id"))).alias("_ids"),
    )
    issues = quality.validation_issue_rows(counts, "null_job_id", F.col("_rows") - F.col("_ids"))
    payload = [c for c in batch.columns if c != "job_id"]
    kept = (
        batch.filter(~blank)
        .groupBy("job_id")
        .agg(F.max_by(F.struct(*payload), F.col(order)).alias("_r"))
        .select("job_id", "_r.*")
    )
    return quality.Validated(kept, issues)


@dataclass
class PendingLoad:
    """A staged and checked batch, merged with the tables as they were, which readers do not see yet.

    `also` names folders of other tables' parts that are published with it.
    """

    wh: Warehouse
    ledger_id: int
    start: str
    db_target: str
    success_status: str
    outcome: LoadOutcome
    staged: DataFrame | None = None
    tags: DataFrame | None = None
    tags_of_other_jobs: bool = False
    also: dict[str, dict[str, str]] = field(default_factory=dict)
    base: warehouse.Snapshot | None = None
    changed: dict[str, warehouse.PublishedTable] = field(default_factory=dict)


@contextmanager
def _failure_recorded(spark: SparkSession, load: PendingLoad, failure_status: str) -> Iterator[None]:
    """Record a load that fails as failed, without rows, then raise its error."""
    try:
        yield
    except Exception as exc:
        load.outcome = LoadOutcome(
            load.outcome.run_id, failure_status, error_message=f"{type(exc).__name__}: {exc}"[:1000],
            errors=load.outcome.errors, warnings=load.outcome.warnings,
        )
        finish_run(spark, load.wh, load.ledger_id, load.outcome, load.start, load.db_target)
        raise


def _parts_of(ids: DataFrame, table: warehouse.PublishedTable) -> set[str]:
    """The parts of a table that hold some jobs."""
    return {str(r["part"]) for r in ids.select(warehouse.part_of("job_id", table.parts).alias("part")).distinct().collect()}


def _merge(spark: SparkSession, load: PendingLoad) -> None:
    """Merge a staged batch and its tags with the newest published tables, part by part."""
    load.base = warehouse.published(spark, load.wh.root)
    empty = warehouse.PublishedTable(load.wh.parts, {})
    run_time = as_of_literal(load.start)
    stamped = quality.dq_stamp_status(load.staged)
    mergeable = stamped.filter(F.col("dq_status").isin("valid", "warning")).withColumn("last_seen_at", run_time)
    jobs = load.base.tables.get("jobs", empty)
    touched = _parts_of(mergeable, jobs)
    current = jobs.read(spark, schemas.JOBS, touched)
    merged = warehouse.merge_postings(current, mergeable.select(*[c for c in current.columns if c in mergeable.columns]))
    # The new files keep merge_action, which readers of the declared schema do not see, and the counts come from them.
    written = warehouse.write_unpublished(merged.withColumn("_part", warehouse.part_of("job_id", jobs.parts)), load.wh.jobs)
    load.changed = {"jobs": jobs.with_parts(touched, written)} | {
        name: load.base.tables.get(name, empty).with_parts(set(folders), folders) for name, folders in load.also.items()
    }
    counts = warehouse.merge_counts(load.changed["jobs"].read(spark, "merge_action string", touched)).first()
    load.outcome.rows_inserted, load.outcome.rows_updated = int(counts["inserted"]), int(counts["updated"])
    if load.tags is None:
        return
    stored = load.base.tables.get("job_skills", empty)
    ids = load.staged.select("job_id")
    if load.tags_of_other_jobs:
        incoming, scope = load.tags, ids.unionByName(load.tags.select("job_id"))
    else:
        incoming, scope = load.tags.join(ids, "job_id", "left_semi"), ids
    touched = _parts_of(scope, stored)
    replaced = replace_tags_scoped(stored.read(spark, schemas.JOB_SKILLS, touched), incoming, scope, stored.largest_id)
    written = warehouse.write_unpublished(
        replaced.withColumn("_part", warehouse.part_of("job_id", stored.parts)), load.wh.job_skills
    )
    rewritten = warehouse.PublishedTable(stored.parts, written).read(spark, schemas.JOB_SKILLS)
    figures = rewritten.join(scope.distinct(), "job_id", "left_semi").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("m")).first()
    load.outcome.skill_tags = figures["n"]
    load.changed["job_skills"] = stored.with_parts(touched, written, figures["m"] or 0)


def begin_load(
    spark: SparkSession,
    wh: Warehouse,
    batch: DataFrame,
    tags: DataFrame | None,
    ctx: RunContext,
    db_target: str = "warehouse",
    success_status: str = "success",
    failure_status: str = "failed",
    stop_after_staging: bool = False,
    tags_of_other_jobs: bool = False,
    also: dict[str, dict[str, str]] | None = None,
) -> PendingLoad:
    """Validate, stage, check and merge a batch; readers see nothing of it, nor of `also`, before `finish_load`."""
    start = ctx.as_of_value
    load = PendingLoad(
        wh, start_run(spark, wh, ctx.run_id, start, db_target), start, db_target, success_status,
        LoadOutcome(ctx.run_id, failure_status), tags=tags, tags_of_other_jobs=tags_of_other_jobs, also=also or {},
    )
    with _failure_recorded(spark, load, failure_status):
        run_time = as_of_literal(start)
        validated = validate_batch(batch)
        warehouse.write_run_rows(warehouse.stage_rows(validated.rows, ctx.run_id, run_time), wh.staging, ctx.run_id)
        if stop_after_staging:
            raise RuntimeError("load stopped after staging")
        staged = load.staged = warehouse.read_run_rows(spark, wh.staging, ctx.run_id)
        log_rows = quality.issue_log_rows(
            ctx.run_id,
            run_time,
            validated.issues,
            quality.dq_null_checks(staged),
            quality.dq_salary_outliers(staged),
            quality.dq_duplicate_groups(staged),
        )
        warehouse.write_run_rows(log_rows, wh.dq_log, ctx.run_id)
        counts = quality.issue_counts(warehouse.read_run_rows(spark, wh.dq_log, ctx.run_id)).first()
        load.outcome.errors, load.outcome.warnings = int(counts["error_count"]), int(counts["warning_count"])
        summary = staged.agg(
            F.count(F.lit(1)).alias("n"),
            pct(F.count_if(F.col("salary_aed_monthly") > 0), F.count(F.lit(1))).alias("cov"),
            round_half_up(
                exact_mean(F.col("completeness_score") if "completeness_score" in staged.columns else F.lit(None)), 1
            ).alias("comp"),
        ).first()
        load.outcome.jobs_total = int(summary["n"])
        load.outcome.salary_coverage = summary["cov"]
        load.outcome.avg_completeness = summary["comp"]
        _merge(spark, load)
    return load


def finish_load(spark: SparkSession, load: PendingLoad, failure_status: str = "failed") -> LoadOutcome:
    """Publish a merged batch and close its run.

    If another run has published since the merge, the batch is merged again with the newest tables, so neither undoes the other.
    """
    with _failure_recorded(spark, load, failure_status):
        while True:
            try:
                warehouse.publish(spark, load.wh.root, load.base, load.changed)
                break
            except warehouse.OverlappingPublication as overlap:
                log.info("%s; merging run %s again", overlap, load.outcome.run_id)
                _merge(spark, load)
    load.outcome.status = load.success_status
    finish_run(spark, load.wh, load.ledger_id, load.outcome, load.start, load.db_target)
    return load.outcome


def load_batch(
    spark: SparkSession,
    wh: Warehouse,
    batch: DataFrame,
    tags: DataFrame | None,
    ctx: RunContext,
    failure_status: str = "failed",
    **options,
) -> LoadOutcome:
    """Validate, stage, check, merge, replace tags and record the run; `options` are those of `begin_load`.

    Each step reads what the previous one wrote, so a rerun with the same
    run id replaces that run's staging and issue rows instead of adding to them.
    The merged postings and tags are published together at the end: a load that
    fails at any step leaves both tables as they were. `tags_of_other_jobs` also
    loads tags of jobs outside the batch.
    """
    load = begin_load(spark, wh, batch, tags, ctx, failure_status=failure_status, **options)
    return finish_load(spark, load, failure_status)


def replace_tags_scoped(existing: DataFrame, incoming: DataFrame, scope_ids: DataFrame, largest_id: int) -> DataFrame:
    """Replace the stored tags of every job in scope; new tags get fresh unique ids.

    Fresh ids are the table's largest id plus a per-partition unique number,
    so no global ordering of the tags is needed.
    """
    kept = existing.join(scope_ids.distinct(), "job_id", "left_anti")
    fresh = incoming.select(
        (F.lit(largest_id) + 1 + F.monotonically_increasing_id()).cast("bigint").alias("id"), *[F.col(c) for c in TAG_COLUMNS]
    )
    return kept.select(*TAG_TABLE_COLUMNS).unionByName(fresh.select(*TAG_TABLE_COLUMNS))
