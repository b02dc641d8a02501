"""Rebuilding the warehouse from all landed weeks in one pass.

Replaying weeks one after another costs a transform and a merge each. But a
week's batch depends on its own landings only, so all batches are computed
together, keyed by week. A merge keeps most of a posting as its first week had it
and refreshes some columns from every later week, so the final row is made of the
posting's first and last week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mizan.functions.numeric import pct
from mizan.functions.text import trim_or_empty
from mizan.operators import warehouse
from mizan.plans import pipeline
from mizan.plans.loading import transformed_batch
from mizan.plans.params import REPORT_AS_OF, RUN_ID
from mizan.session import new_run_dir
from mizan.sources import schemas
from mizan.sources.tables import read_table


def landing_week(fetched_at: Column) -> Column:
    """The Monday of the week in which a landing was fetched."""
    return F.trunc(fetched_at, "week")


def _by_week(inputs: pipeline.Inputs) -> tuple[pipeline.Inputs, DataFrame]:
    """The inputs with the week of each landing, and all weeks with landings."""
    week = landing_week(F.col("fetched_at")).alias("week")
    weeks = inputs.flat.select(week).unionByName(inputs.nested.select(week)).distinct()
    inputs.flat, inputs.nested = inputs.flat.select("*", week), inputs.nested.select("*", week)
    return inputs, weeks


def merged_weeks(batches: DataFrame) -> DataFrame:
    """One row per posting, as merging the batches in the order of their weeks leaves it."""
    refreshed = [c for c in warehouse.REFRESHABLE_COLUMNS if c in batches.columns]
    stored = [c for c in batches.columns if c not in ("job_id", "week", *refreshed)]
    ends = batches.groupBy("job_id").agg(
        F.min_by(F.struct(*stored), "week").alias("first"), F.max_by(F.struct(*refreshed), "week").alias("last")
    )
    return ends.select("job_id", "first.*", "last.*")


def weekly_figures(batches: DataFrame, weeks: DataFrame) -> DataFrame:
    """One row per week with landings: postings loaded, inserted and updated, warehouse size, salary coverage."""
    loaded = batches.groupBy("week").agg(
        F.count(F.lit(1)).alias("jobs_total"), pct(F.count_if(F.col("salary_aed_monthly") > 0), F.count(F.lit(1))).alias("salary_coverage")
    )
    new = batches.groupBy("job_id").agg(F.min("week").alias("week")).groupBy("week").agg(F.count(F.lit(1)).alias("rows_inserted"))
    counted = weeks.join(loaded, "week", "left").join(new, "week", "left").fillna(0, ["jobs_total", "rows_inserted"])
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)  # a row for each week
    return counted.select(
        F.col("week").alias("week_start"), "jobs_total", "rows_inserted",
        (F.col("jobs_total") - F.col("rows_inserted")).alias("rows_updated"),
        F.sum("rows_inserted").over(so_far).alias("warehouse_jobs"), "salary_coverage",
    )


def _ledger_events(figures: DataFrame, tags: DataFrame) -> DataFrame:
    """A closing ledger event for each week, dated to the end of the week."""
    ended = (F.col("week_start") + F.expr("INTERVAL 7 DAYS")).cast("timestamp")
    counted = figures.join(tags.groupBy(F.col("week").alias("week_start")).agg(F.count(F.lit(1)).alias("skill_tags")), "week_start", "left")
    values = {
        "id": F.row_number().over(Window.orderBy("week_start")), "run_at": ended, "start_time": ended, "end_time": ended, "event_time": ended,
        "db_target": F.lit("warehouse"), "status": F.lit("success"), "run_id": F.concat(F.lit("run-"), F.col("week_start").cast("string")),
        "jobs_inserted": F.col("rows_inserted"), "skill_tags": F.coalesce("skill_tags", F.lit(0)),
        **{c: F.col(c) for c in ("jobs_total", "rows_inserted", "rows_updated", "salary_coverage")},
    }
    fields = [*schemas.RUN_LEDGER.fields, T.StructField("event_time", schemas.TS)]
    return counted.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def rebuild_from_landings(spark: SparkSession, data_dir: str, wh: pipeline.Warehouse) -> DataFrame:
    """Fill an empty warehouse as if a run had followed each landed week; returns the figures of the weeks.

    A posting without an id is not loaded. Companies are resolved from the
    dimensions as they are now. Postings, tags and one ledger entry per week are
    written; staging and checks of single runs are not replayed.
    """
    base = warehouse.published(spark, wh.root)
    if base.tables:
        raise ValueError(f"{wh.root} already has tables")
    inputs, weeks = _by_week(pipeline.load_inputs(spark, data_dir))
    runs = pipeline.WeeklyRuns()
    batch = pipeline.transform_batch(spark, inputs, runs).batch.filter(trim_or_empty(F.col("job_id")) != "")
    path = f"{wh.root}/_batches/weeks"
    batch.drop("description").withColumn("last_seen_at", runs.as_of_column()).write.parquet(path)
    batches = spark.read.parquet(path)

    stored = [f.name for f in schemas.JOBS.fields if f.name in batches.columns]
    jobs = merged_weeks(batches.select("week", *stored))
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schemas.JOBS.fields if f.name not in stored}
    tags = pipeline.explode_tags(batches, "week")
    # Each load replaces the tags of its postings, so those of their last week are left.
    last = batches.groupBy("job_id").agg(F.max("week").alias("week"))
    left = tags.join(last, ["job_id", "week"], "left_semi").select(
        (1 + F.monotonically_increasing_id()).alias("id"), *pipeline.TAG_COLUMNS
    ).checkpoint()
    pipeline.publish_whole(spark, wh, base, jobs.withColumns(missing).select(*schemas.JOBS.names), left)

    figures = weekly_figures(batches, weeks).checkpoint()
    warehouse.append_ledger_event(_ledger_events(figures, tags), wh.ledger)
    return figures


def backfill_weekly_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds a warehouse from all landed weeks and returns what each week added."""
    return rebuild_from_landings(spark, data_dir, pipeline.Warehouse(new_run_dir(spark, "warehouse")))


def overlapping_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads each feed's postings by a run of its own; both runs start from the same tables."""
    wh = pipeline.Warehouse(new_run_dir(spark, "warehouse"))
    pipeline.seed_warehouse(spark, data_dir, wh)
    postings, tags = transformed_batch(spark, data_dir, wh, pipeline.RunContext(RUN_ID, REPORT_AS_OF, REPORT_AS_OF))
    from_flat = F.col("source") == "jsearch"
    pending = []
    for run_id, rows in (("run-a", postings.filter(from_flat)), ("run-b", postings.filter(~F.coalesce(from_flat, F.lit(False))))):
        pending.append(pipeline.begin_load(spark, wh, rows, tags, pipeline.RunContext(run_id, REPORT_AS_OF, REPORT_AS_OF)))
    for load in pending:
        pipeline.finish_load(spark, load)
    return pipeline.read_jobs(spark, wh).select("job_id", "title", "company", "salary_aed_monthly", "salary_source", "run_id")
