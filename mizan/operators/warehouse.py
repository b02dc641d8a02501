"""Warehouse tables on Parquet: staging by run, merge, tag replacement, run ledger.

Parquet has no MERGE or DELETE, so every change computes new rows as a
DataFrame and writes them to a fresh folder that no earlier attempt has used.
A table on its own is read from its newest complete version. Tables that must
change together are cut into parts by a hash of the job id and published
together: one small file names the folder of each part, and readers follow the
newest such file. A change writes only the parts that it touches. Nothing is ever written over its
own input, so a failed run leaves all tables as they were.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import asdict, dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mizan.functions.text import trim_or_empty
from mizan.sources import schemas

# Columns of a known posting that a later run may refresh; all others keep
# their first stored value.
REFRESHABLE_COLUMNS = [
    "salary_aed_monthly", "salary_source", "salary_imputed_flag", "confidence_score",
    "completeness_score", "skills_count", "days_since_posted",
    "company_size_band", "is_mnc", "company_hq_country", "company_industry", "glassdoor_rating",
    "enrichment_source", "last_seen_at", "run_id", "ingestion_timestamp",
]

_VERSION = re.compile(r"^v(\d+)(-[0-9a-f]+)?$")
_PUBLISHED = "_published"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folder names of the complete versions (with a _SUCCESS marker) of a table, oldest first."""
    fs, p, jvm = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append((int(m.group(1)), name))
    return [name for _, name in sorted(out)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """Newest complete version of a table, under its own schema if none is given (empty if there is no version)."""
    versions = list_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema or "run_id string")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{table_dir}/{versions[-1]}")


def write_new_version(df: DataFrame, table_dir: str) -> str:
    """Write df as the next version of a table and return its path.

    The folder's name is unique, so what a failed attempt left behind is never in the way.
    """
    versions = list_versions(df.sparkSession, table_dir)
    number = int(_VERSION.match(versions[-1]).group(1)) + 1 if versions else 1
    path = f"{table_dir}/v{number}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def part_of(job_id: str, parts: int) -> Column:
    """The part of a published table that holds a job's rows."""
    return F.pmod(F.xxhash64(job_id), F.lit(parts)).cast("int")


def write_unpublished(rows: DataFrame, table_dir: str) -> dict[str, str]:
    """Write rows with a `_part` column to fresh folders that readers do not see before they are published.

    Returns the folder of each part that has rows.
    """
    path = f"{table_dir}/data-{uuid.uuid4().hex}"
    # Large parts get several files, small ones are gathered in few tasks.
    rows.hint("rebalance", "_part").write.partitionBy("_part").mode("errorifexists").parquet(path)
    fs, p, _ = _fs(rows.sparkSession, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return {name.removeprefix("_part="): f"{path}/{name}" for name in names if name.startswith("_part=")}


@dataclass(frozen=True)
class PublishedTable:
    """The folders of a table's parts; `largest_id` is that of its id column, if it has one."""

    parts: int
    folders: dict[str, str]
    largest_id: int = 0

    def read(self, spark: SparkSession, schema, only: set[str] | None = None) -> DataFrame:
        """The table's rows, or those of some parts."""
        paths = [path for part, path in sorted(self.folders.items()) if only is None or part in only]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def with_parts(self, rewritten: set[str], written: dict[str, str], largest_id: int = 0) -> PublishedTable:
        """The table after some parts were written anew; those without rows go."""
        others = {part: path for part, path in self.folders.items() if part not in rewritten}
        return PublishedTable(self.parts, others | written, max(self.largest_id, largest_id))


@dataclass(frozen=True)
class Snapshot:
    """What a warehouse has published, as of its `number`-th publication."""

    number: int
    tables: dict[str, PublishedTable]


class OverlappingPublication(Exception):
    """Another run has published since the tables were read."""


def published(spark: SparkSession, root: str) -> Snapshot:
    """The newest published tables of a warehouse."""
    fs, p, jvm = _fs(spark, f"{root}/{_PUBLISHED}")
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
    names = [name for name in names if name.endswith(".json")]
    if not names:
        return Snapshot(0, {})
    text = spark.read.text(f"{root}/{_PUBLISHED}/{names[-1]}", wholetext=True).first()[0]
    return Snapshot(int(names[-1].split(".")[0]), {name: PublishedTable(**t) for name, t in json.loads(text).items()})


def publish(spark: SparkSession, root: str, base: Snapshot, tables: dict[str, PublishedTable]) -> None:
    """Show readers one or more changed tables, all at once; other tables stay as they are.

    `base` is what the changes were made from. Raises OverlappingPublication, and
    publishes nothing, if that is no longer the newest.
    """
    fs, p, jvm = _fs(spark, f"{root}/{_PUBLISHED}")
    fs.mkdirs(p)
    path = jvm.org.apache.hadoop.fs.Path
    target = path(p, f"{base.number + 1:010d}.json")
    written = path(p, f".{uuid.uuid4().hex}.tmp")
    out = fs.create(written, False)
    out.write(bytearray(json.dumps({name: asdict(t) for name, t in (base.tables | tables).items()}), "utf-8"))
    out.close()
    # Some file systems replace the target of a rename instead of refusing.
    if fs.exists(target) or not fs.rename(written, target):
        fs.delete(written, False)
        raise OverlappingPublication(f"another run has published to {root} since publication {base.number}")


def read_published(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """A published table (empty if it was never published)."""
    return published(spark, root).tables.get(table, PublishedTable(1, {})).read(spark, schema)


def stage_rows(batch: DataFrame, run_id: str, staging_loaded_at: Column) -> DataFrame:
    """Staging rows of one run: run_id overwritten, status 'pending', load time."""
    return batch.withColumns(
        {"run_id": F.lit(run_id), "dq_status": F.lit("pending"), "staging_loaded_at": staging_loaded_at}
    )


def write_run_rows(rows: DataFrame, table_dir: str, run_id: str) -> str:
    """Replace one run's rows, also by none; other runs are untouched.

    Each run has its own folder and schema, and run_id is kept as text in the rows.
    """
    return write_new_version(rows, f"{table_dir}/{quote(run_id, safe='')}")


def read_run_rows(spark: SparkSession, table_dir: str, run_id: str, schema=None) -> DataFrame:
    """The rows that a run wrote last."""
    return read_latest(spark, f"{table_dir}/{quote(run_id, safe='')}", schema)


def merge_postings(current: DataFrame, batch: DataFrame, refreshable: list[str] = REFRESHABLE_COLUMNS) -> DataFrame:
    """Merge a batch into the warehouse on job_id; adds merge_action.

    New ids take the batch row; known ids refresh only the refreshable
    columns present in the batch (a NULL overwrites) and keep every other
    stored value; ids absent from the batch are kept. Which side a row came
    from is decided by presence markers, never by coalescing values.
    """
    cols = current.columns
    cur = current.withColumn("_in_cur", F.lit(True)).alias("c")
    new = batch.withColumn("_in_new", F.lit(True)).alias("n")
    joined = cur.join(new, F.col("c.job_id") == F.col("n.job_id"), "full_outer")
    in_cur = F.coalesce(F.col("c._in_cur"), F.lit(False))
    in_new = F.coalesce(F.col("n._in_new"), F.lit(False))
    out = []
    for c in cols:
        if c not in batch.columns:
            out.append(F.when(in_cur, F.col(f"c.{c}")).alias(c))
        elif c in refreshable:
            out.append(F.when(in_new, F.col(f"n.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
        else:
            out.append(F.when(in_cur, F.col(f"c.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
    action = F.when(in_cur & in_new, "updated").when(in_new, "inserted").otherwise("kept")
    return joined.select(*out, action.alias("merge_action"))


def merge_counts(merged: DataFrame) -> DataFrame:
    return merged.agg(
        F.count_if(F.col("merge_action") == "inserted").alias("inserted"),
        F.count_if(F.col("merge_action") == "updated").alias("updated"),
    )


def replace_skill_tags(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace the tags of every job that arrives with tags; keep all other tags.

    Adds origin ('kept' or 'new'). A job with no incoming tag keeps its old
    ones; an empty incoming table changes nothing.
    """
    arriving = incoming.select("job_id").distinct()
    kept = existing.join(arriving, "job_id", "left_anti").withColumn("origin", F.lit("kept"))
    return kept.unionByName(incoming.withColumn("origin", F.lit("new")), allowMissingColumns=True)


TAG_ATTRIBUTES = ["title", "company", "emirate", "sector", "seniority_band", "salary_aed_monthly", "salary_source", "posted_at"]


def repair_skill_tags(job_skills: DataFrame, jobs: DataFrame, skill_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Skill tags without orphans, blanks and repeats, with one spelling and current job attributes.

    `skill_terms` holds (rule_id, priority, term, label); a tag that equals a
    term, apart from case and outer white space, takes the label of the lowest
    priority number. Returns the tags, one per job and skill with the smallest
    id, and a row of counts: orphaned, blank and repeated tags.
    """
    labels = skill_terms.groupBy("term").agg(F.min_by("label", F.struct("priority", "rule_id")).alias("label"))
    known = jobs.select("job_id", F.lit(True).alias("known"))
    tags = (
        job_skills.select("id", "job_id", trim_or_empty(F.col("skill")).alias("stored"))
        .join(known, "job_id", "left")
        .join(labels, F.lower("stored") == F.col("term"), "left")
        .select("id", "job_id", "known", F.coalesce("label", "stored").alias("skill"))
    )
    kept = tags.filter(F.col("known") & (F.col("skill") != "")).groupBy("job_id", "skill").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")
    )
    repaired = kept.join(jobs.select("job_id", *TAG_ATTRIBUTES), "job_id").select("id", "job_id", "skill", *TAG_ATTRIBUTES)
    orphaned = F.col("known").isNull()
    dropped = tags.agg(
        F.count_if(orphaned).alias("orphaned_tags"), F.count_if(~orphaned & (F.col("skill") == "")).alias("blank_tags")
    )
    repeated = kept.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_tags"))
    return repaired, dropped.crossJoin(repeated)  # one row each


# Run ledger -----------------------------------------------------------------

LEDGER_EVENT_COLUMNS = [f.name for f in schemas.RUN_LEDGER.fields] + ["event_time"]


def ledger_event(spark: SparkSession, **values) -> DataFrame:
    """One ledger event row; unspecified columns are NULL."""
    schema = T.StructType(list(schemas.RUN_LEDGER.fields) + [T.StructField("event_time", schemas.TS)])
    row = {f.name: values.get(f.name) for f in schema.fields}
    if row.get("error_message"):
        row["error_message"] = str(row["error_message"])[:1000]
    return spark.createDataFrame([row], schema)


def append_ledger_event(event: DataFrame, ledger_dir: str) -> None:
    event.write.mode("append").parquet(ledger_dir)


def latest_run(ledger: DataFrame) -> DataFrame:
    """The most recent run, with inserted counts falling back to the legacy column."""
    return (
        ledger.orderBy(F.coalesce("start_time", "run_at").desc_nulls_last(), F.col("id").desc())
        .limit(1)
        .select(
            "id", "run_id", "status", "jobs_total", "salary_coverage", "avg_completeness",
            F.coalesce("rows_inserted", "jobs_inserted").alias("rows_inserted"),
        )
    )


LEDGER_DEFAULTS = {
    "rows_inserted": (0, "int"),
    "rows_updated": (0, "int"),
    "run_id": (None, "string"),
    "start_time": (None, "timestamp"),
    "end_time": (None, "timestamp"),
    "error_message": (None, "string"),
}


def evolve_ledger(ledger: DataFrame) -> DataFrame:
    """Bring older ledger rows onto the current schema; idempotent.

    Absent columns are added with defaults, then rows_inserted falls back
    to jobs_inserted, then 0.
    """
    out = ledger
    for name, (value, dtype) in LEDGER_DEFAULTS.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value).cast(dtype))
    legacy = F.col("jobs_inserted") if "jobs_inserted" in out.columns else F.lit(None)
    return out.withColumn("rows_inserted", F.coalesce(F.col("rows_inserted"), legacy, F.lit(0)).cast("int"))
