"""Live views of the flat feed built with Structured Streaming.

Each view is a streaming query whose state (ids already counted and
aggregates) lives in a checkpointed state store on disk, so a stopped query
resumes where it left off without losing or double counting rows. A micro-batch
writes only the rows that it changed. No watermark is set because every landing
counts, however late it arrives; state therefore grows with the distinct keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mizan.functions.rules import RuleSet
from mizan.functions.text import trim_or_empty
from mizan.operators.classify import skills_frame
from mizan.sources import schemas

_GENERATION = re.compile(r"^gen=(\d+)$")
_BATCH = T.StructField("micro_batch", T.LongType())
_FOUR_WEEKS = 4 * 7 * 24 * 3600 * 1_000_000
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _as_pattern(spark: SparkSession, path: str) -> str:
    """A landing folder as is; a single landed file as a one-name glob pattern.

    The streaming file source watches folders or glob patterns, not plain files.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{p.getParent().toString()}/{{{p.getName()}}}"
    return path


def read_flat_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The flat feed as a stream of landed Parquet files under a declared schema."""
    reader = spark.readStream.schema(schemas.FEED_FLAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_pattern(spark, path))


def _generations(spark: SparkSession, out_dir: str) -> list[int]:
    """Numbers of the result folders that hold a complete write, oldest first."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(p) if fs.exists(p) else []:
        m = _GENERATION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_result(spark: SparkSession, out_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row of each key that run_updates wrote (empty before the first run)."""
    done = _generations(spark, out_dir)
    if not done:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, _BATCH])).parquet(f"{out_dir}/gen={done[-1]}")
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(_BATCH.name)).alias("_row"))
    return newest.select(*keys, "_row.*").select(*schema.names)


def run_updates(stream: DataFrame, keys: list[str], out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start an aggregation that writes only the rows that each micro-batch changed.

    `keys` are the aggregation's keys. Rows are appended with the number of
    their micro-batch, so a replayed one adds equal rows, which latest_result
    counts once. Each run first writes the newest row of every key to a folder of
    its own and appends there; folders of earlier runs are no longer read.
    """
    spark = stream.sparkSession
    done = _generations(spark, out_dir)
    folder = f"{out_dir}/gen={done[-1] + 1 if done else 1}"
    start = latest_result(spark, out_dir, stream.schema, keys).withColumn(_BATCH.name, F.lit(-1).cast("long"))
    start.write.mode("append").parquet(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(_BATCH.name, F.lit(batch_id).cast("long")).write.mode("append").parquet(folder)

    writer = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def state_on_disk(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streaming state lives in RocksDB, not in executor memory."""
    session = spark.newSession()
    for name in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    return session


def _non_blank_id():
    return F.when(trim_or_empty(F.col("job_id")) != "", F.col("job_id"))


def posting_state_stream(flat: DataFrame) -> DataFrame:
    """Latest state per job id: newest landing, its title, times seen, first and last fetch."""
    landings = flat.filter(_non_blank_id().isNotNull()).select(
        "job_id", "landing_seq", "fetched_at", trim_or_empty(F.col("job_title")).alias("title")
    )
    return landings.dropDuplicates(["landing_seq"]).groupBy("job_id").agg(
        F.max("landing_seq").alias("latest_landing_seq"),
        F.max_by("title", "landing_seq").alias("title"),
        F.count(F.lit(1)).alias("times_seen"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def _landing_and_posting() -> Column:
    """What a landing counts towards: itself, and its posting if it has an id."""
    landing = F.struct(F.lit("landing").alias("kind"), F.col("landing_seq").cast("string").alias("id"))
    posting = F.struct(F.lit("posting").alias("kind"), _non_blank_id().alias("id"))
    return F.inline(F.array(landing, posting))


def skill_mention_stream(flat: DataFrame, rules: RuleSet) -> DataFrame:
    """Distinct postings and landings mentioning each skill.

    Texts are scanned where they are read; only skills and ids are shuffled.
    """
    found = skills_frame(flat.select("landing_seq", "job_id", "job_description"), "job_description", rules)
    mentions = found.select("landing_seq", "job_id", F.explode("skills").alias("skill")).select("skill", _landing_and_posting())
    counted = mentions.filter("id IS NOT NULL").dropDuplicates(["skill", "kind", "id"])
    return counted.groupBy("skill").agg(
        F.count_if(F.col("kind") == "posting").alias("postings"), F.count_if(F.col("kind") == "landing").alias("landings")
    )


def weekly_landing_stream(flat: DataFrame) -> DataFrame:
    """Landings, distinct job ids and landings with pay per search and fetch week."""
    has_pay = (trim_or_empty(F.col("job_min_salary")) != "") | (trim_or_empty(F.col("job_max_salary")) != "")
    week = F.date_trunc("week", F.col("fetched_at"))
    rows = flat.select("search_query", week.alias("week_start"), has_pay.alias("has_pay"), _landing_and_posting())
    counted = rows.filter("id IS NOT NULL").dropDuplicates(["search_query", "week_start", "kind", "id"])
    landing = F.col("kind") == "landing"
    return counted.groupBy("search_query", "week_start").agg(
        F.count_if(landing).alias("landings"), F.count_if(~landing).alias("distinct_jobs"),
        F.count_if(landing & F.col("has_pay")).alias("with_salary"),
    )


def posting_stretch_stream(flat: DataFrame) -> DataFrame:
    """First and last fetch and landings of each posting in each stretch of four weeks (job_id NULL: no id)."""
    landings = flat.select("landing_seq", "fetched_at", _non_blank_id().alias("job_id")).dropDuplicates(["landing_seq"])
    return landings.groupBy("job_id", F.floor(F.unix_micros("fetched_at") / _FOUR_WEEKS).alias("stretch")).agg(
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"), F.count(F.lit(1)).alias("landings")
    )


def closed_spells(stretches: DataFrame) -> DataFrame:
    """Spells in which a posting kept being fetched, if over four weeks have passed since.

    Fetches within one stretch always belong to one spell, so only the gaps
    between stretches are looked at. A late landing can join or reopen spells.
    """

    def since(earlier: Column, later: Column) -> Column:
        return F.unix_micros(later) - F.unix_micros(earlier)

    in_order = Window.partitionBy("job_id").orderBy("stretch")
    gap = since(F.lag("last_fetched_at").over(in_order), F.col("first_fetched_at"))
    opens = F.when(gap <= _FOUR_WEEKS, 0).otherwise(1)
    spells = (
        stretches.filter("job_id IS NOT NULL")
        .withColumn("opens", opens)
        .withColumn("spell", F.sum("opens").over(in_order))
        .groupBy("job_id", "spell")
        .agg(F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at"), F.sum("landings").alias("landings"))
    )
    latest = stretches.agg(F.max("last_fetched_at").alias("latest"))
    return (
        spells.crossJoin(F.broadcast(latest))  # one row
        .filter(since(F.col("last_fetched_at"), F.col("latest")) > _FOUR_WEEKS)
        .select("job_id", "first_fetched_at", "last_fetched_at", "landings")
    )


def _run(
    spark: SparkSession, source: str, view: Callable[[DataFrame], DataFrame], keys: list[str], out_dir: str, checkpoint: str
) -> DataFrame:
    """Consume all files landed so far, then return the view's rows."""
    stream = view(read_flat_stream(state_on_disk(spark), source))
    run_updates(stream, keys, out_dir, checkpoint).awaitTermination()
    return latest_result(spark, out_dir, stream.schema, keys)


def run_posting_state(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    return _run(spark, source, posting_state_stream, ["job_id"], out_dir, checkpoint)


def run_skill_mentions(spark: SparkSession, source: str, rules: RuleSet, out_dir: str, checkpoint: str) -> DataFrame:
    return _run(spark, source, lambda flat: skill_mention_stream(flat, rules), ["skill"], out_dir, checkpoint)


def run_weekly_landings(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    return _run(spark, source, weekly_landing_stream, ["search_query", "week_start"], out_dir, checkpoint)


def run_closed_postings(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    return closed_spells(_run(spark, source, posting_stretch_stream, ["job_id", "stretch"], out_dir, checkpoint))
