"""Streaming jobs over the flat feed, run until the landed files are consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mizan.functions.rules import RuleSet
from mizan.session import checkpoint_dir, new_run_dir
from mizan.sources.tables import read_table, table_path
from mizan.streaming import feeds


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    out = new_run_dir(spark, name)
    return out, f"{checkpoint_dir(spark).rstrip('/')}/streams/{out.rsplit('/', 1)[-1]}"


def stream_upsert_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_postings")
    return feeds.run_posting_state(spark, table_path(data_dir, "feed_flat"), out, ckpt)


def stream_skill_mentions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = RuleSet.from_table(read_table(spark, data_dir, "rule_terms"))
    out, ckpt = _dirs(spark, "stream_skills")
    return feeds.run_skill_mentions(spark, table_path(data_dir, "feed_flat"), rules, out, ckpt)


def stream_weekly_landings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream_weekly")
    return feeds.run_weekly_landings(spark, table_path(data_dir, "feed_flat"), out, ckpt)


def stream_closed_postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings that no fetch has returned for over four weeks, once for each time they went away."""
    out, ckpt = _dirs(spark, "stream_closed")
    return feeds.run_closed_postings(spark, table_path(data_dir, "feed_flat"), out, ckpt)
