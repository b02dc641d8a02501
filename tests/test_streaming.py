"""Streaming views equal the batch answer however the landings are split, restarts included."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from mizan.functions.rules import RuleSet
from mizan.functions.text import trim_or_empty
from mizan.sources.tables import read_table
from mizan.streaming import feeds
from tests.compare import rows_of_spark


def _land(df, folder, name):
    df.write.mode("overwrite").parquet(f"{folder}/{name}")


def test_posting_state_survives_restart_and_redelivery(spark, sf001):
    flat = read_table(spark, sf001, "feed_flat")
    landing = tempfile.mkdtemp(prefix="mizan-landing-")
    out, ckpt = tempfile.mkdtemp(prefix="mizan-out-"), tempfile.mkdtemp(prefix="mizan-ckpt-")
    _land(flat.filter(F.col("landing_seq") % 3 == 0), landing, "part-a")
    feeds.run_posting_state(spark, f"{landing}/part-*", out, ckpt)
    # the second landing re-delivers some rows of the first
    _land(flat.filter(F.col("landing_seq") % 3 != 0).unionByName(flat.filter(F.col("landing_seq") % 6 == 0)), landing, "part-b")
    got = feeds.run_posting_state(spark, f"{landing}/part-*", out, ckpt)

    rows = flat.dropDuplicates(["landing_seq"]).filter(F.trim(F.coalesce("job_id", F.lit(""))) != "")
    want = rows.groupBy("job_id").agg(
        F.max("landing_seq").alias("latest_landing_seq"),
        F.max_by(trim_or_empty(F.col("job_title")), F.col("landing_seq")).alias("title"),
        F.count(F.lit(1)).alias("times_seen"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def _in_two_runs(spark, flat, run):
    """A view's rows after a stop between two landings, the second of which repeats some rows."""
    landing, out, ckpt = (tempfile.mkdtemp(prefix=f"mizan-{name}-") for name in ("landing", "out", "ckpt"))
    _land(flat.filter("landing_seq % 2 = 0"), landing, "part-a")
    run(f"{landing}/part-*", out, ckpt)
    _land(flat.filter("landing_seq % 2 = 1 OR landing_seq % 6 = 0"), landing, "part-b")
    return rows_of_spark(run(f"{landing}/part-*", out, ckpt))


def test_weekly_landings_survive_restart_and_redelivery(spark, sf001):
    flat = read_table(spark, sf001, "feed_flat")
    rows = flat.dropDuplicates(["landing_seq"]).withColumns(
        {
            "week_start": F.date_trunc("week", "fetched_at"),
            "id": F.when(trim_or_empty(F.col("job_id")) != "", F.col("job_id")),
            "pay": trim_or_empty(F.concat_ws("", "job_min_salary", "job_max_salary")) != "",
        }
    )
    want = rows.groupBy("search_query", "week_start").agg(F.count(F.lit(1)), F.count_distinct("id"), F.count_if("pay"))
    got = _in_two_runs(spark, flat, lambda source, out, ckpt: feeds.run_weekly_landings(spark, source, out, ckpt))
    assert got == rows_of_spark(want)


def test_skill_mentions_survive_restart_and_redelivery(spark, sf0001):
    rules = RuleSet.from_table(read_table(spark, sf0001, "rule_terms"))
    whole = feeds.run_skill_mentions(
        spark, f"{sf0001}/feed_flat.parquet", rules, tempfile.mkdtemp(prefix="mizan-out-"), tempfile.mkdtemp(prefix="mizan-ckpt-")
    )
    flat = read_table(spark, sf0001, "feed_flat")
    got = _in_two_runs(spark, flat, lambda source, out, ckpt: feeds.run_skill_mentions(spark, source, rules, out, ckpt))
    assert got == rows_of_spark(whole)


def test_skill_mentions_count_distinct_postings(spark, sf001):
    rules = RuleSet.from_table(read_table(spark, sf001, "rule_terms"))
    got = feeds.run_skill_mentions(
        spark, f"{sf001}/feed_flat.parquet", rules, tempfile.mkdtemp(prefix="mizan-out-"), tempfile.mkdtemp(prefix="mizan-ckpt-")
    )
    from mizan.plans import postings

    skills = postings.extract_skills_job(spark, sf001)
    flat = read_table(spark, sf001, "feed_flat").dropDuplicates(["landing_seq"]).select("landing_seq", "job_id")
    per = skills.join(flat, "landing_seq").select("landing_seq", "job_id", F.explode("skills").alias("skill"))
    want = per.groupBy("skill").agg(
        F.count_distinct(F.when(F.trim(F.coalesce("job_id", F.lit(""))) != "", F.col("job_id"))).alias("postings"),
        F.count_distinct("landing_seq").alias("landings"),
    )
    assert rows_of_spark(got.select("skill", "postings", "landings")) == rows_of_spark(want)


def test_closed_postings_survive_restart_and_redelivery(spark, sf001):
    flat = read_table(spark, sf001, "feed_flat")
    whole = feeds.closed_spells(feeds.posting_stretch_stream(flat))
    got = _in_two_runs(spark, flat, lambda source, out, ckpt: feeds.run_closed_postings(spark, source, out, ckpt))
    assert got and got == rows_of_spark(whole)


def test_four_weeks_exactly_neither_split_nor_close_a_spell(spark):
    # Landings made up for the test: days since the first fetch.
    days = {"exact": [0, 28, 56], "split": [0, 29], "late": [0, 40, 20], " ": [84]}
    rows = [(job, seq, day) for seq, (job, day) in enumerate((job, day) for job, own in days.items() for day in own)]
    flat = spark.createDataFrame(rows, "job_id string, landing_seq long, day int").withColumn(
        "fetched_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("day") * 86400)
    )
    got = feeds.closed_spells(feeds.posting_stretch_stream(flat.unionByName(flat)))
    day_of = [((F.unix_seconds(c) - 1_700_000_000) / 86400).cast("int") for c in ("first_fetched_at", "last_fetched_at")]
    assert sorted(map(tuple, got.select("job_id", *day_of, "landings").collect())) == [("late", 0, 40, 3), ("split", 0, 0, 1), ("split", 29, 29, 1)]
