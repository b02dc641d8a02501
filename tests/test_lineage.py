"""Lineage stamps: one run id and one ingestion time for every row of a run."""

from __future__ import annotations

from mizan.plans import pipeline


def test_default_stamp_is_one_pair_per_run(spark):
    rows = spark.range(500).repartition(7)
    ctx = pipeline.RunContext()
    stamped = pipeline.stamp_lineage(rows, ctx)
    pairs = stamped.select("run_id", "ingestion_timestamp").distinct().collect()
    assert len(pairs) == 1 and pairs[0]["run_id"] == ctx.run_id
    other = pipeline.stamp_lineage(rows, pipeline.RunContext()).select("run_id").distinct().first()["run_id"]
    assert other != ctx.run_id


def test_given_parameters_are_used(spark):
    ctx = pipeline.RunContext(run_id="run-2026-07-01", ingestion_timestamp="2026-07-01 00:00:00")
    row = pipeline.stamp_lineage(spark.range(3), ctx).select("run_id", "ingestion_timestamp").distinct().collect()
    assert [(r["run_id"], str(r["ingestion_timestamp"])) for r in row] == [("run-2026-07-01", "2026-07-01 00:00:00")]
