"""Jobs that apply the corpus operators to a folder of tables.

Each job takes (spark, data_dir), reads whole tables from the folder and returns
a DataFrame with one row per document, page or piece. TOKENIZER_DIR names the
folder with vocabulary files, which every executor must see.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm import (
    decontamination,
    divergence,
    minmax,
    packing,
    quality_density,
    quality_rules,
    repeats,
    secrets,
    sharding,
    simhash,
    toxicity,
    wrappers,
)

SEQUENCE_LENGTH = 2048
SHARDS = 16
# What `source_divergence` returns, as SQL.
SOURCE_DIVERGENCE_SQL = resources.files(__package__).joinpath("source_divergence.sql").read_text(encoding="utf-8")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary_path(), SEQUENCE_LENGTH)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, and how much of them does."""
    report = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return decontamination.contamination_digests(report)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in shards of near equal bytes, with equal texts together."""
    placed = sharding.shard_by_bytes(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and their places."""
    return secrets.span_digests(secrets.scan_secrets(_table(spark, data_dir, "documents")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page, without what surrounds it."""
    return wrappers.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats long strings found elsewhere, and a digest of the rest."""
    return repeats.repeat_digests(repeats.remove_repeats(_table(spark, data_dir, "documents")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rule failures and the classifier's verdict on each document."""
    return quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learnt from the labels outside the held-out fold."""
    return quality_density.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of each document's toxicity."""
    return toxicity.grade_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets each source of a language apart: distances to the other sources and its favoured terms."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"))


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with nearly the same words that each one belongs to, and which one to keep."""
    return minmax.similar_groups(_table(spark, data_dir, "documents"))
