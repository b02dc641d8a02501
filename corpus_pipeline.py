"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before it kept, and is written as Parquet before the next one reads it. All but
the last return the columns of `docs`. Rows are told apart by a hash of id and
text, so rows without an id or with a repeated one are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm import decontamination, packing, quality_density, secrets, simhash
from mizan.llm.jobs import SEQUENCE_LENGTH, vocabulary_path
from mizan.llm.joins import small_side
from mizan.session import new_run_dir

QUALITY_THRESHOLD = 0.3


def _key() -> Column:
    return F.xxhash64("text", "doc_id")


def _keyed(docs: DataFrame) -> DataFrame:
    """(key, text, source) of each document."""
    return docs.select(_key().alias("key"), "text", "source")


def _rows(docs: DataFrame) -> DataFrame:
    """(key, row): whole rows beside their key, whatever their columns are called."""
    return docs.select(_key().alias("key"), F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_density.learn_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(quality_density.quality_score(F.col("text"), model) >= QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each SimHash group; of equal rows, one."""
    groups = simhash.near_duplicate_groups(_keyed(docs), id_col="key").checkpoint()
    others = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct().checkpoint()
    repeated = groups.filter("doc_id = component_id").groupBy(F.col("doc_id").alias("key")).count().filter("count > 1")
    repeated = repeated.select("key").checkpoint()
    dropped = others.unionByName(repeated).checkpoint()
    rows = _rows(docs)
    single = rows.join(small_side(dropped), "key", "left_anti")
    first = rows.join(small_side(repeated), "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(first).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    report = decontamination.contamination(_keyed(docs), benchmark, id_col="key")
    hit = report.filter("contaminated").select(F.col("doc_id").alias("key")).distinct().checkpoint()
    return _rows(docs).join(small_side(hit), "key", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark and count characters anew."""
    found = secrets.scan_secrets(_keyed(docs), id_col="key").filter(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias("key"), "spans").dropDuplicates(["key"]).checkpoint()
    masked = _rows(docs).join(small_side(found, "spans"), "key", "left").select(
        "row", secrets.mask_spans("row.text", "spans").alias("text")
    )
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return masked.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of equal length."""
    return packing.pack_documents(docs, vocabulary_path(), SEQUENCE_LENGTH)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
