"""Reading landed feeds, dimensions and warehouse tables.

All readers take a path and a declared schema. Parquet is the storage format
of the warehouse; landed feeds may also arrive as JSON (one array per file
or JSON Lines) or CSV, read with the same declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mizan.functions.text import trim_ws
from mizan.sources import schemas

# Fallback conversion table used only when no rates landed: approximate
# units of each currency per 1 AED. AED itself is always 1.0.
FALLBACK_FX_RATES = {
    "AED": 1.0,
    "USD": 0.2723,
    "EUR": 0.2510,
    "GBP": 0.2150,
    "SAR": 1.0210,
    "QAR": 0.9912,
    "KWD": 0.0837,
    "OMR": 0.1048,
    "BHD": 0.1026,
    "INR": 22.70,
    "PKR": 75.80,
    "PHP": 15.40,
    "EGP": 13.30,
    "CAD": 0.3720,
    "AUD": 0.4120,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder under its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read landed files of a feed in the given format under a declared schema.

    'json' reads files that each hold one JSON array (multiLine); 'jsonl'
    reads JSON Lines, which splits across tasks for large landings.
    """
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    if fmt == "jsonl":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').csv(path)
    raise ValueError(f"unknown landed format {fmt!r}")


def read_flat_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed flat-feed postings exactly as landed: no trimming or parsing."""
    return read_landed(spark, path, schemas.FEED_FLAT, fmt)


def flatten_nested_feed(raw: DataFrame) -> DataFrame:
    """Flatten the nested feed's company, location and category structs."""
    return raw.select(
        "landing_seq",
        "id",
        "title",
        F.col("company.display_name").alias("company_name"),
        F.col("location.display_name").alias("city"),
        F.col("location.area").alias("area"),
        F.col("category.label").alias("category"),
        "description",
        "contract_time",
        "salary_min",
        "salary_max",
        "created",
        "redirect_url",
        "fetched_at",
    )


def read_nested_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed nested-feed postings with their structs flattened."""
    return flatten_nested_feed(read_landed(spark, path, schemas.FEED_NESTED, fmt))


def fx_rate_table(spark: SparkSession, landed: DataFrame) -> DataFrame:
    """Currency-to-rate table: landed rates, or the built-in table if none landed.

    Currency codes are upper-cased and trimmed; NULL and 0 rates are kept
    (they make conversion impossible). AED is always present at 1.0.
    """
    rates = landed.select(F.upper(trim_ws(F.col("currency"))).alias("currency"), F.col("rate").cast("double"))
    if rates.isEmpty():
        return spark.createDataFrame(
            sorted(FALLBACK_FX_RATES.items()), "currency string, rate double"
        )
    aed = spark.createDataFrame([("AED", 1.0)], "currency string, rate double")
    return rates.filter(F.col("currency") != "AED").unionByName(aed)


def read_fx_rates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return fx_rate_table(spark, read_landed(spark, path, schemas.FX_RATES, fmt))


def fx_rates_from_json_object(spark: SparkSession, path: str) -> DataFrame:
    """Rates landed as one JSON object {currency: rate}, exploded to rows."""
    text = spark.read.text(path, wholetext=True)
    rates = text.select(F.explode(F.from_json("value", "map<string,double>")).alias("currency", "rate"))
    return fx_rate_table(spark, rates)


BENCHMARK_REQUIRED = ("title_normalized", "seniority_band", "median_aed_monthly")


def benchmark_table(raw: DataFrame) -> DataFrame:
    """Benchmarks usable for filling, or an empty table if a required column is absent.

    An empty result disables benchmark filling downstream.
    """
    if any(c not in raw.columns for c in BENCHMARK_REQUIRED):
        spark = raw.sparkSession
        return spark.createDataFrame(
            [], "bench_id int, title_normalized string, seniority_band string, median_aed_monthly int"
        )
    bench_id = F.col("bench_id").cast("int") if "bench_id" in raw.columns else F.monotonically_increasing_id().cast("int")
    return raw.select(
        bench_id.alias("bench_id"),
        F.col("title_normalized").cast("string"),
        F.col("seniority_band").cast("string"),
        F.col("median_aed_monthly").try_cast("int").alias("median_aed_monthly"),
    )


def read_salary_benchmarks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Benchmarks read without a forced schema so that missing columns can be detected."""
    if fmt == "csv":
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.parquet(path)
    return benchmark_table(raw)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row under a declared schema."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
