"""Conforming the two landed feeds to one posting shape, and de-duplication.

Choosing one row per key is an aggregation (min_by over an explicit order),
not a window: it combines map-side before the shuffle, so a key that holds
many landings never lands whole in one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.functions.rules import RuleSet
from mizan.functions.text import parse_decimal, trim_or_empty
from mizan.operators.classify import normalize_title, resolve_region

FLAT_SOURCE = "jsearch"
NESTED_SOURCE = "adzuna"
NESTED_ID_PREFIX = "adzuna_"

CONFORMED_COLUMNS = [
    "job_id", "source", "title", "company", "city", "employment_type", "remote",
    "salary_min", "salary_max", "salary_currency", "posted_at", "apply_link", "emirate",
    "emirate_source", "landing_seq",
]


def first_row_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that is smallest by the given order.

    NULL keys form one group. Rows tie only when they are copies.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*payload), ordering).alias("_row"))
    return picked.select(*keys, "_row.*")


def distinct_landings(raw: DataFrame) -> DataFrame:
    """Collapse re-delivered copies: one row per landing_seq."""
    return raw.dropDuplicates(["landing_seq"])


def posting_currency(currency: Column) -> Column:
    """Upper-cased currency; NULL or '' means USD. Not trimmed."""
    up = F.upper(currency)
    return F.when(F.coalesce(up, F.lit("")) == "", F.lit("USD")).otherwise(up)


def flat_shape(raw: DataFrame, *kept: str) -> DataFrame:
    """Flat-feed landings in the common posting shape (one row per landing, region not yet set).

    Text is trimmed of any white space with NULL as ''; the city is trimmed
    too. Salaries are parsed as plain decimal numbers (anything else NULL);
    the currency is upper-cased with NULL or '' as USD. Columns named in `kept` stay.
    """
    return raw.select(
        F.col("job_id"),
        F.lit(FLAT_SOURCE).alias("source"),
        trim_or_empty(F.col("job_title")).alias("title"),
        trim_or_empty(F.col("employer_name")).alias("company"),
        trim_or_empty(F.col("job_city")).alias("city"),
        trim_or_empty(F.col("job_employment_type")).alias("employment_type"),
        F.coalesce(F.col("job_is_remote"), F.lit(False)).alias("remote"),
        F.col("job_description").alias("description"),
        parse_decimal(F.col("job_min_salary")).alias("salary_min"),
        parse_decimal(F.col("job_max_salary")).alias("salary_max"),
        posting_currency(F.col("job_salary_currency")).alias("salary_currency"),
        F.col("job_posted_at_datetime_utc").alias("posted_at"),
        F.col("job_apply_link").alias("apply_link"),
        F.col("landing_seq"),
        *kept,
    )


def nested_shape(raw: DataFrame, *kept: str) -> DataFrame:
    """Nested-feed landings in the common posting shape.

    The id gets the prefix 'adzuna_' (a NULL id gives the bare prefix, so
    such rows collide). Company and city come from the display names; the
    city is not trimmed. Currency is AED and remote is false.
    """
    return raw.select(
        F.concat(F.lit(NESTED_ID_PREFIX), F.coalesce(F.col("id"), F.lit(""))).alias("job_id"),
        F.lit(NESTED_SOURCE).alias("source"),
        trim_or_empty(F.col("title")).alias("title"),
        trim_or_empty(F.col("company.display_name")).alias("company"),
        F.coalesce(F.col("location.display_name"), F.lit("")).alias("city"),
        trim_or_empty(F.col("contract_time")).alias("employment_type"),
        F.lit(False).alias("remote"),
        F.col("description"),
        parse_decimal(F.col("salary_min")).alias("salary_min"),
        parse_decimal(F.col("salary_max")).alias("salary_max"),
        F.lit("AED").alias("salary_currency"),
        F.col("created").alias("posted_at"),
        F.col("redirect_url").alias("apply_link"),
        F.col("landing_seq"),
        *kept,
    )


def with_region(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add emirate and emirate_source from the city and description columns."""
    lowered = df.withColumns(
        {"_lc_city": F.lower(F.col("city")), "_lc_desc": F.lower(F.coalesce(F.col("description"), F.lit("")))}
    )
    region = resolve_region(F.col("_lc_city"), F.col("_lc_desc"), rules, lowered=True)
    return lowered.withColumns(
        {"emirate": region["emirate"], "emirate_source": region["emirate_source"]}
    ).drop("_lc_city", "_lc_desc")


def conform_flat_feed(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Flat feed to the common posting shape, one row per job_id.

    Each id keeps its row with the smallest landing_seq. The region is resolved
    where each landing is read, so the description is never shuffled.
    """
    landings = with_region(flat_shape(raw), rules).select(*CONFORMED_COLUMNS)
    return first_row_per_key(landings, ["job_id"], [F.col("landing_seq")])


def conform_nested_feed(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Nested feed to the common posting shape, one row per prefixed job_id."""
    landings = with_region(nested_shape(raw), rules).select(*CONFORMED_COLUMNS)
    return first_row_per_key(landings, ["job_id"], [F.col("landing_seq")])


def source_rank(source: Column) -> Column:
    """Feed preference: flat feed first, then nested, then anything else."""
    return F.when(source == FLAT_SOURCE, 0).when(source == NESTED_SOURCE, 1).otherwise(2)


def union_dedup_by_id(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Both conformed feeds, one row per job_id: flat feed first, then landing order."""
    both = flat.unionByName(nested, allowMissingColumns=True)
    return first_row_per_key(both, ["job_id"], [source_rank(F.col("source")), F.col("landing_seq")])


def content_key(*cols: Column) -> list[Column]:
    """Lower-cased, trimmed key parts with NULL as ''."""
    return [F.lower(trim_or_empty(c)) for c in cols]


def dedup_by_content(postings: DataFrame, rules: RuleSet | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Keep one posting per (normalised title, company, emirate), also for each value of the columns in `within`.

    Prefers the flat feed, then the nested feed, then others; ties go to the
    smallest job_id. Rows of one feed and rows differing only in seniority
    merge too. Adds dropped_in_key, the number of rows of the key removed;
    its sum is the number dropped.

    title_normalized is computed from the title when the input lacks it.
    """
    if "title_normalized" not in postings.columns:
        if rules is None:
            raise ValueError("rules are needed to normalise titles")
        postings = postings.withColumn("title_normalized", normalize_title(F.col("title"), rules))
    parts = [*content_key(F.col("title_normalized"), F.col("company"), F.col("emirate")), *map(F.col, within)]
    keys = [f"_k{i}" for i in range(len(parts))]
    keyed = postings.select(
        *parts, F.struct(*postings.columns).alias("_row"), source_rank(F.col("source")).alias("_rank")
    ).toDF(*keys, "_row", "_rank")
    kept = keyed.groupBy(*keys).agg(
        F.min_by("_row", F.struct("_rank", F.col("_row.job_id"))).alias("_row"),
        (F.count(F.lit(1)) - 1).alias("dropped_in_key"),
    )
    return kept.select("_row.*", "dropped_in_key")

