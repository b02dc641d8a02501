"""Declared schemas of every table the library reads or writes.

Schemas are never inferred: a landed file that lacks an optional field
reads it as NULL, and a wrongly typed field fails loudly instead of
silently changing a column's type between runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FEED_FLAT = _schema(
    ("job_id", S),
    ("job_title", S),
    ("employer_name", S),
    ("job_city", S),
    ("job_description", S),
    ("job_employment_type", S),
    ("job_is_remote", B),
    ("job_min_salary", S),
    ("job_max_salary", S),
    ("job_salary_currency", S),
    ("job_posted_at_datetime_utc", S),
    ("job_apply_link", S),
    ("search_query", S),
    ("fetched_at", TS),
    ("landing_seq", L),
)

FEED_NESTED = _schema(
    ("id", S),
    ("title", S),
    ("company", _schema(("display_name", S))),
    ("location", _schema(("display_name", S), ("area", T.ArrayType(S)))),
    ("category", _schema(("label", S))),
    ("description", S),
    ("contract_time", S),
    ("salary_min", S),
    ("salary_max", S),
    ("created", S),
    ("redirect_url", S),
    ("fetched_at", TS),
    ("landing_seq", L),
)

FX_RATES = _schema(("currency", S), ("rate", D), ("fetched_at", TS))

COMPANY_PROFILES = _schema(
    ("profile_id", I),
    ("company_name", S),
    ("company_size_band", S),
    ("is_mnc", B),
    ("company_hq_country", S),
    ("company_industry", S),
    ("glassdoor_rating", D),
)

SALARY_BENCHMARKS = _schema(
    ("bench_id", I),
    ("title_normalized", S),
    ("seniority_band", S),
    ("median_aed_monthly", I),
    ("p25_aed_monthly", I),
    ("p75_aed_monthly", I),
    ("sample_size", I),
    ("source_notes", S),
)

REGISTRY_HITS = _schema(
    ("company", S),
    ("looked_up_at", TS),
    (
        "results",
        _schema(
            (
                "companies",
                T.ArrayType(
                    _schema(
                        (
                            "company",
                            _schema(
                                ("name", S),
                                ("jurisdiction_code", S),
                                ("registered_address", _schema(("country", S))),
                                ("industry_codes", T.ArrayType(_schema(("description", S)))),
                            ),
                        )
                    )
                ),
            )
        ),
    ),
)

COMPANY_CACHE = _schema(
    ("cache_key", S),
    ("company_size_band", S),
    ("is_mnc", B),
    ("company_hq_country", S),
    ("company_industry", S),
    ("glassdoor_rating", D),
    ("enrichment_source", S),
    ("cached_at", TS),
)

RULE_TERMS = _schema(
    ("rule_id", I),
    ("vocabulary", S),
    ("priority", I),
    ("label", S),
    ("term", S),
    ("whole_word", B),
)

JOBS = _schema(
    ("job_id", S),
    ("source", S),
    ("title", S),
    ("title_normalized", S),
    ("company", S),
    ("city", S),
    ("emirate", S),
    ("sector", S),
    ("seniority_band", S),
    ("employment_type", S),
    ("remote", B),
    ("salary_min", D),
    ("salary_max", D),
    ("salary_currency", S),
    ("salary_aed_monthly", D),
    ("salary_source", S),
    ("salary_imputed_flag", B),
    ("confidence_score", D),
    ("company_size_band", S),
    ("is_mnc", B),
    ("company_hq_country", S),
    ("company_industry", S),
    ("glassdoor_rating", D),
    ("enrichment_source", S),
    ("skills_count", I),
    ("completeness_score", I),
    ("days_since_posted", I),
    ("posted_at", TS),
    ("apply_link", S),
    ("run_id", S),
    ("ingestion_timestamp", TS),
    ("fetched_at", TS),
    ("last_seen_at", TS),
)

JOB_SKILLS = _schema(
    ("id", L),
    ("job_id", S),
    ("title", S),
    ("title_normalized", S),
    ("company", S),
    ("emirate", S),
    ("sector", S),
    ("seniority_band", S),
    ("skill", S),
    ("salary_aed_monthly", D),
    ("salary_source", S),
    ("posted_at", TS),
)

RUN_LEDGER = _schema(
    ("id", I),
    ("run_at", TS),
    ("db_target", S),
    ("jobs_total", I),
    ("jobs_inserted", I),
    ("skill_tags", I),
    ("salary_coverage", D),
    ("avg_completeness", D),
    ("status", S),
    ("notes", S),
    ("run_id", S),
    ("start_time", TS),
    ("end_time", TS),
    ("rows_inserted", I),
    ("rows_updated", I),
    ("error_message", S),
)

LANDING_FILES = _schema(
    ("file_id", L),
    ("file_name", S),
    ("feed", S),
    ("format", S),
    ("landed_at", TS),
    ("body", S),
)

TABLE_SCHEMAS = {
    "feed_flat": FEED_FLAT,
    "feed_nested": FEED_NESTED,
    "fx_rates": FX_RATES,
    "company_profiles": COMPANY_PROFILES,
    "salary_benchmarks": SALARY_BENCHMARKS,
    "registry_hits": REGISTRY_HITS,
    "company_cache": COMPANY_CACHE,
    "rule_terms": RULE_TERMS,
    "jobs": JOBS,
    "job_skills": JOB_SKILLS,
    "run_ledger": RUN_LEDGER,
    "landing_files": LANDING_FILES,
}

# Columns of the clean posting batch as stored in the warehouse.
CLEAN_BATCH_COLUMNS = [
    "job_id", "source", "title", "title_normalized", "company", "city", "emirate", "sector",
    "seniority_band", "employment_type", "remote", "salary_min", "salary_max", "salary_currency",
    "salary_aed_monthly", "salary_source", "salary_imputed_flag", "confidence_score",
    "company_size_band", "is_mnc", "company_hq_country", "company_industry", "glassdoor_rating",
    "enrichment_source", "skills_count", "completeness_score", "days_since_posted", "posted_at",
    "apply_link", "run_id", "ingestion_timestamp",
]
