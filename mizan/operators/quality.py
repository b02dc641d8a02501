"""Validation of landed batches and data-quality checks on staged postings.

All checks over a batch are conditional aggregates computed in one pass;
duplicate-group checks are a group-by count followed by a count of groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.functions.text import parse_decimal, parse_posting_time, trim_ws
from mizan.operators.conform import content_key

PLAUSIBLE_MIN, PLAUSIBLE_MAX = 2_000, 200_000

REQUIRED_FLAT_COLUMNS = ("job_id", "job_title", "employer_name", "job_min_salary", "job_posted_at_datetime_utc", "landing_seq")
REQUIRED_POSTING_COLUMNS = (
    "job_id", "source", "title", "company", "emirate", "salary_aed_monthly", "salary_source", "posted_at",
)

class MissingColumnsError(ValueError):
    """A batch lacks columns the load requires."""


def require_columns(df: DataFrame, required: tuple[str, ...]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"batch is missing required columns: {', '.join(missing)}")


def _blank_id(col: Column) -> Column:
    return F.coalesce(trim_ws(col), F.lit("")) == ""


@dataclass
class Validated:
    rows: DataFrame
    issues: DataFrame


def validate_landings(batch: DataFrame, order_col: str = "landing_seq") -> Validated:
    """Drop blank ids (error) and keep the last row per job_id (warning).

    The issue counts come from one aggregate over the batch; the kept row of
    each id is chosen by max_by, which combines map-side.
    """
    require_columns(batch, REQUIRED_FLAT_COLUMNS)
    blank = _blank_id(F.col("job_id"))
    counts = batch.agg(
        F.count_if(blank).alias("null_job_id"),
        F.count_if(~blank).alias("_non_blank"),
        F.count_distinct(F.when(~blank, F.col("job_id"))).alias("_ids"),
    )
    issues = validation_issue_rows(counts, "null_job_id", F.col("_non_blank") - F.col("_ids"))
    payload = [c for c in batch.columns if c != "job_id"]
    kept = (
        batch.filter(~blank)
        .groupBy("job_id")
        .agg(F.max_by(F.struct(*payload), F.col(order_col)).alias("_r"))
        .select("job_id", "_r.*")
    )
    return Validated(kept, issues)


def issue_struct(check: str, severity: str, field: str, count: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"), F.lit(severity).alias("severity"),
        F.lit(field).alias("field_name"), count.cast("bigint").alias("issue_count"),
    )


def validation_issue_rows(counts: DataFrame, null_col: str, duplicates: Column) -> DataFrame:
    """Validation issues (blank ids as errors, dropped repeats as warnings) with counts above 0."""
    return counts.select(
        F.inline(
            F.array(
                issue_struct("null_job_id", "error", "job_id", F.col(null_col)),
                issue_struct("duplicate_job_id", "warning", "job_id", duplicates),
            )
        )
    ).filter(F.col("issue_count") > 0)


def coerce_landings(rows: DataFrame) -> DataFrame:
    """Typed fields of validated landings: remote flag, posting time, minimum salary."""
    return rows.withColumns(
        {
            "remote": F.coalesce(F.col("job_is_remote"), F.lit(False)),
            "posted_at": parse_posting_time(F.col("job_posted_at_datetime_utc")),
            "salary_min_num": F.coalesce(parse_decimal(F.col("job_min_salary")), F.lit(0.0)),
        }
    )


def quarantine_rejected(batch: DataFrame, order_col: str = "landing_seq") -> DataFrame:
    """Every landed row that validation removes, with its reason.

    A row is a duplicate when another row of its id has a larger landing
    order, or when it is a re-delivered copy of the kept row. The kept
    landing of each id is found by an aggregate and joined back, so no
    window has to hold all landings of a hot id.
    """
    blank = _blank_id(F.col("job_id"))
    nulls = batch.filter(blank).select(order_col, "job_id", F.lit("null_job_id").alias("reason"))
    copies = batch.filter(~blank).groupBy("job_id", order_col).agg(F.count(F.lit(1)).alias("_n"))
    last = copies.groupBy("job_id").agg(F.max(order_col).alias("_last"))
    removed = copies.join(last, "job_id").withColumn(
        "_removed", F.when(F.col(order_col) < F.col("_last"), F.col("_n")).otherwise(F.col("_n") - 1)
    )
    dups = (
        removed.filter(F.col("_removed") > 0)
        .select(order_col, "job_id", F.explode(F.array_repeat(F.lit("duplicate_job_id"), F.col("_removed").cast("int"))).alias("reason"))
    )
    return nulls.unionByName(dups)


def _check_rows(counts: DataFrame, checks: list[tuple[str, str, str]], value_name: str) -> DataFrame:
    """Turn a one-row aggregate into one row per non-zero check."""
    structs = [
        F.struct(
            F.lit(name).alias("check_name"), F.lit(severity).alias("severity"),
            F.lit(field).alias("field_name"), F.col(name).cast("bigint").alias(value_name),
        )
        for name, severity, field in checks
    ]
    return counts.select(F.inline(F.array(*structs))).filter(F.col(value_name) > 0)


def dq_null_checks(staged: DataFrame) -> DataFrame:
    """Postings lacking title, company or emirate, one warning row per non-zero count."""
    counts = staged.agg(
        F.count_if(F.col("title").isNull() | (F.col("title") == "")).alias("null_title"),
        F.count_if(F.col("company").isNull() | (F.col("company") == "")).alias("null_company"),
        F.count_if(F.col("emirate").isNull()).alias("null_emirate"),
    )
    return _check_rows(
        counts,
        [("null_title", "warning", "title"), ("null_company", "warning", "company"), ("null_emirate", "warning", "emirate")],
        "failed_rows",
    )


def is_salary_outlier(salary: Column) -> Column:
    return F.coalesce((salary > 0) & ((salary < PLAUSIBLE_MIN) | (salary > PLAUSIBLE_MAX)), F.lit(False))


def dq_salary_outliers(staged: DataFrame) -> DataFrame:
    """Positive salaries outside the plausible range, as one warning row if any."""
    counts = staged.agg(F.count_if(is_salary_outlier(F.col("salary_aed_monthly"))).alias("salary_outlier"))
    return _check_rows(counts, [("salary_outlier", "warning", "salary_aed_monthly")], "failed_rows")


def dq_duplicate_groups(staged: DataFrame) -> DataFrame:
    """Groups (not rows) sharing a job_id, and groups sharing the content key."""
    by_id = staged.groupBy("job_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("staging_duplicates")
    )
    keys = content_key(F.col("title_normalized"), F.col("company"), F.col("emirate"))
    by_content = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).alias("cross_source_duplicates")
    )
    counts = by_id.crossJoin(by_content)
    return _check_rows(
        counts,
        [
            ("staging_duplicates", "warning", "job_id"),
            ("cross_source_duplicates", "warning", "title_normalized,company,emirate"),
        ],
        "failed_groups",
    )


def dq_stamp_status(staged: DataFrame) -> DataFrame:
    """Stamp postings 'valid', or 'warning' with note 'salary_outlier'."""
    outlier = is_salary_outlier(F.col("salary_aed_monthly"))
    return staged.withColumns(
        {
            "dq_status": F.when(outlier, F.lit("warning")).otherwise(F.lit("valid")),
            "dq_notes": F.when(outlier, F.lit("salary_outlier")),
        }
    )


def status_counts(stamped: DataFrame) -> DataFrame:
    """One row with valid, warning and invalid counts."""
    return stamped.agg(
        F.count_if(F.col("dq_status") == "valid").alias("valid"),
        F.count_if(F.col("dq_status") == "warning").alias("warning"),
        F.count_if(F.col("dq_status") == "invalid").alias("invalid"),
    )


def issue_log_rows(run_id: str, logged_at: Column, *issue_frames: DataFrame) -> DataFrame:
    """Issue-log rows of one run from the validation and quality checks, in order."""
    frames = []
    for order, frame in enumerate(issue_frames):
        value = [c for c in frame.columns if c not in ("check_name", "severity", "field_name")][0]
        frames.append(
            frame.select(
                "check_name", "severity", "field_name", F.col(value).cast("bigint").alias("issue_count"),
                F.lit(order).alias("_order"),
            )
        )
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.select(
        F.lit(run_id).alias("run_id"),
        "check_name",
        "severity",
        "field_name",
        "issue_count",
        F.lit(None).cast("string").alias("job_id"),
        F.format_string("%s: %d %s", F.col("check_name"), F.col("issue_count"), F.col("field_name")).alias("message"),
        logged_at.alias("logged_at"),
    )


def issue_counts(log_rows: DataFrame) -> DataFrame:
    """Error and warning counts over issue-log rows."""
    return log_rows.agg(
        F.count_if(F.col("severity") == "error").alias("error_count"),
        F.count_if(F.col("severity") == "warning").alias("warning_count"),
    )
