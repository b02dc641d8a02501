"""Postings from the raw files of both job boards, with unreadable files set aside.

Each row of the input is one landed file with its text. A file is read whole
or rejected whole, and fields are read under a declared list, never inferred.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.functions.text import parse_decimal
from mizan.operators.conform import FLAT_SOURCE, NESTED_SOURCE

# Field of each feed that gives each output column.
FEED_FIELDS = {
    FLAT_SOURCE: {
        "posting_id": "job_id", "title": "job_title", "company": "employer_name", "salary_min": "job_min_salary",
        "salary_max": "job_max_salary", "posted_at": "job_posted_at_datetime_utc",
    },
    NESTED_SOURCE: {
        "posting_id": "id", "title": "title", "company": "company.display_name", "salary_min": "salary_min",
        "salary_max": "salary_max", "posted_at": "created",
    },
}


# All fields that a weekly run uses. The nested feed says nothing on remote work and currency.
RUN_FIELDS = {
    FLAT_SOURCE: FEED_FIELDS[FLAT_SOURCE] | {
        "city": "job_city", "employment_type": "job_employment_type", "remote": "job_is_remote", "description": "job_description",
        "currency": "job_salary_currency", "apply_link": "job_apply_link",
    },
    NESTED_SOURCE: FEED_FIELDS[NESTED_SOURCE] | {
        "city": "location.display_name", "employment_type": "contract_time", "remote": "remote", "description": "description",
        "currency": "currency", "apply_link": "redirect_url",
    },
}


def csv_records(body: str | None) -> list[dict[str, str | None]] | None:
    """The records of a CSV text by header name, empty fields as None.

    None if the text cannot be read to its end or a record has fewer fields than the header, as in a file cut off.
    """
    if not body or not body.strip():
        return None
    csv.field_size_limit(max(csv.field_size_limit(), len(body)))
    try:
        rows = [r for r in csv.reader(io.StringIO(body, newline=""), strict=True) if r]
    except csv.Error:
        return None
    if any(len(row) < len(rows[0]) for row in rows):
        return None
    return [{name: value or None for name, value in zip(rows[0], row)} for row in rows[1:]]


def _json_postings(body: Column, fields: dict[str, str]) -> Column:
    """Postings of a JSON array of objects, every field as landed text; NULL for anything else."""
    top = sorted({path.split(".")[0] for path in fields.values()})
    # As a field of an object, an array with anything after it cannot be read; on its own, the rest would be ignored.
    kind = "struct<rows: array<struct<" + ", ".join(f"{name}: string" for name in top) + ">>>"
    rows = F.from_json(F.concat(F.lit('{"rows":'), body, F.lit("}")), kind)["rows"]

    def value(row: Column, path: str) -> Column:
        name, _, inner = path.partition(".")
        return F.get_json_object(row[name], f"$.{inner}") if inner else row[name]

    shaped = F.transform(rows, lambda row: F.struct(*[value(row, path).alias(out) for out, path in fields.items()]))
    whole = body.rlike(r"^\s*\[") & ~F.exists(rows, lambda row: row.isNull())
    return F.when(whole, shaped)


def read_landing_files(files: DataFrame, feed_fields: dict[str, dict[str, str]] = FEED_FIELDS, *kept: str) -> DataFrame:
    """(file_id, feed, postings, reason) of each file; a rejected file has a reason instead of postings.

    `files` holds file_id, feed, format, body and the columns named in `kept`, which stay. A byte order
    mark is no part of the text.
    """
    files = files.withColumn("body", F.regexp_replace("body", "^\\uFEFF", ""))
    records = F.udf(csv_records, "array<map<string,string>>")
    rows = records(F.when(F.col("format") == "csv", F.col("body")))
    postings = F.lit(None)
    for feed, fields in feed_fields.items():
        of_csv = F.transform("records", lambda row: F.struct(*[row[path].alias(out) for out, path in fields.items()]))
        of_feed = F.when(F.col("format") == "json", _json_postings(F.col("body"), fields)).when(F.col("format") == "csv", of_csv)
        postings = F.when(F.col("feed") == feed, of_feed).otherwise(postings)
    reason = (
        F.when(~F.coalesce(F.col("feed").isin(*FEED_FIELDS), F.lit(False)), "unknown feed")
        .when(~F.coalesce(F.col("format").isin("json", "csv"), F.lit(False)), "unknown format")
        .when(F.coalesce(F.trim("body"), F.lit("")) == "", "empty file")
        .when(F.col("postings").isNull(), "not a whole list of postings")
    )
    return (
        files.withColumn("records", rows)
        .select("file_id", "feed", "format", "body", *kept, postings.alias("postings"))
        .select("file_id", "feed", *kept, "postings", reason.alias("reason"))
    )


def file_postings(read: DataFrame) -> DataFrame:
    """One row per posting of the readable files, with its position in the file."""
    salary = {name: parse_decimal(F.col(f"posting.{name}")).alias(name) for name in ("salary_min", "salary_max")}
    return read.select("file_id", "feed", F.posexplode("postings").alias("position", "posting")).select(
        "file_id", "position", "feed", "posting.posting_id", "posting.title", "posting.company",
        salary["salary_min"], salary["salary_max"], "posting.posted_at",
    )


def landed_feeds(read: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The flat and the nested feed, as their tables hold them, from files read with RUN_FIELDS and their landed_at.

    landing_seq orders postings by landing time, file and position.
    """
    rows = read.select("feed", "landed_at", "file_id", F.posexplode("postings").alias("position", "p")).select(
        "feed", F.struct("landed_at", "file_id", "position").alias("landing_seq"), "p.*"
    )
    names = {out: path for out, path in RUN_FIELDS[FLAT_SOURCE].items() if out != "remote"}
    flat = rows.filter(F.col("feed") == FLAT_SOURCE).select(
        *[F.col(out).alias(name) for out, name in names.items()], F.col("remote").try_cast("boolean").alias("job_is_remote"), "landing_seq"
    )
    names = {out: path for out, path in RUN_FIELDS[NESTED_SOURCE].items() if path not in ("remote", "currency") and "." not in path}
    nested = rows.filter(F.col("feed") == NESTED_SOURCE).select(
        *[F.col(out).alias(name) for out, name in names.items()],
        F.struct(F.col("company").alias("display_name")).alias("company"), F.struct(F.col("city").alias("display_name")).alias("location"),
        "landing_seq",
    )
    return flat, nested


def rejected_files(read: DataFrame) -> DataFrame:
    """(file_id, reason) of the files that could not be read."""
    return read.filter(F.col("reason").isNotNull()).select("file_id", "reason")
