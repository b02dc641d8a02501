"""Secret scans judged by how widely a value is owned across the corpus.

Patterns with a telling shape (assignments to password-like names, access key
ids, long hexadecimal strings) always count. Opaque strings without such a shape
are only candidates: their hashes are counted by distinct owner and document over
the whole corpus, and those that few owners have in few documents are reported as
live-looking credentials, while widely copied ones are taken for published examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.session import checkpoint_dir

KINDS = ["assign", "access", "hex", "opaque"]
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGN_VALUE_CHARS = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

# A value in more documents than this is no owner's secret, even if all are of one owner.
FEW_DOCUMENTS = 5

SPAN = "struct<kind:string,start:long,end:long,value_hash:long>"
FOUND_SCHEMA = f"doc_id long, owner string, document long, spans array<{SPAN}>, candidates array<{SPAN}>"


def _hash(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode("utf-8", "replace")) - (1 << 63)


def _looks_random(value: str) -> bool:
    """Has digits, lower-case and upper-case letters."""
    return bool(re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value))


def _apart(candidates: Iterable[tuple], spans: list[tuple]) -> Iterator[tuple]:
    """Candidates that overlap no span. Both come by start, and each list is walked once."""
    at, covered_to = 0, 0
    for candidate in candidates:
        _, start, end, _ = candidate
        # Of the spans that begin before the candidate ends, only the farthest end matters.
        while at < len(spans) and spans[at][1] < end:
            covered_to = max(covered_to, spans[at][2])
            at += 1
        if covered_to <= start:
            yield candidate


def find_spans(text: str | None) -> tuple[list[tuple], list[tuple]]:
    """Spans of telling shape, and opaque candidates beside them: (kind, start, end, value hash).

    Places are code points, ends exclusive. Spans of one kind never overlap.
    """
    text = text or ""
    spans = []
    for m in ASSIGN.finditer(text):
        # A match whose value is too short still uses up its text.
        if len(m[1]) >= ASSIGN_VALUE_CHARS:
            spans.append(("assign", m.start(), m.end(), _hash(m[1])))
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        spans += [(kind, m.start(), m.end(), _hash(m[0])) for m in pattern.finditer(text)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    opaque = (("opaque", m.start(), m.end(), _hash(m[0])) for m in OPAQUE.finditer(text) if _looks_random(m[0]))
    return spans, list(_apart(opaque, spans))


def scan_secrets(
    docs: DataFrame,
    max_owners: int = 2,
    max_documents: int = FEW_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
) -> DataFrame:
    """Find secrets in every text.

    Returns one row per input row: doc_id and spans, an array of (kind, start,
    end, owners, documents) by start, then kind. An opaque string is reported if at most
    `max_owners` distinct owners have it in at most `max_documents` distinct
    documents; `owners` and `documents` tell for every span how many
    its value has in the whole corpus. Equal texts of one owner are one document. Null and empty texts have no
    spans. A null owner is one owner. Repeated rows each give a row and count
    once. Other input columns are ignored. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "value_hash")
        for batch in batches:
            found = [find_spans(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc"],
                "owner": batch["owner"],
                "document": [_hash(t or "") if spans or more else 0 for t, (spans, more) in zip(batch["text"], found)],
                "spans": [[dict(zip(names, s)) for s in spans] for spans, _ in found],
                "candidates": [[dict(zip(names, s)) for s in more] for _, more in found],
            })

    read = docs.select(
        F.col(id_col).cast("long").alias("doc"),
        F.col(text_col).alias("text"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
    )
    found = (
        read.mapInPandas(scanned, FOUND_SCHEMA)
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "document", F.concat("spans", "candidates").alias("all"))
        .checkpoint()
    )
    each = found.select("row", "owner", "document", F.explode("all").alias("span"))
    # One row per value, owner and document first, then per value and owner, so that a value copied everywhere is small before it meets.
    owners = (
        each.select("owner", "document", F.col("span.value_hash").alias("value_hash"))
        .distinct()
        .groupBy("value_hash", "owner")
        .agg(F.count(F.lit(1)).alias("documents"))
        .groupBy("value_hash")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("documents").alias("documents"))
    )
    order = F.array_position(F.lit(KINDS), F.col("span.kind"))
    judged = (
        each.withColumn("value_hash", F.col("span.value_hash"))
        .join(owners, "value_hash")
        .filter((F.col("span.kind") != "opaque") | ((F.col("owners") <= max_owners) & (F.col("documents") <= max_documents)))
        .select("row", F.struct("span.start", order.alias("order"), "span.kind", "span.end", "owners", "documents").alias("span"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list("span")).alias("kept"))
    )
    spans = F.transform(
        F.coalesce("kept", F.array()), lambda s: F.struct(s["kind"], s["start"], s["end"], s["owners"], s["documents"])
    ).cast("array<struct<kind:string,start:long,end:long,owners:long,documents:long>>")
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", spans.alias("spans"))


def span_digests(scans: DataFrame) -> DataFrame:
    """Counts and digests of the spans of `scan_secrets`.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of
    these three kinds as kind:start:end, comma-joined), spans (all, likewise)
    and n_owner_specific (spans whose value one owner has in few documents).
    """

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "opaque")
    return scans.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: (s["owners"] == 1) & (s["documents"] <= FEW_DOCUMENTS))).cast("long").alias("n_owner_specific"),
    )


def mask_spans(text_col: str = "text", spans_col: str = "spans", mask: str = "[secret]"):
    """Column: the text with every span replaced by `mask` (overlapping spans by one)."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if text is None or own is None or not len(own):
                out.append(text)
                continue
            parts, at = [], 0
            for s in own:
                if s["start"] >= at:
                    parts += [text[at : s["start"]], mask]
                at = max(at, s["end"])
            out.append("".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    return masked(text_col, spans_col)

