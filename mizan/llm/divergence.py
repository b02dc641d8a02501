"""Audits how far the word use of each source departs from that of others in its language.

Shares are compared term by term. The difference between a source and its
language depends only on how often the term occurs in each of them, so terms are
grouped into cells by these two counts, and each cell is evaluated once. Cells are
ranked by difference with the number of terms above them; cells of equal
difference count as one. Only the terms of cells that reach the top are looked
up again, in the order of their UTF-8 bytes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mizan.llm.joins import small_side
from mizan.session import checkpoint_dir

SCALE = 1_000_000_000
SMOOTHING = 5
# Distinct terms and matrix cells that a task holds at once.
_HELD_TERMS = 150_000
_HELD_CELLS = 4_000_000
# Terms are made of ASCII letters and everything beyond ASCII; A-Z count as lower case.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def terms_of(text: str | bytes) -> list[bytes]:
    """The terms of a text (a string or its UTF-8 bytes) as UTF-8 bytes, in order."""
    data = text.encode("utf-8", "replace") if isinstance(text, str) else text
    return data.translate(_FOLD).split()


def _counted(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in each source, and documents with it."""

    # Terms stay UTF-8 bytes on their way from Arrow and back, so no text is decoded.
    def rows(counts: dict, documents: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            columns = {
                "lang": pa.repeat(lang, len(terms)), "source": pa.repeat(source, len(terms)),
                "term": pa.array(terms.keys(), pa.binary()).cast(pa.string()), "n": pa.array(terms.values(), pa.int64()),
                "docs": pa.array(map(documents[lang, source].__getitem__, terms), pa.int64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for *group, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                terms, known = terms_of(text), documents[tuple(group)]
                held -= len(known)
                counts[tuple(group)].update(terms)
                known.update(set(terms))
                held += len(known)
                if held > _HELD_TERMS:
                    yield from rows(counts, documents)
                    counts.clear()
                    documents.clear()
                    held = 0
        yield from rows(counts, documents)

    partial = docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one; exact for any counts."""
    smoothed = (F.col(count) + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.col(total).cast("decimal(20,0)") + F.col(terms).cast("decimal(18,0)") * F.lit(SMOOTHING).cast("decimal(1,0)")
    return F.call_function("div", smoothed, whole) + 1


def _source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed differences between the shares of each two sources of a language."""
    absent = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "absent"))).alias("sources"))
    vectors = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("present"))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                sources = [s["source"] for s in rows["sources"].iloc[0]]
                place = {s: i for i, s in enumerate(sources)}
                base = np.array([s["absent"] for s in rows["sources"].iloc[0]], dtype=np.int64)
                total = np.zeros((len(base), len(base)), dtype=np.int64)
                step = max(1, _HELD_CELLS // len(base))
                for at in range(0, len(rows), step):
                    present = rows["present"].iloc[at : at + step]
                    p = np.tile(base, (len(present), 1))
                    for row, found in zip(p, present):
                        for s in found:
                            row[place[s["source"]]] = s["p"]
                    for i in range(len(base)):
                        total[i] += np.abs(p - p[:, i : i + 1]).sum(axis=0)
                a, b = np.nonzero(~np.eye(len(base), dtype=bool))
                yield pd.DataFrame({"lang": lang, "source": [sources[i] for i in a], "item": [sources[i] for i in b], "value": total[a, b]})

    partial = vectors.join(F.broadcast(absent), "lang").mapInPandas(sums, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _leading_terms(counts: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value): at least the `top` terms that each source favours over its language."""
    group = Window.partitionBy("lang", "source")
    falling = group.orderBy(F.desc("value"))
    cells = counts.filter("p > q").groupBy("lang", "source", "n", "lang_n").agg(
        F.count(F.lit(1)).alias("terms"), F.first(F.col("p") - F.col("q")).alias("value")
    )
    # Each cell holds a term, so cells with `top` cells above them are out at once.
    near = cells.withColumn("place", F.rank().over(falling)).filter(F.col("place") <= top)
    above = F.sum("terms").over(falling) - F.sum("terms").over(Window.partitionBy("lang", "source", "value"))
    leading = near.withColumn("above", above).filter(F.col("above") < top).select("lang", "source", "n", "lang_n", "value").checkpoint()
    return counts.join(small_side(leading), ["lang", "source", "n", "lang_n"]).select("lang", "source", F.col("term").alias("item"), "value")


def audit_sources(
    docs: DataFrame, min_docs: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Rank what sets each source of a language apart: (lang, source, part, item, value, rank).

    A language keeps the terms that occur in at least `min_docs` of its documents. A
    term's share is 1 + floor(10**9 * (count + 5) / (total + 5 * kept terms)).
    Part `pair` lists all other sources of the language by the summed difference of
    shares, part `term` the `top` kept terms that the source uses more than its
    language does, by the difference. Values fall with rank; equal ones are in UTF-8
    order of the item.

    Null texts, languages and sources count as empty strings. Sources without terms
    take part; without kept terms all distances are 0. Repeated rows count each time.
    Other columns are ignored. An empty table gives no rows. All arithmetic is exact.
    A language's sources must be few enough for one row, as the result lists each two of them.
    """
    checkpoint_dir(docs.sparkSession)
    named = docs.select(*[
        F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))
    ])
    in_lang = Window.partitionBy("lang", "term")
    kept = (
        _counted(named)
        .withColumns({"lang_docs": F.sum("docs").over(in_lang), "lang_n": F.sum("n").over(in_lang)})
        .filter(F.col("lang_docs") >= min_docs)
        .select("lang", "source", "term", "n", "lang_n")
        .checkpoint()
    )
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total")
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.fillna(0, ["terms", "lang_total", "total"]).withColumn("none", F.lit(0).cast("long")).checkpoint()
    with_terms = groups.filter("terms > 0").withColumn("absent", _share("none", "total", "terms"))
    counts = kept.join(small_side(with_terms.checkpoint()), ["lang", "source"]).withColumns(
        {"p": _share("n", "total", "terms"), "q": _share("lang_n", "lang_total", "terms")}
    )
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    pairs = others.join(_source_distances(counts.select("lang", "source", "term", "p"), with_terms), ["lang", "source", "item"], "left")
    parts = [
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")),
        _leading_terms(counts, top).select("lang", "source", F.lit("term").alias("part"), "item", "value"),
    ]
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))
