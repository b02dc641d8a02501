"""Finds benchmark passages in documents, with DataFrame functions only.

A benchmark text's windows are its runs of `window_words` words (a shorter text
is one window). An occurrence of a window of L words always covers a whole run
of (L + 1) / 2 words that starts at a multiple of that length, so only these
aligned runs of a document are looked up in the hash set of all runs inside
windows. Around a hit, the full windows are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.llm.joins import is_small, small_side
from mizan.session import checkpoint_dir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _stretches(words: Column, first: Column, last: Column, step: int, length: int, build) -> Column:
    """build(start, the `length` words there) for starts first, first + step, ... up to last; else none."""
    starts = F.when(last >= first, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: build(at, F.slice(words, at + 1, length)))


def benchmark_windows(benchmark: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """(window text, length, items): every distinct window with the ids of the items that have it."""
    items = benchmark.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("words")).filter(F.size("words") > 0)
    full = _stretches(F.col("words"), F.lit(0), F.size("words") - window_words, 1, window_words, lambda at, w: w)
    return (
        items.select("item", F.explode(F.when(F.size("words") < window_words, F.array("words")).otherwise(full)).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
        .select(F.array_join("window", " ").alias("window"), F.size("window").alias("length"), "items")
    )


def _coverage(spans: Column) -> Column:
    """Words inside any of the sorted (start, length) spans."""
    zero = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("end"))

    def step(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], (span["start"] + span["length"]).cast("long"))
        new = end - F.greatest(acc["end"], span["start"].cast("long"))
        return F.struct((acc["covered"] + new).alias("covered"), end.alias("end"))

    return F.aggregate(spans, zero, step, lambda acc: acc["covered"])


def _with_words_around(aligned: DataFrame, run_words: Column) -> DataFrame:
    """Looked-up runs with only the words that a window around them can hold, not the whole document."""
    first = F.greatest(F.lit(0), F.col("at") - F.col("length") + run_words)
    own = F.when(F.col("at") < 0, F.array().cast("array<string>")).otherwise(
        F.slice("words", first + 1, F.col("at") + F.col("length") - first)
    )
    at = F.when(F.col("at") < 0, F.col("at")).otherwise(F.col("at") - first)
    return aligned.select("row", "doc_id", "n_words", "length", "run", own.alias("words"), first.alias("skipped"), at.alias("at"))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    words_per_hit: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Report how much of each document lies inside benchmark windows.

    Returns one row per input row: doc_id, n_words, n_hit (words inside any
    occurrence of a window), items (ids of the items with such windows, as
    sorted strings), spans (start word and length of every occurrence) and
    contaminated (some hit, and at least one of every `words_per_hit` words).

    Null and empty texts have no words and are never contaminated. Repeated
    document rows each give a row; repeated benchmark rows count once. An item
    without an id still marks words but is not listed. Other columns are
    ignored. Without a benchmark nothing is contaminated; without documents
    there are no rows.
    """
    checkpoint_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark, window_words, item_id_col, item_text_col).checkpoint()
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # window_words values at most

    words = F.split("window", " ")
    runs = [
        windows.filter(F.col("length") == n).select(
            F.explode(_stretches(words, F.lit(0), F.lit(n // 2), 1, (n + 1) // 2, lambda at, w, n=n: F.xxhash64(F.lit(n), w))).alias("run")
        )
        for n in lengths
    ]
    read = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        words_of(F.col(text_col)).alias("words"),
    ).withColumn("n_words", F.size("words").cast("long"))
    # Each document also gets a row of its own, at -1, that needs no hit.
    own = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).alias("length"), F.xxhash64("row").alias("run")))
    looked_up = [
        _stretches(
            F.col("words"), F.lit(0), F.size("words") - (n + 1) // 2, (n + 1) // 2, (n + 1) // 2,
            lambda at, w, n=n: F.struct(at.alias("at"), F.lit(n).alias("length"), F.xxhash64(F.lit(n), w).alias("run")),
        )
        for n in lengths
    ]
    # `skipped` words of the document come before the list in `words`.
    aligned = read.select("row", "doc_id", "n_words", "words", F.explode(F.concat(own, *looked_up)).alias("look")).select(
        "row", "doc_id", "n_words", "words", F.lit(0).alias("skipped"), "look.*"
    )
    run_words = F.expr("div(length + 1, 2)").cast("int")
    if runs:
        known = reduce(DataFrame.union, runs).distinct().withColumn("known", F.lit(True)).checkpoint()
        if is_small(known):
            known = F.broadcast(known)
        else:
            aligned = _with_words_around(aligned, run_words)
        aligned = aligned.join(known, "run", "left").filter("known OR at = -1")

    # Windows of `length` words that contain the run which starts at `at`.
    first = F.greatest(F.lit(0), F.col("at") - F.col("length") + run_words)
    last = F.least(F.col("at"), F.size("words") - F.col("length"))
    starts = F.when((F.col("at") >= 0) & (last >= first), F.sequence(first, last)).otherwise(F.array(F.lit(-1)))
    around = aligned.select(
        "row", "doc_id", "n_words", "length", "skipped",
        F.explode(
            F.transform(
                starts,
                lambda s: F.struct(
                    s.alias("start"),
                    F.when(s >= 0, F.array_join(F.slice("words", s + 1, F.col("length")), " "))
                    .otherwise(F.col("row").cast("string")).alias("window"),
                ),
            )
        ).alias("seen"),
    ).select("row", "doc_id", "n_words", "length", "skipped", "seen.*")
    found = around.join(small_side(windows.select("window", "items")), "window", "left")
    hit = F.col("items").isNotNull() & (F.col("start") >= 0)
    per_document = found.groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_set(F.when(hit, F.struct((F.col("start") + F.col("skipped")).alias("start"), "length")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set(F.when(hit, F.col("items"))))).alias("items"),
    )
    n_hit = _coverage(F.col("spans"))
    return per_document.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.sort_array(F.transform("items", lambda i: i.cast("string"))).alias("items"),
        "spans",
        ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias("contaminated"),
    )


def contamination_digests(report: DataFrame) -> DataFrame:
    """The report with its items as a count and a digest: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
