"""Finds stretches of a text where the same words come round again and again.

A run is a stretch of words with smallest period q, at least four periods and
six words long, that no neighbouring word extends. Every word of a run comes at
least four times within it. So a word that is rarer within its segment lies in
no run and splits the segment; the parts are counted anew until none splits.
In most texts nothing survives. What does is scanned for lags q at which words
return: for lags from B to 2 B only every B-th place needs a look, since a run
holds such a place near its start, followed by three whole periods.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.llm.words import mixed, word_hashes

MIN_PERIODS = 4
MIN_WORDS = 6
# Splitting stops when a pass takes out less than this share; the scan finds the same runs either way.
SETTLED = 1 / 256
_BASE = 0x9E3779B97F4A7C15


class Run(NamedTuple):
    """Words `start` to `start + length` repeat every `period` words."""

    start: int
    length: int
    period: int


def _segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches left after splitting at words too rare to be in a run."""
    places = np.arange(len(words))
    segment = np.zeros(len(words), dtype=np.int64)
    while len(places):
        order = np.lexsort((words[places], segment))
        sorted_words, sorted_segments = words[places[order]], segment[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(sorted_words) != 0) | (np.diff(sorted_segments) != 0)
        counts = np.diff(np.append(np.flatnonzero(new), len(order)))
        common = np.empty(len(order), dtype=bool)
        common[order] = np.repeat(counts >= MIN_PERIODS, counts)
        left = places[common]
        starts = np.ones(len(left), dtype=bool)
        starts[1:] = (np.diff(left) != 1) | (np.diff(segment[common]) != 0)
        lengths = np.diff(np.append(np.flatnonzero(starts), len(left)))
        long = np.repeat(lengths >= MIN_WORDS, lengths)
        settled = len(places) - np.count_nonzero(long) <= SETTLED * len(places)
        places, segment = left[long], np.cumsum(starts)[long]
        if settled:
            break
    if len(places):
        firsts = np.flatnonzero(np.diff(segment, prepend=-1))
        yield from zip(places[firsts].tolist(), (places[np.append(firsts[1:] - 1, len(places) - 1)] + 1).tolist())


def _extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around `at` in which words `period` apart are equal."""
    low, high, step = at, at + period, 64
    while low > 0:
        near = max(0, low - step)
        differs = np.flatnonzero(words[near:low] != words[near + period : low + period])
        if len(differs):
            low = near + int(differs[-1]) + 1
            break
        low, step = near, step * 2
    step = 64
    while high < len(words):
        far = min(len(words), high + step)
        differs = np.flatnonzero(words[high:far] != words[high - period : far - period])
        if len(differs):
            high += int(differs[0])
            break
        high, step = far, step * 2
    return low, high


def _scan(words: np.ndarray) -> set[Run]:
    """All runs of a segment, by lags of doubling size."""
    n = len(words)
    powers = np.full(n + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * powers[:n], dtype=np.uint64, out=sums[1:])
    found: set[Run] = set()
    reach = np.zeros(n, dtype=np.int64)  # how far the runs of smaller periods that hold a word go
    least = 1
    while MIN_PERIODS * least <= n:
        places = np.arange(0, n - 3 * least + 1, least)
        period_of = np.zeros(len(places), dtype=np.int64)
        for q in range(least, min(2 * least, n // MIN_PERIODS + 1)):
            # Three periods from a place on: the first two equal the last two.
            a = places[: np.searchsorted(places, n - 3 * q, side="right")]
            same = (sums[a + 2 * q] - sums[a]) * powers[q] == sums[a + 3 * q] - sums[a + q]
            same &= (period_of[: len(a)] == 0) & (reach[a] < a + 3 * q)
            period_of[: len(a)][same] = q
        done = 0
        fresh = []
        for at in np.flatnonzero(period_of):
            place, q = int(places[at]), int(period_of[at])
            if place + 3 * q <= done and fresh and fresh[-1].period == q:
                continue
            start, end = _extended(words, place, q)
            if end - start >= max(MIN_WORDS, MIN_PERIODS * q):
                fresh.append(Run(start, end - start, q))
                done = end
        for run in fresh:
            reach[run.start : run.start + run.length] = np.maximum(reach[run.start : run.start + run.length], run.start + run.length)
        found.update(fresh)
        least *= 2
    return found


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of a sequence of word hashes, by start, then period."""
    runs: list[Run] = []
    for start, end in _segments(words):
        runs += [Run(start + r.start, r.length, r.period) for r in _scan(words[start:end])]
    return sorted(runs, key=lambda r: (r.start, r.period))


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    keep = np.ones(len(words), dtype=bool)
    for run in runs:
        keep[run.start + run.period : run.start + run.length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all runs of repeated words and keep only their first period.

    Returns one row per input row: doc_id, runs (start, length and period in
    words, by start, then period) and collapsed (the words left, joined by one space). Words end at ASCII white
    space. A word is left out if any run contains it after the run's first
    period. Null and empty texts have no words and give no runs and an empty text. Repeated
    rows each give a row; rows without an id are treated like any other. Other
    columns are ignored. An empty table gives no rows.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                data = (text or "").encode("utf-8", "replace")
                found = find_runs(word_hashes(data))
                runs.append([r._asdict() for r in found])
                texts.append(collapsed(data.split(), found).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": runs, "collapsed": texts})

    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return read.mapInPandas(scanned, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(cleaned: DataFrame) -> DataFrame:
    """Counts and digests of `collapse_runs`, with the longest run (of equal ones the first, then the shortest period).

    exponent_milli is a thousand times the number of periods, rounded down. runs_sha256 is
    taken over a line `start,length,period` for each run, collapsed_sha256 over the text left.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
    )))
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    lines = F.array_join(F.transform("runs", line), "")
    return cleaned.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("top.length") / -F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
