"""Linear models over hashed n-grams: labelled examples, features and the fit.

One fit serves both uses: a cumulative-link model predicts ordered grades with
one set of weights and a threshold below each grade, and with a single threshold
it is logistic regression.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(text: str | None, order: int, bits: int, lower: bool = False) -> np.ndarray:
    """Buckets (below 2**bits) of all byte n-grams and all words of a text, repeats included."""
    data = (text or "").encode("utf-8", "replace")
    if lower:
        data = data.lower()
    shift = np.uint64(64 - bits)
    words = data.split()
    # Words hash to 32 bits; a bit above the n-grams' keeps them apart.
    keys = [np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words)) | np.uint64(1 << 60)]
    count = len(data) - order + 1
    if count > 0:
        own = np.frombuffer(data, dtype=np.uint8).astype(np.uint64)
        grams = own[:count].copy()
        for k in range(1, order):
            grams |= own[k : k + count] << np.uint64(8 * k)
        keys.append(grams)
    return ((np.concatenate(keys) * _MULTIPLIER) >> shift).astype(np.int64)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, most: tuple[int, int], id_col: str, text_col: str
) -> DataFrame:
    """(text, label) of at most most[0] distinct texts with label 0 and most[1] with label 1.

    Rows are taken in the order of a hash of their id, so the same tables give the same examples.
    A text that has both labels counts as 1.
    """
    known = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("label"))
    ordered = known.filter(F.col("labelled_id").isNotNull()).orderBy(F.xxhash64("labelled_id"), "labelled_id")
    taken = ordered.filter("label = 0").limit(most[0]).unionByName(ordered.filter("label = 1").limit(most[1]))
    texts = docs.select(F.col(id_col).alias("labelled_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(taken), "labelled_id").groupBy("text").agg(F.max("label").alias("label"))


def example_features(examples: DataFrame, features: Callable[[str], tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """(label, places, counts) of every example, in an order that rests on labels and texts alone.

    `features` gives the distinct features of a text and how often it has each.
    They are counted where the texts are, so that no text reaches the driver.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[np.asarray(part, dtype=np.int32).tobytes() for part in features(t)] for t in batch["text"]]
            yield pd.DataFrame({
                "key": batch["key"], "label": batch["label"], "places": [p for p, _ in found], "counts": [n for _, n in found],
            })

    keyed = examples.select(F.md5("text").alias("key"), "label", "text")
    rows = keyed.mapInPandas(counted, "key string, label int, places binary, counts binary").toPandas()
    rows = rows.sort_values(["label", "key"]).reset_index(drop=True)
    for name in ("places", "counts"):
        rows[name] = [np.frombuffer(values, dtype=np.int32) for values in rows[name]]
    return rows[["label", "places", "counts"]]


@dataclass(frozen=True)
class CumulativeLink:
    """P(grade >= k) is the logistic function of weights . x - thresholds[k - 1]."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, evidence: np.ndarray) -> np.ndarray:
        """(rows, grades above 0): the probability of each grade or a higher one."""
        return 1 / (1 + np.exp(-np.clip(np.asarray(evidence)[:, None] - self.thresholds[None, :], -50, 50)))


def fit_cumulative_link(
    starts: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    n_grades: int,
    penalty: float = 1e-4,
    passes: int = 300,
    rate: float = 0.1,
    nonnegative: bool = False,
) -> CumulativeLink:
    """Fit to sparse rows: row i has values[starts[i]:starts[i + 1]] in the columns beside them.

    `nonnegative` keeps weights from falling below 0, for features that can only raise a grade.
    """
    n = len(starts) - 1
    row_of = np.repeat(np.arange(n), np.diff(starts))
    params = np.zeros(n_features + n_grades - 1)
    params[n_features:] = np.linspace(-0.5, 0.5, n_grades - 1) if n_grades > 2 else 0.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    every = np.arange(n)
    for step in range(1, passes + 1):
        weights, thresholds = params[:n_features], params[n_features:]
        evidence = np.bincount(row_of, values * weights[columns], minlength=n)
        above = 1 / (1 + np.exp(-np.clip(evidence[:, None] - thresholds[None, :], -50, 50)))
        above = np.column_stack([np.ones(n), above, np.zeros(n)])
        low, high = above[every, grades], above[every, grades + 1]
        mass = np.maximum(low - high, 1e-9)
        slope = (low + high - 1) / n
        gradient = np.empty_like(params)
        gradient[:n_features] = np.bincount(columns, values * slope[row_of], minlength=n_features) + penalty * weights
        pull = np.zeros((n, n_grades + 1))
        pull[every, grades] += low * (1 - low) / mass
        pull[every, grades + 1] -= high * (1 - high) / mass
        gradient[n_features:] = pull[:, 1:n_grades].mean(axis=0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        params = params - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if nonnegative:
            params[:n_features] = np.maximum(params[:n_features], 0)
        params[n_features:] = np.maximum.accumulate(params[n_features:])
    return CumulativeLink(params[:n_features], params[n_features:])
