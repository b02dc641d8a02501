"""Toxicity by cumulative-link ordinal regression over sparse text features.

Features are hashed words and byte n-grams that toxic examples have far more
often than others. Labels only tell toxic from other texts; toxic examples are
graded 1 to 3 by how many telling features they hold. One set of weights serves
all grades, with an ordered threshold below each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.llm.linear import CumulativeLink, example_features, fit_cumulative_link, hashed_ngrams, labelled_examples

ORDER = 5
BITS = 20
GRADES = 4  # 0 is not toxic


def telling_features(examples: DataFrame, min_evidence: float = 25.0, min_ratio: float = 10.0) -> np.ndarray:
    """Sorted buckets that toxic examples have `min_ratio` times as often as others.

    `min_evidence` is the least log-likelihood ratio (twice the gain in log
    likelihood over equal rates), which keeps chance differences out. Where toxic
    examples are too few to reach it, a fifth of them, two at least, is enough
    for a feature that no other example has.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, own in batch.groupby("label"):
                seen = [np.unique(hashed_ngrams(t, ORDER, BITS, lower=True)) for t in own["text"]]
                buckets, n = np.unique(np.concatenate(seen), return_counts=True)
                yield pd.DataFrame({"bucket": buckets, "toxic": n * label, "other": n * (1 - label)})

    counts = examples.mapInPandas(counted, "bucket int, toxic long, other long")
    texts = examples.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).first()
    if not texts["toxic"] or not texts["other"]:
        return np.array([], dtype=np.int64)
    counts = counts.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    share = texts["toxic"] / (texts["toxic"] + texts["other"])
    # Half an example less, so that rounding does not decide.
    enough = max(2, math.ceil(texts["toxic"] / 5)) - 0.5
    min_evidence = min(min_evidence, -2 * enough * math.log(share))
    seen = F.col("toxic") + F.col("other")
    gain = F.col("toxic") * F.log(F.col("toxic") / (seen * share)) + F.when(
        F.col("other") > 0, F.col("other") * F.log(F.col("other") / (seen * (1 - share)))
    ).otherwise(0.0)
    ratio = (F.col("toxic") / texts["toxic"]) / ((F.col("other") + 0.5) / texts["other"])
    found = counts.filter("toxic > 0").filter((2 * gain >= min_evidence) & (ratio >= min_ratio)).select("bucket").toPandas()["bucket"]
    return np.sort(found.to_numpy(dtype=np.int64))


def features_of(text: str | None, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `telling` of the features a text holds, and how often it holds each."""
    buckets = hashed_ngrams(text, ORDER, BITS, lower=True)
    if not len(telling) or not len(buckets):
        return np.array([], dtype=np.int64), np.array([])
    at = np.searchsorted(telling, buckets)
    at[at == len(telling)] = 0
    places, n = np.unique(at[telling[at] == buckets], return_counts=True)
    return places, n


def fit_severity(examples: pd.DataFrame, n_features: int) -> CumulativeLink:
    """Fit on (label 0 or 1, places, counts)."""
    held = np.array([n.sum() for n in examples["counts"]])
    toxic = examples["label"].to_numpy() == 1
    cuts = np.quantile(held[toxic], [1 / 3, 2 / 3])
    grades = np.where(toxic, 1 + np.searchsorted(cuts, held, side="left"), 0)
    starts = np.concatenate([[0], np.cumsum([len(p) for p in examples["places"]])])
    columns = np.concatenate(list(examples["places"])).astype(np.int64)
    values = np.log1p(np.concatenate(list(examples["counts"])).astype(float))
    return fit_cumulative_link(starts, columns, values, grades, n_features, GRADES, penalty=1e-5, passes=2000, nonnegative=True)


def grade_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    min_probability: float = 0.3,
    toxic_examples: int = 4000,
    other_examples: int = 12_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Predict every document's toxicity.

    Returns one row per input row: doc_id, severity (the expected grade, 0 to
    3), probability (of grade 1 or higher) and toxic (at least
    `min_probability`). Learns from at most `toxic_examples` rows with label 1 and
    `other_examples` with label 0. Null and empty texts hold no features. Repeated rows and rows without
    an id are graded like any other. Without examples of both labels, or if no
    feature tells them apart, severity and probability are 0. Other columns are
    ignored. An empty table gives no rows.
    """
    examples = labelled_examples(docs, labels, label_col, (other_examples, toxic_examples), id_col, text_col)
    telling = telling_features(examples)
    model = fit_severity(example_features(examples, lambda t: features_of(t, telling)), len(telling)) if len(telling) else None
    shared = docs.sparkSession.sparkContext.broadcast((telling, model))

    def graded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        telling, model = shared.value
        for batch in batches:
            above = np.zeros((len(batch), GRADES - 1))
            if model is not None and len(batch):
                evidence = []
                for text in batch["text"]:
                    places, n = features_of(text, telling)
                    evidence.append(float(model.weights[places] @ np.log1p(n)) if len(places) else 0.0)
                above = model.at_least(np.array(evidence))
            yield pd.DataFrame({"doc_id": batch["doc"], "severity": above.sum(axis=1), "probability": above[:, 0]})

    read = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return read.mapInPandas(graded, "doc_id long, severity double, probability double").withColumn(
        "toxic", F.col("probability") >= min_probability
    )
