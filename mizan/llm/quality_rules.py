"""Quality rules: exact counts with fixed limits, then a calibrated n-gram classifier.

The classifier is a logistic regression over the shares of hashed words and
byte n-grams in a text. It learns from a bounded number of labelled rows; a
third of them only calibrates its probabilities, which are corrected for the
share of each label among all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.llm.linear import example_features, fit_cumulative_link, hashed_ngrams, labelled_examples
from mizan.llm.statistics import text_counts

ORDER = 4
BITS = 16
SHARE_SCALE = 30.0


@dataclass(frozen=True)
class NgramQuality:
    """Log odds of good quality: a line through the mean weight of a text's n-grams."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, text: str | None) -> float:
        buckets = hashed_ngrams(text, ORDER, BITS)
        evidence = float(self.weights[buckets].mean()) if len(buckets) else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -50, 50))))


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text's n-grams and how many fall into each."""
    return np.unique(hashed_ngrams(text, ORDER, BITS), return_counts=True)


def fit_quality(examples: pd.DataFrame, good_share: float) -> NgramQuality | None:
    """Fit on (label, places, counts); None without several examples of both labels."""
    held = examples.index % 3 == 0
    fit, rest = examples[~held], examples[held]
    if fit["label"].nunique() < 2 or rest["label"].nunique() < 2:
        return None
    starts = np.concatenate([[0], np.cumsum([len(p) for p in fit["places"]])])
    shares = np.concatenate([n * (SHARE_SCALE / max(1, n.sum())) for n in fit["counts"]]).astype(np.float32)
    model = fit_cumulative_link(starts, np.concatenate(list(fit["places"])), shares, fit["label"].to_numpy(), 1 << BITS, 2)
    weights = (model.weights * SHARE_SCALE).astype(np.float32)
    raw = np.array([float(weights[p] @ n) / max(1, n.sum()) for p, n in zip(rest["places"], rest["counts"])])
    n = len(rest)
    line = fit_cumulative_link(np.arange(n + 1), np.zeros(n, int), raw, rest["label"].to_numpy(), 1, 2, penalty=1e-3)
    in_rest = rest["label"].mean()
    prior = np.log(good_share / (1 - good_share)) - np.log(in_rest / (1 - in_rest))
    return NgramQuality(weights, max(0.0, float(line.weights[0])), float(prior - line.thresholds[0]))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.3,
    examples_per_label: int = 1500,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Judge every document by counts and by a classifier trained on labelled rows.

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (fewer than `min_words` words, or
    over `max_repeat_percent` percent of them in repeated three-word windows),
    probability (of label 1) and kept (not base_failed, and at least
    `min_probability`). The classifier learns from at most `examples_per_label`
    rows with each label. Null and empty texts have no words and fail. Repeated rows and
    rows without an id are judged like any other. Without examples of both
    labels the probability is null and the counts alone decide. Other columns
    are ignored. An empty table gives no rows.
    """
    examples = labelled_examples(docs, labels, label_col, (examples_per_label,) * 2, id_col, text_col)
    known = labels.agg(F.avg(F.when(F.col(label_col).isin(0, 1), F.col(label_col).cast("double"))).alias("good")).first()
    good_share = min(0.999, max(0.001, known["good"] if known["good"] is not None else 0.5))
    model = fit_quality(example_features(examples, ngram_counts), good_share)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            counts = [text_counts(t) for t in batch["text"]]
            out = pd.DataFrame({"doc_id": batch["doc"]})
            for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
                out[name] = [getattr(c, name) for c in counts]
            out["probability"] = [None if model is None else model.probability(t) for t in batch["text"]]
            yield out

    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "probability double"
    )
    read = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    likely = F.coalesce(F.col("probability") >= min_probability, F.lit(True))
    return read.mapInPandas(judged, schema).withColumn("base_failed", failed).withColumn("kept", ~failed & likely)
