"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a normal density over transformed statistics of a text. Class
means and covariances come from sums over all labelled rows, so no sample is
drawn; covariances shrink towards the pooled one and its diagonal. A score is
the calibrated difference of the two log-densities, whose Mahalanobis distances
use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.llm.statistics import text_counts
from mizan.session import checkpoint_dir

N_STATISTICS = 8


def statistics_of(text: str | None) -> list[float]:
    """Transformed statistics of a text: length, symbols, repetition, variety, case, word and line length."""
    c = text_counts(text)
    words = max(1, c.n_words)
    return [
        float(np.log1p(c.n_words)),
        float(np.sqrt(c.n_symbols / words)),
        float(np.sqrt(c.n_repeat_words / words)),
        float(np.sqrt(c.n_dup_lines / max(1, c.n_lines))),
        c.n_distinct_words / words**0.9,
        float(np.sqrt(c.n_upper_words / words)),
        float(np.log1p(c.word_chars / words)),
        float(np.log1p(words / max(1, c.n_lines))),
    ]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two normal densities and the line that turns their log ratio into log odds of class 1."""

    means: np.ndarray  # (2, d)
    factors: np.ndarray  # (2, d, d): inverse Cholesky factors of the covariances
    log_dets: np.ndarray  # (2,)
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratio(self, x: np.ndarray) -> np.ndarray:
        densities = [
            -0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) - 0.5 * d for m, f, d in zip(self.means, self.factors, self.log_dets)
        ]
        return densities[1] - densities[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        odds = self.slope * squash(self.log_ratio(x)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def squash(ratio: np.ndarray) -> np.ndarray:
    """Log ratios with their far tails drawn in, where normal densities overstate the evidence."""
    return np.sign(ratio) * np.log1p(np.abs(ratio))


def fit_discriminant(counts, sums, products, shrinkage: float = 0.2, ridge: float = 0.01) -> QuadraticDiscriminant:
    """Fit from each class's row count, sums (2, d) and sums of products (2, d, d)."""
    counts = np.asarray(counts, float)
    means = sums / counts[:, None]
    own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (own * counts[:, None, None]).sum(axis=0) / counts.sum()
    size = len(pooled)
    factors, dets = [], []
    for cov in own:
        mixed = (1 - shrinkage) * cov + shrinkage * pooled + ridge * np.eye(size)
        factor = np.linalg.cholesky(mixed)
        factors.append(np.linalg.inv(factor))
        dets.append(2 * np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(means, np.array(factors), np.array(dets))


def _calibrated(model: QuadraticDiscriminant, histogram: pd.DataFrame) -> QuadraticDiscriminant:
    """Logistic line through squashed log ratios, given as (bin centre, label, rows)."""
    from dataclasses import replace

    x, y, n = (histogram[c].to_numpy(float) for c in ("centre", "label", "n"))
    design = np.column_stack([x, np.ones_like(x)])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -50, 50)))
        gradient = design.T @ (n * (p - y)) + 1e-3 * line
        hessian = (design * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        line = line - step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    return replace(model, slope=max(0.0, float(line[0])), intercept=float(line[1]))


def statistics_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, x): the transformed statistics of every row."""

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc"], "x": [statistics_of(t) for t in batch["text"]]})

    read = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return read.mapInPandas(measured, "doc_id long, x array<double>")


def _applied(function) -> Column:
    """Column: function of the matrix of statistics, by Arrow batch."""

    @F.pandas_udf("double")
    def run(x: pd.Series) -> pd.Series:
        return pd.Series(function(np.stack(x.to_list())) if len(x) else [], dtype=float)

    return run("x")


def train(labelled: DataFrame) -> QuadraticDiscriminant | None:
    """Fit and calibrate on all rows of (x, label 0 or 1); None without rows of both classes."""
    d = N_STATISTICS
    at = [F.col("x")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = {
        r["label"]: r
        for r in labelled.groupBy("label").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(at[i]).alias(f"s{i}") for i in range(d)],
            *[F.sum(at[i] * at[j]).alias(f"p{i}_{j}") for i, j in pairs],
        ).collect()
    }
    if set(rows) != {0, 1}:
        return None
    sums, products = np.zeros((2, d)), np.zeros((2, d, d))
    for c in (0, 1):
        sums[c] = [rows[c][f"s{i}"] for i in range(d)]
        for i, j in pairs:
            products[c, i, j] = products[c, j, i] = rows[c][f"p{i}_{j}"]
    model = fit_discriminant([rows[c]["n"] for c in (0, 1)], sums, products)
    centre = F.round(_applied(lambda x: squash(model.log_ratio(x))), 1)
    return _calibrated(model, labelled.groupBy(centre.alias("centre"), "label").agg(F.count(F.lit(1)).alias("n")).toPandas())


def in_fold(id_column: Column, folds: int = 5) -> Column:
    """Whether an id belongs to the held-out fold."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds == 0


def _learn(measured: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> QuadraticDiscriminant | None:
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    known = known.filter(F.col("label").isin(0, 1) & ~in_fold(F.col("doc_id")))
    return train(measured.join(known, "doc_id").select("x", "label").checkpoint())


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QuadraticDiscriminant | None:
    """The model that `score_quality` scores with; None without examples of both labels."""
    checkpoint_dir(docs.sparkSession)
    return _learn(statistics_table(docs, id_col, text_col), labels, id_col, label_col)


def quality_score(text: Column, model: QuadraticDiscriminant | None) -> Column:
    """Column: the score of a text; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics_of(t) for t in texts])) if len(texts) else [], dtype=float)

    return scored(text)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Score every document's quality between 0 and 1.

    Learns from all rows of `labels` outside the held-out fold whose label is 0
    or 1 and whose id is in `docs`; a repeated label counts each time. Returns one row per
    input row: doc_id, held_out, score (higher: label 1 likelier) and predicted
    (1 from `threshold` on). Null and empty texts are scored from zero counts.
    Rows without an id are scored and never learnt from. Without examples of
    both labels every score is 0.5. Other columns are ignored. An empty table
    gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    measured = statistics_table(docs, id_col, text_col).checkpoint()
    model = _learn(measured, labels, id_col, label_col)
    score = F.lit(0.5) if model is None else _applied(model.score)
    return measured.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
