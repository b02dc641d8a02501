"""Salary model: gradient-boosted regression trees on MLlib.

Features are five categories (indexed as unordered categories, unseen
values allowed) and two numbers. Training, cross-validation and prediction
are distributed MLlib jobs; only the fitted model and a few scalars reach
the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizan.operators.salary import PLAUSIBLE_MAX, PLAUSIBLE_MIN, salary_imputed_flag
from mizan.session import over_all_cores

CATEGORY_FEATURES = ["sector", "emirate", "seniority_band", "employment_type", "company_size_band"]
NUMERIC_FEATURES = ["skills_count", "is_mnc_num"]
FEATURE_NAMES = CATEGORY_FEATURES + ["skills_count", "is_mnc"]
MIN_TRAIN_ROWS = 30
OVERRIDE_MAE_CEILING = 8_000
FOLDS = 5
# With more training rows than this, trees are grown on rows merged by equal features.
SINGLE_ROWS = 50_000
# Growing trees takes thousands of short jobs; below this size a task costs more than its rows.
ROWS_PER_TASK = 150_000


@dataclass(frozen=True)
class ModelParams:
    """Boosting settings. MLlib scales each tree's step by 2 x step_size for
    squared error, so step_size 0.025 moves predictions like a learning
    rate of 0.05 in the usual formulation."""

    trees: int = 300
    step_size: float = 0.025
    max_depth: int = 4
    min_rows_per_leaf: int = 5
    subsample: float = 0.8
    seed: int = 42
    cv_parallelism: int = 5


def model_features(jobs: DataFrame) -> DataFrame:
    """Feature columns beside the stored ones (prefixed f_ so nothing stored is altered)."""
    def category(name: str) -> Column:
        col = F.col(name) if name in jobs.columns else F.lit(None).cast("string")
        return F.when(F.coalesce(col, F.lit("")) == "", F.lit("Unknown")).otherwise(col)

    skills = F.col("skills_count") if "skills_count" in jobs.columns else F.lit(None)
    mnc = F.col("is_mnc") if "is_mnc" in jobs.columns else F.lit(None)
    return jobs.withColumns(
        {
            **{f"f_{c}": category(c) for c in CATEGORY_FEATURES},
            "f_skills_count": F.coalesce(skills.cast("int"), F.lit(0)),
            "f_is_mnc_num": F.when(mnc == F.lit(True), 1).otherwise(0),
        }
    )


def salary_diagnostics(jobs: DataFrame) -> DataFrame:
    """Per salary source: rows, smallest positive and largest salary, rows without salary."""
    s = F.col("salary_aed_monthly")
    return (
        jobs.filter(F.col("salary_source").isNotNull())
        .groupBy("salary_source")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(F.when(s > 0, s)).alias("min_positive_salary"),
            F.max(s).alias("max_salary"),
            F.count_if(s.isNull() | (s == 0)).alias("zero_salary_rows"),
        )
    )


def row_roles(jobs: DataFrame, override: bool = False) -> DataFrame:
    """Adds role: 'train', 'target' or 'none'."""
    s = F.col("salary_aed_monthly")
    train = (F.col("salary_source") == "reported") & (s >= PLAUSIBLE_MIN) & (s <= PLAUSIBLE_MAX)
    if override:
        target = F.coalesce(F.col("salary_source").startswith("imputed"), F.lit(False))
    else:
        target = s.isNull() | (s == 0)
    return jobs.withColumn(
        "role", F.when(F.coalesce(train, F.lit(False)), "train").when(target, "target").otherwise("none")
    )


def role_counts(roles: DataFrame) -> tuple[int, int]:
    """(train rows, target rows) from one aggregate."""
    row = roles.agg(
        F.count_if(F.col("role") == "train").alias("t"), F.count_if(F.col("role") == "target").alias("g")
    ).first()
    return int(row["t"]), int(row["g"])


def model_runs(train_rows: int, target_rows: int) -> bool:
    return train_rows >= MIN_TRAIN_ROWS and target_rows > 0


def fold_column(job_id: Column, folds: int = FOLDS) -> Column:
    """Deterministic fold of a row from a hash of its job_id."""
    return F.pmod(F.xxhash64(job_id), F.lit(folds)).cast("int")


def _max_categories(train: DataFrame) -> int:
    row = train.agg(*[F.count_distinct(F.col(f"f_{c}")).alias(c) for c in CATEGORY_FEATURES]).first()
    return max([int(v or 0) for v in row] + [1])


def feature_stages() -> list:
    """Category indexers (unordered, unseen values kept) and the feature assembler."""
    indexers = [
        StringIndexer(
            inputCol=f"f_{c}", outputCol=f"i_{c}", handleInvalid="keep", stringOrderType="alphabetAsc"
        )
        for c in CATEGORY_FEATURES
    ]
    assembler = VectorAssembler(
        inputCols=[f"i_{c}" for c in CATEGORY_FEATURES] + [f"f_{c}" for c in NUMERIC_FEATURES], outputCol="features"
    )
    return [*indexers, assembler]


def booster(params: ModelParams, max_bins: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features",
        labelCol="salary_aed_monthly",
        weightCol="weight",
        predictionCol="prediction",
        maxIter=params.trees,
        stepSize=params.step_size,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_rows_per_leaf,
        subsamplingRate=params.subsample,
        seed=params.seed,
        maxBins=max(32, max_bins + 1),
        lossType="squared",
    )


def training_rows(jobs: DataFrame) -> DataFrame:
    return model_features(row_roles(jobs)).filter(F.col("role") == "train")


def tree_tasks(rows: int) -> int:
    """Tasks for each level of a tree: as many as its rows need, however many cores or input files there are."""
    return max(1, -(-rows // ROWS_PER_TASK))


def weighted_rows(train: DataFrame, single_rows: int | None = None) -> DataFrame:
    """(_fold, features, salary_aed_monthly, weight) that tell the booster all that the training rows do.

    Trees grown for squared error only use sums of salaries and counts, so rows
    with equal features can stand as their mean salary, weighted by their number.
    Beyond `single_rows` rows (SINGLE_ROWS) they do, which bounds the work of each tree by the
    variety of the features. Rows with equal features are dealt into several parts
    where the features are few, so that subsampling and the least leaf size still see many rows.
    """
    single_rows = SINGLE_ROWS if single_rows is None else single_rows
    names = ["_fold", *[f"f_{c}" for c in CATEGORY_FEATURES + NUMERIC_FEATURES]]
    salary = F.col("salary_aed_monthly")
    counts = train.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(*names).alias("kinds")).first()
    if counts["n"] <= single_rows:
        return train.select(*names, salary, F.lit(1.0).alias("weight")).coalesce(tree_tasks(counts["n"]))
    part = F.pmod(F.xxhash64(F.lit("part"), "job_id"), F.lit(max(1, single_rows // counts["kinds"])))
    merged = train.groupBy(*names, part.alias("_part")).agg(F.avg(salary).alias("salary_aed_monthly"), F.count(F.lit(1)).cast("double").alias("weight"))
    return merged.drop("_part").repartition(tree_tasks(max(single_rows, counts["kinds"])))


def fit_rows(rows: DataFrame, single_rows: int | None = None) -> Callable[[int | None], DataFrame]:
    """Gives, for a fold to leave out (or None), the weighted rows that a fit needs.

    A fit does not care which folds its rows come from. Where the variety of the features
    leaves more than `single_rows` rows (SINGLE_ROWS), those with equal features are merged across folds too.
    """
    names = [f"f_{c}" for c in CATEGORY_FEATURES + NUMERIC_FEATURES]
    many = rows.count() > (SINGLE_ROWS if single_rows is None else single_rows)
    tasks = tree_tasks(rows.select(*names).distinct().count()) if many else 0

    def without(fold: int | None) -> DataFrame:
        kept = rows if fold is None else rows.filter(F.col("_fold") != fold)
        if not many:
            return kept.select(*names, "salary_aed_monthly", "weight")
        weight = F.sum("weight")
        mean = F.sum(F.col("salary_aed_monthly") * F.col("weight")) / weight
        return kept.groupBy(*names).agg(mean.alias("salary_aed_monthly"), weight.alias("weight")).repartition(tasks)

    return without


def with_predictions(fitted: PipelineModel, rows: DataFrame) -> DataFrame:
    """Feature rows with their prediction.

    Hundreds of trees cost far more than a join, so rows with equal features go through them once.
    """
    names = [f"f_{c}" for c in CATEGORY_FEATURES + NUMERIC_FEATURES]
    kinds = over_all_cores(rows.select(*names).distinct())
    return rows.join(fitted.transform(kinds).select(*names, "prediction"), names)


def fit_with_cv(
    train: DataFrame, params: ModelParams = ModelParams(), folds: int = FOLDS, final: bool = True, error: bool = True
) -> tuple[PipelineModel | None, float | None]:
    """Final model on all training rows and the mean of the fold MAEs, each only if asked for.

    Folds come from a hash of job_id. The category indexers are fitted once
    on all training rows (they see category names, never salaries) and the
    merged rows are cached (see weighted_rows and fit_rows); the final fit and the fold fits are then
    independent boosting jobs submitted together from a thread pool, so each
    tree's small jobs interleave instead of waiting for one another. Errors are
    those of single held-out rows.
    """
    from concurrent.futures import ThreadPoolExecutor

    names = [f"f_{c}" for c in CATEGORY_FEATURES + NUMERIC_FEATURES]
    data = train.select("job_id", "salary_aed_monthly", *names, fold_column(F.col("job_id"), folds).alias("_fold")).cache()
    rows = weighted_rows(data).cache()
    rows_without = fit_rows(rows)
    max_bins = _max_categories(rows)
    prep = Pipeline(stages=feature_stages()).fit(rows)
    evaluator = RegressionEvaluator(labelCol="salary_aed_monthly", predictionCol="prediction", metricName="mae")

    def fitted_without(k: int | None) -> GBTRegressionModel | None:
        vectors = prep.transform(rows_without(k)).select("features", "salary_aed_monthly", "weight").cache()
        fitted = None if vectors.isEmpty() else booster(params, max_bins).fit(vectors)
        vectors.unpersist()
        return fitted

    def fold_mae(k: int) -> float | None:
        held = data.filter(F.col("_fold") == k)
        fitted = None if held.isEmpty() else fitted_without(k)
        return float(evaluator.evaluate(with_predictions(PipelineModel([*prep.stages, fitted]), held))) if fitted else None

    with ThreadPoolExecutor(max_workers=max(1, params.cv_parallelism) + 1) as pool:
        whole = pool.submit(fitted_without, None) if final else None
        maes = [m for m in pool.map(fold_mae, range(folds if error else 0)) if m is not None]
        fitted = PipelineModel(stages=[*prep.stages, whole.result()]) if whole else None
    rows.unpersist()
    data.unpersist()
    if error and not maes:
        raise ValueError("no fold had both training and held-out rows")
    return fitted, sum(maes) / len(maes) if error else None


def cross_validated_mae(train: DataFrame, params: ModelParams = ModelParams(), folds: int = FOLDS) -> float:
    """Mean over folds of the held-out mean absolute error; folds by job_id hash."""
    return fit_with_cv(train, params, folds, final=False)[1]


def confidence_from_mae(cv_mae: float) -> float:
    """90 - 90 x MAE / 200,000, clipped to 50..90, one decimal (half away from zero)."""
    from decimal import ROUND_HALF_UP, Decimal

    raw = 90 - 90 * Decimal(repr(float(cv_mae))) / Decimal(200_000)
    raw = min(Decimal(90), max(Decimal(50), raw))
    return float(raw.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def clipped_prediction(pred: Column) -> Column:
    """Prediction clipped to the plausible range and rounded to a whole number."""
    return F.bround(F.least(F.greatest(pred, F.lit(float(PLAUSIBLE_MIN))), F.lit(float(PLAUSIBLE_MAX))), 0)


def predict_targets(model: PipelineModel, jobs: DataFrame, override: bool = False) -> DataFrame:
    """(job_id, predicted_salary) for every target row."""
    targets = model_features(row_roles(jobs, override)).filter(F.col("role") == "target")
    return with_predictions(model, targets).select("job_id", clipped_prediction(F.col("prediction")).alias("predicted_salary"))


def apply_predictions(
    jobs: DataFrame, predictions: DataFrame, label: str, confidence: float, only_imputed: bool = False
) -> DataFrame:
    """Write predictions into the salary columns of target rows; others unchanged."""
    p = predictions.alias("p")
    joined = jobs.alias("j").join(p, F.col("j.job_id") == F.col("p.job_id"), "left")
    hit = F.col("p.predicted_salary").isNotNull()
    cols = []
    for c in jobs.columns:
        if c == "salary_aed_monthly":
            cols.append(F.when(hit, F.col("p.predicted_salary")).otherwise(F.col("j.salary_aed_monthly")).alias(c))
        elif c == "salary_source":
            cols.append(F.when(hit, F.lit(label)).otherwise(F.col("j.salary_source")).alias(c))
        elif c == "salary_imputed_flag":
            cols.append(F.when(hit, F.lit(True)).otherwise(F.col("j.salary_imputed_flag")).alias(c))
        elif c == "confidence_score":
            cols.append(F.when(hit, F.lit(confidence)).otherwise(F.col("j.confidence_score")).alias(c))
        else:
            cols.append(F.col(f"j.{c}"))
    out = joined.select(*cols)
    if "salary_imputed_flag" not in jobs.columns:
        out = out.withColumn("salary_imputed_flag", salary_imputed_flag(F.col("salary_source")))
    return out


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) of the fitted trees, in feature order; sums to 1."""
    gbt = model.stages[-1]
    values = gbt.featureImportances.toArray().tolist()
    total = sum(values)
    if total > 0:
        values = [v / total for v in values]
    return list(zip(FEATURE_NAMES, values))
