"""Jobs filling and modelling salaries over the warehouse postings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml import PipelineModel

from mizan.operators import intervals, model, salary, warehouse
from mizan.operators.reports import as_of_literal
from mizan.plans import pipeline
from mizan.plans.params import REPORT_AS_OF, RUN_ID
from mizan.session import new_run_dir, warehouse_dir
from mizan.sources.tables import benchmark_table, read_table


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "jobs")


def _benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmark_table(spark.read.parquet(f"{data_dir.rstrip('/')}/salary_benchmarks.parquet"))


def peer_median_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    label, cols = salary.PEER_LEVELS[0]
    work = salary.with_salary_basis(_jobs(spark, data_dir)).select(
        "job_id", *cols, "salary_aed_monthly", "salary_source"
    )
    return salary.peer_median_fill(work, cols, label).select("job_id", "salary_aed_monthly", "salary_source")


def peer_median_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    result = salary.peer_median_cascade(_jobs(spark, data_dir), _benchmarks(spark, data_dir))
    return result.postings.select("job_id", "salary_aed_monthly", "salary_source")


def imputation_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of peer-median fills on known salaries, level by level."""
    return salary.imputation_backtest(_jobs(spark, data_dir))


def benchmark_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    peers = salary.peer_median_cascade(_jobs(spark, data_dir), benchmarks=None).postings
    remaining = peers.filter(~(F.col("salary_aed_monthly") > 0))
    filled = salary.benchmark_fill(remaining, _benchmarks(spark, data_dir))
    return filled.select("job_id", "salary_aed_monthly", "salary_source")


def reconcile_salary_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _jobs(spark, data_dir).select(
        "job_id", salary.reconcile_salary_source(F.col("salary_aed_monthly"), F.col("salary_source")).alias("salary_source")
    )


def salary_confidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _jobs(spark, data_dir).select(
        "job_id",
        salary.salary_imputed_flag(F.col("salary_source")).alias("salary_imputed_flag"),
        salary.salary_confidence(F.col("salary_source")).alias("confidence_score"),
    )


def model_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = model.model_features(_jobs(spark, data_dir))
    return feats.select(
        "job_id",
        *[F.col(f"f_{c}").alias(c) for c in model.CATEGORY_FEATURES],
        F.col("f_skills_count").alias("skills_count"),
        F.col("f_is_mnc_num").alias("is_mnc_num"),
    )


def salary_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.salary_diagnostics(_jobs(spark, data_dir))


def model_row_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    roles = model.row_roles(_jobs(spark, data_dir)).select("job_id", "role").cache()
    train, targets = model.role_counts(roles)
    return roles.withColumn("runs", F.lit(model.model_runs(train, targets)))


def _fingerprint(spark: SparkSession, path: str, params: model.ModelParams) -> str:
    """Key of a training input and its settings: file names, sizes and times, plus params."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    raw = "|".join(sorted(parts)) + "|" + repr(params)
    return hashlib.sha1(raw.encode()).hexdigest()[:20]


def trained_model(
    spark: SparkSession,
    data_dir: str,
    params: model.ModelParams = model.ModelParams(),
    final: bool = True,
    error: bool = True,
) -> tuple[PipelineModel | None, float | None, DataFrame]:
    """Fitted model and cross-validated MAE for a data folder's postings, each only if asked for.

    Both are saved under the warehouse folder keyed by a fingerprint of the
    training table and the settings; later calls reload the saved model
    instead of fitting again.
    """
    jobs = _jobs(spark, data_dir)
    store = f"{warehouse_dir(spark)}/salary_models/{_fingerprint(spark, data_dir.rstrip('/') + '/jobs.parquet', params)}"
    model_path, mae_path = f"{store}/model", f"{store}/cv_mae"
    fit = final and not warehouse.path_exists(spark, f"{model_path}/stages")
    validate = error and not warehouse.path_exists(spark, f"{mae_path}/_SUCCESS")
    if fit or validate:
        train = model.training_rows(jobs)
        fitted, cv_mae = model.fit_with_cv(train, params, final=fit, error=validate)
        if fit:
            fitted.write().overwrite().save(model_path)
        if validate:
            spark.createDataFrame([(cv_mae,)], "cv_mae double").coalesce(1).write.mode("overwrite").parquet(mae_path)
    return (
        PipelineModel.load(model_path) if final else None,
        float(spark.read.parquet(mae_path).first()["cv_mae"]) if error else None,
        jobs,
    )


def fit_salary_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits (or reloads) the saved model, then predicts every target posting."""
    fitted, _, jobs = trained_model(spark, data_dir, error=False)
    return model.predict_targets(fitted, jobs)


def cross_validated_mae_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cv_mae, _ = trained_model(spark, data_dir, final=False)
    return spark.createDataFrame([(cv_mae,)], "cv_mae double")


def feature_importances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted, _, _ = trained_model(spark, data_dir, error=False)
    ranked = sorted(model.feature_importances(fitted), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame(
        [(name, float(imp), i + 1) for i, (name, imp) in enumerate(ranked)], "feature string, importance double, rank int"
    )


IMPUTE_COLUMNS = ["job_id", "salary_aed_monthly", "salary_source", "salary_imputed_flag", "confidence_score"]


def model_stage(
    jobs: DataFrame,
    override: bool = False,
    params: model.ModelParams = model.ModelParams(),
    trained: tuple[PipelineModel, float] | None = None,
):
    """Diagnostics, roles, cross-validation, fit and prediction over one batch.

    Returns (rewritten postings, summary dict). With override, earlier
    imputations are replaced only when cv_mae is within the ceiling. A
    model already fitted on the same training rows can be passed in.
    """
    roles = model.row_roles(jobs, override)
    train_rows, target_rows = model.role_counts(roles)
    runs = model.model_runs(train_rows, target_rows)
    summary = {
        "runs": runs, "train_rows": train_rows, "target_rows": target_rows, "cv_mae": None, "model_confidence": None,
        "mode": ("override" if override else "impute") if runs else "skipped",
    }
    if not runs:
        return jobs, summary
    if trained is None:
        train = model.model_features(roles).filter(F.col("role") == "train")
        fitted, cv_mae = model.fit_with_cv(train, params)
    else:
        fitted, cv_mae = trained
    summary["cv_mae"] = cv_mae
    confidence = model.confidence_from_mae(cv_mae)
    summary["model_confidence"] = confidence
    if override and cv_mae > model.OVERRIDE_MAE_CEILING:
        return jobs, summary
    preds = model.predict_targets(fitted, jobs, override)
    label = "imputed_model_override" if override else "imputed_model"
    return model.apply_predictions(jobs, preds, label, confidence), summary


def _stage(spark: SparkSession, data_dir: str, override: bool = False):
    jobs = _jobs(spark, data_dir)
    roles = model.row_roles(jobs, override)
    if not model.model_runs(*model.role_counts(roles)):
        return model_stage(jobs, override)
    fitted, cv_mae, _ = trained_model(spark, data_dir)
    return model_stage(jobs, override, trained=(fitted, cv_mae))


def model_impute_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = _stage(spark, data_dir)
    return out.select(*IMPUTE_COLUMNS)


def model_override_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = _stage(spark, data_dir, override=True)
    return out.select(*IMPUTE_COLUMNS)


def salary_model_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole model stage; writes the rewritten postings and returns the summary row."""
    out, s = _stage(spark, data_dir)
    path = new_run_dir(spark, "model_stage")
    out.write.parquet(f"{path}/jobs")
    written = spark.read.parquet(f"{path}/jobs")
    counts = written.agg(
        F.count_if(F.col("salary_source") == "imputed_model").alias("imputed_rows"),
        F.round(
            F.try_divide(F.count_if(F.col("salary_aed_monthly") > 0).cast("decimal(20,0)") * 100, F.count(F.lit(1))), 1
        ).cast("double").alias("salary_coverage_pct"),
    ).first()
    row = (
        bool(s["runs"]), int(s["train_rows"]), int(s["target_rows"]),
        int(counts["imputed_rows"]) if s["runs"] else 0,
        s["cv_mae"], s["model_confidence"], counts["salary_coverage_pct"],
    )
    summary = spark.createDataFrame(
        [row],
        "runs boolean, train_rows bigint, target_rows bigint, imputed_rows bigint, cv_mae double, "
        "model_confidence double, salary_coverage_pct double",
    )
    tags = read_table(spark, data_dir, "job_skills")
    profile = pipeline.run_profile(written, tags, RUN_ID, as_of_literal(REPORT_AS_OF)).withColumns(pipeline.model_figures(s))
    profile.write.json(f"{path}/run_profile")
    return summary


def salary_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A pay range for each posting, whether its salary is known or missing."""
    return intervals.salary_intervals(read_table(spark, data_dir, "jobs"))
