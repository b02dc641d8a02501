"""Salary model: laws of the fitted model and exact checks of the label and gate logic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mizan.operators import model
from mizan.plans import salaries
from mizan.sources.tables import read_table


def test_confidence_from_mae():
    assert model.confidence_from_mae(0) == 90.0
    assert model.confidence_from_mae(8000) == 86.4
    assert model.confidence_from_mae(100000) == 50.0
    assert model.confidence_from_mae(250000) == 50.0


def test_predictions_are_written_only_to_targets(spark):
    jobs = spark.createDataFrame(
        [("a", 0.0, "missing", True, 0.0), ("b", 9000.0, "reported", False, 100.0), ("c", 0.0, "missing", True, 0.0)],
        "job_id string, salary_aed_monthly double, salary_source string, salary_imputed_flag boolean, confidence_score double",
    )
    preds = spark.createDataFrame([("a", 2000.0), ("c", 200000.0)], "job_id string, predicted_salary double")
    out = {r["job_id"]: r for r in model.apply_predictions(jobs, preds, "imputed_model", 86.4).collect()}
    assert (out["a"]["salary_aed_monthly"], out["a"]["salary_source"], out["a"]["confidence_score"]) == (2000.0, "imputed_model", 86.4)
    assert out["b"]["salary_source"] == "reported" and out["b"]["confidence_score"] == 100.0
    assert out["c"]["salary_imputed_flag"] is True


def test_clipping_and_rounding(spark):
    df = spark.createDataFrame([(1.0,), (2500.5,), (2501.5,), (1e9,)], "p double")
    got = [r[0] for r in df.select(model.clipped_prediction(F.col("p"))).collect()]
    assert got == [2000.0, 2500.0, 2502.0, 200000.0]


def test_roles_and_gate(spark):
    rows = [(f"t{i}", 5000.0 + i, "reported") for i in range(29)] + [("g", 0.0, "missing"), ("i", 7000.0, "imputed_peer_L1")]
    jobs = spark.createDataFrame(rows, "job_id string, salary_aed_monthly double, salary_source string")
    train, targets = model.role_counts(model.row_roles(jobs))
    assert (train, targets) == (29, 1) and not model.model_runs(train, targets)
    over = {r["job_id"]: r["role"] for r in model.row_roles(jobs, override=True).collect()}
    assert over["i"] == "target" and over["g"] == "none"


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return salaries.trained_model(spark, sf001)


def _median_error(train):
    """Mean absolute error, over the model's folds, of predicting the median of the other folds."""
    train = train.withColumn("_fold", model.fold_column(F.col("job_id"))).cache()
    errors = []
    for k in range(model.FOLDS):
        median = train.filter(F.col("_fold") != k).agg(F.percentile("salary_aed_monthly", 0.5)).first()[0]
        held = train.filter(F.col("_fold") == k)
        errors.append(held.agg(F.avg(F.abs(F.col("salary_aed_monthly") - F.lit(median)))).first()[0])
    return sum(errors) / len(errors)


def test_error_stays_near_that_of_the_median(trained):
    _, cv_mae, jobs = trained
    assert 0 < cv_mae <= 1.3 * _median_error(model.training_rows(jobs))


def test_model_learns_salaries_that_follow_from_the_sector(spark, sf001):
    """On postings whose salary is set by sector for the test; fewer trees suffice for that."""
    jobs = read_table(spark, sf001, "jobs").withColumn(
        "salary_aed_monthly",
        F.when(F.col("salary_aed_monthly") > 0, 5000.0 + F.pmod(F.xxhash64("sector"), F.lit(40)) * 1000.0).otherwise(0.0),
    )
    train = model.training_rows(jobs).cache()
    assert model.cross_validated_mae(train, model.ModelParams(trees=60)) < 0.5 * _median_error(train)


def test_rows_with_equal_features_are_merged_with_their_weight(spark, sf001):
    train = model.training_rows(read_table(spark, sf001, "jobs")).withColumn("_fold", model.fold_column(F.col("job_id")))
    copies = train.crossJoin(spark.range(40)).withColumn("job_id", F.concat_ws("-", "job_id", "id")).cache()
    few = copies.withColumns({f"f_{c}": F.lit("x") for c in model.CATEGORY_FEATURES} | {"f_skills_count": F.lit(1)})
    for rows in (copies, few):
        merged = model.weighted_rows(rows, single_rows=2_000).cache()
        assert merged.count() < rows.count() / 5
        sums = merged.groupBy("_fold").agg(F.sum("weight"), F.round(F.sum(F.col("weight") * F.col("salary_aed_monthly"))))
        assert {tuple(r) for r in sums.collect()} == {
            tuple(r) for r in rows.groupBy("_fold").agg(F.count("*").cast("double"), F.round(F.sum("salary_aed_monthly"))).collect()
        }
    # Of few features, many parts remain to draw from.
    assert merged.count() > 1_000
    assert model.weighted_rows(train).count() == train.count()


def test_a_fit_merges_rows_with_equal_features_across_folds(spark, sf001):
    train = model.training_rows(read_table(spark, sf001, "jobs")).withColumn("_fold", model.fold_column(F.col("job_id")))
    copies = train.crossJoin(spark.range(40)).withColumn("_fold", F.pmod(F.col("id"), F.lit(5)).cast("int"))
    rows = model.weighted_rows(copies, single_rows=100).cache()
    names = [f"f_{c}" for c in model.CATEGORY_FEATURES + model.NUMERIC_FEATURES]
    sums = lambda r: tuple(r.agg(F.sum("weight"), F.round(F.sum(F.col("weight") * F.col("salary_aed_monthly")))).first())
    for fold, kept in ((None, rows), (2, rows.filter("_fold <> 2"))):
        merged = model.fit_rows(rows, single_rows=100)(fold)
        assert merged.count() == kept.select(*names).distinct().count() < kept.count()
        assert sums(merged) == sums(kept)
        assert model.fit_rows(rows)(fold).count() == kept.count()


def test_tasks_of_a_tree_follow_its_rows_not_the_cores(spark, sf001, monkeypatch):
    train = model.training_rows(read_table(spark, sf001, "jobs")).withColumn("_fold", model.fold_column(F.col("job_id")))
    train = train.repartition(6).cache()
    assert model.weighted_rows(train).rdd.getNumPartitions() == 1
    assert model.weighted_rows(train, single_rows=100).rdd.getNumPartitions() == 1
    monkeypatch.setattr(model, "ROWS_PER_TASK", 100)
    merged = model.weighted_rows(train, single_rows=100)
    assert merged.rdd.getNumPartitions() >= merged.count() / 100 > 1


def test_error_is_that_of_single_rows_after_merging(spark, sf001, monkeypatch):
    train = model.training_rows(read_table(spark, sf001, "jobs"))
    params = model.ModelParams(trees=10)
    single = model.cross_validated_mae(train, params)
    monkeypatch.setattr(model, "SINGLE_ROWS", 100)
    assert abs(model.cross_validated_mae(train, params) / single - 1) < 0.1


def test_rows_with_equal_features_go_through_the_trees_once(spark, sf001):
    jobs = read_table(spark, sf001, "jobs")
    fitted, _ = model.fit_with_cv(model.training_rows(jobs), model.ModelParams(trees=3), error=False)
    seen = []

    class Counted:
        def transform(self, rows):
            seen.append(rows.count())
            return fitted.transform(rows)

    copies = jobs.crossJoin(spark.range(20)).withColumn("job_id", F.concat_ws("-", "job_id", "id"))
    targets = model.model_features(model.row_roles(copies, override=True)).filter("role = 'target'")
    expected = fitted.transform(targets).select("job_id", model.clipped_prediction(F.col("prediction")))
    got = model.predict_targets(Counted(), copies, override=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert 0 < seen[0] <= targets.count() / 20


def test_fold_errors_use_one_prediction_for_rows_with_equal_features(spark, sf001, monkeypatch):
    train = model.training_rows(read_table(spark, sf001, "jobs"))
    copies = train.crossJoin(spark.range(20)).withColumn("job_id", F.concat_ws("-", "job_id", "id"))
    predict, sizes = model.with_predictions, []

    def counted(fitted, rows):
        predicted = predict(fitted, rows)
        sizes.append((rows.count(), predicted.count()))
        return predicted

    monkeypatch.setattr(model, "with_predictions", counted)
    assert model.cross_validated_mae(copies, model.ModelParams(trees=2)) > 0
    assert len(sizes) == model.FOLDS and all(held == predicted for held, predicted in sizes)
    assert sum(held for held, _ in sizes) == copies.count()


def test_the_stage_keeps_no_copy_of_the_postings_in_memory(spark, sf001):
    jobs = read_table(spark, sf001, "jobs").limit(20)
    _, summary = salaries.model_stage(jobs)
    assert summary["mode"] == "skipped"
    level = model.row_roles(jobs).storageLevel
    assert not level.useMemory and not level.useDisk


def test_importances_rank_seven_features(spark, sf001, trained):
    rows = salaries.feature_importances_job(spark, sf001).collect()
    assert sorted(r["feature"] for r in rows) == sorted(model.FEATURE_NAMES)
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-6
    assert sorted(r["rank"] for r in rows) == list(range(1, 8))
    assert all(r["importance"] >= 0 for r in rows)


def test_model_impute_labels_every_target(spark, sf001, trained):
    out = salaries.model_impute_job(spark, sf001)
    jobs = read_table(spark, sf001, "jobs").select(
        "job_id", F.col("salary_source").alias("s0"), F.col("salary_aed_monthly").alias("v0"),
        F.col("confidence_score").alias("c0"),
    )
    j = out.join(jobs, "job_id")
    targets = j.filter(F.col("v0").isNull() | (F.col("v0") == 0))
    assert targets.count() > 0
    assert targets.filter(F.col("salary_source") != "imputed_model").count() == 0
    assert targets.filter(~F.col("salary_aed_monthly").between(2000, 200000)).count() == 0
    assert targets.select("confidence_score").distinct().count() == 1
    others = j.filter(F.col("v0") > 0)
    assert others.filter(
        (F.col("salary_source") != F.col("s0")) | (F.col("salary_aed_monthly") != F.col("v0"))
    ).count() == 0


def test_override_never_touches_reported_or_missing(spark, sf001, trained):
    out = salaries.model_override_job(spark, sf001)
    jobs = read_table(spark, sf001, "jobs").select(
        "job_id", F.col("salary_source").alias("s0"), F.col("salary_aed_monthly").alias("v0")
    )
    j = out.join(jobs, "job_id")
    assert j.filter(F.col("s0").isin("reported", "missing") & (F.col("salary_aed_monthly") != F.col("v0"))).count() == 0
    _, cv_mae, _ = trained
    changed = j.filter(
        (F.col("salary_source") != F.col("s0")) | ~F.col("salary_aed_monthly").eqNullSafe(F.col("v0"))
    ).count()
    if cv_mae > model.OVERRIDE_MAE_CEILING:
        assert changed == 0
    else:
        assert changed > 0
