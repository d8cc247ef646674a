"""Model jobs: tune, compare, train, save and score tree models."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics, models, splits
from quarry.session import cut_lineage, input_key, load, output_path, run_path

SEED = 42


def _credit_split(spark: SparkSession, data_dir: str, label: str, with_amount: bool):
    rows = models.credit_rows(load(spark, data_dir, "loan_applicants"), label, with_amount)
    split = cut_lineage(splits.hash_split(rows, ["applicant_id"], 0.8, SEED))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _write_report(spark: SparkSession, name: str, report: dict, path: str | None) -> None:
    path = path or output_path(spark, "reports", name)
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string").write.mode("overwrite").json(path)


def credit_closure_tuning(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Random-forest depth x bins grid for credit closure, scored by validation accuracy."""
    train, test = _credit_split(spark, data_dir, "is_credit_closed", True)
    forest = models.RandomForestClassifier(seed=SEED)
    grid = [("maxDepth", [2, 3, 4, 5]), ("maxBins", [2, 3, 4])]
    fitted, scored = models.tune(models.credit_stages(True), forest, grid, models.accuracy_evaluator(), train, SEED)
    best = models.pick_best(scored, ["maxDepth", "maxBins"], larger_is_better=True)
    test_accuracy = models.accuracy(fitted.bestModel.transform(test))
    _write_report(spark, "credit_closure_tuning", {"best": scored[best][0], "test_accuracy": test_accuracy}, report)
    rows = [(p["maxDepth"], p["maxBins"], m, i == best) for i, (p, m) in enumerate(scored)]
    return spark.createDataFrame(rows, "max_depth int, max_bins int, accuracy double, is_best boolean")


def credit_amount_tuning(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Random-forest regressor depth x bins grid for credit amount, scored by validation RMSE."""
    train, test = _credit_split(spark, data_dir, "credit_amount", False)
    forest = models.forest_regressor(SEED)
    grid = [("maxDepth", [5, 6, 7, 8, 9]), ("maxBins", [4, 5, 6, 7])]
    fitted, scored = models.tune(models.credit_stages(False), forest, grid, models.rmse_evaluator(), train, SEED)
    best = models.pick_best(scored, ["maxDepth", "maxBins"], larger_is_better=False)
    test_rmse = models.rmse_evaluator().evaluate(fitted.bestModel.transform(test))
    _write_report(spark, "credit_amount_tuning", {"best": scored[best][0], "test_rmse": test_rmse}, report)
    rows = [(p["maxDepth"], p["maxBins"], m, i == best) for i, (p, m) in enumerate(scored)]
    return spark.createDataFrame(rows, "max_depth int, max_bins int, rmse double, is_best boolean")


def boosted_risk_tuning(
    spark: SparkSession, data_dir: str, model_path: str | None = None, report: str | None = None
) -> DataFrame:
    """Boosted-tree grid (depth, rounds, bins) by weighted F1; the winner's test metrics.

    The winning pipeline is saved with its stages and the parameters and
    metrics are written as a run report.
    """
    train, test = _credit_split(spark, data_dir, "is_credit_closed", True)
    gbt = models.boosted_classifier(SEED)
    grid = [("maxDepth", [3, 5]), ("maxIter", [20, 30]), ("maxBins", [16, 32])]
    fitted, scored = models.tune(models.credit_stages(True), gbt, grid, models.f1_evaluator(), train, SEED)
    best = models.pick_best(scored, ["maxDepth", "maxIter", "maxBins"], larger_is_better=True)
    params = scored[best][0]
    winner = fitted.bestModel
    winner.write().overwrite().save(model_path or output_path(spark, "models", "boosted_risk"))
    m = metrics.classification_metrics(winner.transform(test)).first()
    row = (params["maxDepth"], params["maxIter"], params["maxBins"], m["accuracy"], m["weighted_precision"],
           m["weighted_recall"], m["weighted_f1"])
    _write_report(spark, "boosted_risk_tuning", {"params": params, "metrics": m.asDict(),
                                                "stages": [type(s).__name__ for s in winner.stages]}, report)
    return spark.createDataFrame(
        [row],
        "max_depth int, max_iter int, max_bins int, accuracy double, weighted_precision double, "
        "weighted_recall double, weighted_f1 double",
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four classifier families trained on one split; test accuracy and error of each."""
    train, test = _credit_split(spark, data_dir, "is_credit_closed", True)
    rows = []
    for name, est in models.classifier_families(SEED).items():
        acc = models.accuracy(models.fit_pipeline(models.credit_stages(True), est, train).transform(test))
        rows.append((name, acc, 1.0 - acc))
    return spark.createDataFrame(rows, "model string, accuracy double, error double")


def credit_closure_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed credit closures per tenth of the applicants, ranked by a forest that never saw them."""
    rows = cut_lineage(models.credit_rows(load(spark, data_dir, "loan_applicants"), "is_credit_closed", True))
    forest = models.RandomForestClassifier(seed=SEED)
    scored = models.out_of_fold_scores(rows, "applicant_id", models.credit_stages(True), forest, folds=5, seed=SEED)
    return models.gains(scored, "applicant_id")


def session_forest_tuning(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Random-forest depth x bins x gain grid for the session bot classifier, scored by validation accuracy.

    The best model's parameters and its accuracy on the test sessions are written as a run report.
    """
    rows = models.session_rows(load(spark, data_dir, "bot_sessions"))
    split = cut_lineage(splits.hash_split(rows, ["session_id"], 0.8, SEED))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    grid = [("maxDepth", [2, 3, 4]), ("maxBins", [4, 5, 6]), ("minInfoGain", [0.05, 0.1, 0.15])]
    fitted, scored = models.tune(models.session_stages(), models.RandomForestClassifier(seed=SEED), grid, models.accuracy_evaluator(), train, SEED)
    best = models.pick_best(scored, [name for name, _ in grid], larger_is_better=True)
    found = {"best": scored[best][0], "test_accuracy": models.accuracy(fitted.bestModel.transform(test))}
    _write_report(spark, "session_forest_tuning", found, report)
    rows = [(p["maxDepth"], p["maxBins"], p["minInfoGain"], m, i == best) for i, (p, m) in enumerate(scored)]
    return spark.createDataFrame(rows, "max_depth int, max_bins int, min_info_gain double, accuracy double, is_best boolean")


def session_model_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "models", "session_bot", input_key(data_dir))


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save a fitted model as a new version below ``path``, then note it as the current one; returns the version."""
    version = uuid4().hex
    model.save(f"{path}/versions/{version}")
    published = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    published.coalesce(1).write.mode("append").parquet(f"{path}/published")
    return version


def current_model(spark: SparkSession, path: str) -> PipelineModel:
    """The model published last; one that is still being written is never read, and a missing one is an error."""
    latest = spark.read.parquet(f"{path}/published").agg(F.max_by("version", F.struct("published_at", "version"))).first()[0]
    return PipelineModel.load(f"{path}/versions/{latest}")


def bot_classifier_fit(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the session bot forest on about 80% of sessions, save it, report holdout accuracy."""
    rows = models.session_rows(load(spark, data_dir, "bot_sessions"))
    split = cut_lineage(splits.hash_split(rows, ["session_id"], 0.8, SEED))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model = models.fit_pipeline(models.session_stages(), models.session_forest(SEED), train)
    publish_model(spark, model, model_path or session_model_path(spark, data_dir))
    acc = models.accuracy(model.transform(test))
    n_train, n_test = train.count(), test.count()
    return spark.createDataFrame([(n_train, n_test, acc)], "n_train long, n_test long, accuracy double")


def bot_batch_score(
    spark: SparkSession, data_dir: str, model_path: str | None = None, out: str | None = None
) -> DataFrame:
    """Score every session with the current model and write (session_id, prediction) as Parquet.

    ``bot_classifier_fit`` publishes the model; without one the job fails.
    """
    model = current_model(spark, model_path or session_model_path(spark, data_dir))
    rows = models.session_rows(load(spark, data_dir, "bot_sessions"))
    out = out or run_path(spark, data_dir, "scores", "session_bot")
    model.transform(rows).select("session_id", "prediction").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
