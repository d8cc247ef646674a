"""Model pipelines: indexing, assembling, tree ensembles, tuning and scoring.

Everything is a Spark ML ``Pipeline``, so indexers are fitted on the
training part only and travel with the model when it is saved.  Tuning uses
``TrainValidationSplit`` over a parameter grid, fitting candidates in
parallel; every candidate's validation metric is returned as a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranks import numbered

# Features of the credit models, in order; categorical ones are indexed first.
CREDIT_FEATURES = [
    "age", "sex_index", "married_index", "salary", "successfully_credit_completed",
    "credit_completed_amount", "active_credits", "active_credits_amount",
]
CREDIT_INPUTS = [
    "age", "sex", "married", "salary", "successfully_credit_completed",
    "credit_completed_amount", "active_credits", "active_credits_amount",
]

# Features of the session bot classifier, in order.
SESSION_FEATURES = [
    "user_type_index", "duration", "platform_index", "item_info_events",
    "select_item_events", "make_order_events", "events_per_min",
]
NULL_CATEGORY = "<null>"


def credit_rows(applicants: DataFrame, label: str, with_credit_amount: bool) -> DataFrame:
    """Applicants with every feature present; married as 0/1."""
    inputs = CREDIT_INPUTS + (["credit_amount"] if with_credit_amount else [])
    rows = applicants.select("applicant_id", *inputs, F.col(label).alias("label"))
    rows = rows.withColumn("married", F.col("married").cast("int")).withColumn("label", F.col("label").cast("double"))
    return rows.na.drop(subset=inputs + ["label"])


def credit_stages(with_credit_amount: bool) -> list:
    """Indexers for sex and married (frequency order, ties alphabetical) and the assembler."""
    features = CREDIT_FEATURES + (["credit_amount"] if with_credit_amount else [])
    return [
        StringIndexer(inputCol="sex", outputCol="sex_index", stringOrderType="frequencyDesc"),
        StringIndexer(inputCol="married", outputCol="married_index", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=features, outputCol="features"),
    ]


def session_rows(sessions: DataFrame) -> DataFrame:
    """Sessions with a NULL platform made a category of its own, label as double."""
    return sessions.withColumn("platform", F.coalesce(F.col("platform"), F.lit(NULL_CATEGORY))).withColumn(
        "label", F.col("is_bot").cast("double")
    )


def session_stages() -> list:
    """Indexers (unseen categories get their own index) and the assembler.

    Category indexes enter the forest as ordered numbers, so a category seen
    only at scoring time never exceeds the configured bin count.
    """
    return [
        StringIndexer(inputCol="user_type", outputCol="user_type_cat", stringOrderType="frequencyDesc", handleInvalid="keep"),
        StringIndexer(inputCol="platform", outputCol="platform_cat", stringOrderType="frequencyDesc", handleInvalid="keep"),
        SQLTransformer(
            statement="SELECT *, CAST(user_type_cat AS DOUBLE) AS user_type_index, "
            "CAST(platform_cat AS DOUBLE) AS platform_index FROM __THIS__"
        ),
        VectorAssembler(inputCols=SESSION_FEATURES, outputCol="features"),
    ]


def session_forest(seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(maxDepth=2, maxBins=4, minInfoGain=0.05, seed=seed)


def fit_pipeline(stages: list, estimator, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=stages + [estimator]).fit(train)


def accuracy(predictions: DataFrame) -> float:
    return MulticlassClassificationEvaluator(metricName="accuracy").evaluate(predictions)


def tune(
    stages: list,
    estimator,
    grid: list[dict],
    evaluator,
    train: DataFrame,
    seed: int,
    parallelism: int = 4,
):
    """TrainValidationSplit over ``grid``; returns (fitted split model, [(params, metric)]).

    Of equally good candidates the first in the grid's order wins, so a grid of rising values and
    ``pick_best`` name the same one as the fitted ``bestModel``.
    """
    builder = ParamGridBuilder()
    for param, values in grid:
        builder = builder.addGrid(getattr(estimator, param), values)
    maps = builder.build()
    tvs = TrainValidationSplit(
        estimator=Pipeline(stages=stages + [estimator]),
        estimatorParamMaps=maps,
        evaluator=evaluator,
        trainRatio=0.8,
        seed=seed,
        parallelism=parallelism,
    )
    model = tvs.fit(train)
    scored = []
    for pm, metric in zip(maps, model.validationMetrics):
        scored.append(({p.name: v for p, v in pm.items()}, float(metric)))
    return model, scored


def pick_best(scored: list, keys: list[str], larger_is_better: bool) -> int:
    """Index of the best candidate; ties go to smaller values of ``keys`` in order."""
    def rank(i):
        params, metric = scored[i]
        return ((-metric if larger_is_better else metric), *[params[k] for k in keys])

    return min(range(len(scored)), key=rank)


def classifier_families(seed: int) -> dict:
    """The four classifier families compared on one split; boosting is limited to 10 rounds."""
    return {
        "logistic_regression": LogisticRegression(),
        "decision_tree": DecisionTreeClassifier(seed=seed),
        "random_forest": RandomForestClassifier(seed=seed),
        "gradient_boosted_trees": GBTClassifier(maxIter=10, seed=seed),
    }


def forest_regressor(seed: int) -> RandomForestRegressor:
    return RandomForestRegressor(seed=seed)


def boosted_classifier(seed: int) -> GBTClassifier:
    return GBTClassifier(seed=seed)


def f1_evaluator() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(metricName="f1")


def accuracy_evaluator() -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(metricName="accuracy")


def rmse_evaluator() -> RegressionEvaluator:
    return RegressionEvaluator(metricName="rmse")


def out_of_fold_scores(rows: DataFrame, key: str, stages: list, estimator, folds: int, seed: int) -> DataFrame:
    """(key, label, probability of label 1): each row scored by a pipeline fitted on the other folds only.

    The key's hash decides a row's fold.  Categories that the other folds lack get an index of their own.
    """
    for stage in stages:
        if isinstance(stage, StringIndexer):
            stage.setHandleInvalid("keep")
    placed = rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(folds)))
    scored = []
    for fold in range(folds):
        model = fit_pipeline(stages, estimator, placed.where(F.col("fold") != fold))
        scored.append(model.transform(placed.where(F.col("fold") == fold)))
    return reduce(DataFrame.unionAll, [s.select(key, "label", vector_to_array("probability")[1].alias("probability")) for s in scored])


def gains(scored: DataFrame, key: str, groups: int = 10) -> DataFrame:
    """Observed positives per tenth (or other part) of the rows ranked by probability, highest first; ties go by key.

    Parts differ by one row at most, larger ones first.
    """
    ranked, n = numbered(scored, [F.desc("probability"), F.asc(key)], "place")
    size, larger = divmod(n, groups)
    place, long_rows = F.col("place"), larger * (size + 1)
    part = F.when(place < long_rows, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - long_rows) / max(size, 1)))
    parts = ranked.groupBy((part + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_applicants"), F.sum("label").cast("long").alias("n_closed"), F.min("probability").alias("min_probability")
    )
    so_far, total = F.sum("n_closed").over(Window.orderBy("decile")), F.sum("n_closed").over(Window.partitionBy())
    return parts.select(
        "decile", "n_applicants", "n_closed", (F.col("n_closed") / F.col("n_applicants")).alias("closed_share"),
        "min_probability", F.when(total > 0, so_far / total).alias("captured_share"),
    )
