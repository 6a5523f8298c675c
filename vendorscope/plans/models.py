"""Training, comparing, saving and applying the four score regressors.

Every job here starts from the eligible pairs (pairs with a score), which are
materialized once per job with a reliable checkpoint: the models iterate over
them many times and must not re-run the feature plan, and the checkpoint
survives the loss of executors.
"""

from __future__ import annotations

import dataclasses

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendorscope.config import AS_WRITTEN, BEST_FIRST, FEATURES, MODEL_NAMES, ShortlistConfig
from vendorscope.operators.evaluation import choose_model, leaderboard, r_squared_table
from vendorscope.operators.modeling import (
    KEY,
    feature_columns,
    fit_models,
    load_model,
    predict,
    save_model,
    training_layout,
)
from vendorscope.operators.scoring import keep_top, rank_in_item, shortlist_rows
from vendorscope.plans.reports import eligible_pairs
from vendorscope.session import cut_lineage, workspace_path


@dataclasses.dataclass
class TrainedModels:
    """Eligible pairs with every model's prediction, and the fitted models."""

    scored: DataFrame
    models: dict[str, PipelineModel]


def default_model_path(spark: SparkSession) -> str:
    return workspace_path(spark, "models", "best_model")


def _eligible(spark: SparkSession, data_dir: str, config: ShortlistConfig) -> DataFrame:
    cols = ["unit_id", *KEY, "score", "is_test", *feature_columns()]
    pairs = eligible_pairs(spark, data_dir, config).select(*cols)
    # MLlib's samples depend on the layout, so the partition count comes from
    # the configuration and not from the cores that happen to be there.
    return cut_lineage(training_layout(pairs, config.training_partitions))


def train(
    spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST, names: tuple[str, ...] = MODEL_NAMES
) -> TrainedModels:
    """Fit the named models on the training pairs and predict every eligible pair.

    Without a training pair there are no models and every prediction is null.
    """
    eligible = _eligible(spark, data_dir, config)
    if eligible.where(~F.col("is_test")).isEmpty():
        return TrainedModels(eligible.withColumns({f"pred_{n}": F.lit(None).cast("double") for n in names}), {})
    training = eligible.where(~F.col("is_test")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = fit_models(training, config, names)
    finally:
        training.unpersist()
    return TrainedModels(predict(eligible, models), models)


def _fit_one(spark: SparkSession, data_dir: str, name: str, config: ShortlistConfig) -> DataFrame:
    trained = train(spark, data_dir, config, (name,))
    return trained.scored.select(*KEY, "is_test", F.col(f"pred_{name}").alias("prediction"))


def fit_random_forest(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Random forest of bagged, fully-featured regression trees; predicts every scored pair."""
    return _fit_one(spark, data_dir, "random_forest", config)


def fit_linear(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Ordinary least squares with intercept; predicts every scored pair."""
    return _fit_one(spark, data_dir, "linear", config)


def fit_decision_tree(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """One regression tree; predicts every scored pair."""
    return _fit_one(spark, data_dir, "decision_tree", config)


def fit_gradient_boosting(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Gradient-boosted shallow trees; predicts every scored pair."""
    return _fit_one(spark, data_dir, "gradient_boosting", config)


def predict_pairs(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Every scored pair, training pairs included, predicted by each of the four models."""
    trained = train(spark, data_dir, config)
    return trained.scored.select(*KEY, *[f"pred_{name}" for name in MODEL_NAMES])


def _r2(trained: TrainedModels) -> DataFrame:
    predictions = {name: F.col(f"pred_{name}") for name in MODEL_NAMES}
    return r_squared_table(trained.scored, "score", predictions)


def model_leaderboard(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """The four models by R² on all and on held-out pairs; the best held-out R² wins."""
    r2 = _r2(train(spark, data_dir, config))
    return leaderboard(r2, "r2_test", MODEL_NAMES).select("model", "r2_all", "r2_test", "position", "is_best")


def _select_and_save(trained: TrainedModels, config: ShortlistConfig, model_path: str) -> tuple[str | None, float | None]:
    """Save the best model and name it; with no models, keep what is stored."""
    if not trained.models:
        return None, None
    r2_col = "r2_test" if config.evaluate_on == "test" else "r2_all"
    best = choose_model(_r2(trained), r2_col).first()
    name = best["model"]
    save_model(trained.models[name], model_path)
    return name, best["r2"]


def save_best_model(
    spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST, model_path: str | None = None
) -> DataFrame:
    """Fit all four, persist the winner (replacing the stored model) and name it."""
    path = model_path or default_model_path(spark)
    name, r2 = _select_and_save(train(spark, data_dir, config), config, path)
    return spark.createDataFrame([(name, r2)] if name else [], "model string, r2 double")


def predict_with_saved_model(
    spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST, model_path: str | None = None
) -> DataFrame:
    """Apply the stored winning model to every currently scored pair; never refits."""
    model = load_model(model_path or default_model_path(spark))
    pairs = eligible_pairs(spark, data_dir, config).select(*KEY, *feature_columns())
    return predict(pairs, {"saved": model}).select(*KEY, F.col("pred_saved").alias("prediction"))


def shortlist_by_model(
    spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST, model_path: str | None = None
) -> DataFrame:
    """Fit and compare four models, save the winner, shortlist by predictions.

    ``config.rank_with`` picks whose predictions rank the shortlist: the winner
    or (legacy wiring) always the forest.
    """
    path = model_path or default_model_path(spark)
    trained = train(spark, data_dir, config)
    winner, _ = _select_and_save(trained, config, path)
    ranking_model = winner if winner and config.rank_with == "best" else "random_forest"
    ranked = rank_in_item(trained.scored, f"pred_{ranking_model}", config.best_first)
    return shortlist_rows(keep_top(ranked, config.k, config.ties), config.as_of)


def shortlist_by_model_as_written(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The model shortlist with the legacy wiring (all-pair R², forest ranks ascending, exact ranks)."""
    return shortlist_by_model(spark, data_dir, AS_WRITTEN, model_path)


def model_feature_importance(spark: SparkSession, data_dir: str, config: ShortlistConfig = BEST_FIRST) -> DataFrame:
    """Which of the nine criteria drive each trained tree model.

    Fits the forest, the single tree and the boosted trees on the training
    pairs and reports each model's normalised feature importances (summing to
    1 per model) with a rank, 1 being the most important feature.
    """
    names = ("random_forest", "decision_tree", "gradient_boosting")
    trained = train(spark, data_dir, config, names)
    rows = []
    for name in trained.models:
        weights = trained.models[name].stages[-1].featureImportances.toArray()
        rows.extend((name, feature, float(weight)) for feature, weight in zip(FEATURES, weights))
    table = spark.createDataFrame(rows, "model string, feature string, importance double")
    order = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return table.withColumn("rank", F.row_number().over(order).cast("long"))
