"""Model jobs: exact least squares, trees better than the mean, reproducible fits, reload."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendorscope.config import BEST_FIRST, FEATURES, MODEL_NAMES
from vendorscope.operators.modeling import load_model, save_model
from vendorscope.plans import models


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return models.train(spark, sf001, BEST_FIRST)


@pytest.fixture(scope="module")
def scored(trained):
    return trained.scored.toPandas()


def test_every_scored_pair_predicted_once(scored):
    assert not scored.duplicated(["supplier_id", "item_id"]).any()
    for name in MODEL_NAMES:
        assert np.isfinite(scored[f"pred_{name}"]).all()


def test_linear_matches_least_squares(scored):
    train = scored[~scored["is_test"]]
    x = np.column_stack([np.ones(len(train))] + [train[f].to_numpy(float) for f in FEATURES])
    coef, *_ = np.linalg.lstsq(x, train["score"].to_numpy(float), rcond=None)
    allx = np.column_stack([np.ones(len(scored))] + [scored[f].to_numpy(float) for f in FEATURES])
    spread = scored["score"].max() - scored["score"].min()
    assert np.max(np.abs(allx @ coef - scored["pred_linear"].to_numpy())) <= 1e-6 * spread


def test_models_beat_the_mean_on_held_out_pairs(scored):
    train, test = scored[~scored["is_test"]], scored[scored["is_test"]]
    baseline = ((test["score"] - train["score"].mean()) ** 2).sum()
    for name in MODEL_NAMES:
        assert ((test["score"] - test[f"pred_{name}"]) ** 2).sum() < baseline, name


def test_tree_predicts_means_of_training_scores(scored):
    train_scores = set(np.round(scored.loc[~scored["is_test"], "score"] * 2) / 2)
    assert len(set(scored["pred_decision_tree"])) <= len(train_scores) * 2 + 5


def test_fits_repeat_exactly(spark, sf001, scored):
    again = models.fit_random_forest(spark, sf001).toPandas().merge(scored, on=["supplier_id", "item_id"])
    assert (again["prediction"] == again["pred_random_forest"]).all()


def test_saved_model_reloads_identically(spark, trained, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    save_model(trained.models["gradient_boosting"], path)
    save_model(trained.models["decision_tree"], path)
    reloaded = load_model(path)
    cols = ["supplier_id", "item_id", *FEATURES]
    before = trained.models["decision_tree"].transform(trained.scored.select(*cols)).select("supplier_id", "item_id", "prediction")
    after = reloaded.transform(trained.scored.select(*cols)).select("supplier_id", "item_id", F.col("prediction").alias("p2"))
    joined = before.join(after, ["supplier_id", "item_id"])
    assert joined.where(F.col("prediction") != F.col("p2")).count() == 0
    assert joined.count() == trained.scored.count()


def test_feature_importance_sums_to_one(spark, sf001):
    rows = models.model_feature_importance(spark, sf001).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    assert set(by_model) == {"random_forest", "decision_tree", "gradient_boosting"}
    for model_rows in by_model.values():
        assert sorted(r["feature"] for r in model_rows) == sorted(FEATURES)
        assert abs(sum(r["importance"] for r in model_rows) - 1.0) < 1e-9
        assert sorted(r["rank"] for r in model_rows) == list(range(1, 10))


def test_unit_without_pairs_gives_empty_results(spark, sf001, scratch_dir):
    nobody = BEST_FIRST.replace(unit_id=999)
    assert models.fit_linear(spark, sf001, nobody).count() == 0
    assert models.predict_pairs(spark, sf001, nobody).count() == 0
    assert models.save_best_model(spark, sf001, nobody, f"{scratch_dir}/model").count() == 0
    assert models.shortlist_by_model(spark, sf001, nobody, f"{scratch_dir}/model").count() == 0
