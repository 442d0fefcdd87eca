"""Training, saving and loading the classifier on a small gold table built here."""

import copy

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeforge.operators import boosting, classifier
from lakeforge.operators.boosting import EVAL, TRAIN, BoostConfig
from lakeforge.spec import FEATURES, LABEL


@pytest.fixture(scope="module")
def fitted(spark):
    """A fitted model and its training table: the label follows from hp and attack."""
    rng = np.random.default_rng(21)
    table = pd.DataFrame(rng.integers(1, 100, (400, len(FEATURES))).astype(float), columns=list(FEATURES))
    table[LABEL] = np.where(table.hp > 50, "a", np.where(table.attack > 50, "b", "c"))
    table["row_id"] = [f"r{k}" for k in range(len(table))]
    keyed = spark.createDataFrame(table)
    role = F.when(F.crc32(F.col("row_id").cast("binary")) % 5 == 0, EVAL).otherwise(TRAIN)
    fitsets = keyed.select("row_id", F.lit(0).alias("fs"), role.alias("role"))
    # A low limit holds out a validation part and lets the model stop early.
    rows, edges, early = classifier.prepare_fit_rows(keyed, fitsets, ["a", "b", "c"], early_stopping_rows=50)
    assert early == {0: True}
    fit = boosting.fit_boosted_trees(rows, ["a", "b", "c"], edges, [BoostConfig(0.3, 8, 25)], classifier.N_TERMS,
                                     early_stopping=early, patience=3, tol=0.02, score_rounds=(25,))
    ensemble = fit.models[0, 0]
    model = classifier.model_from_fit(ensemble, len(ensemble.trees), [(0.0, 1.0)] * classifier.N_TERMS)
    return keyed, fit, model


def predictions(spark, model, keyed):
    column = classifier.predict_column(spark, model, [F.col(f) for f in FEATURES])
    return {r["row_id"]: r["p"] for r in keyed.select("row_id", column.alias("p")).collect()}


def test_a_model_that_stops_early_is_scored_and_accurate(fitted):
    _, fit, _ = fitted
    assert (0, 0) in fit.stopped_at
    held = fit.state.where(F.col("role") == EVAL).select(F.avg((F.col("pred_r25_c0") == F.col("y")).cast("int"))).first()[0]
    assert held > 0.85


def test_a_saved_model_predicts_as_before_and_a_changed_threshold_shows(spark, fitted, tmp_path):
    keyed, _, model = fitted
    classifier.save_model(spark, model, f"{tmp_path}/model")
    want = predictions(spark, model, keyed)
    assert predictions(spark, classifier.load_model(spark, f"{tmp_path}/model"), keyed) == want
    changed = copy.deepcopy(model)
    changed.__dict__.pop("_packed", None)
    for round_trees in changed.ensemble.trees:
        for tree in round_trees:
            tree.threshold.update({node: value + 1e9 for node, value in tree.threshold.items()})
    classifier.save_model(spark, changed, f"{tmp_path}/changed")
    assert predictions(spark, classifier.load_model(spark, f"{tmp_path}/changed"), keyed) != want
