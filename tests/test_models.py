"""Laws of the model families, the search, persistence and the SQL function."""

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradeline.models import features as fe
from gradeline.models.linear import LinearGradeModel, fit_logistic_regression, fit_naive_bayes
from gradeline.models.persistence import SchemaMismatchError, load_model, save_model
from gradeline.models.search import run_search
from gradeline.models.trees import fit_boosted_trees, fit_random_forest
from gradeline.plans import training
from gradeline.schemas import MODEL_INPUT_SCHEMA
from pyspark.sql.types import StructType, StructField, StringType
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def split(spark):
    rows = training.split_rows(spark, data_dir("sf0.01")).cache()
    return rows.where(~F.col("IS_TEST")), rows.where(F.col("IS_TEST"))


def _majority_share(test):
    counts = [r["count"] for r in test.groupBy("Label").count().collect()]
    return max(counts) / sum(counts)


def _check_scored(scored, test):
    rows = scored.select("Label", "PredictedLabel", "Scores").collect()
    assert len(rows) == test.count()
    correct = 0
    for r in rows:
        assert len(r["Scores"]) == 3
        assert all(0.0 <= p <= 1.0 for p in r["Scores"])
        assert abs(sum(r["Scores"]) - 1.0) < 1e-6
        best = max(r["Scores"])
        assert r["Scores"][["A", "B", "C"].index(r["PredictedLabel"])] == best
        correct += r["Label"] == r["PredictedLabel"]
    assert correct / len(rows) >= _majority_share(test)


@pytest.mark.parametrize("family", ["random_forest", "boosted_trees", "logistic_regression", "naive_bayes"])
def test_family_laws(spark, split, family):
    train, test = split
    fit = {
        "random_forest": lambda t: fit_random_forest(t),
        "boosted_trees": lambda t: fit_boosted_trees(t),
        "logistic_regression": lambda t: fit_logistic_regression(t),
        "naive_bayes": lambda t: fit_naive_bayes(t),
    }[family]
    _check_scored(fit(train).transform(test), test)


@pytest.mark.parametrize("fit", [fit_random_forest, fit_boosted_trees])
def test_tree_models_are_seeded(spark, split, fit):
    train, test = split
    a = fit(train, seed=7).transform(test).select("FILE_NAME", "LINE_NO", "Scores").collect()
    b = fit(train.repartition(5), seed=7).transform(test).select("FILE_NAME", "LINE_NO", "Scores").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _newton_multinomial(x, y, k, l2, iters=50):
    """Brute-force optimum of mean log loss + l2 * |W|^2 (intercepts free) by Newton's method."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    w = np.zeros((k, d + 1))
    onehot = np.eye(k)[y]
    for _ in range(iters):
        z = xa @ w.T
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        pen = np.ones(d + 1)
        pen[-1] = 0.0
        grad = ((p - onehot).T @ xa) / n + 2 * l2 * w * pen
        hess = np.zeros((k * (d + 1), k * (d + 1)))
        for a in range(k):
            for b in range(k):
                coef = p[:, a] * ((a == b) - p[:, b])
                hess[a * (d + 1):(a + 1) * (d + 1), b * (d + 1):(b + 1) * (d + 1)] = (xa.T * coef) @ xa / n
        hess += np.diag(np.tile(2 * l2 * pen, k)) + 1e-9 * np.eye(k * (d + 1))
        step = np.linalg.lstsq(hess, grad.reshape(-1), rcond=None)[0]
        w -= step.reshape(k, d + 1)
    w[:, -1] -= w[:, -1].mean()
    return w


def test_logistic_regression_reaches_the_optimum(spark, split):
    train, _ = split
    model = fit_logistic_regression(train, l2=0.005)
    rows = train.collect()
    names = model.features
    index = {n: i for i, n in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, r in enumerate(rows):
        x[i, index["type=" + r["InspectionType"]]] = 1.0
        for c in {p.strip() for p in r["Codes"].split(",") if p.strip()}:
            x[i, index["code=" + c]] = 1.0
        x[i, index["critical_flag"]] = r["CriticalFlag"]
        x[i, index["score"]] = r["InspectionScore"]
    y = np.array([model.labels.index(r["Label"]) for r in rows])
    w = _newton_multinomial(x, y, len(model.labels), 0.005)
    got = np.hstack([np.array(model.weights), np.array(model.biases)[:, None]])
    assert np.abs(got - w).max() < 1e-5


def test_sql_function_agrees_with_transform(spark, split):
    train, test = split
    families = (fit_naive_bayes(train, 1.0), fit_logistic_regression(train), fit_random_forest(train), fit_boosted_trees(train))
    for model in families:
        model.register(spark, "PredictGradeCheck")
        scored = model.transform(test).withColumn(
            "sql", F.call_function("PredictGradeCheck", "InspectionType", "Codes", "CriticalFlag", "InspectionScore")
        )
        assert scored.where(~F.col("sql").eqNullSafe(F.col("PredictedLabel"))).count() == 0


def test_unseen_values_and_nulls(spark, split):
    train, _ = split
    model = fit_naive_bayes(train, 1.0)
    rows = spark.createDataFrame(
        [
            ("Never Seen / Type", "99Z", 0.0, 0.0),
            (None, "02B", 1.0, 10.0),
            ("Routine / First Visit", None, 1.0, 10.0),
            ("Routine / First Visit", "02B", None, 10.0),
        ],
        "InspectionType string, Codes string, CriticalFlag float, InspectionScore float",
    )
    out = model.transform(rows).collect()
    # Unseen type and code add nothing: the scores are the priors alone.
    priors = np.exp(model.biases) / np.exp(model.biases).sum()
    assert np.allclose(out[0]["Scores"], priors, atol=1e-6)
    assert all(r["PredictedLabel"] is None and r["Scores"] is None for r in out[1:])


def test_scoring_with_very_many_features(spark):
    """A large model is data in the plan, not expressions, so it is planned as fast as a small one."""
    names = [f"code={k}" for k in range(60_000)] + ["type='é\\"]
    weights = [[(k * step) % 7 / 10 for k in range(len(names) + 2)] for step in (1, 2, 3)]
    model = LinearGradeModel("naive_bayes", ["A", "B", "C"], [*names, "critical_flag", "score"], weights, [0.1, 0.2, 0.3])
    rows = [("'é\\", "5,59999,5,unseen", 1.0, 2.0)]
    rows = spark.createDataFrame(rows, "InspectionType string, Codes string, CriticalFlag float, InspectionScore float")
    start = time.perf_counter()
    found = model.transform(rows).first()
    assert time.perf_counter() - start < 10
    raw = np.array([b + w[5] + w[59_999] + w[60_000] + w[60_001] + 2 * w[60_002] for b, w in zip(model.biases, weights)])
    assert np.allclose(found["Scores"], np.exp(raw) / np.exp(raw).sum(), atol=1e-6)


def test_search_records_failures_and_respects_budget(spark, split):
    train, _ = split
    inner, validation = training.inner_split(train)
    result = run_search(
        inner,
        validation,
        [("no_such_family", {}), ("naive_bayes", {"smoothing": 1.0}), ("naive_bayes", {"smoothing": 2.0})],
        budget_seconds=3600,
    )
    assert result.trials[0].log_loss is None and result.trials[0].error
    assert result.best_candidate[0] == "naive_bayes"
    losses = [t.log_loss for t in result.trials if t.log_loss is not None]
    assert result.trials[result.best_index - 1].log_loss == min(losses)
    # A spent budget still runs exactly one trial, and a cap stops the search.
    assert len(run_search(inner, validation, budget_seconds=0).trials) == 1
    assert len(run_search(inner, validation, [("naive_bayes", {"smoothing": a}) for a in (1, 2, 3)], max_trials=2).trials) == 2
    with pytest.raises(RuntimeError):
        run_search(inner, validation, [("no_such_family", {})])


@pytest.mark.parametrize("family", ["naive_bayes", "boosted_trees"])
def test_save_and_load_round_trip(spark, split, scratch, family):
    train, test = split
    model = fit_naive_bayes(train) if family == "naive_bayes" else fit_boosted_trees(train)
    path = save_model(spark, model, f"{scratch}/model")
    again = load_model(spark.newSession(), path)
    before = model.transform(test).select("FILE_NAME", "LINE_NO", "PredictedLabel", "Scores").collect()
    after = again.transform(test).select("FILE_NAME", "LINE_NO", "PredictedLabel", "Scores").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    other = StructType([StructField("something_else", StringType())])
    with pytest.raises(SchemaMismatchError):
        load_model(spark, path, other)
    assert MODEL_INPUT_SCHEMA.fieldNames() == list(fe.INPUT_COLUMNS)


def test_split_is_stable_and_exclusive(spark):
    root = data_dir("sf0.01")
    a = training.split_rows(spark, root)
    b = training.split_rows(spark, root).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    # Equal features always land on the same side.
    sides = a.groupBy("InspectionType", "Codes", "CriticalFlag", "InspectionScore").agg(
        F.countDistinct("IS_TEST").alias("n")
    )
    assert sides.where("n > 1").count() == 0


def test_training_job_laws(spark, scratch):
    root = data_dir("sf0.001")
    out = training.run_training(
        spark, root, path=f"{scratch}/model", budget_seconds=600, max_trials=3
    )
    test = training.test_rows(spark, root)
    assert out["N_TEST"] == test.count()
    assert out["N_TRAIN"] == training.train_rows(spark, root).count()
    assert out["TEST_MICRO_ACCURACY"] >= _majority_share(test)
    assert math.isfinite(out["TEST_LOG_LOSS"]) and math.isfinite(out["VALIDATION_LOG_LOSS"])
    assert len(out["trials"]) == 3
    recorded = spark.read.parquet(f"{out['model_path']}/trials")
    assert recorded.count() == 3 and recorded.where("IS_BEST").count() == 1
    assert load_model(spark, out["model_path"]) is not None
