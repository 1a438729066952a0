"""Support vector models fitted in blocks, and their optimum."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewise.operators import svm


@pytest.mark.parametrize("block_rows", [1_000_000, 50])
def test_models_reach_their_optimum(spark, monkeypatch, block_rows):
    """Made-up points of three classes: no small change of the weights lowers a model's objective, in one block and in many."""
    monkeypatch.setattr(svm, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(9)
    label = np.array(list("abc"))[rng.integers(0, 3, 300)]
    x = rng.normal(size=(300, 2)) + np.stack([label == "b", label == "c"], axis=1) * 1.5
    table = spark.createDataFrame([(g, i % 2, float(a), float(b)) for i, (g, (a, b)) in enumerate(zip(label, x))], "label string, fold int, x double, y double")
    models = svm.pair_models([(0, 0.5), (1, 2.0)], [0, 1], ["a", "b", "c"])
    maps = [svm.FeatureMap(), svm.FeatureMap(sigma=0.5, n_features=8)]
    rows, shares = svm._dealt(table, ["x", "y"], "label", len(models))
    assert shares == (8 if block_rows > 300 else 2) and rows.count() == 300 * shares
    assert rows.groupBy(F.spark_partition_id()).agg(F.count_distinct("share").alias("n")).agg(F.max("n")).first()[0] == 1
    weights = svm.fit_svms(table, ["x", "y"], "label", models, maps)
    for m in models:
        mine = (np.arange(300) % 2 != m.fold) & np.isin(label, [m.a, m.b])
        features, side = svm._featurize(x[mine], maps[m.setting].params(2)), np.where(label[mine] == m.b, 1, -1)

        def objective(w: np.ndarray) -> float:
            return 0.5 * (w[:-1] ** 2).sum() + m.cost * (np.maximum(0, 1 - side * (features @ w)) ** 2).sum()

        best = objective(weights[m.model_id])
        assert all(objective(weights[m.model_id] + 1e-3 * step) >= best for step in rng.normal(size=(50, features.shape[1])))


def test_folds_share_the_work_on_their_common_rows(monkeypatch):
    """Ten models that leave out a tenth of the rows each square about two tables of rows together, not nine, and get their own sums."""
    squared, square = [], svm._square
    monkeypatch.setattr(svm, "_square", lambda x: squared.append(len(x)) or square(x))
    rng = np.random.default_rng(3)
    n = 2000
    rows = pd.DataFrame({"share": 0, "label": np.array(list("ab"))[rng.integers(0, 2, n)], "fold": np.arange(n) % 10, "x": rng.normal(size=n), "y": rng.normal(size=n)})
    models = svm.pair_models([(0, 1.0)], list(range(10)), ["a", "b"])
    weights = {m.model_id: 0.3 + 0.01 * rng.normal(size=3) for m in models}
    found = pd.concat(svm._partials(svm._model_groups(models, [svm.FeatureMap()]), 1, [svm.FeatureMap()], weights, ["x", "y"], "label")([rows]))
    assert sum(squared) < 2.5 * n
    for m, r in zip(models, found.sort_values("model_id").itertuples()):
        mine = rows[rows["fold"] != m.fold]
        x, side = svm._featurize(mine[["x", "y"]].to_numpy(), None), np.where(mine["label"] == "b", 1.0, -1.0)
        left = np.maximum(0, 1 - side * (x @ weights[m.model_id]))
        assert np.isclose(r.obj, (left**2).sum()) and np.allclose(r.g, -2 * x.T @ (side * left))
        assert np.allclose(r.h, 2 * (x[left > 0].T @ x[left > 0])[np.triu_indices(3)])


def test_costs_share_the_work_on_their_common_rows(monkeypatch):
    """Models of five costs with nearly equal weights square about one table of rows together, not five, and get their own sums."""
    squared, square = [], svm._square
    monkeypatch.setattr(svm, "_square", lambda x: squared.append(len(x)) or square(x))
    rng = np.random.default_rng(6)
    n, costs = 2000, [0.1, 0.5, 1.0, 2.0, 4.0]
    rows = pd.DataFrame({"share": 0, "label": np.array(list("ab"))[rng.integers(0, 2, n)], "fold": 0, "x": rng.normal(size=n), "y": rng.normal(size=n)})
    models, maps = svm.pair_models(list(enumerate(costs)), [-1], ["a", "b"]), [svm.FeatureMap()] * len(costs)
    weights = {m.model_id: 0.3 + 0.01 * rng.normal(size=3) for m in models}
    found = pd.concat(svm._partials(svm._model_groups(models, maps), 1, maps, weights, ["x", "y"], "label")([rows]))
    assert sum(squared) < 1.5 * n
    x, side = svm._featurize(rows[["x", "y"]].to_numpy(), None), np.where(rows["label"] == "b", 1.0, -1.0)
    for m, r in zip(models, found.sort_values("model_id").itertuples()):
        left = np.maximum(0, 1 - side * (x @ weights[m.model_id]))
        assert np.isclose(r.obj, m.cost * (left**2).sum()) and np.allclose(r.g, -2 * m.cost * x.T @ (side * left))
        assert np.allclose(r.h, 2 * m.cost * (x[left > 0].T @ x[left > 0])[np.triu_indices(3)])


def test_few_passes_over_a_large_table(spark, monkeypatch):
    """Made-up points of two classes: starting from a part of the rows leaves few steps over all, and the same optimum."""
    rng = np.random.default_rng(4)
    label = np.array(list("ab"))[rng.integers(0, 2, 6000)]
    x = rng.normal(size=(6000, 2)) + (label == "b")[:, None]
    table = spark.createDataFrame([(g, i % 2, float(a), float(b)) for i, (g, (a, b)) in enumerate(zip(label, x))], "label string, fold int, x double, y double")
    models, maps = svm.pair_models([(0, 1.0)], [0, 1], ["a", "b"]), [svm.FeatureMap(sigma=0.5, n_features=16)]
    whole = svm.fit_svms(table, ["x", "y"], "label", models, maps)
    events, dealt, partials = [], svm._dealt, svm._partials
    monkeypatch.setattr(svm, "_dealt", lambda data, *a: events.append(data.count()) or dealt(data, *a))
    monkeypatch.setattr(svm, "_partials", lambda *a: events.append("pass") or partials(*a))
    monkeypatch.setattr(svm, "START_ROWS", 1500)
    started = svm.fit_svms(table, ["x", "y"], "label", models, maps)
    first, last = events.index("pass"), events.index(6000)
    assert events[0] < 2000 and first < last and len(events) - last - 1 < last
    assert all(np.allclose(whole[m], started[m], atol=1e-6) for m in whole)
