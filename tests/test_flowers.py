"""Flower jobs against SQL, and properties of the fitted models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.functions.text import clean_label
from tablewise.plans import flowers as P

from .conftest import assert_same, duck

CASES = [
    (P.flower_standardized, P.FLOWER_STANDARDIZED_SQL),
    (P.flower_min_max, P.FLOWER_MIN_MAX_SQL),
    (P.flower_pair_density, P.FLOWER_PAIR_DENSITY_SQL),
    (P.flower_species_separation, P.FLOWER_SPECIES_SEPARATION_SQL),
    (P.flower_species_silhouette, P.FLOWER_SPECIES_SILHOUETTE_SQL),
    (P.flower_rule_confusion, P.FLOWER_RULE_CONFUSION_SQL),
    (P.flower_rule_kappa, P.FLOWER_RULE_KAPPA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_kmeans_is_a_fixed_point(spark, sf001):
    assign = P.flower_kmeans(spark, sf001).toPandas()
    data = P.complete_standardized(spark, sf001).toPandas().merge(assign, on="flower_id")
    x = data[P.CLUSTER_ORDER].to_numpy()
    centers = np.array([x[data.cluster == c].mean(axis=0) for c in sorted(data.cluster.unique())])
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), data.cluster.to_numpy() - 1]
    assert (own <= d.min(axis=1) + 1e-9).all()
    assert list(centers[:, 0]) == sorted(centers[:, 0])


def test_stratified_split_is_exact(spark, sf001):
    split = P.flower_stratified_split(spark, sf001).toPandas()
    for _, g in split.groupby("species"):
        assert (g.side == "train").sum() == math.ceil(0.8 * len(g) - 1e-9)


def test_svm_test_predictions_match_the_confusion_table(spark, sf0001, tmp_path):
    pred = P.flower_svm_test_predictions(spark, sf0001).toPandas()
    split = P.flower_stratified_split(spark, sf0001).toPandas()
    assert sorted(pred.flower_id) == sorted(split[split.side == "test"].flower_id)
    assert (pred.correct == (pred.species == pred.predicted)).all()
    conf = P.flower_svm_evaluation(spark, sf0001, out=str(tmp_path)).toPandas()
    again = {r.flower_id: r.predicted for r in P.classify_flowers(spark, str(tmp_path), P.flowers(spark, sf0001)).collect()}
    assert all(again[k] == p for k, p in zip(pred.flower_id, pred.predicted))
    assert set(pred.model) == set(conf.model)
    cells = pred.groupby(["predicted", "species"]).size().to_dict()
    for r in conf.itertuples():
        assert cells.get((r.predicted, r.actual), 0) == r.n


def test_labels_lose_all_outer_white_space(spark):
    table = spark.createDataFrame([("\t Montana\n",), (None,)], "species string")
    assert [r[0] for r in table.select(clean_label(F.col("species"))).collect()] == ["montana", None]


@pytest.mark.parametrize("job,settings", [(P.flower_linear_svm_cv, 5), (P.flower_rbf_svm_cv, 30)])
def test_svm_grid_chooses_the_best_setting(spark, sf0001, job, settings):
    rows = job(spark, sf0001).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == settings and len(chosen) == 1
    assert chosen[0]["kappa"] == max(r["kappa"] for r in rows) and chosen[0]["accuracy"] > 0.8


def test_scaling_sweep_totals(spark, sf0001):
    sweep = P.flower_scaling_sweep(spark, sf0001).toPandas()
    x = duck(sf0001).execute("SELECT sepal_length, sepal_width, petal_length, petal_width FROM flowers").fetchdf().dropna().to_numpy()
    forms = {"raw": x, "zscore": (x - x.mean(axis=0)) / x.std(axis=0, ddof=1), "minmax": (x - x.min(axis=0)) / np.ptp(x, axis=0)}
    assert len(sweep) == 24
    for name, values in forms.items():
        part = sweep[sweep.scaling == name].sort_values("k")
        total = ((values - values.mean(axis=0)) ** 2).sum()
        assert part.k.tolist() == list(range(1, 9)) and np.allclose(part.totss, total)
        assert math.isclose(part.withinss.iloc[0], total) and (part.withinss.iloc[1:] < total).all()
        assert np.allclose(part.pct_explained, 1 - part.withinss / total)


def test_cluster_species_table_adds_up(spark, sf0001):
    table = P.flower_cluster_species_table(spark, sf0001).toPandas()
    assert table.n.sum() == P.flower_kmeans(spark, sf0001).count()
    assert np.allclose(table.groupby("species", dropna=False).share.sum(), 1)


def test_silhouette_summary_is_the_mean_of_the_widths(spark, sf0001):
    widths = P.flower_species_silhouette(spark, sf0001).toPandas()
    got = {r.species: r for r in P.flower_silhouette_summary(spark, sf0001).collect()}
    parts = {"all": widths, **dict(list(widths.groupby("species")))}
    assert set(got) == set(parts)
    assert all(got[s].n == len(p) and math.isclose(got[s].mean_width, p.width.mean()) for s, p in parts.items())


def test_cluster_analysis_writes_its_tables(spark, sf0001, tmp_path):
    P.flower_cluster_analysis(spark, sf0001, out=str(tmp_path)).collect()
    written = sorted(p.name for p in tmp_path.iterdir() if p.is_dir())
    assert written and all(spark.read.parquet(f"{tmp_path}/{name}").count() > 0 for name in written)


def test_petal_clusters(spark, sf0001, tmp_path):
    """A fixed point over the petals, numbered by them, with the widths of a plain calculation."""
    got = P.flower_petal_clusters(spark, sf0001, out=str(tmp_path)).toPandas()
    data = duck(sf0001).execute("SELECT flower_id, petal_length, petal_width FROM flowers").fetchdf().dropna().merge(got, on="flower_id")
    assert len(data) == len(got)
    x = data[P.PETALS].to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    own = data.cluster.to_numpy() - 1
    centers = np.array([x[own == c].mean(axis=0) for c in range(3)])
    apart = ((x[:, None] - centers) ** 2).sum(axis=2)
    assert (apart[np.arange(len(x)), own] <= apart.min(axis=1) + 1e-9).all() and centers.tolist() == sorted(centers.tolist())
    between = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    means = np.stack([between[:, own == c].sum(axis=1) / ((own == c).sum() - (own == c)) for c in range(3)], axis=1)
    a, means[np.arange(len(x)), own] = means[np.arange(len(x)), own].copy(), np.inf
    assert np.allclose(data.width, (means.min(axis=1) - a) / np.maximum(means.min(axis=1), a)) and (data.nearest == means.argmin(axis=1) + 1).all()
    assert spark.read.parquet(f"{tmp_path}/elbow").count() == 8 and spark.read.parquet(f"{tmp_path}/species_table").count() >= 3
