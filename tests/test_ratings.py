"""Sentiment and rating-model jobs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablewise.functions.distributions import student_t_quantile
from tablewise.operators import ratings as RT
from tablewise.plans import ratings as P
from tablewise.plans.reviews import CURRENT_REVIEWS_CTE

from .conftest import assert_same, duck

CASES = [
    (P.review_document_sentiment, P.REVIEW_DOCUMENT_SENTIMENT_SQL),
    (P.sentiment_rating_counts, P.SENTIMENT_RATING_COUNTS_SQL),
    (P.review_pair_sentiment, P.REVIEW_PAIR_SENTIMENT_SQL),
    (P.review_features, P.REVIEW_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("df,p,want", [(1, 0.995, 63.656741), (10, 0.995, 3.169273), (30, 0.995, 2.749996), (5, 0.975, 2.570582), (100, 0.995, 2.625891), (1e9, 0.995, 2.575829)])
def test_t_quantile_matches_published_tables(df, p, want):
    assert math.isclose(student_t_quantile(p, df), want, rel_tol=1e-5)


def test_poly_fit_matches_numpy(spark, sf001):
    feats = P.review_features(spark, sf001).select("review_id", "score", "overall").toPandas()
    fitted = P.poly_rating_fit(spark, sf001).toPandas().set_index("review_id").loc[feats.review_id]
    x, y = feats.score.to_numpy(), feats.overall.to_numpy()
    X = np.vander(x, 4, increasing=True)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    fit = X @ beta
    np.testing.assert_allclose(fitted.fit.to_numpy(), fit, rtol=1e-7, atol=1e-9)
    n = len(y)
    rss = float(((y - fit) ** 2).sum())
    h = np.einsum("ij,jk,ik->i", X, np.linalg.inv(X.T @ X), X)
    se = np.sqrt(rss / (n - 4) * h)
    np.testing.assert_allclose(fitted.se.to_numpy(), se, rtol=1e-6, atol=1e-12)
    t = student_t_quantile(0.995, n - 4)
    np.testing.assert_allclose(fitted.upper.to_numpy(), fit + t * se, rtol=1e-6, atol=1e-9)
    summary = P.poly_rating_summary(spark, sf001).first()
    assert summary.n == n
    assert math.isclose(summary.sigma, math.sqrt(rss / (n - 4)), rel_tol=1e-7)
    tss = float(((y - y.mean()) ** 2).sum())
    assert math.isclose(summary.r_squared, 1 - rss / tss, rel_tol=1e-7, abs_tol=1e-12)


def test_adjusted_rating_and_error_laws(spark, sf001):
    adj = P.adjusted_rating(spark, sf001).toPandas()
    assert set(adj.item_weight.unique()) <= {0.1, 0.2, 0.25, 0.3}
    assert set(adj.user_weight.unique()) <= {0.0, 0.15, 0.2, 0.25}
    err = P.rating_error(spark, sf001).first()
    assert err.n == len(adj)
    assert err.mae**2 <= err.mse + 1e-12
    assert math.isclose(err.mae, adj.residual.abs().mean(), rel_tol=1e-9)


def test_item_split_keeps_items_whole(spark, sf001):
    split = P.item_train_test_split(spark, sf001).toPandas()
    sides = split.groupby("asin").side.nunique()
    assert (sides == 1).all()
    assert split[split.side == "train"].asin.nunique() <= 850
    again = P.item_train_test_split(spark, sf001).toPandas()
    assert split.sort_values("review_id").side.tolist() == again.sort_values("review_id").side.tolist()


def test_rating_prediction_sides(spark, sf001):
    res = {r.side: r for r in P.review_rating_prediction(spark, sf001).collect()}
    feats = P.review_features(spark, sf001).count()
    assert sum(r.n_rows for r in res.values()) == feats
    if "test" in res and res["test"].mae is not None:
        assert res["test"].mae ** 2 <= res["test"].mse + 1e-12


def test_unrated_reviews_get_a_rating(spark, sf001):
    """Against the fitted curve at the same score and means taken with SQL."""
    got = P.unrated_review_predictions(spark, sf001).toPandas()
    con = duck(sf001)
    current = con.execute(CURRENT_REVIEWS_CTE + "SELECT review_id, asin, reviewer_id, overall FROM cur").fetchdf()
    assert sorted(got.review_id) == sorted(current[current.overall.isna()].review_id)
    curve = {round(r.score, 9): r.fit for r in P.poly_rating_fit(spark, sf001).collect()}
    items, users = (current.groupby(key).overall.agg(["size", "mean"]) for key in ("asin", "reviewer_id"))
    weigh = lambda n, tiers, top: next((w for bound, w in tiers if n <= bound), top)
    checked = 0
    for r in got.itertuples():
        if round(r.score, 9) in curve:
            assert math.isclose(r.fit, curve[round(r.score, 9)], rel_tol=1e-9)
            checked += 1
        wanted = r.fit
        for (n, mean), tiers, top in ((items.loc[r.asin], RT.ITEM_TIERS, RT.ITEM_TOP_WEIGHT), (users.loc[r.reviewer_id], RT.USER_TIERS, RT.USER_TOP_WEIGHT)):
            wanted += 0 if math.isnan(mean) else weigh(n, tiers, top) * (r.fit - mean)
        assert math.isclose(r.predicted, wanted, rel_tol=1e-9)
    assert checked
