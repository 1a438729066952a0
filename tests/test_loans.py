"""Loan jobs against SQL, and properties of the model grids."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablewise.plans import loans as P

from .conftest import assert_same, duck

CASES = [
    (P.loan_null_profile, P.LOAN_NULL_PROFILE_SQL),
    (P.loan_summary, P.LOAN_SUMMARY_SQL),
    (P.loan_level_counts, P.LOAN_LEVEL_COUNTS_SQL),
    (P.loan_bad_rate_by_emp_length, P.LOAN_BAD_RATE_BY_EMP_LENGTH_SQL),
    (P.loan_bad_rate, P.LOAN_BAD_RATE_SQL),
    (P.loan_missing_credit_rows, P.LOAN_MISSING_CREDIT_ROWS_SQL),
    (P.loan_rare_levels, P.LOAN_RARE_LEVELS_SQL),
    (P.loan_cleaning, P.LOAN_CLEANING_SQL),
    (P.loan_correlation, P.LOAN_CORRELATION_SQL),
    (P.loan_scaler_fit, P.LOAN_SCALER_FIT_SQL),
    (P.loan_scaled_values, P.LOAN_SCALED_VALUES_SQL),
    (P.loan_dummy_levels, P.LOAN_DUMMY_LEVELS_SQL),
    (P.loan_int_rate_auc, P.LOAN_INT_RATE_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_cleaning_reports_dropped_rows(spark, sf001, tmp_path):
    kept = P.loan_cleaning(spark, sf001, str(tmp_path)).count()
    dropped = {r.reason: r.n_dropped for r in spark.read.json(f"{tmp_path}/dropped").collect()}
    total, missing = duck(sf001).execute("SELECT count(*), count(*) FILTER (delinq_2yrs IS NULL) FROM loans").fetchall()[0]
    assert dropped == {"no delinquency data": missing, "rare level": total - missing - kept}


def test_summary_approx_ranks(spark, sf001):
    approx = {r.column_name: r for r in P.loan_summary_approx(spark, sf001).collect()}
    data = duck(sf001).execute("SELECT * FROM loans").fetchdf()
    for c, r in approx.items():
        vals = sorted(data[c].dropna().tolist())
        n = len(vals)
        for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            lo = sum(1 for v in vals if v < q)
            hi = sum(1 for v in vals if v <= q) - 1
            target = p * (n - 1)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (c, p, q)


def test_split_shares(spark, sf001):
    sides = {r.side: r["count"] for r in P.loan_split(spark, sf001).groupBy("side").count().collect()}
    n = sum(sides.values())
    for name, p in [("train", 0.7), ("valid", 0.15), ("test", 0.15)]:
        assert abs(sides.get(name, 0) - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_naive_bayes_and_logistic_path(spark, sf001):
    nb = P.loan_naive_bayes_grid(spark, sf001).collect()
    assert len(nb) == 3 and all(0 <= r.valid_auc <= 1 for r in nb)
    path = P.loan_logistic_path(spark, sf001).orderBy("step").collect()
    assert path[0].n_nonzero == 0
    assert all(a.lam > b.lam for a, b in zip(path, path[1:])) if hasattr(path[0], "lam") else all(a["lambda"] > b["lambda"] for a, b in zip(path, path[1:]))
    assert sum(r.chosen for r in path) == 1
    best = max(r.valid_auc for r in path)
    assert [r for r in path if r.chosen][0].valid_auc == best


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_test_predictions_and_comparison_agree(spark, sf0001):
    pred = P.loan_test_predictions(spark, sf0001).toPandas()
    test_ids = sorted(r.loan_id for r in P.loan_split(spark, sf0001).filter(F.col("side") == "test").collect())
    assert set(pred.family) == {"neural_net", "naive_bayes", "random_forest", "gbm", "logistic"}
    for _, part in pred.groupby("family"):
        assert sorted(part.loan_id) == test_ids
        assert part.p_bad.notna().all()
    clean = {r.loan_id: r.bad_loan for r in P.loan_cleaning(spark, sf0001).collect()}
    assert all(clean[k] == v for k, v in zip(pred.loan_id, pred.bad_loan))
    board = P.loan_model_comparison(spark, sf0001).toPandas()
    assert sorted(board.family) == sorted(set(pred.family))
    for r in board.itertuples():
        part = pred[pred.family == r.family]
        assert math.isclose(r.test_auc, _brute_auc(part.p_bad.tolist(), part.bad_loan.tolist()), rel_tol=1e-9)


@pytest.mark.parametrize("job,settings", [(P.loan_neural_net_grid, 12), (P.loan_random_forest_grid, 8), (P.loan_gbm_grid, 3)])
def test_grids_rank_by_validation_auc(spark, sf0001, job, settings):
    rows = job(spark, sf0001).collect()
    assert len(rows) == len({r[:3] for r in rows}) == settings
    for r in rows:
        assert 0 <= r["valid_auc"] <= 1
        assert r["rank"] == 1 + sum(other["valid_auc"] > r["valid_auc"] for other in rows)


def test_risk_bands_order_the_test_loans(spark, sf0001):
    bands = P.loan_risk_bands(spark, sf0001).toPandas().sort_values("band")
    split = P.loan_split(spark, sf0001).toPandas()
    assert bands.band.tolist() == list(range(1, 11)) and bands.n.sum() == (split.side == "test").sum() and np.ptp(bands.n) <= 1
    assert (bands.mean_probability.diff().dropna() <= 0).all() and bands.caught.iloc[-1] == 1
    assert np.allclose(bands.caught, bands.n_bad.cumsum() / bands.n_bad.sum()) and np.allclose(bands.bad_rate, bands.n_bad / bands.n)
