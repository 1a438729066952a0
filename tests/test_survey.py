"""Survey jobs against SQL and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tablewise.functions.distributions import chi_square_tail
from tablewise.operators.columns import renamed_by
from tablewise.plans import survey as P

from .conftest import assert_same, duck

CASES = [
    (P.survey_interview_dates, P.SURVEY_INTERVIEW_DATES_SQL),
    (P.survey_state_prevalence, P.SURVEY_STATE_PREVALENCE_SQL),
    (P.survey_top_states, P.SURVEY_TOP_STATES_SQL),
    (P.survey_behavior_condition_risk, P.SURVEY_BEHAVIOR_CONDITION_RISK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def _frame(sf):
    return duck(sf).execute("SELECT * FROM survey ORDER BY resp_id").fetchdf()


def test_yes_no_decision_and_model_rows(spark, sf001):
    raw = _frame(sf001)
    got = {r.column_name: r.is_yes_no for r in P.survey_yes_no_columns(spark, sf001).collect()}
    ints = [c for c in raw.columns if c != "resp_id" and raw[c].dtype.kind in "iuf" ]
    for c in ints:
        vals = set(raw[c].dropna().astype(int))
        assert got[c] == vals.issubset({1, 2, 7, 9}), c
    yn = [c for c, v in got.items() if v]
    rec = raw.copy()
    for c in yn:
        rec[c] = rec[c].where(rec[c].isin([1, 2]))
    share = rec.drop(columns=["resp_id"]).isna().mean()
    sparse = {r.column_name: (r.share, r.dropped) for r in P.survey_sparse_columns(spark, sf001).collect()}
    for c, s in share.items():
        assert abs(sparse[c][0] - s) < 1e-12 and sparse[c][1] == (s > 0.25)
    model = [c for c in raw.columns if c not in P.NOT_MODELLED and not sparse.get(c, (0, False))[1]]
    rec["row_index"] = np.arange(1, len(rec) + 1)
    want = rec.dropna(subset=model)[["resp_id", "row_index"]]
    got_rows = P.survey_model_rows(spark, sf001).toPandas().sort_values("resp_id")
    assert got_rows.resp_id.tolist() == want.resp_id.tolist()
    assert got_rows.row_index.tolist() == want.row_index.tolist()


def test_pca_matches_numpy(spark, sf001):
    d = P.SurveyDesign(spark, sf001)
    x = d.scaled.toPandas()[d.columns].to_numpy()
    cov = np.cov(x, rowvar=False, bias=True)
    evals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    got = P.survey_pca_variance(spark, sf001).orderBy("component").toPandas()
    np.testing.assert_allclose(got.variance.to_numpy(), evals, rtol=1e-6, atol=1e-10)
    assert abs(got.share.sum() - 1) < 1e-9 and got.cum_share.iloc[-1] == 1.0
    imp = P.survey_pca_feature_importance(spark, sf001).orderBy("rank").toPandas()
    assert len(imp) == min(20, len(d.columns)) and imp.importance.is_monotonic_decreasing


def test_segments_and_profile(spark, sf001):
    seg = P.survey_kmeans_segments(spark, sf001).toPandas()
    assert set(seg.cluster) <= {1, 2, 3, 4}
    prof = P.survey_segment_profile(spark, sf001).toPandas()
    n = prof.groupby("cluster").n.first().sum()
    assert n == len(seg)


def test_cluster_fit_stats_add_up(spark, sf001):
    from tablewise.plans import survey as P

    fit = P.survey_cluster_fit_stats(spark, sf001).toPandas()
    rows = P.survey_model_rows(spark, sf001).count()
    assert sorted(fit.cluster) == list(range(1, len(fit) + 1))
    assert fit.n.sum() == rows
    tot, between = fit.totss.iloc[0], fit.betweenss.iloc[0]
    assert abs(fit.withinss.sum() + between - tot) < 1e-9 * max(1.0, tot)
    assert 0.0 <= fit.between_share.iloc[0] <= 1.0


def test_pca_loadings_are_oriented_eigenvectors(spark, sf0001):
    d = P.SurveyDesign(spark, sf0001)
    x = d.scaled.toPandas()[d.columns].to_numpy()
    cov = np.cov(x, rowvar=False, bias=True)
    got = P.survey_pca_loadings(spark, sf0001).toPandas()
    p = len(d.columns)
    assert len(got) == p * p
    v = got.pivot(index="column_name", columns="component", values="loading").loc[d.columns].to_numpy()
    np.testing.assert_allclose(v.T @ v, np.eye(p), atol=1e-8)
    lam = np.diag(v.T @ cov @ v)
    np.testing.assert_allclose(cov @ v, v * lam[None, :], atol=1e-8)
    assert np.all(np.diff(lam) <= 1e-10)
    for j in range(p):
        col = v[:, j]
        assert col[int(np.argmax(np.abs(col)))] > 0


def test_yes_no_flags_cover_every_respondent_and_question(spark, sf0001):
    raw = _frame(sf0001).set_index("resp_id")
    questions = {r.column_name for r in P.survey_yes_no_columns(spark, sf0001).collect() if r.is_yes_no}
    rows = P.survey_yes_no_flags(spark, sf0001).collect()
    assert len({(r.resp_id, r.column_name) for r in rows}) == len(rows) == len(raw) * len(questions)
    for r in rows:
        code = raw.at[r.resp_id, r.column_name]
        code = None if pd.isna(code) else int(code)
        assert (r.code, r.flag) == (code, {1: True, 2: False}.get(code))


def test_dummy_levels_of_the_model_rows(spark, sf0001):
    raw = _frame(sf0001).set_index("resp_id")
    kept = raw.loc[[r.resp_id for r in P.survey_model_rows(spark, sf0001).collect()]]
    rows = P.survey_dummy_levels(spark, sf0001).collect()
    for name in {r.column_name for r in rows}:
        counts = kept[name].astype(int).astype(str).value_counts()
        found = sorted((r.level, r.n, r.dummy_name) for r in rows if r.column_name == name)
        assert [(level, n) for level, n, _ in found] == sorted(counts.items())
        assert [dummy for *_, dummy in found] == [None, *(name + level for level, *_ in found[1:])]


def test_segmentation_writes_a_fixed_point(spark, sf0001, tmp_path):
    profile = P.survey_segmentation(spark, sf0001, out=str(tmp_path)).toPandas()
    table = {name: spark.read.parquet(f"{tmp_path}/{name}").toPandas() for name in ("segments", "selected_columns", "model_rows", "dates")}
    segments = table["segments"]
    assert sorted(segments.resp_id) == sorted(table["model_rows"].resp_id) and len(table["dates"]) == len(_frame(sf0001))
    assert profile.groupby("cluster").n.first().to_dict() == segments.groupby("cluster").size().to_dict()
    # Every respondent lies nearest to the mean of their own segment.
    data = P.SurveyDesign(spark, sf0001).scaled.toPandas().merge(segments, on="resp_id")
    x = data[table["selected_columns"].column_name.tolist()].to_numpy()
    centers = np.array([x[data.cluster == c].mean(axis=0) for c in sorted(data.cluster.unique())])
    apart = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    assert (apart[np.arange(len(x)), data.cluster.to_numpy() - 1] <= apart.min(axis=1) + 1e-9).all()


def test_chi_square_tail():
    """Against the area under the density, for odd and even degrees of freedom."""
    for df in (1, 2, 3, 10, 51):
        for x in (0.001, 1.0, df, 3.0 * df, 10.0 + 5.0 * df):
            t = np.linspace(0, 1, 400_001)[1:] - 1 / 800_000
            at = x + t / (1 - t)  # from x to infinity
            density = np.exp((df / 2 - 1) * np.log(at / 2) - at / 2 - math.lgamma(df / 2)) / 2
            assert chi_square_tail(x, df) == pytest.approx(float((density / (1 - t) ** 2).mean()), abs=2e-6)
    assert chi_square_tail(0.0, 4) == 1.0


def test_state_condition_test(spark, sf001):
    raw = _frame(sf001)
    got = {r.condition: r for r in P.survey_state_condition_test(spark, sf001).collect()}
    assert set(got) == set(P.CONDITIONS)
    for c, r in got.items():
        known = raw[raw[c].isin([1, 2])]
        table = pd.crosstab(known._STATE, known[c]).to_numpy()
        expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()
        chi_square = ((table - expected) ** 2 / expected).sum()
        assert (r.n_answered, r.n_states, r.df) == (table.sum(), len(table), len(table) - 1)
        assert r.chi_square == pytest.approx(chi_square) and r.p_value == round(chi_square_tail(chi_square, r.df), 6)


def test_state_condition_test_without_contrast(spark, tmp_path):
    """Made-up answers: one condition with equal answers only, the others from one state or none."""
    rows = [(k, k % 2, 1, 1 if k % 2 else None) for k in range(6)]
    table = spark.createDataFrame(rows, f"resp_id bigint, _STATE int, {P.CONDITIONS[0]} int, {P.CONDITIONS[1]} int")
    table.selectExpr("*", *[f"cast(null as int) as {c}" for c in P.CONDITIONS[2:]]).write.parquet(str(tmp_path / "survey.parquet"))
    got = {r.condition: tuple(r)[1:] for r in P.survey_state_condition_test(spark, str(tmp_path)).collect()}
    assert got == {P.CONDITIONS[0]: (6, 2, None, None, None), P.CONDITIONS[1]: (3, 1, None, None, None)} | {c: (0, 0, None, None, None) for c in P.CONDITIONS[2:]}


def test_analysis_table(spark, sf001, tmp_path):
    raw = _frame(sf001)
    got = P.survey_analysis_table(spark, sf001, str(tmp_path)).toPandas().sort_values("resp_id").reset_index(drop=True)
    dates = P.survey_interview_dates(spark, sf001).toPandas().sort_values("resp_id").reset_index(drop=True)
    assert (got.resp_id == raw.resp_id).all() and got.columns.tolist()[:5] == ["resp_id", "year", "month", "days", "STATE"]
    gone = {"IYEAR", "IMONTH", "IDAY", "DIABETE3", "_RACEGR2", "EMPLOY1", "BPHIGH4", "TOLDHI2"}
    assert set(got.columns) == {"year", "month", "days"} | {c.removeprefix("_") for c in raw.columns if c not in gone}
    pd.testing.assert_series_equal(got.days, dates.days_since_first, check_names=False, check_dtype=False)
    yes_no = {r.column_name for r in P.survey_yes_no_columns(spark, sf001).collect() if r.is_yes_no}
    for c in raw.columns.difference(gone):
        wanted = raw[c].map({1: 1, 2: 0}) if c in yes_no else raw[c]
        pd.testing.assert_series_equal(got[c.removeprefix("_")].astype(float), wanted.astype(float), check_names=False)


def test_two_columns_never_share_a_new_name(spark):
    with pytest.raises(ValueError, match="A"):
        renamed_by(spark.createDataFrame([(1, 2)], "_A int, A int"), "^_", "")
