"""Exact order statistics by refinement against sorting in NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tablewise.operators import stats as S


def test_quantiles_match_sorting(spark, monkeypatch):
    # Made-up columns: skewed, heavy-tailed, repeated, constant and empty, with nulls.
    rng = np.random.default_rng(11)
    n = 3000
    data = {
        "normal": rng.normal(size=n),
        "heavy": np.exp(rng.normal(scale=15, size=n)) * rng.choice([-1.0, 1.0], size=n),
        "few": rng.integers(-2, 3, size=n).astype(float),
        "same": np.full(n, 4.5),
    }
    pdf = pd.DataFrame(data)
    pdf.loc[::13, "normal"] = None
    pdf.loc[::7, "heavy"] = None
    pdf["empty"] = None
    rows = [tuple(None if pd.isna(v) else float(v) for v in r) for r in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in pdf.columns))
    monkeypatch.setattr(S, "ORDER_COLLECT_MAX", 40)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = S.exact_quantiles(df, list(pdf.columns), probs)
    for c in pdf.columns:
        v = pdf[c].dropna().to_numpy(dtype=float)
        if len(v) == 0:
            assert got[c] == [None] * len(probs)
        else:
            assert np.allclose(got[c], np.quantile(v, probs), rtol=1e-12, atol=0)


def test_order_statistics_ranks(spark):
    values = [3.0, 1.0, 2.0, 2.0, None, 5.0, 2.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = S.order_statistics(df, {"x": [0, 1, 3, 5]}, buckets=2, collect_max=1)
    assert got == {"x": {0: 1.0, 1: 2.0, 3: 2.0, 5: 5.0}}
