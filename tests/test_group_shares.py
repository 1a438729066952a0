"""Per-term counts and shares by group level, against a brute-force count."""

from __future__ import annotations

import math
from collections import Counter

from tablewise.operators.text import group_shares


def test_group_shares_brute_force(spark):
    # Made-up tokens: a null term, a null group and a level outside the named ones.
    rows = [("good", 1), ("good", 1), ("good", -1), ("bad", -1), ("bad", 0), (None, 1), ("odd", None), ("odd", 7), ("good", 1)]
    df = spark.createDataFrame(rows, "word string, polarity int")
    levels = {"negative": -1, "neutral": 0, "positive": 1}
    got = {r.word: r for r in group_shares(df, ["word"], "polarity", levels).collect()}
    terms = {w for w, _ in rows}
    assert set(got) == terms
    for w in terms:
        total = sum(1 for t, _ in rows if t == w)
        counts = Counter(g for t, g in rows if t == w)
        r = got[w]
        assert r.n == total
        for name, v in levels.items():
            assert r[f"n_{name}"] == counts.get(v, 0)
            assert math.isclose(r[f"{name}_share"], counts.get(v, 0) / total)
