"""Recommendations and the polarity classifier: laws of their results, and quality on unseen rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators import recommend as RC
from tablewise.plans import review_models as M
from tablewise.plans.reviews import current_reviews, review_polarity
from tablewise.sources.tables import read_table


def test_recommendations_keep_their_laws(spark, sf0001, tmp_path):
    got = M.reviewer_recommendations(spark, sf0001, out=str(tmp_path)).toPandas()
    current = current_reviews(spark, sf0001, ["reviewer_id", "asin", "overall"]).toPandas()
    rated = current[current.overall.notna()]
    seen = current.groupby("reviewer_id").asin.agg(set)
    items = set(rated.asin)
    assert set(got.reviewer_id) == {u for u in rated.reviewer_id if items - seen[u]} and got.predicted.notna().all()
    for reviewer, mine in got.sort_values("rank").groupby("reviewer_id"):
        unseen = items - seen[reviewer]
        assert mine["rank"].tolist() == list(range(1, min(10, len(unseen)) + 1))
        assert set(mine.asin) <= unseen and mine.asin.is_unique
        assert list(zip(-mine.predicted, mine.asin)) == sorted(zip(-mine.predicted, mine.asin))
    assert got[got["rank"] == 1].asin.nunique() > 1
    (error,) = spark.read.json(f"{tmp_path}/error").collect()
    assert error.n > 0 and error.mae < 1.1 * error.mae_mean


@pytest.mark.parametrize("block", [4096, 7])
def test_best_items_of_planted_tastes(spark, monkeypatch, block):
    """Made-up ratings by two tastes: held-out ones are predicted better than by the mean, and blocks of items change nothing."""
    monkeypatch.setattr(RC, "ITEM_BLOCK", block)
    rng = np.random.default_rng(1)
    taste, kind = rng.normal(size=(80, 2)), rng.normal(size=(40, 2))
    rows = [(f"u{u}", f"i{i}", float(3 + taste[u] @ kind[i])) for u in range(80) for i in range(40) if rng.random() < 0.5]
    table = spark.createDataFrame(rows, "reviewer string, item string, rating double")
    error = M.rating_model_error(table, 3).first()
    assert error.mae < 0.6 * error.mae_mean
    model = RC.fit_ratings(table, 3)
    reviewed = table.select("reviewer", "item")
    got = RC.top_unseen(model, reviewed, 5).toPandas()
    pairs = [(f"u{u}", f"i{i}") for u in range(80) for i in range(40) if (f"u{u}", f"i{i}") not in {r[:2] for r in rows}]
    every = RC.predict_ratings(model, spark.createDataFrame(pairs, "reviewer string, item string")).toPandas()
    best = every.sort_values(["predicted", "item"], ascending=[False, True]).groupby("reviewer").head(5)
    wanted = {(r.reviewer, r.item): r.predicted for r in best.itertuples()}
    assert {(r.reviewer, r.item) for r in got.itertuples()} == set(wanted)
    assert all(abs(wanted[r.reviewer, r.item] - r.predicted) < 1e-9 for r in got.itertuples())


def shuffled_rows(plan) -> int:
    """Rows that the exchanges of an executed plan have sent."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    sent, below = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    return (sent.get().value() if sent.isDefined() else 0) + sum(shuffled_rows(below.apply(i)) for i in range(below.size()))


def test_reviewers_are_not_sent_again_for_more_items(spark, monkeypatch):
    """Made-up factors of many items: a reviewer meets all of them at one place, and gets the best of all."""
    monkeypatch.setattr(RC, "ROWS_AT_ONCE", 10_000)

    def table(name: str, n: int) -> DataFrame:
        """Factors of length 1 in all directions, so that no item is hopeless by its length."""
        turn = F.col("id") * F.lit(2.4)
        return RC.saved(spark.range(n).select(F.concat(F.lit(name), "id").alias(name), F.lit(0.0).alias("usual"), F.array(F.cos(turn), F.sin(turn)).alias("factors")))

    reviewers, items = table("reviewer", 5_000), table("item", 45_000)
    found = RC.top_unseen(RC.RatingModel(3.0, reviewers, items), reviewers.select("reviewer", F.lit("item7").alias("item")), 10)
    got = pd.DataFrame(found.collect(), columns=found.columns)
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < 1.5 * (45_000 + 11 * 5_000)
    assert len(got) == 50_000
    factors = np.stack(items.toPandas().set_index("item")["factors"].reindex([f"item{i}" for i in range(45_000)]))
    for number in range(0, 5_000, 500):
        rating = 3.0 + factors @ factors[number]
        rating[7] = -np.inf
        mine = got[got["reviewer"] == f"reviewer{number}"].sort_values("rank")
        assert np.allclose(mine["predicted"], -np.sort(-rating)[:10], atol=1e-12) and "item7" not in set(mine["item"])


def test_polarity_classifier(spark, sf001, tmp_path):
    got = M.review_polarity_classifier(spark, sf001, out=str(tmp_path)).toPandas()
    actual = {r.review_id: r.polarity for r in review_polarity(spark, sf001).collect()}
    assert got.review_id.is_unique and dict(zip(got.review_id, got.actual)) == actual
    sides = got.groupby("asin").side.unique()
    assert sides.map(len).max() == 1 and sides.map(lambda s: s[0] == "train").sum() == -(-4 * len(sides) // 5)
    test = got[got.side == "test"]
    assert got[got.side == "train"].predicted.isna().all() and test.predicted.isin([-1, 0, 1]).all()
    table = pd.crosstab(test.predicted, test.actual).reindex(index=[-1, 0, 1], columns=[-1, 0, 1], fill_value=0).to_numpy()
    chance = (table.sum(axis=0) @ table.sum(axis=1)) / table.sum() ** 2
    kappa = (np.trace(table) / table.sum() - chance) / (1 - chance)
    (quality,) = spark.read.json(f"{tmp_path}/quality").collect()
    assert quality.kappa == pytest.approx(kappa) and kappa > 0.1

    texts = current_reviews(spark, sf001, ["review_text"]).select("review_id", "review_text")
    dictionaries = read_table(spark, sf001, "word_stems"), read_table(spark, sf001, "stop_words")
    again = {r.review_id: r.predicted for r in M.classify_reviews(spark, str(tmp_path), texts, *dictionaries).collect()}
    assert all(again[k] == p for k, p in zip(test.review_id, test.predicted))
    # Made-up reviews that differ in case and punctuation only, and some without words.
    new = spark.createDataFrame([(1, "Great book, loved it"), (2, "GREAT book... (loved) it!"), (3, None), (4, "?!")], "review_id bigint, review_text string")
    mine = {r.review_id: r.predicted for r in M.classify_reviews(spark, str(tmp_path), new, *dictionaries).collect()}
    assert mine[1] == mine[2] and mine[3] == mine[4] and None not in mine.values()
