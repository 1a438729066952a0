"""Sentiment and rating-model jobs over the current review table.

The rating study: score each review's text with the word lexicon, attach
item and reviewer means, fit a cubic of the rating on the score, push the
fit away from the means with count-tiered weights, and measure the error of
the rounded result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.numeric import round_half_even
from tablewise.operators import ratings as RT
from tablewise.operators.regression import PolyFit, fit_poly
from tablewise.operators.reviews import rating_stats
from tablewise.operators.sentiment import document_sentiment, pair_sentiment
from tablewise.operators.stats import correlation_matrix
from tablewise.plans.reviews import CURRENT_REVIEWS_CTE, current_reviews
from tablewise.session import materialize
from tablewise.sources.tables import read_table

FIT_COLUMNS = ["review_id", "score", "overall", "fit", "se", "lower", "upper"]
# Review columns the sentiment jobs read; the scan skips the others.
SENTIMENT_COLUMNS = ["asin", "reviewer_id", "overall", "review_text"]


def review_document_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return document_sentiment(current_reviews(spark, base, SENTIMENT_COLUMNS), read_table(spark, base, "lexicon"))


def review_pair_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return pair_sentiment(
        current_reviews(spark, base, SENTIMENT_COLUMNS), read_table(spark, base, "lexicon"), read_table(spark, base, "word_stems"), read_table(spark, base, "stop_words")
    )


def review_sentiment_correlation(spark: SparkSession, base: str) -> DataFrame:
    docs = review_document_sentiment(spark, base).filter(F.col("overall").isNotNull())
    docs = docs.withColumn("product", F.col("score") * F.col("magnitude"))
    return correlation_matrix(docs, ["score", "magnitude", "product", "overall"])


def sentiment_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    docs = review_document_sentiment(spark, base)
    return docs.groupBy(round_half_even(F.col("score"), 6).alias("score"), "overall").agg(F.count(F.lit(1)).alias("n"))


def features(spark: SparkSession, base: str) -> DataFrame:
    current = current_reviews(spark, base, SENTIMENT_COLUMNS)
    docs = document_sentiment(current, read_table(spark, base, "lexicon"))
    return RT.review_features(docs, current, read_table(spark, base, "book_info"))


def review_features(spark: SparkSession, base: str) -> DataFrame:
    return features(spark, base)


def item_train_test_split(spark: SparkSession, base: str, seed: int = 42, n: int = 850) -> DataFrame:
    return RT.split_by_group(features(spark, base), "asin", n, "review_id", seed).select("review_id", "asin", "side")


def _fitted(rows: DataFrame, fit: PolyFit | None) -> DataFrame:
    if fit is None:
        return rows.filter(F.lit(False)).select(
            "review_id", "score", "overall", *[F.lit(None).cast("double").alias(c) for c in ["fit", "se", "lower", "upper"]]
        )
    return fit.transform(rows, "score").select(*FIT_COLUMNS)


def poly_rating_fit(spark: SparkSession, base: str) -> DataFrame:
    rows = materialize(features(spark, base))
    return _fitted(rows, fit_poly(rows, "score", "overall", 3))


def rating_fit_curve(spark: SparkSession, base: str) -> DataFrame:
    """Per sentiment score and star rating, the number of reviews there and their fitted rating."""
    points = poly_rating_fit(spark, base).groupBy(round_half_even(F.col("score"), 6).alias("score"), "overall")
    return points.agg(F.count(F.lit(1)).alias("n"), F.avg("fit").alias("fit"))


def poly_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    rows = materialize(features(spark, base))
    fit = fit_poly(rows, "score", "overall", 3)
    n = rows.count() if fit is None else fit.n
    values = [(n, None, None, None)] if fit is None else [(fit.n, fit.sigma, fit.r_squared, fit.adj_r_squared)]
    return spark.createDataFrame(values, "n bigint, sigma double, r_squared double, adj_r_squared double")


def adjusted_rating(spark: SparkSession, base: str) -> DataFrame:
    rows = materialize(features(spark, base))
    fit = fit_poly(rows, "score", "overall", 3)
    fitted = rows.limit(0).withColumn("fit", F.lit(None).cast("double")) if fit is None else rows.withColumn("fit", fit.predict(F.col("score")))
    return RT.adjust_rating(fitted).select("review_id", "fit", "item_weight", "user_weight", "y2", "rounded", "residual")


def unrated_review_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The expected star rating of every current review without one, from its text and what is usual for its item and reviewer.

    Means that don't exist, as no review of the item or reviewer has a rating, are left out.
    """
    rows = materialize(features(spark, base))
    fit = fit_poly(rows, "score", "overall", 3)
    current = current_reviews(spark, base, SENTIMENT_COLUMNS)
    found = document_sentiment(current.where("overall is null"), read_table(spark, base, "lexicon"))
    found = found.withColumn("fit", F.lit(None).cast("double") if fit is None else fit.predict(F.col("score")))
    predicted = F.col("fit")
    for key, tiers, top in (("asin", RT.ITEM_TIERS, RT.ITEM_TOP_WEIGHT), ("reviewer_id", RT.USER_TIERS, RT.USER_TOP_WEIGHT)):
        usual = rating_stats(current, key).select(key, F.struct("n_reviews", "mean_rating").alias(f"_{key}"))
        found = found.join(usual, key, "left")
        off = RT.tier_weight(F.col(f"_{key}.n_reviews"), tiers, top) * (F.col("fit") - F.col(f"_{key}.mean_rating"))
        predicted = predicted + F.coalesce(off, F.lit(0.0))
    return found.where("fit is not null").select("review_id", "asin", "reviewer_id", "score", "fit", predicted.alias("predicted"))


def rating_error(spark: SparkSession, base: str) -> DataFrame:
    return RT.rating_error(adjusted_rating(spark, base))


def review_rating_prediction(spark: SparkSession, base: str, seed: int = 42, n_items: int = 850, out: str | None = None) -> DataFrame:
    """End-to-end rating model: features and split written, cubic fit on train,
    tiered adjustment and error on test; one row per side."""
    from tablewise.session import job_dir

    out = out or job_dir(spark, "review_rating_prediction")
    feats = features(spark, base)
    feats.write.mode("overwrite").parquet(f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    split = RT.split_by_group(feats, "asin", n_items, "review_id", seed)
    split.select("review_id", "asin", "side").write.mode("overwrite").parquet(f"{out}/split")
    split = spark.read.parquet(f"{out}/split").join(feats.drop("asin"), "review_id")
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    fit = fit_poly(train, "score", "overall", 3)
    if fit is not None:
        spark.createDataFrame(
            [(fit.degree, fit.center, fit.scale, fit.coef, fit.n, fit.rss)], "degree int, center double, scale double, coef array<double>, n bigint, rss double"
        ).write.mode("overwrite").parquet(f"{out}/model")
        scored = RT.adjust_rating(test.withColumn("fit", fit.predict(F.col("score"))))
        err = scored.select("residual")
    else:
        err = test.select(F.lit(None).cast("double").alias("residual"))
    sizes = split.groupBy("side").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("asin").alias("n_items"))
    errors = err.agg(F.avg(F.abs("residual")).alias("mae"), F.avg(F.col("residual") * F.col("residual")).alias("mse")).withColumn("side", F.lit("test"))
    return sizes.join(errors, "side", "left").select("side", "n_rows", "n_items", "mae", "mse")


DOC_SENTIMENT_CTE = CURRENT_REVIEWS_CTE + """
, hits AS (SELECT t.review_id, l.score / 5.0 AS s FROM toks t JOIN lexicon l ON l.word = t.word)
, per AS (SELECT review_id, avg(s) AS sc, sum(abs(s)) AS mg FROM hits GROUP BY review_id)
, docs AS (
  SELECT c.review_id, c.asin, c.reviewer_id, c.overall, coalesce(p.sc, 0.0) AS score, coalesce(p.mg, 0.0) AS magnitude
  FROM cur c LEFT JOIN per p USING (review_id)
)
"""

REVIEW_DOCUMENT_SENTIMENT_SQL = DOC_SENTIMENT_CTE + "SELECT * FROM docs"

SENTIMENT_RATING_COUNTS_SQL = DOC_SENTIMENT_CTE + """
SELECT round_even(score * 1000000, 0) / 1000000 AS score, overall, CAST(count(*) AS BIGINT) AS n FROM docs GROUP BY ALL
"""

REVIEW_PAIR_SENTIMENT_SQL = CURRENT_REVIEWS_CTE + """
, stemmed AS (
  SELECT t.review_id, coalesce(s.stem, t.word) AS word FROM toks t LEFT JOIN word_stems s ON s.word = t.word
), kept AS (
  SELECT c.asin, c.reviewer_id, k.word FROM stemmed k JOIN cur c USING (review_id) WHERE k.word NOT IN (SELECT word FROM stop)
), agg AS (
  SELECT k.asin, k.reviewer_id, avg(l.score) AS sentiment, CAST(count(*) AS BIGINT) AS n_words, CAST(count(l.score) AS BIGINT) AS n_scored
  FROM kept k LEFT JOIN lexicon l ON l.word = k.word GROUP BY k.asin, k.reviewer_id
), firsts AS (
  SELECT asin, reviewer_id, arg_min_null(overall, review_id) AS overall FROM cur GROUP BY asin, reviewer_id
)
SELECT a.asin, a.reviewer_id, a.sentiment, a.n_words, a.n_scored, f.overall FROM agg a JOIN firsts f USING (asin, reviewer_id)
"""

REVIEW_FEATURES_SQL = DOC_SENTIMENT_CTE + """
, items AS (SELECT asin, avg(overall) AS item_mean, CAST(count(*) AS BIGINT) AS item_reviews FROM cur GROUP BY asin)
, users AS (SELECT reviewer_id, avg(overall) AS user_mean, CAST(count(*) AS BIGINT) AS user_reviews FROM cur GROUP BY reviewer_id)
, meta AS (SELECT DISTINCT asin FROM book_info WHERE regexp_matches(title, '\\S') AND price IS NOT NULL)
SELECT d.review_id, d.asin, d.reviewer_id, d.overall, d.score, d.magnitude, i.item_mean, i.item_reviews, u.user_mean, u.user_reviews
FROM docs d JOIN items i USING (asin) JOIN users u USING (reviewer_id)
WHERE d.overall IS NOT NULL AND d.asin IN (SELECT asin FROM meta) AND i.item_mean IS NOT NULL AND u.user_mean IS NOT NULL
"""

REVIEW_SENTIMENT_CORRELATION_SQL = (
    DOC_SENTIMENT_CTE
    + ", v AS (SELECT score, magnitude, score * magnitude AS product, overall FROM docs WHERE overall IS NOT NULL)\n"
    + " UNION ALL ".join(
        f"SELECT '{a}' AS var1, '{b}' AS var2, "
        + (f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 THEN 1.0 END" if a == b else f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b})) END")
        + " AS correlation FROM v"
        for a in ["score", "magnitude", "product", "overall"]
        for b in ["score", "magnitude", "product", "overall"]
    )
)
