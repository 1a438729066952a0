"""Models learned from reviews: items to recommend, and the polarity of a text."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.hashing import seeded_uniform
from tablewise.operators import recommend as RC
from tablewise.operators import text as TX
from tablewise.operators.metrics import accuracy_kappa, confusion_matrix
from tablewise.operators.windows import positions
from tablewise.plans.reviews import current_reviews, polarized_reviews
from tablewise.session import job_dir, saved
from tablewise.sources.tables import read_table

HELD_OUT = 0.1
TRAIN_SHARE = 0.8
# Words are filed under so many numbers; rarely two words share one.
WORD_NUMBERS = 1 << 18


def rating_model_error(rated: DataFrame, seed: int) -> DataFrame:
    """n, mae of the rating model and mae_mean of always predicting the mean, over held-out ratings (reviewer, item, rating)."""
    drawn = seeded_uniform(F.to_json(F.struct("reviewer", "item")), seed) < HELD_OUT
    model = RC.fit_ratings(rated.where(~drawn), seed)
    if model is None:
        return rated.sparkSession.createDataFrame([(0, None, None)], "n bigint, mae double, mae_mean double")
    tested = RC.predict_ratings(model, rated.where(drawn))
    return tested.agg(F.count("*").alias("n"), F.avg(F.abs(F.col("rating") - F.col("predicted"))).alias("mae"), F.avg(F.abs(F.col("rating") - model.mean)).alias("mae_mean"))


def reviewer_recommendations(spark: SparkSession, base: str, seed: int = 42, k: int = 10, out: str | None = None) -> DataFrame:
    """The k items that every reviewer with a rating is expected to rate highest and hasn't reviewed.

    Writes under ``out`` the recommendations and, as ``error``, how far the
    model is from held-out ratings, beside the error of always predicting the
    mean. The recommendations come from a model of all ratings.
    """
    out = out or job_dir(spark, "reviewer_recommendations")
    current = current_reviews(spark, base, ["reviewer_id", "asin", "overall"])
    reviewed = saved(current.groupBy(F.col("reviewer_id").alias("reviewer"), F.col("asin").alias("item")).agg(F.avg("overall").alias("rating")), "reviewed_items")
    rated = reviewed.where("rating is not null")
    rating_model_error(rated, seed).write.mode("overwrite").json(f"{out}/error")
    model = RC.fit_ratings(rated, seed)
    if model is None:
        return spark.createDataFrame([], "reviewer_id string, rank int, asin string, predicted double")
    found = RC.top_unseen(model, reviewed.select("reviewer", "item"), k)
    found.select(F.col("reviewer").alias("reviewer_id"), "rank", F.col("item").alias("asin"), "predicted").write.mode("overwrite").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def word_lists(reviews: DataFrame, stems: DataFrame, stop_words: DataFrame) -> DataFrame:
    """reviews with words, the cleaned words of review_text; an empty list if it has none."""
    found = TX.clean_words(reviews, "review_text", ["review_id"], stems, stop_words).groupBy("review_id").agg(F.sort_array(F.collect_list("word")).alias("words"))
    return reviews.join(found, "review_id", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))


def _polarity(scored: DataFrame) -> F.Column:
    return (scored["prediction"] - 1).cast("int")


def train_polarity(train: DataFrame) -> PipelineModel:
    """Fit a classifier of polarity to rows (words, polarity).

    Rare polarities weigh more, so that each has the same influence as the
    square root of its share; otherwise almost every review would be positive.
    """
    counts = {r["polarity"]: r["count"] for r in train.groupBy("polarity").count().collect()}
    weight = F.element_at(F.create_map(*[F.lit(x) for p, n in counts.items() for x in (p, (sum(counts.values()) / (len(counts) * n)) ** 0.5)]), F.col("polarity"))
    rows = train.select("words", (F.col("polarity") + 1).cast("double").alias("label"), weight.alias("weight"))
    numbers = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_NUMBERS, binary=True)
    classifier = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.01, maxIter=50)
    return Pipeline(stages=[numbers, classifier]).fit(rows)


def review_polarity_classifier(spark: SparkSession, base: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Learn a review's polarity from its words on four fifths of the items, and test it on the others.

    Writes under ``out`` the classifier (``model``), the result (``reviews``)
    and accuracy and kappa on the test reviews (``quality``).
    """
    out = out or job_dir(spark, "review_polarity_classifier")
    reviews = saved(polarized_reviews(spark, base, ["asin", "review_text"]).select("review_id", "asin", "polarity", "review_text"), "polarized_reviews")
    items = positions(reviews.select("asin").distinct().withColumn("u", seeded_uniform(F.col("asin"), seed)), ["u", "asin"], out="nth")
    n = items.count()
    sides = saved(items.select("asin", F.when(F.col("nth") <= math.ceil(TRAIN_SHARE * n - 1e-9), "train").otherwise("test").alias("side")), "item_sides")
    worded = word_lists(reviews, read_table(spark, base, "word_stems"), read_table(spark, base, "stop_words"))
    rows = saved(worded.join(sides, "asin").select("review_id", "asin", "side", "polarity", "words"), "worded_reviews")
    if not n:
        return spark.createDataFrame([], "review_id bigint, asin string, side string, actual int, predicted int")
    model = train_polarity(rows.where("side = 'train'"))
    model.write().overwrite().save(f"{out}/model")
    scored = model.transform(rows)
    found = scored.select("review_id", "asin", "side", F.col("polarity").alias("actual"), F.when(F.col("side") == "test", _polarity(scored)).alias("predicted"))
    found.write.mode("overwrite").parquet(f"{out}/reviews")
    result = spark.read.parquet(f"{out}/reviews")
    tested = result.where("side = 'test'").select(F.col("actual").cast("string"), F.col("predicted").cast("string"))
    accuracy_kappa(confusion_matrix(tested, "predicted", "actual", ["-1", "0", "1"])).write.mode("overwrite").json(f"{out}/quality")
    return result


def classify_reviews(spark: SparkSession, out: str, reviews: DataFrame, stems: DataFrame, stop_words: DataFrame) -> DataFrame:
    """review_id and predicted polarity of new reviews (review_id, review_text), by the classifier written under ``out``."""
    scored = PipelineModel.load(f"{out}/model").transform(word_lists(reviews, stems, stop_words))
    return scored.select("review_id", _polarity(scored).alias("predicted"))
