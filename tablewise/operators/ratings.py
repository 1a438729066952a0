"""Rating model pieces: feature rows, item-grouped split and tiered adjustment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.hashing import seeded_uniform
from tablewise.functions.numeric import round_half_even
from tablewise.operators.relational import keep_keys
from tablewise.operators.reviews import rating_stats
from tablewise.session import saved

# Review-count tiers (upper bound, weight) of the rating adjustment, and the
# weight above the last bound: items, then reviewers.
ITEM_TIERS = [(40, 0.1), (80, 0.2), (120, 0.25)]
ITEM_TOP_WEIGHT = 0.3
USER_TIERS = [(10, 0.0), (20, 0.15), (40, 0.2)]
USER_TOP_WEIGHT = 0.25


def tier_weight(count: Column, tiers: list[tuple[int, float]], top: float) -> Column:
    """Right-closed tiers: the weight of the first bound the count does not exceed.
    A null count gives a null weight."""
    out = None
    for bound, w in tiers:
        out = F.when(count <= bound, F.lit(w)) if out is None else out.when(count <= bound, F.lit(w))
    return F.when(count.isNull(), F.lit(None).cast("double")).otherwise(out.otherwise(F.lit(top)))


def items_with_metadata(book_info: DataFrame) -> DataFrame:
    """Items with some row holding a non-blank title and a price."""
    ok = book_info.filter(F.col("title").rlike(r"\S") & F.col("price").isNotNull())
    return ok.select("asin").distinct()


def review_features(doc_sentiment: DataFrame, current: DataFrame, book_info: DataFrame) -> DataFrame:
    """Rated reviews of items with metadata, with item and reviewer means and counts.

    The means are written before they are joined: Spark can then split the
    reviews of one very common item or reviewer over tasks.
    """
    items = saved(rating_stats(current, "asin").select("asin", F.col("mean_rating").alias("item_mean"), F.col("n_reviews").alias("item_reviews")), "item_means")
    users = rating_stats(current, "reviewer_id").select(
        "reviewer_id", F.col("mean_rating").alias("user_mean"), F.col("n_reviews").alias("user_reviews")
    )
    users = saved(users, "reviewer_means")
    rated = doc_sentiment.filter(F.col("overall").isNotNull())
    rated = keep_keys(rated, saved(items_with_metadata(book_info), "listed_items"), "asin")
    joined = rated.join(items, "asin", "inner").join(users, "reviewer_id", "inner")
    cols = ["review_id", "asin", "reviewer_id", "overall", "score", "magnitude", "item_mean", "item_reviews", "user_mean", "user_reviews"]
    return joined.select(*cols).dropna(how="any")


def split_by_group(df: DataFrame, group: str, n: int, key: str, seed: int, side: str = "side") -> DataFrame:
    """n rows are drawn without replacement by a seeded key hash; every row of a
    group that holds a drawn row trains, all other rows test."""
    drawn = df.select(key, group).orderBy(seeded_uniform(F.col(key), seed), F.col(key)).limit(n).select(group).distinct()
    flagged = df.join(drawn.withColumn("_train", F.lit(True)), group, "left")
    return flagged.withColumn(side, F.when(F.col("_train"), F.lit("train")).otherwise(F.lit("test"))).drop("_train")


def adjust_rating(df: DataFrame, fit: str = "fit", direction: str = "away") -> DataFrame:
    """y2 = fit + w_item (fit - item mean) + w_user (fit - user mean), unclamped;
    'toward' flips the sign to pull the fit toward the means."""
    iw = tier_weight(F.col("item_reviews"), ITEM_TIERS, ITEM_TOP_WEIGHT)
    uw = tier_weight(F.col("user_reviews"), USER_TIERS, USER_TOP_WEIGHT)
    f = F.col(fit)
    out = df.withColumn("item_weight", iw).withColumn("user_weight", uw)
    item_term = F.col("item_weight") * (f - F.col("item_mean"))
    user_term = F.col("user_weight") * (f - F.col("user_mean"))
    y2 = f + item_term + user_term if direction == "away" else f - item_term - user_term
    out = out.withColumn("y2", y2).withColumn("rounded", round_half_even(F.col("y2")))
    return out.withColumn("residual", F.col("rounded") - F.col("overall"))


def rating_error(df: DataFrame, residual: str = "residual") -> DataFrame:
    """Rows, mean absolute and mean squared residual."""
    r = F.col(residual)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(r)).alias("mae"), F.avg(r * r).alias("mse"))
