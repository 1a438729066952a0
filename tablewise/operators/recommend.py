"""A rating model with latent factors, and the best unseen items of every reviewer.

A rating is expected to be the overall mean, plus what is usual for the item
and for the reviewer, plus the product of their factors, which MLlib's
alternating least squares fits to what the means leave unexplained.

Every reviewer has to be held against every item, yet most items can't reach
the top. Reviewers are dealt into a few large parts, and each part meets large
blocks of items, so that neither table is sent often. Within a block the most
promising items come first; the last place of a reviewer's list then tells how
long an item's factors must be to get onto it, and the others are left out. The
result is the same as that of comparing all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.windows import positions
from tablewise.session import saved

# Items of a block, and most reviewers of a part: one task holds both.
ITEM_BLOCK = 500_000
REVIEWER_BLOCK = 500_000
# Reviewers and items that are multiplied at once.
ROWS_AT_ONCE = 1_024
ITEMS_AT_ONCE = 4_096


@dataclass
class RatingModel:
    mean: float
    reviewers: DataFrame  # reviewer, usual, factors
    items: DataFrame  # item, usual, factors


def _usual(ratings: DataFrame, key: str, left: F.Column, damping: float) -> DataFrame:
    """Mean of what is left of the ratings of each key, drawn towards 0 where there are few."""
    return saved(ratings.groupBy(key).agg((F.sum(left) / (F.count(left) + damping)).alias("usual")), "usual_ratings")


def fit_ratings(ratings: DataFrame, seed: int, rank: int = 10, damping: float = 5.0, regularization: float = 0.1, steps: int = 10) -> RatingModel | None:
    """Fit a model to ratings (reviewer, item, rating), each pair once and no null; None without ratings."""
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    items = positions(_usual(ratings, "item", F.col("rating") - mean, damping), ["item"], out="item_no")
    items = saved(items, "rated_items")
    left = saved(ratings.join(items.withColumnRenamed("usual", "item_usual"), "item").withColumn("left", F.col("rating") - mean - F.col("item_usual")), "ratings_left")
    reviewers = saved(positions(_usual(left, "reviewer", F.col("left"), damping), ["reviewer"], out="reviewer_no"), "rating_reviewers")
    left = left.join(reviewers, "reviewer").select(F.col("reviewer_no").cast("int"), F.col("item_no").cast("int"), (F.col("left") - F.col("usual")).cast("float").alias("left"))
    als = ALS(rank=rank, maxIter=steps, regParam=regularization, seed=seed, userCol="reviewer_no", itemCol="item_no", ratingCol="left")
    fit = als.fit(saved(left, "ratings_left"))

    def with_factors(table: DataFrame, number: str, factors: DataFrame) -> DataFrame:
        found = factors.select(F.col("id").cast("bigint").alias(number), F.col("features").cast("array<double>").alias("factors"))
        none = F.lit([0.0] * rank)
        return saved(table.join(found, number, "left").withColumn("factors", F.coalesce("factors", none)).drop(number), "rating_factors")

    return RatingModel(mean, with_factors(reviewers, "reviewer_no", fit.userFactors), with_factors(items, "item_no", fit.itemFactors))


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """pairs (reviewer, item) with predicted; whoever the model doesn't know is taken as average."""
    known = pairs.join(model.items.select("item", F.col("usual").alias("_i"), F.col("factors").alias("_q")), "item", "left")
    known = known.join(model.reviewers.select("reviewer", F.col("usual").alias("_u"), F.col("factors").alias("_p")), "reviewer", "left")
    product = F.aggregate(F.zip_with("_p", "_q", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    return known.withColumn("predicted", sum((F.coalesce(c, F.lit(0.0)) for c in (F.col("_i"), F.col("_u"), product)), F.lit(model.mean))).drop("_i", "_u", "_p", "_q")


class ItemBlock:
    """Items, the most promising first, with what each adds to a rating and its factors."""

    def __init__(self, names: np.ndarray, usual: np.ndarray, factors: np.ndarray):
        self.names, self.usual, self.factors = names, usual, factors
        self.length = np.linalg.norm(factors, axis=1)
        self.by_name = np.argsort(np.argsort(names))
        self.short = np.hstack([factors, usual[:, None]]).astype(np.float32)

    def _at_least(self, rows: np.ndarray, items: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and an item whose score, in single precision, reaches the row's least one."""
        found = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(items), ITEMS_AT_ONCE):
            some = items[start : start + ITEMS_AT_ONCE]
            i, j = np.divmod(np.flatnonzero(rows @ self.short[some].T >= least[:, None]), len(some))
            found.append(np.stack([i, some[j]]))
        return tuple(np.concatenate(found, axis=1))

    def best(self, factors: np.ndarray, base: np.ndarray, reviewed: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, item and expected rating of the k best items of each row that it hasn't reviewed, ties to the first name.

        base is what a row adds to all its ratings; reviewed holds places in this block.
        """
        rows = np.hstack([factors, np.ones((len(factors), 1))]).astype(np.float32)
        longest, n = np.linalg.norm(factors, axis=1).max(), len(self.names)
        # More than single precision can be wrong by.
        margin = 1e-5 * (1 + longest * self.length.max() + np.abs(self.usual).max() + np.abs(base).max())
        seen_row, seen = np.repeat(np.arange(len(reviewed)), [len(r) for r in reviewed]), np.concatenate(reviewed)
        first = rows @ self.short[:ITEMS_AT_ONCE].T
        first[seen_row[seen < ITEMS_AT_ONCE], seen[seen < ITEMS_AT_ONCE]] = -np.inf
        last = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] > k else np.full(len(rows), -np.inf, np.float32)
        row, item, rating = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        start, step = 0, ITEMS_AT_ONCE
        while start < n:
            # No product of factors exceeds that of their lengths.
            hope = self.usual[start : start + step] + longest * self.length[start : start + step]
            i, j = self._at_least(rows, start + np.flatnonzero(hope >= last.min() - margin), last - np.float32(margin))
            new = ~np.isin(i * n + j, seen_row * n + seen)
            i, j = i[new], j[new]
            row, item = np.concatenate([row, i]), np.concatenate([item, j])
            rating = np.concatenate([rating, np.einsum("ij,ij->i", factors[i], self.factors[j]) + self.usual[j] + base[i]])
            order = np.lexsort((self.by_name[item], -rating, row))
            row, item, rating = row[order], item[order], rating[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            full = place == k - 1
            last[row[full]] = rating[full] - base[row[full]]
            row, item, rating = row[place < k], item[place < k], rating[place < k]
            start, step = start + step, 2 * step
        return row, item, rating


def top_unseen(model: RatingModel, reviewed: DataFrame, k: int = 10) -> DataFrame:
    """reviewer, rank, item and predicted: the k items with the highest expected rating that a reviewer hasn't reviewed.

    reviewed holds each pair (reviewer, item) once, rated or not. Equal
    ratings go by item. Reviewers and items are those of the model.
    """
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x))
    items = saved(positions(model.items.withColumn("less", -F.col("usual") - length), ["less", "item"]).drop("less"), "promising_items")
    numbers = reviewed.join(items.select("item", "row_index"), "item").groupBy("reviewer").agg(F.collect_list("row_index").alias("reviewed"))
    n_items, n_reviewers = items.count(), model.reviewers.count()
    blocks = max(1, math.ceil(n_items / ITEM_BLOCK))
    # Enough parts to keep all cores busy; more only if a part would be too large.
    cores = items.sparkSession.sparkContext.defaultParallelism
    parts = max(min(2 * cores, math.ceil(n_reviewers / ROWS_AT_ONCE)), math.ceil(n_reviewers / REVIEWER_BLOCK), 1)

    def numbered(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asking = model.reviewers.join(numbers, "reviewer", "left").select("reviewer", "usual", "factors", "reviewed", F.pmod(F.xxhash64("reviewer"), F.lit(parts)).cast("int").alias("part"), numbered(blocks).alias("block"))
    offered = items.select("row_index", "item", "usual", "factors", F.pmod("row_index", F.lit(blocks)).cast("int").alias("item_block"), numbered(parts).alias("item_part"))

    mean = model.mean

    def compared(rows: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(offered):
            return pd.DataFrame({"reviewer": [], "item": [], "predicted": []})
        offered = offered.sort_values("row_index")
        number, found = offered["row_index"].to_numpy(), []
        block = ItemBlock(offered["item"].to_numpy(), offered["usual"].to_numpy(), np.stack(offered["factors"]))
        factors, base = np.stack(rows["factors"]), rows["usual"].to_numpy() + mean
        names, seen = rows["reviewer"].to_numpy(), rows["reviewed"].to_numpy()
        # Reviewers with factors of about the same length leave out the same items.
        order = np.argsort(np.linalg.norm(factors, axis=1))
        for start in range(0, len(order), ROWS_AT_ONCE):
            some = order[start : start + ROWS_AT_ONCE]
            mine = [np.zeros(0, np.int64) if s is None else (s[s % blocks == number[0] % blocks] - number[0]) // blocks for s in seen[some]]
            i, j, rating = block.best(factors[some], base[some], mine, k)
            found.append(pd.DataFrame({"reviewer": names[some][i], "item": block.names[j], "predicted": rating}))
        return pd.concat(found)

    rated = asking.groupBy("part", "block").cogroup(offered.groupBy("item_part", "item_block")).applyInPandas(compared, "reviewer string, item string, predicted double")
    place = Window.partitionBy("reviewer").orderBy(F.desc("predicted"), "item")
    return rated.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("reviewer", "rank", "item", "predicted")
