"""Review table operators: merging deliveries, polarity and rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REVIEW_COLUMNS = [
    "review_id",
    "asin",
    "reviewer_id",
    "overall",
    "summary",
    "review_text",
    "helpful",
    "review_time",
    "loaded_at",
]


def latest_versions(records: DataFrame, key: str = "review_id", version: str = "loaded_at") -> DataFrame:
    """One row per key: the record with the greatest version, all columns kept.

    Few records repeat a key, so nothing is gained by combining them before
    the shuffle. A running count, unlike row_number, keeps Spark from sorting
    whole records there for a first cut.
    """
    newest_first = Window.partitionBy(key).orderBy(F.desc(version)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return records.withColumn("_nth", F.count(F.lit(1)).over(newest_first)).where("_nth = 1").drop("_nth")


def delivery_counts(records: DataFrame, key: str = "review_id", version: str = "loaded_at") -> DataFrame:
    """One row: records read, records that repeat a version, and versions superseded by a later one."""
    per_version = records.groupBy(key, version).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(key).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_versions"))
    totals = per_key.agg(F.sum("_n").alias("n_read"), F.sum(F.col("_n") - F.col("_versions")).alias("n_collapsed"), F.sum(F.col("_versions") - 1).alias("n_superseded"))
    return totals.na.fill(0)


def rating_polarity(df: DataFrame, col: str = "overall", out: str = "polarity") -> DataFrame:
    """-1 for ratings 1 or 2, 0 for 3, and 1 for anything else, null included."""
    c = F.col(col)
    polarity = F.when(c.isin(1.0, 2.0), F.lit(-1)).when(c == 3.0, F.lit(0)).otherwise(F.lit(1))
    return df.withColumn(out, polarity.cast("int"))


def rating_stats(df: DataFrame, key: str, value: str = "overall") -> DataFrame:
    """Per key: rows, rows with a rating, and mean rating (null when none)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(value).alias("n_rated"),
        F.avg(value).alias("mean_rating"),
    )


def frequent_keys(df: DataFrame, key: str, min_count: int = 20, out: str = "n_reviews") -> DataFrame:
    """Keys with at least min_count rows, with their count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out)).filter(F.col(out) >= min_count)


def count_histogram(df: DataFrame, key: str, count_col: str = "n_reviews", out: str = "n_items") -> DataFrame:
    """How many keys have exactly k rows, for every k that occurs."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return per_key.groupBy(count_col).agg(F.count(F.lit(1)).alias(out))


def page_urls(df: DataFrame, key: str = "asin", prefix: str = "https://shop.example.com/dp/") -> DataFrame:
    """The fetch address of every distinct key: the prefix then the key as stored."""
    return df.select(key).distinct().select(key, F.concat(F.lit(prefix), F.col(key)).alias("url"))
