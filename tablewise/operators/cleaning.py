"""Cleaning steps decided by the data: rare levels, target rates, missing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.stats import level_counts
from tablewise.session import materialize


def rare_levels(df: DataFrame, cols: list[str], min_share: float = 1e-4) -> DataFrame:
    """(column, level, n) of levels seen in strictly fewer than min_share of all rows."""
    total = df.count()
    counts = level_counts(df, cols, with_share=False)
    return counts.filter(F.col("n") < F.lit(min_share * total))


def drop_rare_levels(df: DataFrame, cols: list[str], rare: DataFrame) -> DataFrame:
    """Drop rows holding a rare level in any of the columns; levels are
    compared as stored text and a missing value is never rare.

    The rare levels are written first, so that Spark knows their size and
    sends them to all tasks where they are small.
    """
    rare = materialize(rare.select("column_name", "level"))
    for c in cols:
        levels = rare.filter(F.col("column_name") == c).select(F.col("level").alias("_rare"))
        df = df.join(levels, df[c].cast("string") == levels["_rare"], "left_anti")
    return df


def target_rate(df: DataFrame, target: str, by: str | None = None, label_missing: str = "NA") -> DataFrame:
    """Rows and mean of a 0/1 target, over the table or per group; a missing
    group value is a group of its own, written label_missing."""
    aggs = [F.count(F.lit(1)).alias("n"), (F.sum(target) / F.count(F.lit(1))).alias("rate")]
    if by is None:
        return df.agg(F.count(F.lit(1)).alias("n"), F.sum(target).cast("bigint").alias("n_bad"), (F.sum(target) / F.count(F.lit(1))).alias("bad_rate"))
    group = F.coalesce(F.col(by).cast("string"), F.lit(label_missing)).alias(by)
    return df.groupBy(group).agg(*aggs).withColumnRenamed("rate", "bad_rate")


def missing_rows(df: DataFrame, col: str, show: list[str]) -> DataFrame:
    """Rows missing one column, with the columns to inspect alongside."""
    return df.filter(F.col(col).isNull()).select(*show)
