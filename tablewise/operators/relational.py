"""Joins, key filters and unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_keys(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of df whose key appears in keys (a semi join; keys never multiply rows)."""
    return df.join(keys, on, "left_semi")


def enrich_left(df: DataFrame, lookup: DataFrame, on) -> DataFrame:
    """Left join of a lookup that is unique on the key."""
    return df.join(lookup, on, "left")


def stack_tables(dfs: list[DataFrame], tag: str | None = None, tags: list[str] | None = None) -> DataFrame:
    """Union all by column name; missing columns become null, and an optional
    constant tag column names the input each row came from."""
    if tag is not None:
        dfs = [d.withColumn(tag, F.lit(t)) for d, t in zip(dfs, tags or [])]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
