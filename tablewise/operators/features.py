"""Fitted feature preparation: imputation, scaling, dummy coding, PCA.

Each fit is one aggregate whose result grows with the number of columns or
levels, never rows; applying a fit is a narrow projection with the fitted
values as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.stats import exact_quantiles


@dataclass
class ColumnStats:
    name: str
    n: int
    median: float | None
    mean: float | None
    sd: float | None
    min: float | None
    max: float | None


def column_stats(df: DataFrame, cols: list[str], exact_median: bool = True, with_median: bool = True) -> dict[str, ColumnStats]:
    """Observed count, median, mean, sample deviation, min and max per column.

    Moments and ranges come from one aggregate. Exact medians (the mean of
    the two middle values) come from distributed order statistics, whose
    memory does not grow with the number of distinct values; the approximate
    form uses a quantile sketch. ``with_median=False`` leaves medians out
    when only ranges or moments are used.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        med = F.percentile_approx(x, 0.5, 10000).cast("double") if with_median and not exact_median else F.lit(None).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), med.alias(f"md{i}"), F.avg(x).alias(f"mu{i}"), F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    counts = {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}
    medians = {c: row[f"md{i}"] for i, c in enumerate(cols)}
    if with_median and exact_median:
        medians = {c: q[0] for c, q in exact_quantiles(df, cols, [0.5], counts).items()}
    out = {}
    for i, c in enumerate(cols):
        n = counts[c]
        out[c] = ColumnStats(c, n, medians[c], row[f"mu{i}"], row[f"sd{i}"] if n >= 2 else None, row[f"lo{i}"], row[f"hi{i}"])
    return out


def column_ranges(df: DataFrame, cols: list[str]) -> dict[str, ColumnStats]:
    """Observed count, min and max per column, for scaling that needs no more."""
    row = df.agg(*[f(c).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in (("n", F.count), ("lo", F.min), ("hi", F.max))]).first()
    return {c: ColumnStats(c, row[f"n{i}"], None, None, None, row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def stats_table(stats: dict[str, ColumnStats], spark) -> DataFrame:
    rows = [(s.name, s.n, s.median, s.mean, s.sd) for s in stats.values()]
    return spark.createDataFrame(rows, "column_name string, n_observed bigint, median double, mean double, sd double")


def read_stats(table: DataFrame) -> dict[str, ColumnStats]:
    """The statistics in a written ``stats_table``, without ranges."""
    return {r["column_name"]: ColumnStats(r["column_name"], r["n_observed"], r["median"], r["mean"], r["sd"], None, None) for r in table.collect()}


def standardized(x: Column, s: ColumnStats, impute: bool = False) -> Column:
    """(x - mean) / sd; 0 where sd is 0 or null; null x stays null unless imputed
    with the median."""
    v = x.cast("double")
    if impute and s.median is not None:
        v = F.coalesce(v, F.lit(float(s.median)))
    if not s.sd or s.mean is None:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(float(s.mean))) / F.lit(float(s.sd))


def min_max_scaled(x: Column, s: ColumnStats) -> Column:
    """(x - min) / (max - min); 0 when the column is constant; null stays null."""
    v = x.cast("double")
    if s.min is None or s.max is None or s.max == s.min:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(float(s.min))) / F.lit(float(s.max - s.min))


def dummy_levels(df: DataFrame, cols: list[str], order_by_first: dict[str, str] | None = None) -> DataFrame:
    """Levels of categorical columns with their count, position and dummy name.

    Levels sort by code point, or, for a column listed in order_by_first, by
    the smallest value of the given key column among its rows. The first level
    is the reference and gets no dummy; the others are named column + level.
    The window runs over levels per column, never over data rows.
    """
    order_by_first = order_by_first or {}
    first = {c: F.col(order_by_first[c]) if c in order_by_first else F.lit(None) for c in cols}
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"), first[c].cast("bigint").alias("first")) for c in cols]
    found = df.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*").where("level is not null")
    levels = found.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("_first"))
    w = Window.partitionBy("column_name").orderBy(F.col("_first").asc_nulls_first(), F.col("level"))
    ranked = levels.withColumn("position", F.row_number().over(w).cast("int"))
    name = F.when(F.col("position") > 1, F.concat(F.col("column_name"), F.col("level")))
    return ranked.select("column_name", "level", "n", "position", name.alias("dummy_name"))


def dummy_columns(levels: list[tuple[str, str, str]]) -> dict[str, Column]:
    """0/1 columns from (column, level, dummy name) triples; a null value stays
    null and an unseen level encodes as all zeros."""
    out = {}
    for col, level, name in levels:
        out[name] = F.when(F.col(col).isNull(), F.lit(None)).otherwise((F.col(col).cast("string") == F.lit(level)).cast("double"))
    return out


def long_form(df: DataFrame, key: str, cols: list[str], raw: dict[str, Column], value: dict[str, Column]) -> DataFrame:
    """One row per key and column with a raw and a transformed value."""
    structs = [F.struct(F.lit(c).alias("column_name"), raw[c].cast("double").alias("raw"), value[c].cast("double").alias("value")) for c in cols]
    return df.select(key, F.explode(F.array(*structs)).alias("_r")).select(key, "_r.*")
