"""Reproducible samples and splits from a seeded key hash.

Every draw depends only on the seed and the row key, so it is the same
however the data are partitioned or ordered.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.hashing import seeded_uniform
from tablewise.operators.windows import positions
from tablewise.session import saved


def sample_n(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, each row equally likely.

    A top-n by hash: each partition keeps its n best before the merge."""
    return df.orderBy(seeded_uniform(F.col(key), seed), F.col(key)).limit(n)


def split_by_ratio(df: DataFrame, ratios: list[float], names: list[str], key: str, seed: int, out: str = "side") -> DataFrame:
    """Assign each row to a side with the given probabilities (the last side
    takes the remainder)."""
    u = seeded_uniform(F.col(key), seed)
    bounds, acc = [], 0.0
    for r in ratios:
        acc += r
        bounds.append(acc)
    expr = None
    for b, name in zip(bounds, names):
        expr = F.when(u < F.lit(b), F.lit(name)) if expr is None else expr.when(u < F.lit(b), F.lit(name))
    return df.withColumn(out, expr.otherwise(F.lit(names[-1])))


def split_stratified(df: DataFrame, label: str, p: float, key: str, seed: int, out: str = "side") -> DataFrame:
    """Exactly ceil(p * n) rows of each class train, the rest test.

    Rows are ranked by hash within their class with the distributed
    positions operator, so a class of any size is spread over many tasks.
    """
    counts = saved(df.groupBy(label).agg(F.count(F.lit(1)).alias("_cn")), "class_sizes")
    hashed = df.withColumn("_u", seeded_uniform(F.col(key), seed))
    ranked = positions(hashed, ["_u", key], [label], "_rk").drop("_u").join(counts, label, "left")
    train = F.col("_rk") <= F.ceil(F.col("_cn") * F.lit(p) - F.lit(1e-9))
    return ranked.withColumn(out, F.when(train, F.lit("train")).otherwise(F.lit("test"))).drop("_rk", "_cn")


def fold_ids(df: DataFrame, label: str, folds: int, key: str, seed: int, out: str = "fold") -> DataFrame:
    """Stratified fold numbers 0..folds-1: rows of each class dealt round-robin
    in hash order, so fold sizes within a class differ by at most one."""
    hashed = df.withColumn("_u", seeded_uniform(F.col(key), seed))
    ranked = positions(hashed, ["_u", key], [label], "_rk")
    return ranked.withColumn(out, ((F.col("_rk") - 1) % folds).cast("int")).drop("_u", "_rk")
