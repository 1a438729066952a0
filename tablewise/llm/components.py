"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.session import saved


def local_stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest node of its component, for links that fit one task."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == least).all():
            break
        least = new
    moved = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[moved], nodes[least[moved]]


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours in b of every a to the least of a and its neighbours.

    The least neighbours are written before the join, so that Spark can split
    the rows of a node with very many neighbours over tasks.
    """
    lows = saved(links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "component_lows")
    near = links.join(lows, "a")
    moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if larger_only else near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows)
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component, its smallest connected node, of every node in links (a, b).

    Each round first links all larger neighbours of a node to the smallest one,
    then all smaller neighbours, until nothing changes (Kiveris et al., 2014).
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "component_links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = saved(_star(saved(_star(both, True), "component_links"), False), "component_links")
