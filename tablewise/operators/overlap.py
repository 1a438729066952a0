"""Items alike by the members they share, such as products with the same reviewers.

Shared members are counted over pairs of items that meet in a member. Most
members belong to few items and add few pairs. One that belongs to very many
would add their square, so these members are counted by matrix products of
blocks of items instead, and only the best of each block leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.windows import positions
from tablewise.session import saved

# A member of at most this many items adds at most half as many pairs for each of its rows.
FEW_ITEMS = 200
# Items of a block, and members that are multiplied at once.
ITEM_BLOCK = 2_048
MEMBERS_AT_ONCE = 4_096


def _pairs(rows: DataFrame) -> DataFrame:
    """a, b and n: members that each two items (a < b) share, from rows (member, item_no) whose members have few items."""
    lists = rows.groupBy("member").agg(F.sort_array(F.collect_list("item_no")).alias("items"))
    first = lists.select("items", F.posexplode("items").alias("at", "a"))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return first.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def _shared(one: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """Members in the lists of each item of one and each of other."""
    shared = np.zeros((len(one), len(other)))
    sides = [(np.repeat(np.arange(len(x)), x["members"].str.len()), np.concatenate(x["members"].to_list())) for x in (one, other)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    for start in range(0, len(common), MEMBERS_AT_ONCE):
        part = common[start : start + MEMBERS_AT_ONCE]
        has = []
        for items, (row, member) in zip((one, other), sides):
            column = np.minimum(np.searchsorted(part, member), len(part) - 1)
            here = part[column] == member
            has.append(np.zeros((len(items), len(part)), np.float32))
            has[-1][row[here], column[here]] = 1
        shared += has[0] @ has[1].T
    return shared


def _best(shared: np.ndarray, one: pd.DataFrame, other: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k most similar items of other for each item of one, ties to the smaller number."""
    alike = shared / (one["size"].to_numpy()[:, None] + other["size"].to_numpy() - shared)
    last = np.partition(alike, -k, axis=1)[:, -k, None] if alike.shape[1] > k else 0.0
    i, j = np.nonzero((alike >= last) & (alike > 0))
    order = np.lexsort((j, -alike[i, j], i))
    i, j = i[order], j[order]
    kept = np.arange(len(i)) - np.searchsorted(i, i) < k
    i, j = i[kept], j[kept]
    return pd.DataFrame({"a": one["item_no"].to_numpy()[i], "b": other["item_no"].to_numpy()[j], "n": shared[i, j].astype(np.int64)})


def most_alike(memberships: DataFrame, k: int = 10) -> DataFrame:
    """item, rank, related, n_shared and similarity: the k other items with the highest share of common members.

    memberships has item and member; repeated rows count once, and rows with
    a null don't count. The similarity of two items is the number of their
    common members over that of all members of either. Items without a common
    member aren't related. Ties go to the smaller item.
    """
    rows = saved(memberships.select("item", "member").dropna().distinct(), "memberships")
    spread = saved(rows.groupBy("member").agg(F.count(F.lit(1)).alias("n_items")), "member_spread")
    wide = positions(spread.where(F.col("n_items") > FEW_ITEMS).select("member"), ["member"], out="member_no")
    lists = rows.join(wide, "member").groupBy("item").agg(F.collect_list("member_no").alias("members"))
    sizes = rows.groupBy("item").agg(F.count(F.lit(1)).alias("size"))
    items = saved(positions(sizes.join(lists, "item", "left"), ["item"], out="item_no"), "alike_items")
    numbers = items.select("item_no", "item", "size", F.col("members").isNotNull().alias("in_blocks"))

    few = rows.join(spread.where(F.col("n_items").between(2, FEW_ITEMS)).select("member"), "member")
    pairs = _pairs(few.join(items.select("item", "item_no"), "item").select("member", "item_no"))
    for side in ("a", "b"):
        pairs = pairs.join(numbers.select(F.col("item_no").alias(side), F.col("size").alias(f"size_{side}"), F.col("in_blocks").alias(f"in_{side}")), side)
    pairs = saved(pairs, "item_pairs")
    alone = pairs.where(~(F.col("in_a") & F.col("in_b"))).select("a", "b", "n")
    found = alone.union(alone.select("b", "a", "n"))

    def block(number: str) -> F.Column:
        return F.floor((F.col(number) - 1) / ITEM_BLOCK)

    in_blocks = items.where(F.col("members").isNotNull()).withColumn("block", block("item_no"))
    blocks = in_blocks.select("block").distinct().agg(F.sort_array(F.collect_list("block")).alias("blocks")).first()["blocks"]
    if blocks:
        tiles = in_blocks.withColumn("with", F.explode(F.lit(blocks)))
        tiles = tiles.select(F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "item_no", "size", "members")
        counted = pairs.where(F.col("in_a") & F.col("in_b")).select(block("a").alias("one"), block("b").alias("other"), "a", "b", "n")

        def compare(items: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
            items = items.sort_values("item_no")
            one, other = (items[items["block"] == items[side]] for side in ("one", "other"))
            shared = _shared(one, other)
            at = np.searchsorted(one["item_no"], counted["a"]), np.searchsorted(other["item_no"], counted["b"])
            shared[at] += counted["n"]
            if items["one"].iloc[0] != items["other"].iloc[0]:
                return pd.concat([_best(shared, one, other, k), _best(shared.T, other, one, k)])
            shared[at[::-1]] += counted["n"]
            np.fill_diagonal(shared, 0)
            return _best(shared, one, other, k)

        keys = ["one", "other"]
        found = found.union(tiles.groupBy(*keys).cogroup(counted.groupBy(*keys)).applyInPandas(compare, "a bigint, b bigint, n bigint"))

    for side in ("a", "b"):
        found = found.join(numbers.select(F.col("item_no").alias(side), F.col("size").alias(f"size_{side}"), F.col("item").alias(f"item_{side}")), side)
    alike = found.withColumn("similarity", F.col("n") / (F.col("size_a") + F.col("size_b") - F.col("n")))
    place = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    ranked = alike.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_a").alias("item"), "rank", F.col("item_b").alias("related"), F.col("n").alias("n_shared"), "similarity")
