"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target holds its words once or twice gives that many complete
epochs. The rest of its budget is drawn by the method of Efraimidis and
Spirakis: each document gets an exponential random key divided by its quality
weight, and documents are taken in the order of their keys until the budget is
full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.llm.batches import GAP
from tablewise.session import saved

SLOTS = 1024
MEASURES = ["size", "key", "slot"]


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, GAP))).cast("long")


def measured(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with size (words), key (random, from id and seed) and slot (of the key).

    The quality weight of a document falls with its share of symbols. Columns
    of these names are replaced.
    """
    symbols = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit("[#*$%&|<>]"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 1) / F.lit(2.0**53)
    sized = docs.drop(*MEASURES).withColumn("size", word_count(F.col(text_col)))
    keyed = sized.withColumn("key", -F.log(uniform) * (1 + symbols / F.greatest(F.col("size"), F.lit(1))))
    return keyed.withColumn("slot", F.floor((1 - F.exp(-F.col("key"))) * SLOTS).cast("int"))


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """source, source_size and target (in words) of each source.

    Sources in code point order, null last, take the weights in turn and divide
    share times all words by them. No target passes most times the source's
    size: what is over goes to the others by weight, until none is above. So
    every target is the lesser of its limit and its weight times one level,
    and the level follows from the sources that stay at their limit, which are
    those with the least limit for their weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    rank = F.row_number().over(order) - 1
    rows = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), rank % len(weights)))
    rows = rows.withColumn("limit", most * F.col("source_size")).withColumn("ratio", F.col("limit") / F.col("weight"))
    everywhere = Window.partitionBy()
    before = Window.orderBy("ratio", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    full, used = F.coalesce(F.sum("limit").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (share * F.sum("source_size").over(everywhere) - full) / (F.sum("weight").over(everywhere) - used)
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everywhere))
    return rows.select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def mixing_plan(docs: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """One row per source: its target, complete epochs, and the last document that the rest takes.

    docs has the columns of measured() and source. Keys fall into slots; only
    the documents of the one slot in which a source's budget ends are sorted,
    so no task sorts a whole source.
    """
    slots = saved(docs.groupBy("source", "slot").agg(F.sum("size").alias("size")), "mixing_slots")
    targets = source_targets(slots.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = saved(targets.withColumn("epochs", epochs.cast("int")).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixing_targets")

    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select("source", "slot", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    ends = _with(before, targets).where("before < rest and before + size >= rest").groupBy("source").agg(F.min_by(F.struct("slot", "before", "rest"), "slot").alias("end"))
    ends = saved(ends.select("source", F.col("end.slot").alias("end_slot"), "end.before", "end.rest"), "mixing_ends")

    running = Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    inside = _with(docs.select("source", "slot", "key", "id", "size"), ends).where("slot = end_slot")
    inside = inside.withColumn("through", F.col("before") + F.sum("size").over(running))
    taken = inside.where("through - size / 2 <= rest").groupBy("source").agg(F.max(F.struct("key", "id", "size")).alias("last"))
    return saved(_with(_with(targets, ends.drop("before", "rest")), taken), "mixing_plan")


def _with(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join on source, null being a source like any other."""
    sources = sources.withColumnRenamed("source", "of_source")
    return rows.join(sources, rows["source"].eqNullSafe(sources["of_source"]), "left").drop("of_source")


def planned(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """docs with source_size, target and copies, how often the mix takes the document."""
    here = F.struct("key", "id", "size")
    drawn = (F.col("slot") < F.col("end_slot")) | ((F.col("slot") == F.col("end_slot")) & (here <= F.col("last")))
    copies = F.col("epochs") + F.coalesce(drawn, F.lit(False)).cast("int")
    return _with(docs, plan).withColumn("copies", copies).drop("end_slot", "last", "epochs", "rest")


def mixed_sizes(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """id, source, size, source_size, target and copies of each row of docs (doc_id, text, source).

    The draw depends on the seed and the ids alone, so reruns agree. Documents
    without words take part with size 0. Rows with equal ids share a key.
    """
    narrow = measured(docs.select("doc_id", "text", "source"), seed).select(F.col("doc_id").alias("id"), "source", *MEASURES)
    rows = saved(narrow, "mixing_sizes")
    return planned(rows, mixing_plan(rows, weights, share, most)).drop("key", "slot")


def mixed(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0, seed: int = 1) -> DataFrame:
    """The mix itself: each row of docs as often as the plan takes it, with its own columns."""
    row = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("text"), F.col("source"))
    rows = measured(row, seed).withColumnRenamed("doc_id", "id").drop("text")
    narrow = saved(rows.select("id", "source", *MEASURES), "mixing_sizes")
    taken = planned(rows, mixing_plan(narrow, weights, share, most))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
