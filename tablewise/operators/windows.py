"""Window-style operators that stay distributed.

A row index over a whole table, or within a very large group, would put
every row of the table or group through one task if written as a plain
``row_number`` window. ``positions`` instead range-partitions the rows on
(group, order), sorts each partition, and adds to each row's place in its
partition the rows of its group in earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.session import materialize


def positions(df: DataFrame, order_by: list[str], group_by: list[str] | None = None, out: str = "row_index") -> DataFrame:
    """1-based position of each row in ascending order of order_by, within
    group_by when given. order_by must be unique within a group."""
    group_by = group_by or []
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *group_by, *order_by).sortWithinPartitions(*group_by, *order_by)
    # This id holds the partition above bit 33 and the place in it below.
    numbered = ranged.withColumn("_id", F.monotonically_increasing_id())
    placed = materialize(numbered.withColumns({"_pid": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_id"))
    counts = placed.groupBy("_pid", *group_by).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group_by, (F.coalesce(F.sum("_cnt").over(before), F.lit(0)) - F.col("_first") + 1).alias("_off"))
    # Without groups there is one offset for each partition.
    joined = placed.join(offsets if group_by else F.broadcast(offsets), ["_pid", *group_by], "left")
    return joined.withColumn(out, F.col("_place") + F.col("_off")).drop("_pid", "_place", "_off")


def days_since_first(df: DataFrame, date: str, out: str = "days_since_first") -> DataFrame:
    """Days from the earliest non-null date of the table; null only where the date is."""
    first = df.agg(F.min(date).alias("_first")).first()["_first"]
    if first is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, F.datediff(F.col(date), F.lit(first)).cast("int"))
