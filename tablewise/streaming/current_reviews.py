"""Streaming upkeep of the current review table and of per-item rating stats.

Review records are read as a file stream with a fixed schema. Each micro-batch
is appended to three tables in a shared folder:

* ``reviews``: the records as they came. They are long, so they are written
  only once and never sorted here; a reader takes the latest version of each;
* ``versions``: key, version, item and rating of the records that are new, or
  later than the version held so far;
* ``items``: per asin how many reviews and rated reviews and how large a
  rating sum those records add, less what the versions they replace had added.

Versions and items are merged as they pile up. The run written with batch ``b`` covers as
many batches as the largest power of two that divides ``b + 1``: 1, 2, 1, 4, 1,
2, 1, 8 and so on. All batches before any other are therefore covered by a few
runs, as many as that number has ones in binary, and a record is rewritten only
as often as the number of batches doubles. Nothing is ever changed in place: a
rerun after a failure writes the same run again, so a restart from the
checkpoint neither loses nor duplicates rows, and batch boundaries don't change
the result.

Versions are filed by a hash of their key, and a batch compares itself only with
the parts that its records belong to.
"""

from __future__ import annotations

import posixpath
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators.reviews import REVIEW_COLUMNS, latest_versions
from tablewise.session import file_states, list_names, path_exists
from tablewise.sources.tables import REVIEWS_SCHEMA

PARTS = 16
VERSION_COLUMNS = ["review_id", "loaded_at", "asin", "overall"]
SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "versions": T.StructType([*[REVIEWS_SCHEMA[c] for c in VERSION_COLUMNS], T.StructField("part", T.IntegerType())]),
    "items": "asin string, n_reviews bigint, n_rated bigint, rating_sum double",
}
SUMS = ["n_reviews", "n_rated", "rating_sum"]
FILES_SCHEMA = "name string, modified bigint, size bigint"


def covering_runs(n: int) -> list[int]:
    """The runs, named by the batch they were written with, that cover the first n batches once."""
    runs = []
    while n:
        runs.append(n - 1)
        n &= n - 1
    return runs


def merged_runs(batch_id: int) -> list[int]:
    """The earlier runs that the run written with a batch takes in."""
    first = batch_id & (batch_id + 1)
    return [run for run in covering_runs(batch_id) if run >= first]


def _run_path(root: str, table: str, run: int) -> str:
    return posixpath.join(root, table, f"run={run}")


def _read(spark: SparkSession, root: str, table: str, runs: list[int]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], SCHEMAS[table])
    # Several runs with parts can be read together only as parts of one table.
    reader = spark.read.schema(SCHEMAS[table]).option("basePath", posixpath.join(root, table))
    return reader.parquet(*[_run_path(root, table, run) for run in runs]).drop("run")


def _finished(spark: SparkSession, root: str) -> int:
    """How many batches have been merged, by Spark's marker in the table that is written last."""
    runs = [int(name.removeprefix("run=")) for name in list_names(spark, posixpath.join(root, "items")) if name.startswith("run=")]
    return max((run + 1 for run in runs if path_exists(spark, posixpath.join(_run_path(root, "items", run), "_SUCCESS"))), default=0)


def item_sums(changes: DataFrame) -> DataFrame:
    """What changed reviews (asin, overall, old) add to the reviews, rated reviews and rating sum of each item."""
    added = changes.select("asin", "overall", F.lit(1).alias("sign"))
    withdrawn = changes.where("old is not null").select("old.asin", "old.overall", F.lit(-1).alias("sign"))
    return added.unionByName(withdrawn).groupBy("asin").agg(
        F.sum("sign").alias("n_reviews"),
        F.coalesce(F.sum(F.when(F.col("overall").isNotNull(), F.col("sign"))), F.lit(0)).alias("n_rated"),
        F.coalesce(F.sum(F.col("sign") * F.col("overall")), F.lit(0.0)).alias("rating_sum"),
    )


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Write the runs that go with one micro-batch of review records."""
    batch.select(*REVIEW_COLUMNS).write.mode("overwrite").parquet(_run_path(root, "reviews", batch_id))
    part = F.pmod(F.xxhash64("review_id"), F.lit(PARTS)).cast("int")
    batch = _read(spark, root, "reviews", [batch_id]).select(*VERSION_COLUMNS, part.alias("part"))
    held = _read(spark, root, "versions", covering_runs(batch_id))
    if batch_id:
        held = held.where(F.col("part").isin([r[0] for r in batch.select("part").distinct().collect()]))
    old = latest_versions(held).select("review_id", F.struct("loaded_at", "asin", "overall").alias("old"))
    changed = latest_versions(batch).join(old, "review_id", "left").where("old is null or loaded_at > old.loaded_at")
    earlier = merged_runs(batch_id)
    path = _run_path(root, "changes" if earlier else "versions", batch_id)
    changed.repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)
    changed = spark.read.schema(changed.schema).parquet(path)
    if earlier:
        run = latest_versions(changed.select(*VERSION_COLUMNS, "part").unionByName(_read(spark, root, "versions", earlier)))
        run.repartition("part").write.mode("overwrite").partitionBy("part").parquet(_run_path(root, "versions", batch_id))
    items = item_sums(changed).unionByName(_read(spark, root, "items", earlier))
    items.groupBy("asin").agg(*[F.sum(c).alias(c) for c in SUMS]).write.mode("overwrite").parquet(_run_path(root, "items", batch_id))


def _note_files(spark: SparkSession, source: str, pattern: str, root: str) -> None:
    """Keep a list of the files that were there, and raise an error if one of them has changed since.

    A file stream knows files by their names, so it would pass over a changed one.
    """
    noted = posixpath.join(root, "files")
    before = {r.name: (r.modified, r.size) for r in spark.read.schema(FILES_SCHEMA).json(noted).collect()} if path_exists(spark, noted) else {}
    present = {name: state for name, *state in file_states(spark, source) if fnmatch(name, pattern)}
    changed = sorted(name for name, state in present.items() if name in before and before[name] != tuple(state))
    if changed:
        raise ValueError(f"{posixpath.join(source, changed[0])} has changed since it was read; its stream needs a new folder of tables")
    new = [(name, *state) for name, state in present.items() if name not in before]
    if new:
        spark.createDataFrame(new, FILES_SCHEMA).coalesce(1).write.mode("append").json(noted)


def run_review_stream(spark: SparkSession, source: str, root: str, pattern: str = "*.parquet", files_per_batch: int = 100) -> None:
    """Read review files as a stream and keep the tables under ``root`` current.

    Runs until every file present has been merged; rerunning with the same
    root resumes from its checkpoint. Files may be added but not changed.
    """
    _note_files(spark, source, pattern, root)
    stream = (
        spark.readStream.schema(REVIEWS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", pattern)
        .parquet(source)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, root))
        .option("checkpointLocation", posixpath.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(_read(spark, root, "reviews", list(range(_finished(spark, root))))).select(*REVIEW_COLUMNS)


def read_item_stats(spark: SparkSession, root: str) -> DataFrame:
    sums = _read(spark, root, "items", covering_runs(_finished(spark, root))).groupBy("asin").agg(*[F.sum(c).alias(c) for c in SUMS])
    mean = F.when(F.col("n_rated") > 0, F.col("rating_sum") / F.col("n_rated"))
    return sums.where("n_reviews > 0").select("asin", "n_reviews", "n_rated", mean.alias("mean_rating"))
