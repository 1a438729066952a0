"""Streaming jobs over review records."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from tablewise.session import file_states, is_folder, shared_dir
from tablewise.sources.tables import table_path
from tablewise.streaming.current_reviews import read_current, read_item_stats, run_review_stream


def _updated(spark: SparkSession, base: str, root: str | None) -> str:
    """Bring the tables of a source up to date; returns their folder.

    A source has one folder of its own, so that both jobs share its tables and
    a later call goes on from the last committed batch. A folder may get more
    files; a table in a single file that has been written anew is a new source.
    """
    path = table_path(base, "reviews")
    several = is_folder(spark, path)
    source = base if several else f"{base} {file_states(spark, path)}"
    root = root or posixpath.join(shared_dir(spark), "jobs", "review_records", hashlib.md5(source.encode()).hexdigest())
    if several:
        run_review_stream(spark, path, root)
    else:
        run_review_stream(spark, base, root, pattern="reviews.parquet")
    return root


def review_current_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return read_current(spark, _updated(spark, base, root))


def review_item_rating_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return read_item_stats(spark, _updated(spark, base, root))
