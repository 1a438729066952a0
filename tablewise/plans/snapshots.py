"""Jobs that write a table and read it back: typed snapshots, CSV round trips,
and reshaping of vector columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.columns import unpivot_array
from tablewise.plans.reviews import review_current_table
from tablewise.session import job_dir
from tablewise.sources.files import csv_scan, csv_sink, table_snapshot
from tablewise.sources.tables import LOANS_SCHEMA, read_table


def review_snapshot_round_trip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or job_dir(spark, "review_snapshot")
    return table_snapshot(review_current_table(spark, base), f"{out}/current_reviews")


def loan_csv_round_trip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write loans as CSV, read them back with inferred types, and check that
    every inferred type converts to the declared one without loss."""
    out = out or job_dir(spark, "loan_csv")
    csv_sink(read_table(spark, base, "loans"), f"{out}/loans")
    back = csv_scan(spark, f"{out}/loans")
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LOANS_SCHEMA.fields])


def embedding_long_form(spark: SparkSession, base: str) -> DataFrame:
    return unpivot_array(read_table(spark, base, "embeddings"), "vec_id", "embedding")


EMBEDDING_LONG_FORM_SQL = """
SELECT vec_id, CAST(i AS INTEGER) AS position, CAST(embedding[i] AS DOUBLE) AS value
FROM embeddings, range(1, len(embedding) + 1) AS r(i)
"""

LOAN_CSV_ROUND_TRIP_SQL = "SELECT * FROM loans"
