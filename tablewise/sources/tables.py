"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewer_id", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.IntegerType())),
        T.StructField("review_time", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LOANS_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("loan_amnt", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("int_rate", T.DoubleType()),
        T.StructField("emp_length", T.IntegerType()),
        T.StructField("home_ownership", T.StringType()),
        T.StructField("annual_inc", T.DoubleType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("addr_state", T.StringType()),
        T.StructField("dti", T.DoubleType()),
        T.StructField("delinq_2yrs", T.IntegerType()),
        T.StructField("revol_util", T.DoubleType()),
        T.StructField("total_acc", T.IntegerType()),
        T.StructField("bad_loan", T.IntegerType()),
        T.StructField("longest_credit_length", T.IntegerType()),
        T.StructField("verification_status", T.StringType()),
    ]
)

DECLARED = {"reviews": REVIEWS_SCHEMA, "loans": LOANS_SCHEMA}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one parquet table of a folder, with its declared schema if it has one."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(base, name))
