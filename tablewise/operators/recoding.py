"""Recoding decided by the data: yes/no questions, dates from dirty parts,
and sparse columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators.stats import _long_rows

YES_NO_CODES = (1, 2, 7, 9)


def int_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) and f.name not in exclude]


def yes_no_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: whether every non-null value is a yes/no code (an all-null
    column counts as yes/no), and the number of non-null values. One pass."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.coalesce(F.bool_and(F.col(c).isin(*YES_NO_CODES)), F.lit(True)).alias(f"_y{i}"), F.count(c).alias(f"_n{i}")]
    one = df.agg(*aggs)
    entries = [([F.lit(c)], F.struct(F.col(f"_y{i}").alias("y"), F.col(f"_n{i}").cast("bigint").alias("n"))) for i, c in enumerate(cols)]
    out = _long_rows(one, entries, ["column_name", "_v"])
    return out.select("column_name", F.col("_v.y").alias("is_yes_no"), F.col("_v.n").alias("n_values"))


def yes_no_flag(c: Column) -> Column:
    """1 is true, 2 false, anything else (7 unsure, 9 refused, null) unknown."""
    return F.when(c == 1, F.lit(True)).when(c == 2, F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def recode_yes_no(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: yes_no_flag(F.col(c)) for c in cols})


def first_digits(c: Column) -> Column:
    """The first run of ASCII digits of a text as an int; null if none."""
    return F.regexp_substr(c, F.lit("[0-9]+")).try_cast("int")


def date_from_parts(y: Column, m: Column, d: Column) -> Column:
    """Calendar date from three dirty parts; null if a part is missing or the
    date does not exist."""
    text = F.concat(first_digits(y).cast("string"), F.lit("-"), first_digits(m).cast("string"), F.lit("-"), first_digits(d).cast("string"))
    return F.try_to_date(text, "y-M-d")
