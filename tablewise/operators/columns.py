"""Column names and reshaping."""

from __future__ import annotations

import re
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_array(df: DataFrame, key: str, array_col: str) -> DataFrame:
    """One row per key and 1-based element position of an array column; a null
    or empty array gives no row."""
    return df.select(key, F.posexplode(array_col).alias("_pos", "_val")).select(
        key, (F.col("_pos") + 1).cast("int").alias("position"), F.col("_val").cast("double").alias("value")
    )


def without_matching(df: DataFrame, pattern: str) -> DataFrame:
    """df without the columns in whose name the pattern is found, in any case of letters."""
    return df.drop(*[c for c in df.columns if re.search(pattern, c, re.IGNORECASE)])


def renamed_by(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """df with what the pattern finds in its column names replaced; an error if two columns would share a name."""
    names = [re.sub(pattern, replacement, c) for c in df.columns]
    if twice := sorted({n for n in names if names.count(n) > 1}):
        raise ValueError(f"renaming gives several columns the name {', '.join(twice)}")
    return df.toDF(*names)


def skip_unknown(df: DataFrame, names: list[str]) -> list[str]:
    """The names that are columns of df, in order; the others are reported."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        warnings.warn(f"unknown columns skipped: {unknown}", stacklevel=2)
    return [n for n in names if n in df.columns]
