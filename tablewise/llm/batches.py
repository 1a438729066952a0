"""Helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Characters that separate words: the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def parts(batches: Iterator[pa.RecordBatch], max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of at most max_bytes each, one row at least."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def id_field(df: DataFrame, id_col: str) -> T.StructField:
    return T.StructField(id_col, df.schema[id_col].dataType)


def lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Row starts (one more than rows) and the flattened values of a list column."""
    lengths = np.asarray(column.value_lengths().fill_null(0), dtype=np.int64)
    return np.concatenate(([0], np.cumsum(lengths))), column.flatten()


def text_bytes(value: pa.Scalar) -> bytes:
    """UTF-8 bytes of a string scalar; null is empty."""
    return value.as_buffer().to_pybytes() if value.is_valid else b""
