"""Seeded, partition-independent uniform numbers from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the seed and the key.

    It is the first 32 bits of md5(seed ':' key) over 2^32, so the same rows are
    drawn however the data are partitioned or ordered.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
