"""Deterministic bucket and salt expressions.

Salts are a hash of the row's own values rather than ``rand()``: a task that
is recomputed after an executor loss gives every row the same salt again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_of(*cols: str | Column, buckets: int) -> Column:
    """The hash partition a key lands in: Murmur3 (seed 42) of the key, modulo buckets.

    This is the same placement as ``repartition(buckets, *cols)``.
    """
    return F.pmod(F.hash(*cols), F.lit(buckets)).cast("int")


def row_salt(columns: list[str], buckets: int) -> Column:
    """A salt in [0, buckets) derived from all of a row's values."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")
