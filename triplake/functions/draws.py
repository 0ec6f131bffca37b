"""Repeatable pseudo-random draws derived from a seed and a row key.

Spark's rand(seed) depends on how rows are partitioned; hashing the row key does not,
so the same seed gives the same draws on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, *keys: Column) -> Column:
    """A draw in [0, 1) from the 64-bit xxhash of the seed and the keys."""
    h = F.xxhash64(F.lit(seed), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def hash_bits(seed: int, *keys: Column) -> Column:
    """Non-negative 63-bit hash of the seed and keys, for ordering rows at random."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)
