"""Deterministic uniform numbers from a hash of row keys.

``rand(seed)`` depends on how rows are partitioned, so a recomputed task after an
executor loss could draw differently.  Hashing the keys with xxHash64 gives the same
number for the same keys on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def hashed_uniform(seed: int, *keys: Column | str) -> Column:
    """A uniform double in (0, 1) determined by ``seed`` and the key columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *keys), 11)
    return (bits.cast("double") + 0.5) / F.lit(_TWO_POW_53)
