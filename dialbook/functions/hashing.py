"""Deterministic hash buckets.

The bucket depends only on the hashed text and the seed, never on row order
or partitioning, so a split is reproducible on any cluster and in any engine
that offers MD5.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def md5_bucket(value, seed: str = "0", buckets: int = 100) -> Column:
    """First 8 hex digits of ``md5(seed + ':' + value)`` as unsigned int, mod ``buckets``."""
    v = F.col(value) if isinstance(value, str) else value
    digest = F.md5(F.concat(F.lit(f"{seed}:"), v.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")
