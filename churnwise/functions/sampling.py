"""Deterministic, engine-independent choices keyed on the user id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_bucket(key, salt: str, buckets: int = 10000) -> Column:
    """Bucket of a key: the first 8 hex digits of md5('<salt>:<key>') mod buckets.

    md5 runs on the UTF-8 bytes of the text, so any engine that can compute
    md5 picks the same bucket, whatever the partitioning or row order.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))


def in_sample(key, fraction: float, seed: int) -> Column:
    """True when the key belongs to the reproducible sample of ``fraction``."""
    return key_bucket(key, str(seed)) < F.lit(float(fraction) * 10000.0)


def fold_of(key, folds: int, salt: str = "fold") -> Column:
    """Cross-validation fold of a key, 0..folds-1; all rows of a key share it."""
    return key_bucket(key, salt, folds).cast("int")
