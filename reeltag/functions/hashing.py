"""Hash functions for feature hashing and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltag.config import Hashing

HASH_RANGE = 2**32


def md5_hash(text: Column) -> Column:
    """Return the first 32 bits of the MD5 of the text's UTF-8 bytes as a non-negative long."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def java_hash(text: Column) -> Column:
    """Compute Java's ``String.hashCode``: ``31 * hash + unit`` per UTF-16 unit, starting from 0."""
    return F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast(
        "long"
    )


def hash_bucket(term: Column, hashing: Hashing) -> Column:
    """Return the term's index in a hashed feature vector. The term must not be null."""
    hashed = md5_hash(term) if hashing.algorithm == "md5" else java_hash(term)
    # Make the result non-nullable: joining on a nullable key would push down a null filter that
    # computes the hash a second time.
    return F.coalesce(F.pmod(hashed, hashing.n_buckets).cast("int"), F.lit(0))


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) determined only by the seed and keys."""
    return md5_hash(F.concat_ws(":", F.lit(str(seed)), *keys)) / HASH_RANGE
